from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxsettle.llm import frames
from rxsettle.llm.frames import ensure_parallelism
from tests.builders import values


@pytest.fixture
def stored(spark, tmp_path):
    def create_parquet_table(num_rows: int, num_files: int):
        spark.range(num_rows, numPartitions=num_files).write.parquet(
            str(tmp_path / "table")
        )
        return spark.read.parquet(str(tmp_path / "table"))

    return create_parquet_table


def test_single_row_group_is_repartitioned_across_all_cores(spark, stored):
    repartitioned_df = ensure_parallelism(stored(num_rows=1000, num_files=1))
    non_empty_partitions = (
        repartitioned_df.select(F.spark_partition_id()).distinct().count()
    )
    assert non_empty_partitions == spark.sparkContext.defaultParallelism
    assert values(repartitioned_df, "id") == list(range(1000))


def test_table_with_many_files_is_not_repartitioned(spark, stored):
    df = stored(num_rows=1000, num_files=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_single_large_file_is_not_repartitioned(stored, monkeypatch):
    monkeypatch.setattr(frames, "ROW_GROUP_BYTES", 1)
    df = stored(num_rows=1000, num_files=1)
    assert ensure_parallelism(df) is df


def test_empty_input_returns_no_rows(stored):
    assert ensure_parallelism(stored(num_rows=0, num_files=1)).collect() == []
