from __future__ import annotations

import json
import uuid
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rxsettle import Workspace
from rxsettle.session import (
    materialize,
    new_scratch_path,
    scratch_scope,
    run_concurrently,
)
from rxsettle.sinks.loads import ConcurrentWriteError
from rxsettle.storage import Storage
from tests.builders import create_dataframe, values

SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, output):
    return Workspace(spark, {}, output).table("things", SCHEMA, ["k"])


def test_append_is_idempotent_per_label(spark, table):
    assert table.read().count() == 0
    for _ in range(2):
        table.append(create_dataframe(spark, SCHEMA, [(1, "a"), (1, "a")]), "first")
    assert values(table.read(), "k", "v") == [(1, "a"), (1, "a")]


@pytest.mark.parametrize("partition_by", [[], ["v"]])
def test_compaction_preserves_read_results(spark, table, partition_by):
    source_rows = [(k, "origin") for k in (0, 0, 1, 9)]
    table.max_loads, table.partition_by = 3, partition_by
    table.origin = lambda: create_dataframe(spark, SCHEMA, source_rows)
    expected = list(source_rows)
    for step in range(5):
        table.upsert(
            create_dataframe(spark, SCHEMA, [(step % 3, f"u{step}")]), f"u{step}"
        )
        table.append(
            create_dataframe(spark, SCHEMA, [(step % 2, f"a{step}")]), f"a{step}"
        )
        source_rows.append((10 + step, "late"))
        expected = [row for row in expected if row[0] != step % 3]
        expected += [(step % 3, f"u{step}"), (step % 2, f"a{step}"), source_rows[-1]]
        assert values(table.read(), "k", "v") == sorted(expected)
    table.compact()
    table.append(create_dataframe(spark, SCHEMA, [(7, "again")]), "a0")
    assert values(table.read(), "k", "v") == sorted(expected)
    assert values(table.read_load("a0"), "k", "v") == [(0, "a0")]


def test_append_does_not_list_all_loads_or_rewrite_large_loads(
    spark, table, monkeypatch
):
    table.max_loads = 3
    table.append(
        spark.range(20_000).selectExpr("int(id) AS k", "md5(string(id)) AS v"), "large"
    )
    for step in range(9):
        table.append(create_dataframe(spark, SCHEMA, [(step, "small")]), f"small{step}")
    listings, list_names = [], Storage.names
    monkeypatch.setattr(
        Storage,
        "names",
        lambda *args: listings.append(list_names(*args)) or listings[-1],
    )
    table.append(create_dataframe(spark, SCHEMA, [(9, "small")]), "last")
    assert max(map(len, listings)) <= 3
    assert table.read().count() == 20_010
    assert any("-append-large/" in path for path in table.read().inputFiles())


def test_changed_source_row_supersedes_stored_row(spark, table):
    source = {1: "same", 2: "old"}
    table = replace(
        table,
        version=["v"],
        origin=lambda: create_dataframe(spark, SCHEMA, [*source.items()]),
    )
    table.append(create_dataframe(spark, SCHEMA, [(3, "ours"), (4, "ours")]), "added")
    table.upsert(table.read_for_update().withColumn("v", F.lit("changed")), "changed")
    source |= {2: "new", 4: "theirs"}
    expected = [(1, "changed"), (2, "new"), (3, "changed"), (4, "theirs")]
    assert values(table.read(), "k", "v") == expected
    table.compact()
    assert values(table.read(), "k", "v") == expected
    with pytest.raises(ValueError, match="read_for_update"):
        table.upsert(table.read(), "blind")


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_upsert_replaces_only_previously_logged_rows_for_its_keys(
    spark, table, configured, broadcast_limit
):
    configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    log_rows = [
        (1, "day 1"),
        (1, "day 5"),
        (1, None),
        (2, "day 2"),
        (2, "day 2"),
        (2, None),
    ]
    table = replace(
        table, logged_at="v", origin=lambda: create_dataframe(spark, SCHEMA, log_rows)
    )
    unchanged_rows = [(2, None), (2, "day 2"), (2, "day 2")]
    table.upsert(create_dataframe(spark, SCHEMA, [(1, "day 3"), (3, "day 3")]), "first")
    assert values(table.read(), "k", "v") == [
        (1, "day 3"),
        *unchanged_rows,
        (3, "day 3"),
    ]

    log_rows += [(1, "day 6"), (3, "day 1")]
    other_rows = [*unchanged_rows, (3, "day 1"), (3, "day 3")]
    assert values(table.read(), "k", "v") == [(1, "day 3"), (1, "day 6"), *other_rows]
    table.upsert(create_dataframe(spark, SCHEMA, [(1, "day 7")]), "second")
    log_rows.append((1, "day 8"))
    assert values(table.read(), "k", "v") == [(1, "day 7"), (1, "day 8"), *other_rows]
    table.compact()
    assert values(table.read(), "k", "v") == [(1, "day 7"), (1, "day 8"), *other_rows]


def test_counts_numbered_paths(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    for count in range(20):
        assert storage.count_numbered(f"{tmp_path}/item-") == count
        (tmp_path / f"item-{count + 1}").touch()


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope():
        [inner_df] = run_concurrently(spark, lambda: materialize(outer_df))
        assert exists_on_disk(inner_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)


def test_failed_replace_preserves_existing_rows(spark, table):
    table.replace(create_dataframe(spark, SCHEMA, [(1, "old")]), "first")
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "int(id) AS k", "IF(id = 8, raise_error('lost'), 'new') AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "second")
    assert values(table.read(), "v") == ["old"]
    table.replace(create_dataframe(spark, SCHEMA, [(2, "new")]), "second")
    assert values(table.read(), "v") == ["new"]


def test_write_fails_when_concurrent_write_commits_first(spark, table, monkeypatch):
    def write_after_concurrent_append(writer: DataFrameWriter, path: str) -> None:
        monkeypatch.undo()
        table.append(create_dataframe(spark, SCHEMA, [(1, "fast")]), "fast")
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.replace(create_dataframe(spark, SCHEMA, [(1, "slow")]), "slow")
    assert values(table.read(), "v") == ["fast"]


def test_scratch_path_uses_shared_checkpoint_directory():
    def mock_session(conf: dict):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    path = new_scratch_path(
        mock_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "step"
    )
    assert path.startswith("hdfs:///shared/rxsettle-step-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session({}), "step")
