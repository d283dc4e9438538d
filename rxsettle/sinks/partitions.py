"""Write Parquet datasets partitioned by a single column, with stable partition paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsettle.storage import Storage


def replace_partitions(
    storage: Storage, df: DataFrame, path: str, partition_col: str, label: str
) -> None:
    """Overwrite the dataset at ``path`` with ``df``, partitioned by ``partition_col``.

    Partition values must be path-safe. Only changed partitions are written, so rerunning with the
    same data is a no-op. Old partitions are archived under ``_replaced``, which readers ignore.
    """
    existing_df = storage.read_parquet(df.schema, *[path] * storage.exists(path))
    incoming = _compute_partition_checksums(df, partition_col)
    existing = _compute_partition_checksums(
        existing_df.select(df.columns), partition_col
    )
    changed = [
        value
        for value in incoming | existing
        if incoming.get(value) != existing.get(value)
    ]
    if not changed:
        return
    attempt_path = f"{path}/_replaced/{label}-{uuid.uuid4().hex}"
    changed_df = df.filter(F.col(partition_col).isin(changed)).hint(
        "rebalance", partition_col
    )
    changed_df.write.partitionBy(partition_col).parquet(f"{attempt_path}/new")
    for value in changed:
        partition_dir = f"{partition_col}={value}"
        if value in existing:
            storage.rename(
                f"{path}/{partition_dir}", f"{attempt_path}/old/{partition_dir}"
            )
        if value in incoming:
            storage.rename(
                f"{attempt_path}/new/{partition_dir}", f"{path}/{partition_dir}"
            )


def _compute_partition_checksums(df: DataFrame, column: str) -> dict:
    """Return a checksum for each partition, independent of row order."""
    digest = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    return dict(
        df.select(column, digest.alias("digest"))
        .groupBy(column)
        .sum("digest")
        .collect()
    )
