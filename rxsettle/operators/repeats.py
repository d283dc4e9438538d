"""Duplicate detection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsettle.operators.joins import salted_lookup_join
from rxsettle.session import materialize


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    only_repeated: bool = False,
) -> DataFrame:
    """Annotate rows that have duplicate ``keys``, using null-safe equality.

    Adds ``group_size`` and ``first``, the group's minimum ``order_by`` struct (nulls first).
    Both are null for unique rows, which ``only_repeated`` drops. The last ``order_by`` column
    must be unique within a group.

    The aggregated groups are materialized so that Spark knows their actual size and can broadcast
    them when small, without shuffling ``df``. Otherwise the largest groups are salted.
    """
    keyed_df = df.withColumn("_group", F.struct(*keys))
    duplicate_groups = materialize(
        # This is a sort aggregate, and hashes sort much faster than strings with a common prefix.
        keyed_df.groupBy(F.xxhash64(*keys), "_group")
        .agg(
            F.count("*").alias("group_size"), F.min(F.struct(*order_by)).alias("first")
        )
        .filter("group_size > 1")
        .select("_group", "group_size", "first")
    )
    how = "inner" if only_repeated else "left"
    return salted_lookup_join(
        keyed_df, duplicate_groups, ["_group"], order_by[-1:], how, duplicate_groups
    ).drop("_group")
