"""Deduplicate to one row per key, using aggregation so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with nulls lowest. Null keys form a group.

    ``aggregates`` are computed over the whole group; each replaces any column of the same name.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_winner")
    grouped = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_winner.*", *aggregates)


def latest_by_time_and_id(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Return the row per key that has both the max ``time_col`` and the max (unique) ``id_col``.

    A key is dropped if its two maxima are on different rows.
    """
    latest = latest_by(df, keys, [id_col], _newest=F.max(time_col))
    return latest.filter(F.col(time_col) == F.col("_newest")).drop("_newest")
