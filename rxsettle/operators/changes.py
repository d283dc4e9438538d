"""Update, insert-if-absent and replace operations, implemented as DataFrame joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsettle.operators.joins import lookup_join, salted_lookup_join


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing`` (insert-if-absent semantics).

    Existing keys are deduplicated before the shuffle, so a hot key contributes only one row.
    """
    return incoming.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def exclude_keys(
    existing: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``existing`` rows whose key is not in ``deletes``."""
    return lookup_join(existing, deletes.select(*keys), keys, "left_anti").selectExpr(
        *existing.columns
    )


def get_watermarks(
    log_df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    watermark_col: str,
) -> DataFrame:
    """Return the max ``time_col`` in ``log_df`` as ``watermark_col``, per key also in ``keys_df``."""
    matched = salted_lookup_join(
        log_df, keys_df.select(*keys), keys, [time_col], "left_semi"
    )
    return matched.groupBy(*keys).agg(F.max(time_col).alias(watermark_col))


def filter_after_watermarks(
    log_df: DataFrame,
    watermarks: DataFrame,
    keys: Sequence[str],
    time_col: str,
    watermark_col: str,
) -> DataFrame:
    """Drop the ``log_df`` rows at or before their key's watermark, if any. Hot keys are salted.

    A null time or watermark sorts before all other values.
    """
    watermarks = watermarks.groupBy(*keys).agg(
        F.struct(F.max(watermark_col).alias(time_col)).alias("_mark")
    )
    joined = salted_lookup_join(log_df, watermarks, keys, [time_col])
    is_after_watermark = F.isnull("_mark") | (F.struct(time_col) > F.col("_mark"))
    return joined.filter(is_after_watermark).selectExpr(*log_df.columns)
