"""Many-to-one joins: key lookups, as-of joins and date range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsettle.operators.latest import latest_by
from rxsettle.operators.sizes import is_broadcast_size
from rxsettle.operators.skew import estimate_group_sizes, key_hash_in, find_hot_keys

# The years 1 to 9999 have fewer than 2**22 days.
_CALENDAR_BITS = 22


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup_df``, which has one row per key.

    Spark broadcasts ``lookup_df`` if its runtime size allows, and otherwise splits skewed
    partitions across tasks. Splitting requires both sides to come directly from a shuffle, which
    is not the case after an aggregate on ``keys``: the join would reuse its partitioning. Adding a
    hash of the keys to the join key forces a separate shuffle for that side.
    """
    key_hash = F.xxhash64(*keys)
    left = rows.withColumn("_digest", key_hash)
    right = lookup_df.withColumn("_digest", key_hash)
    return left.join(right, ["_digest", *keys], how).drop("_digest")


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join``, salting each hot key by ``salt_cols`` in proportion to its size.

    Spark measures skew in compressed bytes, so it underestimates keys with near-duplicate rows.
    ``sizes`` provides each key's ``group_size`` if known; otherwise ``rows`` is sampled.
    If ``lookup_df`` can be broadcast, ``rows`` is not shuffled, so hot key detection is skipped.
    """
    if is_broadcast_size(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    hot_keys = find_hot_keys(
        estimate_group_sizes(rows, keys) if sizes is None else sizes, keys
    )
    if not hot_keys:
        return lookup_join(rows, lookup_df, keys, how)
    bucket_map = F.expr(
        f"map({', '.join(f'{key}L, {num_buckets}' for key, num_buckets in hot_keys.items())})"
    )
    num_buckets = F.when(
        key_hash_in(hot_keys, keys), bucket_map[F.xxhash64(*keys)]
    ).otherwise(1)
    salt = F.pmod(F.xxhash64(*salt_cols), num_buckets).cast("int")
    salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    left = rows.withColumn("_salt", salt)
    right = lookup_df.withColumn("_salt", salts)
    return lookup_join(left, right, [*keys, "_salt"], how).drop("_salt")


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], day: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key that starts on or before ``day``.

    ``versions`` must have one row per key and date. Only the distinct days in ``rows`` are matched
    against it, so a key's window partition has at most two rows per day, however hot the key is.
    """
    value_cols = [name for name in versions.columns if name not in keys]
    lookup_dates = (
        rows.select(*keys, day).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    version_starts = versions.dropna(subset=[*keys, valid_from]).select(
        *keys,
        F.col(valid_from).alias(day),
        F.lit(False).alias("_asked"),
        F.struct(*value_cols).alias("_version"),
    )
    window = Window.partitionBy(*keys).orderBy(day, "_asked")
    effective_versions = (
        version_starts.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_version", F.last("_version", ignorenulls=True).over(window))
        .filter("_asked")
        .select(*keys, day, "_version.*")
    )
    return lookup_join(rows, effective_versions, [*keys, day])


def range_lookup_join(
    rows: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    day: str,
    bounds: tuple[str, str],
    priority: Sequence[str],
) -> DataFrame:
    """Join each row to the highest-``priority`` range for its key that contains ``day``.

    ``bounds`` names the inclusive start and end date columns. Ranges may overlap. To avoid joining
    each day to every range for its key, ranges are split into aligned spans of 1, 2, 4, ... days.
    Only the highest-priority range per span is kept, and each day joins to one span of each size.
    """
    value_cols = [name for name in ranges.columns if name not in keys]
    span_size = F.explode(F.lit([2**bit for bit in range(_CALENDAR_BITS)]))
    span_key = [*keys, "_size", "_span"]

    # Spans ``first_span`` to ``last_span`` lie within the range. A boundary span is needed at this
    # size if its sibling lies outside the range; all others merge into spans of the next size.
    first_span = F.ceil(_day_number(bounds[0]) / F.col("_size"))
    last_span = F.floor((_day_number(bounds[1]) + 1) / F.col("_size")) - 1
    unpaired = F.array(
        F.when(first_span % 2 == 1, first_span), F.when(last_span % 2 == 0, last_span)
    )
    spans = (
        ranges.withColumn("_size", span_size)
        .filter(first_span <= last_span)
        .withColumn("_span", F.explode(F.array_compact(unpaired)))
    )
    candidates = (
        rows.select(*keys, day)
        .distinct()
        .withColumn("_size", span_size)
        .withColumn("_span", F.floor(_day_number(day) / F.col("_size")))
        .join(latest_by(spans, span_key, priority), span_key)
        .select(*keys, day, *value_cols)
    )
    return lookup_join(
        rows, latest_by(candidates, [*keys, day], priority), [*keys, day]
    )


def _day_number(day: str) -> Column:
    return F.datediff(day, F.expr("DATE '0001-01-01'"))
