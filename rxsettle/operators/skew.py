"""Data skew handling: detect hot keys and split them by salting or range bucketing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.session import cached

# A key with fewer rows is never worth splitting.
MIN_HOT_ROWS = 5000
# Sampling only affects partitioning; every row is still processed.
SAMPLE_FRACTION = 0.002


def salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets to split a hot key into: four per shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_salt(spark: SparkSession, *row_id: str) -> Column:
    """Hash rows evenly into ``salt_bucket_count`` buckets, deterministically across retries."""
    return F.pmod(F.xxhash64(*row_id), salt_bucket_count(spark))


def estimate_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``group_size`` per key from a sample of the key columns."""
    return _group_sizes_from_sample(rows.select(*keys).sample(SAMPLE_FRACTION, 0), keys)


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of buckets it needs.

    ``sizes`` has one ``group_size`` per key. A key is hot if it has at least ``MIN_HOT_ROWS`` rows
    and one bucket's share of all rows, so there are at most ``salt_bucket_count`` hot keys.
    """
    num_buckets = salt_bucket_count(sizes.sparkSession)
    candidates = sizes.filter(F.col("group_size") >= MIN_HOT_ROWS).orderBy(
        F.desc("group_size")
    )
    largest_groups = candidates.select(F.xxhash64(*keys), "group_size").take(
        num_buckets
    )
    if not largest_groups:
        return {}
    rows_per_bucket = sizes.select(F.sum("group_size")).first()[0] / num_buckets
    return {
        key_hash: ceil(size / rows_per_bucket)
        for key_hash, size in largest_groups
        if size >= rows_per_bucket
    }


def key_hash_in(hashes: Iterable[int], keys: Sequence[str]) -> Column:
    hashes = list(hashes)
    return F.xxhash64(*keys).isin(hashes) if hashes else F.lit(False)


def split_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular and hot keys, so only hot keys incur skew handling overhead.

    Every row is in exactly one of the two DataFrames, along with all other rows of its key.
    """
    is_hot = key_hash_in(find_hot_keys(estimate_group_sizes(rows, keys), keys), keys)
    return rows.filter(~is_hot), rows.filter(is_hot)


def split_hot_keys_with_bounds(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Split like ``split_hot_keys`` and also return the hot keys' ``quantile_bounds`` of ``value``.

    The hot keys and the bounds are computed from the same sample.
    """
    with cached(
        rows.select(*keys, value.alias("_value")).sample(SAMPLE_FRACTION, 0)
    ) as sample:
        hot_keys = find_hot_keys(_group_sizes_from_sample(sample, keys), keys)
        is_hot = key_hash_in(hot_keys, keys)
        bounds = (
            quantile_bounds(sample.filter(is_hot), F.col("_value")) if hot_keys else []
        )
    return rows.filter(~is_hot), rows.filter(is_hot), bounds


def quantile_bounds(sample: DataFrame, value: Column) -> list[float]:
    """Return ``value`` bounds for at most ``salt_bucket_count`` ranges with similar row counts."""
    num_buckets = salt_bucket_count(sample.sparkSession)
    probabilities = ", ".join(
        f"{bucket} / {num_buckets}" for bucket in range(1, num_buckets)
    )
    quantiles = F.percentile_approx(
        value.cast("double"), F.expr(f"array({probabilities})"), 4 * num_buckets
    )
    return sorted(set(sample.select(quantiles).first()[0] or []))


def with_range_buckets(
    rows: DataFrame, output_col: str, value: Column, bounds: Sequence[float]
) -> DataFrame:
    """Bucketize ``value`` by ``bounds`` and add the bucket index as ``output_col``."""
    bucketizer = Bucketizer(
        splits=[-inf, *(bounds or [0.0]), inf], inputCol="_value", outputCol=output_col
    )
    return bucketizer.transform(rows.withColumn("_value", value.cast("double"))).drop(
        "_value"
    )


def _group_sizes_from_sample(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sample.groupBy(*keys).agg(
        (F.count("*") / SAMPLE_FRACTION).alias("group_size")
    )
