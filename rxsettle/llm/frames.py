"""Column expressions and joins shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.sizes import estimate_size_in_bytes
from rxsettle.session import materialize_with_counts

# ASCII whitespace only: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_ROW_BYTES = 256
# Default Parquet row group size. A row group is the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 << 20


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash, which works even with null or duplicate ids."""
    return F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with operator columns."""
    return F.struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose files have too few row groups to use every core.

    Processing text costs far more than shuffling it. Other DataFrames are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_in_bytes(rows) >= cores * ROW_GROUP_BYTES
        or 2 * len(rows.inputFiles()) > cores
    ):
        return rows
    return rows.repartition(cores)


def adaptive_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``lookup_df``, which has one row per key.

    The lookup table is materialized and measured first. If it is small and narrow, it is broadcast
    to avoid shuffling ``rows``. Otherwise both sides are shuffled, with hot keys salted by
    ``row_id_cols``.
    """
    is_too_wide = f"octet_length(to_csv(struct(*))) > {MAX_BROADCAST_ROW_BYTES}"
    materialized, counts = materialize_with_counts(
        lookup_df, total="true", wide=is_too_wide
    )
    if counts["total"] <= MAX_BROADCAST_ROWS and not counts["wide"]:
        return rows.join(F.broadcast(materialized), list(keys), how)
    return salted_lookup_join(rows, materialized, keys, row_id_cols, how)


def distinct_texts(rows: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values. If few are duplicated, only those are shuffled."""
    hashed = rows.select("text", F.xxhash64("text").alias("hash"))
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    duplicate_hashes, counts = materialize_with_counts(duplicate_hashes, total="true")
    if counts["total"] > MAX_BROADCAST_ROWS:
        return rows.select("text").distinct()
    unique_texts, duplicate_texts = (
        hashed.join(F.broadcast(duplicate_hashes), "hash", how).select("text")
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.union(duplicate_texts.distinct())


def smallest_hashes(rows: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample: up to ``size`` smallest distinct 64-bit ``hash`` values.

    Hashes are uniformly distributed, so a threshold filter limits the sort to a small multiple of
    ``size`` values, regardless of the row count.
    """
    hashes, counts = materialize_with_counts(
        rows.select("hash").distinct(), total="true"
    )
    threshold = (
        min((2 * size + 100) * 2**64 // max(counts["total"], 1), 2**64 - 1) - 2**63
    )
    return hashes.filter(F.col("hash") <= threshold).orderBy("hash").limit(size)
