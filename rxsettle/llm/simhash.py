"""Near-duplicate detection using SimHash with pigeonhole blocking.

Fingerprints that differ in at most ``k`` bits differ in at most ``k`` blocks. Joining on each
combination of remaining blocks yields candidate pairs, whose Hamming distance is then verified
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). No match is missed:
a bucket that is too large to join is split again in the same way on its unconstrained bits.

Texts are not truncated. Text that is null or has no words gets fingerprint zero and is matched
like any other.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxsettle.llm.frames import (
    adaptive_lookup_join,
    document_key,
    let,
    text_or_empty,
    row_struct,
)
from rxsettle.llm.tasks import ship_library, text_slices
from rxsettle.operators.graph import connected_components
from rxsettle.session import materialize, materialize_with_counts

HASH_SEED = 42
# Number of blocks in a bucket key. At distance 2 they cover 38 of 64 bits, which separates
# unrelated fingerprints for up to about 10**11 documents.
FIXED_BLOCKS = 3
# Maximum number of comparisons per fingerprint within one bucket.
MAX_BUCKET_SIZE = 256
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 ``text``: the bitwise majority of its shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all those ids are null. Duplicate rows are preserved. Empty input produces no rows.
    """
    return _assign_components(
        docs, id_col, text_col, shingle_words, max_distance
    ).select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the row with the smallest id in each component."""
    assignments = _assign_components(
        docs, id_col, text_col, shingle_words, max_distance
    )
    duplicate_keys, counts = materialize_with_counts(
        assignments.groupBy("key")
        .agg(
            F.bool_or(F.col("key") == F.col("keeper")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .filter("NOT stays OR rows > 1"),
        repeated_keepers="stays",
    )
    keyed_docs = docs.select(row_struct(), document_key(id_col, text_col).alias("key"))
    deduplicated = adaptive_lookup_join(
        keyed_docs, duplicate_keys, ["key"], ["key"], "left_anti"
    )
    if counts["repeated_keepers"]:
        canonical_copies = adaptive_lookup_join(
            keyed_docs, duplicate_keys.filter("stays"), ["key"], ["key"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find pairs ``a`` < ``b`` of ``fingerprint`` values within Hamming distance ``max_distance``.

    Each pair is returned at least once. A bucket is keyed by a mask of unconstrained (``open``) bits
    and the value of the ``fixed`` bits. Each iteration splits the open bits of oversized buckets
    into blocks. Fewer open bits allow fewer fingerprints, so a few iterations suffice for any input.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    max_bucket = max(max_bucket, 2 ** (max_distance + FIXED_BLOCKS))
    bucket_cols = ["open", "fixed"]
    pending = fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("open"))
    joinable_entries = []
    while True:
        entries = pending.withColumn("open", F.explode(_narrower_masks(max_distance)))
        entries = entries.withColumn("fixed", F.expr("fingerprint & ~open"))
        oversized_buckets, counts = materialize_with_counts(
            entries.groupBy(*bucket_cols).count().filter(F.col("count") > max_bucket),
            buckets="true",
        )
        if not counts["buckets"]:
            joinable_entries.append(entries)
            break
        entries = adaptive_lookup_join(
            entries, oversized_buckets, bucket_cols, ["fingerprint"]
        )
        joinable_entries.append(entries.filter("count IS NULL").drop("count"))
        pending = entries.filter("count IS NOT NULL").select("fingerprint", "open")
        pending = materialize(pending.distinct())
    entries = reduce(lambda left, right: left.unionByName(right), joinable_entries)
    left, right = (entries.withColumnRenamed("fingerprint", side) for side in "ab")
    is_match = F.expr(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    return left.join(right.hint("merge"), bucket_cols).filter(is_match).select("a", "b")


def _narrower_masks(max_distance: int) -> Column:
    """Split ``open`` bits into blocks round-robin and return all masks of ``max_distance`` blocks."""
    block_count = max_distance + FIXED_BLOCKS
    open_bits_sql = "filter(transform(sequence(0, 63), n -> shiftleft(1L, n)), bit -> open & bit <> 0)"
    block_mask_sql = f"aggregate(filter(bits, (bit, n) -> n % {block_count} = block), 0L, (a, b) -> a | b)"
    all_masks_sql = (
        f"transform(sequence(0, {block_count - 1}), block -> {block_mask_sql})"
    )
    block_masks = F.expr(
        f"transform(array({open_bits_sql}), bits -> {all_masks_sql})[0]"
    )
    # Every fingerprint starts with all bits open, so precompute the masks for that case.
    initial_masks = [
        sum(1 << n for n in range(block, 64, block_count))
        for block in range(block_count)
    ]
    initial_masks = F.lit(np.array(initial_masks, np.uint64).view(np.int64))

    def combine_masks(masks: Column) -> Column:
        block_combinations = combinations(range(block_count), max_distance)
        empty_mask = F.lit(0).cast("long")
        return F.array(
            *(
                reduce(operator.add, (masks[n] for n in indices), empty_mask)
                for indices in block_combinations
            )
        )

    return let(
        F.when(F.col("open") == -1, initial_masks).otherwise(block_masks), combine_masks
    )


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper``, the smallest key in its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                raw_texts = texts[row_slice].cast(pa.large_binary()).to_pylist()
                yield pa.array(
                    [fingerprint(text, shingle_words) for text in raw_texts], pa.int64()
                )

    hashed_docs = materialize(
        docs.select(
            document_key(id_col, text_col).alias("key"),
            simhash(text_or_empty(text_col)).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        _min_key_per_group(hashed_docs.withColumn("rows", F.lit(1)), "fingerprint")
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )
    labelled = adaptive_lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        ["key"],
    )
    duplicates = labelled.filter("rows > 1 OR label IS NOT NULL")
    duplicates = duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
    canonical_keys = _min_key_per_group(duplicates, "label").selectExpr(
        "label", "key AS keeper"
    )
    duplicates = adaptive_lookup_join(
        duplicates, canonical_keys, ["label"], ["fingerprint"]
    ).select("fingerprint", "keeper")
    assignments = adaptive_lookup_join(
        hashed_docs, duplicates, ["fingerprint"], ["key"]
    )
    return assignments.withColumn("keeper", F.coalesce("keeper", "key"))


def _min_key_per_group(df: DataFrame, group_col: str) -> DataFrame:
    min_key = F.min_by("key", F.struct(F.isnull("key.id"), "key"))
    return df.groupBy(group_col).agg(min_key.alias("key"), F.sum("rows").alias("rows"))
