"""Exact duplicates by two-pass Bloom filtering, in built-in functions only.

The first pass counts the hits on each cell of a Bloom filter and keeps the cells that were hit
twice. The second pass probes that filter: a row with a cell that only it has hit is certainly
alone and passes straight through. Only the other rows, the suspects, are shuffled and compared.

Texts are equal if they are identical without their white space. Of equal texts, the row with the
most code points stays, and of those the one with the smallest id; a null id comes last. Null,
empty and blank texts are all equal. A text of any length is hashed whole.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.llm.frames import (
    WHITESPACE_PATTERN,
    adaptive_lookup_join,
    text_or_empty,
    row_struct,
)
from rxsettle.session import materialize, materialize_with_counts

# A hash sets one cell in each of the four 16-bit lanes of one 64-bit word of the filter.
_LANES, _LANE_BITS = 4, 16
# With 32 cells a row, about one in a thousand of the rows that are alone becomes a suspect.
_ROWS_PER_WORD = 2
# Bounds the broadcast, and suits up to some 20 million repeated texts in a corpus of any size. A
# filter that is too small makes more suspects, and the same result.
MAX_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A split-block Bloom filter of the values of a 64-bit column ``hash`` that may repeat.

    ``words`` hold a ``word`` number and its ``cells``; words that no hash could match are left out.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def build(
        cls, hashes: DataFrame, row_count: int, max_words: int
    ) -> DuplicateBloomFilter:
        """Count in a filter as large as the rows need, then fold it to ``max_words``."""
        needed = row_count // _ROWS_PER_WORD + 1
        word_count = min(needed, max_words)
        full_size = math.ceil(needed / word_count) * word_count
        hits = hashes.select(
            _word_index(full_size), F.explode(F.array(*_lane_masks())).alias("cell")
        )
        hit_twice = hits.groupBy("word", "cell").count().filter("count > 1")
        words = hit_twice.groupBy("word").agg(F.bit_or("cell").alias("cells"))
        lanes = (
            F.shiftrightunsigned("cells", lane * _LANE_BITS) for lane in range(_LANES)
        )
        may_match = reduce(operator.and_, (lane % 2**_LANE_BITS != 0 for lane in lanes))
        folded = words.filter(may_match).groupBy(
            (F.col("word") % word_count).alias("word")
        )
        return cls(
            materialize(folded.agg(F.bit_or("cells").alias("cells"))), word_count
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose hash is certainly alone, and the suspects. Neither is shuffled."""
        probed = rows.select("*", _word_index(self.word_count))
        probed = probed.join(F.broadcast(self.words), "word", "left")
        mask = reduce(lambda left, right: left.bitwiseOR(right), _lane_masks())
        is_suspect = F.col("cells").bitwiseAND(mask).eqNullSafe(mask)
        alone = probed.filter(~is_suspect)
        suspects = probed.filter(is_suspect)
        return alone.select(rows.columns), suspects.select(rows.columns)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Report on every row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` names the row that stays, and the hash is that of the text without white space.
    Repeated rows are each reported and counted, and exactly one row of a group is ``kept``. An
    empty table gives no rows.
    """
    text = text_or_empty(text_col)
    digests, counts = materialize_with_counts(
        docs.select(
            F.sha2(_remove_whitespace(text), 256).alias("text_sha256"),
            _dedup_sort_key(id_col, text, F.monotonically_increasing_id()),
        ),
        total="true",
    )
    digests = digests.withColumn("hash", F.xxhash64("text_sha256"))
    alone, suspects = DuplicateBloomFilter.build(
        digests, counts["total"], max_filter_words
    ).split(digests)
    groups = suspects.groupBy("text_sha256").agg(
        F.min("precedence").alias("keeper"), F.count("*").alias("group_size")
    )
    alone = alone.withColumns(
        {"keeper": F.col("precedence"), "group_size": F.lit(1).cast("long")}
    )
    return alone.unionByName(
        adaptive_lookup_join(suspects, groups, ["text_sha256"], ["precedence"])
    ).select(
        F.col("precedence.id").alias(id_col),
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        (F.col("precedence.tiebreak") == F.col("keeper.tiebreak")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Filter ``docs`` down to one row per text; of repeated rows, too, one stays.

    Suspects are reduced before their shuffle, so a text with countless copies costs one row a task.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        row_struct(),
        F.xxhash64(_remove_whitespace(text)).alias("hash"),
        _dedup_sort_key(id_col, text, F.xxhash64(text)),
    )
    alone, suspects = DuplicateBloomFilter.build(
        rows, docs.count(), max_filter_words
    ).split(rows)
    digest = F.sha2(_remove_whitespace(text_or_empty(f"row.{text_col}")), 256)
    keepers = suspects.groupBy("hash", digest).agg(
        F.min_by("row", "precedence").alias("row")
    )
    return alone.select("row.*").union(keepers.select("row.*"))


def _remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def _dedup_sort_key(id_col: str, text: Column, tiebreak: Column) -> Column:
    """Sorts the row that stays first."""
    return F.struct(
        (-F.length(text)).alias("shortness"),
        F.isnull(id_col).alias("nameless"),
        F.col(id_col).alias("id"),
        tiebreak.alias("tiebreak"),
    ).alias("precedence")


def _word_index(word_count: int) -> Column:
    return (F.shiftrightunsigned("hash", 4 * _LANES) % word_count).alias("word")


def _lane_masks() -> list[Column]:
    """One bit per lane, each chosen by four of the hash's lowest bits."""
    return [
        F.expr(
            f"shiftleft(1L, {lane * _LANE_BITS} + int(shiftright(hash, {4 * lane}) & 15))"
        )
        for lane in range(_LANES)
    ]
