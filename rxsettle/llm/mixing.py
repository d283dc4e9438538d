"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
the source's cumulative word count, including that document, divided by the source's target. Sorting
all queues by finish time interleaves them so that the target proportions hold throughout the mix
(Demers, Keshav and Shenker, 1989). The mix ends when the word budget is exhausted.

Documents are never split, so a source misses its target by less than one document. Null is treated
as a regular source. Documents with no words and sources without a positive weight are excluded.
Duplicate rows (same id, source and text) count as separate documents. The mix is deterministic for
a given input and seed, regardless of partitioning. Empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.llm.frames import (
    WORD_PATTERN,
    adaptive_lookup_join,
    document_key,
    text_or_empty,
    row_struct,
)
from rxsettle.operators.running import (
    SUM,
    with_global_row_number,
    with_running_aggregates,
    with_global_running_aggregates,
)
from rxsettle.operators.skew import salt_bucket_count
from rxsettle.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.when(F.lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(float(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(
            sources, "rank", [F.col("source").asc_nulls_last()]
        )
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class SourceMixer:
    """Builds a weighted mix of ``budget`` words, defaulting to the input's total word count.

    A source's target is its weighted share of the budget, capped at ``max_passes`` times its size.
    Any excess over the cap is redistributed among the other sources by weight.
    """

    weighting: Weighting
    budget: int | None = None
    max_passes: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.max_passes < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_passes must be at least 1, and budget must not be negative"
            )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and source."""
        doc_sizes, schedule = self._schedule(docs)
        copy_counts = schedule.groupBy("serial").agg(F.count("*").alias("copies"))
        return (
            doc_sizes.join(copy_counts, "serial", "left")
            .fillna(0, "copies")
            .select(
                F.col("key.id").alias(self.id_col),
                "size",
                "source_size",
                "target",
                (F.col("copies") * F.col("size")).alias("taken"),
                "copies",
                F.col("key.source").alias(self.source_col),
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in mix order, once for each time they are sampled."""
        _, schedule = self._schedule(docs)
        # Match the key types exactly so the join reuses the deduplication shuffle.
        key = self._key().cast(schedule.schema["key"].dataType).alias("key")
        unique_docs = docs.select(key, row_struct()).dropDuplicates(["key"])
        return (
            unique_docs.join(schedule.select("key", "end"), "key")
            .orderBy("end")
            .select("row.*")
        )

    def _key(self) -> Column:
        key = document_key(self.id_col, self.text_col)
        return key.withField("source", F.col(self.source_col)).alias("key")

    def _schedule(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their source's target, and sampled copies with their ``end`` word offset.

        Neither DataFrame contains the text, so building the schedule does not shuffle it.
        """
        doc_sizes = materialize(
            docs.select(
                self._key(),
                F.regexp_count(text_or_empty(self.text_col), F.lit(WORD_PATTERN))
                .cast("long")
                .alias("size"),
                F.monotonically_increasing_id().alias("serial"),
            )
        )
        sources = doc_sizes.groupBy("key.source").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(self.weighting(sources))
        fill_level, budget = self._fill_level(sources)
        target = F.least(
            F.greatest("weight", F.lit(0.0)) * fill_level, self._most_words()
        )
        targets = sources.select(
            F.struct("source").alias("flow"), "source_size", target.alias("target")
        )
        doc_sizes = adaptive_lookup_join(
            doc_sizes.withColumn("flow", F.struct("key.source")),
            targets,
            ["flow"],
            ["key"],
        )
        schedule = with_global_running_aggregates(
            self._finish_times(doc_sizes),
            ["finish", "draw", "serial"],
            {"end": (SUM, F.col("size"))},
        )
        return doc_sizes, schedule.filter(F.col("end") <= budget)

    def _most_words(self) -> Column:
        return F.col("source_size") * self.max_passes

    def _fill_level(self, sources: DataFrame) -> tuple[float, int]:
        """Return the words per unit of weight at which the targets sum to the budget, and the budget.

        Uses water-filling. Raising the level can only cap more sources, so the loop terminates
        when an iteration caps no new source.
        """
        fill_level, prev_capped_count = 0.0, -1
        while True:
            has_weight = F.col("weight") > 0
            is_capped = has_weight & (
                F.col("weight") * fill_level >= self._most_words()
            )
            capped_count, capped_words, uncapped_weight, total_words = sources.select(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, self._most_words())),
                F.sum(
                    F.when(
                        has_weight & ~is_capped, F.col("weight").cast("decimal(38,18)")
                    )
                ),
                F.sum("source_size"),
            ).first()
            budget = (total_words or 0) if self.budget is None else self.budget
            if capped_count == prev_capped_count or not uncapped_weight:
                return fill_level, budget
            fill_level = max(
                fill_level, (budget - (capped_words or 0)) / float(uncapped_weight)
            )
            prev_capped_count = capped_count

    def _finish_times(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute finish times per document and pass, summing each source's queue in parallel blocks."""
        num_passes = F.least(
            F.ceil(F.col("target") / F.col("source_size")), F.lit(self.max_passes)
        )
        copies = doc_sizes.filter("size > 0 AND target > 0").withColumn(
            "pass", F.explode(F.sequence(F.lit(0), num_passes - 1))
        )
        sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "pass", "key"), 1)
        block = F.shiftright(
            "draw", 63 - salt_bucket_count(doc_sizes.sparkSession).bit_length()
        )
        running_totals = with_running_aggregates(
            copies.withColumn("draw", sort_key),
            ["flow", "pass"],
            block,
            ["draw", "serial"],
            {"in_pass": (SUM, F.col("size"))},
        )
        finish_time = F.expr("(pass * source_size + in_pass) / target")
        return running_totals.select(
            "key", "serial", "size", "draw", finish_time.alias("finish")
        )
