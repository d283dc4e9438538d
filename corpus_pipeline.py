"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the table directory. All but the
last preserve the input columns, regardless of their names or null values. Texts are never
truncated, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxsettle.llm.exact_dedup import drop_exact_duplicates
from rxsettle.llm.pieces import encode_sampled
from rxsettle.llm.queries import (
    PIECE_MODEL,
    SOURCE_MIX,
    read_table,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from rxsettle.llm.simhash import drop_near_duplicates
from rxsettle.session import new_scratch_path, scratch_scope
from rxsettle.storage import Storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and the ``labels`` table, and drop rows scoring >= 0.7.

    Null labels are ignored. If there are no toxic examples, no rows are dropped. Duplicate rows
    get the same result.
    """
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per text, ignoring whitespace. Prefer the longest text, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster (linked at Hamming distance <= 2). Prefer the lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the source mix, up to three copies each. Drop blank texts."""
    return SOURCE_MIX.apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode rows as sampled SentencePiece ids and decode them. Duplicates get the same ids."""
    return encode_sampled(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet for the next to read.

    Stages are written to ``output`` atomically, so a rerun with the same directory resumes after
    the last completed stage. ``output`` defaults to a new shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    storage = Storage(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for index, (name, stage) in enumerate(STAGES, 1):
        with scratch_scope():
            docs = storage.stored(
                f"{output}/{index}-{name}", partial(stage, spark, docs, sf_dir)
            )
    return docs
