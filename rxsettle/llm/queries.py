"""Queries that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) for a subset of the documents, and ``pages`` (page_id, url, html). Tokenizer files are read
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.llm.exact_dedup import exact_duplicates
from rxsettle.llm.extraction import MainTextExtractor
from rxsettle.llm.frames import smallest_hashes, ensure_parallelism, text_or_empty
from rxsettle.llm.language import LanguageModel
from rxsettle.llm.mixing import SourceMixer, cyclic_weights
from rxsettle.llm.pieces import encode_sampled
from rxsettle.llm.simhash import near_duplicates
from rxsettle.llm.token_store import TokenStore, with_checksums
from rxsettle.llm.toxicity import THRESHOLD, ToxicityModel, TrainingConfig
from rxsettle.session import materialize_with_metrics, new_scratch_path

SOURCE_MIX = SourceMixer(cyclic_weights([5, 2, 1]), max_passes=3)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough parallelism for operators that do most work before any shuffle."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return MainTextExtractor().extract(read_texts(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 5, 2, 1."""
    return SOURCE_MIX.report(read_table(spark, data_dir, "documents"))


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids to ``output_dir``, then read them back with checksums."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "tokens"))
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    store.write(
        read_table(spark, data_dir, "documents"), tokenizer_path, END_OF_DOCUMENT
    )
    return with_checksums(store.read())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a quarter of them from training."""
    docs = read_texts(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    docs = read_texts(spark, data_dir, "documents")
    return encode_sampled(docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of them and their labels from training."""
    docs = read_texts(spark, data_dir, "documents")
    scores = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", predicted
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on two thirds of ``docs``, using their labels for toxic examples and the class prior.

    Texts are deduplicated, and a text is toxic if any of its copies is labelled toxic. Documents
    labelled clean are treated as unlabelled. At most ``config.max_examples`` toxic texts are
    sampled, which bounds the size of the hash broadcast.
    """
    docs, labels = (df.filter(~_in_fold(1, of=3)) for df in (docs, labels))
    join_key = F.col("doc_id").cast("string").alias("key")
    text_hash = F.xxhash64(text_or_empty("text"))
    hashed_docs = docs.select(join_key, text_hash.alias("hash"), "text")
    doc_labels = labels.groupBy(join_key).agg(
        F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    labelled_hashes, metrics = materialize_with_metrics(
        hashed_docs.join(doc_labels, "key")
        .groupBy("hash")
        .agg(F.max("is_toxic").alias("is_toxic")),
        prior="avg(int(is_toxic))",
    )
    prior = metrics["prior"] or 0.0
    sampled_hashes = smallest_hashes(
        labelled_hashes.filter("is_toxic"), config.max_examples
    )
    toxic_docs = hashed_docs.join(F.broadcast(sampled_hashes), "hash", "left_semi")
    return ToxicityModel.fit(toxic_docs, docs, prior, config)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its component at Hamming distance 2."""
    docs = read_texts(spark, data_dir, "documents")
    components = near_duplicates(docs, shingle_words=3, max_distance=2)
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
