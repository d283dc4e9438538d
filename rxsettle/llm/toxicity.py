"""Toxicity classification with non-negative positive-unlabelled (nnPU) learning.

Moderation yields confirmed toxic examples but few confirmed clean ones, so unlabelled text serves
as the negative class. A known fraction of it, the class prior, is toxic, so the loss of the toxic
examples treated as negatives is subtracted in that proportion. The remainder estimates the loss on
clean text and is clamped at zero, since only overfitting could make it negative (Kiryo, Niu,
du Plessis and Sugiyama, 2017).

Features are words and word prefixes, which act as stems for inflected forms. Only features that
are significantly more frequent in the toxic examples than in the corpus are selected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsettle.llm.frames import distinct_texts, smallest_hashes, text_or_empty
from rxsettle.llm.letters import NormalizedWords
from rxsettle.llm.tasks import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    ship_library,
    text_slices,
)
from rxsettle.session import materialize, scratch_scope

THRESHOLD = 0.7
STEM_LETTERS = (5, 7)
# Minimum number of toxic examples containing a feature, and its minimum estimated precision.
MIN_EXAMPLES = 2
MIN_PRECISION = 0.35
# Minimum z-score of a feature's frequency in the toxic examples relative to the corpus.
MIN_SIGNIFICANCE = 3.0
# Initial weight of a feature that occurs only in toxic texts.
FULL_WEIGHT = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits that bound training memory, and gradient descent hyperparameters.

    Toxic and unlabelled texts are deduplicated and sampled by hash. All features shared between
    examples are counted over the full corpus, and all discriminative ones are kept. ``shrinkage``
    regularises each weight towards the initial value derived from those counts, so a word keeps
    its weight even if it always co-occurs with another feature.
    """

    max_examples: int = 10_000
    max_unlabelled: int = 40_000
    steps: int = 300
    step_size: float = 0.1
    shrinkage: float = 1e-4


class SparseFeatures(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format, with ``count`` rows."""

    count: int
    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.texts, self.values * weights[self.features], self.count
        )

    def gradient(self, margin_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Return the mean loss gradient (weights, then bias) from the per-margin gradients."""
        weight_grads = np.bincount(
            self.features, self.values * margin_grads[self.texts], num_features
        )
        return np.append(weight_grads, margin_grads.sum()) / self.count


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over hashed features. ``vocabulary`` holds the sorted feature hashes."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        toxic: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        config: TrainingConfig = TrainingConfig(),
        text_col: str = "text",
    ) -> ToxicityModel:
        """Train on ``toxic`` and ``unlabelled`` texts; ``prior`` is the latter's toxic fraction.

        Texts are deduplicated, so ``prior`` refers to distinct texts. If either input is empty or
        no discriminative features are found, every text scores ``prior``.
        """
        if not 0 <= prior <= 1:
            raise ValueError("prior must be from 0 to 1")
        ship_library(toxic.sparkSession)
        prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
        toxic, unlabelled = (
            df.select(text_or_empty(text_col).alias("text"))
            for df in (toxic, unlabelled)
        )
        with scratch_scope():
            toxic_sample = materialize(_sample_texts(toxic, config.max_examples))
            corpus = distinct_texts(unlabelled)
            vocabulary, initial_weights = _select_features(toxic_sample, corpus, prior)
            if not len(vocabulary):
                return cls(
                    vocabulary, initial_weights, float(np.log(prior / (1 - prior)))
                )
            unlabelled_sample = _sample_texts(unlabelled, config.max_unlabelled)
            matrices = [
                _collect_features(df, vocabulary)
                for df in (toxic_sample, unlabelled_sample)
            ]
        return cls(
            vocabulary, *minimise_risk(*matrices, initial_weights, prior, config)
        )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id and a ``score`` from 0 to 1 for every row, including duplicates.

        Texts are not truncated. A null or empty text scores the same as any text with no
        vocabulary features. Empty input returns no rows.
        """
        return docs.select(
            id_col, self._scorer(docs)(text_or_empty(text_col)).alias("score")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_col: str = "text"
    ) -> DataFrame:
        """Filter ``docs`` down to the rows that score below ``threshold``, without a shuffle."""
        return docs.filter(self._scorer(docs)(text_or_empty(text_col)) < threshold)

    def _scorer(self, docs: DataFrame) -> Callable[[Column], Column]:
        ship_library(docs.sparkSession)

        @F.arrow_udf("double")
        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for text_slice in text_slices(texts):
                    features = _extract_features(texts[text_slice], self.vocabulary)
                    yield pa.array(_sigmoid(features.margins(self.weights, self.bias)))

        return score_toxicity


def minimise_risk(
    toxic: SparseFeatures,
    unlabelled: SparseFeatures,
    initial_weights: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the sigmoid-loss nnPU risk with Adam, returning non-negative weights and a bias."""
    num_features = len(initial_weights)
    parameters = np.append(initial_weights, np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, config.steps + 1):
        toxic_scores = _sigmoid(toxic.margins(parameters[:-1], parameters[-1]))
        unlabelled_scores = _sigmoid(
            unlabelled.margins(parameters[:-1], parameters[-1])
        )
        toxic_gradient = prior * toxic.gradient(
            toxic_scores * (1 - toxic_scores), num_features
        )
        gradient = -toxic_gradient
        if unlabelled_scores.mean() - prior * toxic_scores.mean() > 0:
            gradient += (
                unlabelled.gradient(
                    unlabelled_scores * (1 - unlabelled_scores), num_features
                )
                - toxic_gradient
            )
        gradient[:-1] += config.shrinkage * (parameters[:-1] - initial_weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        parameters -= config.step_size * first_moment / (1 - 0.9**step) / scale
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sample_texts(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts, taking those with the smallest ``hash``."""
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    sampled_hashes = F.broadcast(smallest_hashes(hashed, sample_size))
    return hashed.join(sampled_hashes, "hash", "left_semi").dropDuplicates(["hash"])


def _select_features(
    examples: DataFrame, corpus: DataFrame, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the discriminative features and their initial weights."""
    frequent = _document_frequencies(examples).filter(F.col("texts") >= MIN_EXAMPLES)
    candidates, example_freqs = (
        column.to_numpy() for column in frequent.toArrow().sort_by("feature")
    )
    example_count = examples.count()
    corpus_count = corpus.count()
    if not len(candidates) or not corpus_count:
        return candidates[:0], np.zeros(0)
    hashes, counts = (
        column.to_numpy()
        for column in _document_frequencies(corpus, candidates).toArrow()
    )
    corpus_freqs = np.ones(len(candidates))
    corpus_freqs[np.searchsorted(candidates, hashes)] = counts

    expected = example_count * corpus_freqs / corpus_count
    z_scores = (example_freqs - expected) / np.sqrt(expected)
    meets_precision = prior * example_freqs >= MIN_PRECISION * expected
    selected = np.flatnonzero(meets_precision & (z_scores >= MIN_SIGNIFICANCE))
    # Smooth the precision of rare features with a pseudocount of three clean texts.
    precision = np.minimum(prior * example_freqs / (expected + 3 * prior), 1)
    return candidates[selected], FULL_WEIGHT * precision[selected] ** 2


def _document_frequencies(
    texts: DataFrame, vocabulary: np.ndarray | None = None
) -> DataFrame:
    """Count the ``texts`` containing each ``feature``, restricted to ``vocabulary`` if given."""

    def count_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                hashes, _, features, _ = _count_occurrences(
                    DictionaryEncodedWords.of(batch["text"][text_slice]), vocabulary
                )
                yield hashes, np.bincount(features, minlength=len(hashes))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = count_slices(batches)
        if vocabulary is not None:
            frequencies = [
                (
                    vocabulary,
                    sum(
                        (counts for _, counts in frequencies), np.zeros_like(vocabulary)
                    ),
                )
            ]
        for hashes, counts in frequencies:
            yield pa.record_batch(
                {"feature": hashes[counts > 0], "texts": counts[counts > 0]}
            )

    partial_counts = texts.mapInArrow(count_partition, "feature long, texts long")
    return partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))


def _collect_features(texts: DataFrame, vocabulary: np.ndarray) -> SparseFeatures:
    """Collect a bounded sample's features to the driver, ordered independently of partitioning."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, text_slices(batch["text"])):
                matrix = _extract_features(chunk["text"], vocabulary)
                offsets = lengths_to_offsets(
                    np.bincount(matrix.texts, minlength=matrix.count)
                )
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, values) for values in matrix[2:]
                ]
                yield pa.record_batch(
                    [chunk["hash"], *list_arrays], ["hash", "features", "values"]
                )

    features_df = texts.mapInArrow(
        extract_partition, "hash long, features array<long>, values array<double>"
    )
    _, features, values = (
        column.combine_chunks() for column in features_df.toArrow().sort_by("hash")
    )
    coo_arrays = features.value_parent_indices(), features.flatten(), values.flatten()
    return SparseFeatures(len(features), *(column.to_numpy() for column in coo_arrays))


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseFeatures:
    """Compute log-scaled term frequencies, smoothed by adding 100 to each text's word count."""
    words = DictionaryEncodedWords.of(texts)
    _, text_indices, features, counts = _count_occurrences(words, vocabulary)
    values = np.log1p(300 * counts / (np.diff(words.offsets)[text_indices] + 100))
    return SparseFeatures(len(texts), text_indices, features, values)


def _count_occurrences(
    words: DictionaryEncodedWords, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary and parallel arrays of text index, feature index and count.

    If ``vocabulary`` is None, it is built from all observed features.
    """
    normalized = NormalizedWords.of(words.distinct)
    hashes, offsets = normalized.runs(STEM_LETTERS)
    offsets = offsets * hashes.shape[1]
    hashes = hashes.ravel()
    vocabulary = np.unique(hashes) if vocabulary is None else vocabulary
    vocab_indices = pc.index_in(hashes, pa.array(vocabulary, pa.int64()))
    offsets = lengths_to_offsets(
        vocab_indices.is_valid().to_numpy(zero_copy_only=False)
    )[offsets]
    word_features = pa.LargeListArray.from_arrays(
        offsets, vocab_indices.drop_null()
    ).take(words.codes)
    features_per_text = np.diff(word_features.offsets.to_numpy()[words.offsets])
    stride = len(vocabulary) + 1
    flat_indices = (
        np.repeat(np.arange(len(features_per_text)) * stride, features_per_text)
        + word_features.flatten().to_numpy()
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return vocabulary, *np.divmod(flat_indices, stride), counts


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
