"""Language identification that labels the spans of mixed-language text.

A word's scripts restrict its candidate languages to those written in them, and a naive Bayes model
over character n-grams scores the candidates. Viterbi decoding then finds the best label sequence
for the words of each text, applying a penalty to every language switch.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxsettle.llm.frames import WORD_PATTERN, text_or_empty
from rxsettle.llm.letters import SCRIPTS, NormalizedWords
from rxsettle.llm.tasks import (
    PackedSequences,
    DictionaryEncodedWords,
    lengths_to_offsets,
    ship_library,
    text_slices,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# With 2**HASH_BITS weights per language, the model is at most 128 MB regardless of corpus size.
HASH_BITS = 17
MAX_LANGUAGES = 256
# Minimum fraction of a language's words that must use a script for it to count as supported.
MIN_SCRIPT_SHARE = 0.02
# Weight of the cross-language average in the smoothed n-gram rates; avoids zero probabilities.
SMOOTHING = 0.02

_NUM_NGRAM_BUCKETS = 1 << HASH_BITS
_EXCLUDED_SCORE = -1e6
# Limits how much a task decodes at once, measured as text bytes times number of languages.
_TRELLIS_BUDGET = 24 << 20
_RESULT_SCHEMA = """
    lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a ``scripts`` bitmask and n-gram ``log_rates`` for each language."""

    languages: list[str]
    scripts: np.ndarray
    log_rates: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> LanguageModel:
        """Fit on n-gram and script counts from the full text of rows with a non-null language.

        Counts are pre-aggregated per task before the shuffle, so a dominant language causes no
        skew. Languages whose texts have no letters are dropped; empty input yields an empty model.
        """
        ship_library(docs.sparkSession)
        labelled = docs.select(
            F.col(lang_col).alias("lang"), text_or_empty(text_col).alias("text")
        )
        labelled = labelled.dropna(subset="lang")
        langs = sorted(
            row[0] for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(langs) > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} names more than {MAX_LANGUAGES} languages")

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(
                lambda: np.zeros(_NUM_NGRAM_BUCKETS + len(SCRIPTS), np.int64)
            )
            for batch in batches:
                for lang in pc.unique(batch["lang"]).to_pylist():
                    texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                    for chunk in text_slices(texts):
                        totals[lang] += _feature_counts(
                            DictionaryEncodedWords.of(texts[chunk])
                        )
            for lang, counts in totals.items():
                feature_ids = np.flatnonzero(counts)
                flat_indices = langs.index(lang) * len(counts) + feature_ids
                yield pa.record_batch({"cell": flat_indices, "n": counts[feature_ids]})

        partial_counts = labelled.mapInArrow(count_features, "cell long, n long")
        aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(langs), _NUM_NGRAM_BUCKETS + len(SCRIPTS)), np.float32)
        counts.ravel()[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
        return cls._from_counts(langs, counts)

    @classmethod
    def _from_counts(cls, langs: list[str], counts: np.ndarray) -> LanguageModel:
        lang_ids = np.flatnonzero(counts[:, _NUM_NGRAM_BUCKETS:].any(axis=1))
        ngrams = counts[lang_ids, :_NUM_NGRAM_BUCKETS]
        scripts = counts[lang_ids, _NUM_NGRAM_BUCKETS:]
        uses_script = scripts >= MIN_SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)
        rates = ngrams / ngrams.sum(axis=1, keepdims=True)
        mean_rates = (
            rates.sum(axis=0) / max(len(lang_ids), 1) + 0.1 / _NUM_NGRAM_BUCKETS
        )
        # Every letter appears in n-grams of each length, so scale down to avoid overcounting it.
        log_rates = np.log(rates / mean_rates + SMOOTHING) / MAX_NGRAM_LENGTH
        script_masks = uses_script @ (1 << np.arange(len(SCRIPTS)))
        return cls(
            [langs[i] for i in lang_ids], script_masks.astype(np.uint32), log_rates
        )

    def identify(
        self,
        docs: DataFrame,
        switch_penalty: float = 12.0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the id, ``lang_pred``, ``score`` and ``spans`` for each input row.

        Spans are contiguous code point ranges ``[start, stop)`` covering the whole text.
        ``lang_pred`` is the language whose spans contain the most letters, with ties broken by
        name. ``score`` is its fraction of the letters times its posterior probability on its spans.

        Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if
        the model has no languages. Duplicate rows are preserved; empty input returns no rows.
        """
        if switch_penalty < 0:
            raise ValueError("switch_penalty must not be negative")
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        slice_bytes = _TRELLIS_BUDGET // max(len(self.languages), 4)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in map(
                    batch.__getitem__, text_slices(batch["text"], slice_bytes)
                ):
                    predictions = broadcast_model.value._findings(
                        chunk["text"], switch_penalty
                    )
                    yield pa.record_batch({"id": chunk["id"], **predictions})

        input_df = docs.select(
            F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        schema = StructType(
            [input_df.schema["id"], *StructType.fromDDL(_RESULT_SCHEMA)]
        )
        return input_df.mapInArrow(predict_batches, schema).withColumnRenamed(
            "id", id_col
        )

    def word_scores(self, words: NormalizedWords) -> np.ndarray:
        """Return (language, word) scores; only languages with the most matching scripts qualify."""
        char_scores = np.zeros((len(self.languages), len(words.points)), np.float32)
        for ngram_hashes in words.grams(MAX_NGRAM_LENGTH, HASH_BITS):
            char_scores += self.log_rates.take(ngram_hashes, axis=1)
        scores = words.per_word(char_scores)
        script_masks = words.per_word(words.script_bits(), np.bitwise_or)
        script_overlap = np.bitwise_count(self.scripts[:, None] & script_masks)
        scores[script_overlap < script_overlap.max(axis=0, initial=0)] = -np.inf
        return np.maximum(scores - scores.max(axis=0, initial=-np.inf), _EXCLUDED_SCORE)

    def _findings(self, texts: pa.Array, penalty: float) -> dict[str, pa.Array]:
        words = DictionaryEncodedWords.of(texts)
        normalized = NormalizedWords.of(words.distinct)
        letter_counts = normalized.per_word(
            (normalized.script_bits() > 0).astype(np.int32)
        )
        scorable_idx = np.flatnonzero(letter_counts[words.codes] * bool(self.languages))
        codes = words.codes[scorable_idx]
        offsets = np.searchsorted(scorable_idx, words.offsets)
        scores = self.word_scores(normalized)
        labels = viterbi(scores, codes, np.diff(offsets), penalty)

        starts = np.union1d(
            np.flatnonzero(np.diff(labels)) + 1, offsets[offsets < len(codes)]
        )
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        span_labels = labels[starts]
        coverage = np.zeros((len(texts), len(self.languages) + 1))
        np.add.at(
            coverage,
            (text_idx, span_labels),
            np.add.reduceat(letter_counts[codes], starts),
        )
        pred_labels = np.where(
            coverage.any(axis=1), coverage.argmax(axis=1), len(self.languages)
        )

        is_dominant = span_labels == pred_labels[text_idx]
        logits = np.zeros((len(self.languages), len(texts)))
        for lang_id, lang_scores in enumerate(scores):
            span_scores = np.add.reduceat(lang_scores[codes], starts, dtype=np.float64)
            logits[lang_id] = np.bincount(
                text_idx[is_dominant], span_scores[is_dominant], len(texts)
            )
        softmax_denom = np.exp(logits - logits.max(axis=0, initial=-np.inf)).sum(axis=0)
        confidence = coverage.max(axis=1) / np.maximum(
            coverage.sum(axis=1) * softmax_denom, 1
        )

        langs = pa.array([*self.languages, UNDETERMINED])
        first_word_idx = scorable_idx[starts] - words.offsets[text_idx]
        spans = _build_spans(texts, text_idx, first_word_idx, langs.take(span_labels))
        return {
            "lang_pred": langs.take(pred_labels),
            "score": pa.array(confidence),
            "spans": spans,
        }


def viterbi(
    scores: np.ndarray, codes: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best label per word of concatenated texts; ``codes`` index columns of ``scores``.

    The switch penalty is uniform, so a state's best predecessor is either itself or the best state.
    """
    packed_idx, step_offsets = PackedSequences.of(lengths)
    step_bounds = list(zip(step_offsets.tolist(), step_offsets[1:].tolist()))
    packed_codes = np.empty_like(codes)
    packed_codes[packed_idx] = codes
    trellis = scores.take(packed_codes, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, stop in step_bounds:
        current = trellis[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current

    labels = trellis.argmax(axis=0) if len(codes) else packed_codes
    columns = np.arange(len(codes))
    next_labels = labels[:0]
    for start, stop in reversed(step_bounds):
        active = slice(start, start + len(next_labels))
        np.copyto(
            labels[active],
            next_labels,
            where=trellis[next_labels, columns[active]] >= -penalty,
        )
        next_labels = labels[start:stop]
    return labels[packed_idx]


def _feature_counts(words: DictionaryEncodedWords) -> np.ndarray:
    """Return the hashed n-gram counts, followed by the word count for each script."""
    normalized = NormalizedWords.of(words.distinct)
    word_counts = np.bincount(words.codes, minlength=len(words.distinct))
    weights = np.repeat(word_counts, np.diff(normalized.offsets)).astype(np.float64)
    ngram_hashes = normalized.grams(MAX_NGRAM_LENGTH, HASH_BITS)
    ngram_counts = sum(
        np.bincount(hashes, weights, _NUM_NGRAM_BUCKETS) for hashes in ngram_hashes
    )
    ngram_counts[0] = 0
    script_masks = normalized.per_word(normalized.script_bits(), np.bitwise_or)
    script_counts = [
        word_counts[script_masks & (1 << bit) > 0].sum() for bit in range(len(SCRIPTS))
    ]
    return np.append(ngram_counts, script_counts).astype(np.int64)


def _build_spans(
    texts: pa.Array,
    text_idx: np.ndarray,
    first_word_idx: np.ndarray,
    languages: pa.Array,
) -> pa.ListArray:
    """Build code point spans from each span's text index and first word index within that text."""
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    starts = np.zeros(len(text_idx), np.int64)
    stops = pc.utf8_length(texts).to_numpy().astype(np.int64)[text_idx]
    for multilingual_idx in np.flatnonzero(np.diff(offsets) > 1):
        text = texts[multilingual_idx].as_buffer().to_pybytes().decode(errors="replace")
        word_starts = np.fromiter(
            (word.start() for word in re.finditer(WORD_PATTERN, text)), np.int64
        )
        lo, hi = offsets[multilingual_idx : multilingual_idx + 2]
        boundaries = word_starts[first_word_idx[lo + 1 : hi]]
        starts[lo + 1 : hi] = stops[lo : hi - 1] = boundaries
    spans = pa.StructArray.from_arrays(
        [starts, stops, languages], ["start", "stop", "lang"]
    )
    return pa.ListArray.from_arrays(offsets, spans)
