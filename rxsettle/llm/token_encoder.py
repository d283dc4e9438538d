"""Tokenize Arrow string arrays with a ``tokenizers`` JSON definition."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxsettle.llm.tasks import (
    DictionaryEncodedWords,
    texts_to_bytes,
    bytes_to_texts,
    lengths_to_offsets,
)

# Preprocessing steps that make per-word encoding safe: they lowercase the text, drop whitespace,
# and never let a token span whitespace or the end of a run of letters.
_WORD_WISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_TRAILING_PUNCTUATION = ".,;:!?*#$%&)"
_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_MAX_CACHED_WORDS = 1_500_000
_WORD_BATCH_SIZE = 128
_SEPARATOR = "~"


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the fastest encoder compatible with ``definition``, cached per Python worker."""
    config = json.loads(definition)
    is_word_wise = all(
        config[step] == value for step, value in _WORD_WISE_STEPS.items()
    )
    is_cacheable = not config["model"].get("dropout") and not any(
        token["normalized"] for token in config["added_tokens"]
    )
    return (WordEncoder if is_word_wise and is_cacheable else TextEncoder)(definition)


class TextEncoder:
    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        data, offsets = texts_to_bytes(self.packed_ids(texts))
        return data.view(np.int32), offsets // 4

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed int32 bytes."""
        return pa.array(
            [self.ids(text).tobytes() for text in texts.to_pylist()], pa.large_binary()
        )

    def ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


class WordEncoder(TextEncoder):
    """Encoder that tokenizes each distinct word once and assembles texts from the cached ids."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]
        self._known = _CACHE_SCHEMA.empty_table()

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords.of(texts)
        segments = _split_trailing_punctuation(words.distinct).dictionary_encode()
        data, offsets = texts_to_bytes(
            self._recall(segments.dictionary).take(segments.indices)
        )
        data, offsets = texts_to_bytes(
            bytes_to_texts(data, offsets[::2]).take(words.codes)
        )
        packed = bytes_to_texts(data, offsets[words.offsets])
        # Added tokens are matched before lowercasing, so texts containing one are encoded whole.
        for token in self._added:
            if pc.any(
                pc.match_substring(words.distinct, next(iter(token.split()), ""))
            ).as_py():
                has_token = pc.match_substring(texts, token)
                full_text_ids = super().packed_ids(texts.filter(has_token))
                packed = pc.replace_with_mask(packed, has_token, full_text_ids)
        return packed

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct ``words``, encoding and caching any cache misses."""
        if self._known.num_rows > _MAX_CACHED_WORDS:
            self._known = _CACHE_SCHEMA.empty_table()
        word_indices = pc.index_in(self._known["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        is_lower_alpha = np.asarray(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        fast_path = np.flatnonzero(is_miss & is_lower_alpha)
        slow_path = np.flatnonzero(is_miss & ~is_lower_alpha)
        id_batches = map(
            self._ask, batched(words.take(slow_path).to_pylist(), _WORD_BATCH_SIZE)
        )
        new_ids = pa.concat_arrays(
            [self._ask_model(words.take(fast_path).to_pylist()), *id_batches]
        )
        miss_indices = np.concatenate([fast_path, slow_path])

        ids = pa.concat_arrays(
            [*self._known["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        new_entries = pa.table(
            [words.take(miss_indices), new_ids], schema=_CACHE_SCHEMA
        )
        self._known = pa.concat_tables([self._known, new_entries])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return ids.take(order)

    def _ask_model(self, words: list[str]) -> pa.Array:
        """Encode a-z words directly with the model, since preprocessing leaves them unchanged."""
        ids, offsets = [], [0]
        for tokens in map(self.tokenizer.model.tokenize, words):
            ids += [token.id for token in tokens]
            offsets.append(4 * len(ids))
        return bytes_to_texts(np.array(ids, np.int32), np.array(offsets))

    def _ask(self, words: tuple[str, ...]) -> pa.Array:
        """Encode ``words`` as one delimited string, or one by one if any contains the separator."""
        ids = self.ids("".join(f"{word} {_SEPARATOR} " for word in words))
        separator_indices = np.flatnonzero(ids == ids[-1])
        if len(separator_indices) != len(words):
            return super().packed_ids(pa.array(words))
        lengths = np.diff(separator_indices, prepend=-1) - 1
        return bytes_to_texts(
            np.delete(ids, separator_indices), 4 * lengths_to_offsets(lengths)
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a stem and its trailing punctuation, which may be empty.

    ASCII words are also lowercased, so ``Word,`` becomes ``word`` and ``,``.
    """
    data, offsets = texts_to_bytes(
        pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
    )
    stem_lengths = pc.binary_length(
        pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    ).to_numpy()
    stem_ends = offsets[:-1] + stem_lengths
    last_bytes = data[stem_ends - 1]
    ends_in_letter = (
        (stem_lengths > 0) & (last_bytes >= ord("a")) & (last_bytes <= ord("z"))
    )
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] = np.where(ends_in_letter, stem_ends, offsets[1:])
    return bytes_to_texts(data, split_offsets).view(pa.large_string())
