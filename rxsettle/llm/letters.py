"""Vectorized word normalization, script detection and character n-gram hashing."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxsettle.llm.tasks import texts_to_bytes, lengths_to_offsets

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = [*SCRIPT_RANGES, "Other"]
BLANK = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NormalizedWords(NamedTuple):
    """Words as lowercase code points, space-padded on both sides and delimited by ``offsets``.

    Characters other than letters and combining marks are also replaced with spaces.
    """

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> NormalizedWords:
        space = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        data, _ = texts_to_bytes(
            pc.binary_join_element_wise(space, words, space, separator)
        )
        text = data.tobytes().decode(errors="replace")
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        offsets = np.append(np.flatnonzero(code_points == BLANK)[::2], len(code_points))
        return cls(_code_point_tables()[0][code_points], offsets)

    def per_word(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` by word along the last axis, which has one entry per code point."""
        return reducer.reduceat(values, self.offsets[:-1], axis=-1)

    def script_bits(self) -> np.ndarray:
        """Return each code point's script as a bit flag over ``SCRIPTS``, or 0 for non-letters."""
        return _code_point_tables()[1][self.points]

    def grams(self, max_length: int, hash_bits: int) -> Iterator[np.ndarray]:
        """For n up to ``max_length``, yield the hash of the n-gram starting at each code point.

        Invalid n-grams hash to 0. A valid n-gram has at least one letter and no interior spaces.
        """
        padded = np.append(self.points, [BLANK] * max_length).astype(np.uint64)
        state = np.zeros(len(self.points), np.uint64)
        has_letter = np.zeros(len(state), bool)
        contiguous = np.ones(len(state), bool)
        for n in range(1, max_length + 1):
            last_chars = padded[n - 1 : len(state) + n - 1]
            is_letter = last_chars != BLANK
            state = (state + last_chars) * _HASH_MULTIPLIER
            has_letter |= is_letter
            yield np.maximum((state >> (64 - hash_bits)).view(np.int64), 1) * (
                has_letter & contiguous
            )
            if n > 1:
                contiguous &= is_letter

    def runs(self, prefix_lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of each letter run and its prefixes, plus each word's offset into the runs.

        A prefix covering the whole run hashes differently from it, so they are counted separately.
        """
        is_letter = self.points != BLANK
        boundaries = np.flatnonzero(np.diff(is_letter)) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = lengths_to_offsets(lengths)[:-1]
        pos_in_run = (np.arange(lengths.sum()) - np.repeat(offsets, lengths)).view(
            np.uint64
        )
        char_hashes = (self.points[is_letter] + (pos_in_run << 21)) * _HASH_MULTIPLIER
        char_hashes = (char_hashes ^ char_hashes >> 29) * _HASH_MULTIPLIER
        cumsum = lengths_to_offsets((char_hashes ^ char_hashes >> 32).view(np.int64))
        hashes = [cumsum[offsets + lengths] - cumsum[offsets]]
        hashes += [
            cumsum[offsets + np.minimum(lengths, n)] - cumsum[offsets] + n
            for n in prefix_lengths
        ]
        return np.stack(hashes, axis=1), np.searchsorted(starts, self.offsets)


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to lowercase form (or space) and to script bit flag."""
    lowercase = np.full(sys.maxunicode + 1, BLANK, np.uint32)
    script_flags = np.full(len(lowercase), 1 << SCRIPTS.index("Other"), np.uint32)
    for bit, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            script_flags[first : last + 1] = 1 << bit
    categories = "".join(
        unicodedata.category(chr(cp))[0] for cp in range(len(lowercase))
    )
    categories = np.frombuffer(categories.encode(), "S1")
    letters_and_marks = np.flatnonzero((categories == b"L") | (categories == b"M"))
    lowercase[letters_and_marks] = [
        ord(chr(cp).lower()[0]) for cp in letters_and_marks.tolist()
    ]
    return lowercase, script_flags * (categories == b"L")
