"""Find long substrings repeated across the pages of a token stream using a suffix array."""

from __future__ import annotations

import numpy as np


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and their ranks.

    ``tokens`` must be non-negative. Suffixes with equal prefixes share a rank and stay in text order.
    Uses prefix doubling (Manber and Myers, 1993), stopping early because no caller needs to
    distinguish longer repeats.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(len(keys) - step, 0)] += ranks[step:]
        prefix_length += step
        order = np.argsort(keys, kind="stable" if prefix_length == depth else None)
        sorted_ranks = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if prefix_length == depth:
            return order, sorted_ranks
        ranks[order] = sorted_ranks


def repeat_page_counts(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each token, return the maximum number of pages that share an n-gram covering it.

    ``page_ids`` holds each token's page and must be non-decreasing. Suffixes that start with the same
    ``ngram_size`` tokens are adjacent in the suffix array, and longer repeats consist of such n-grams.
    """
    order, ranks = suffix_array(tokens, ngram_size)
    page_ends = np.searchsorted(
        page_ids, np.arange(page_ids.max(initial=0) + 1), "right"
    )
    fits_in_page = order + ngram_size <= page_ends[page_ids[order]]
    order = order[fits_in_page]
    ranks = ranks[fits_in_page]
    is_new_page = (np.diff(ranks, prepend=-1) != 0) | (
        np.diff(page_ids[order], prepend=-1) != 0
    )
    counts_by_start = np.ones(len(tokens), np.int64)
    counts_by_start[order] = np.bincount(ranks[is_new_page])[ranks]
    return max_covering_count(counts_by_start, ngram_size)


def max_covering_count(counts_by_start: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the maximum count among n-grams covering each token, given counts by start position."""
    max_counts = counts_by_start.copy()
    for offset in range(1, min(ngram_size, len(max_counts))):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return max_counts
