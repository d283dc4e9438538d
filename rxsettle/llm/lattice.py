"""Vectorized forward filtering and backward sampling over SentencePiece lattices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rxsettle.llm.tasks import (
    PackedSequences,
    texts_to_bytes,
    bytes_to_texts,
    lengths_to_offsets,
)

_SPACE_MARK = "▁"
# Probabilities are fixed-point (multiples of 2**-32), so sums are exact regardless of batching.
_PROBABILITY_SCALE = 1 << 32
# Byte pieces score this far below the lowest log weight, so they are sampled only as a fallback.
_BYTE_PENALTY = 40.0
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


class Lattice(NamedTuple):
    """Lattice whose edges into node ``n`` are ``first_edge[n]:first_edge[n + 1]``, longest first.

    Each edge has a ``piece`` id, a byte ``length`` and a source node ``origin`` (-1 at the start).
    ``threshold`` is the cumulative probability over the node's incoming edges, including this one.
    """

    last_node: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    origin: np.ndarray
    threshold: np.ndarray


class Vocabulary:
    """A SentencePiece vocabulary stored as a byte-level trie."""

    def __init__(self, model: bytes) -> None:
        processor = self.check(model)
        ids = list(range(processor.vocab_size()))
        self._is_byte = np.array(processor.is_byte(ids))
        pieces = [self._spelling(processor, piece_id) for piece_id in ids]
        self._spellings = pa.array([*pieces, b""], pa.large_binary())
        self._log_probability = self._log_probabilities(
            np.array(processor.get_score(ids))
        )

        # State 0 is the dead state and 1 the root. Regular pieces override identical byte pieces.
        states, state_to_piece = {b"": 1}, {}
        self._may_join = np.zeros((256, 256), bool)
        for piece_id in sorted(ids, key=lambda piece_id: not self._is_byte[piece_id]):
            piece_bytes = pieces[piece_id]
            for end in range(1, len(piece_bytes) + 1):
                states.setdefault(piece_bytes[:end], len(states) + 1)
            state_to_piece[states[piece_bytes]] = piece_id
        self._next = np.zeros((len(states) + 1) << 8, np.min_scalar_type(len(states)))
        for prefix, state in states.items():
            if prefix:
                self._next[states[prefix[:-1]] << 8 | prefix[-1]] = state
            if len(prefix) > 1:
                self._may_join[prefix[-2], prefix[-1]] = True
        self._piece_at = np.int32(
            [state_to_piece.get(state, -1) for state in range(len(states) + 1)]
        )

    @staticmethod
    def check(model: bytes) -> SentencePieceProcessor:
        processor = SentencePieceProcessor(model_proto=model)
        if sum(processor.is_byte(list(range(processor.vocab_size())))) != 256:
            raise ValueError("a lossless encoding needs a model with byte fallback")
        return processor

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, prepending a space as SentencePiece does."""
        data, offsets = texts_to_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)

        # Split the lattice into independent chunks (mostly words) between bytes that are never
        # adjacent in any piece. Deduplicate the chunks so each needs only one forward pass.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = bytes_to_texts(data, boundaries).dictionary_encode()
        lattice = self._filter_forward(*texts_to_bytes(chunks.dictionary), alpha)

        stream_seeds = seeds - offsets[:-1].astype(np.uint64) * _GAMMA
        stream_seeds = np.repeat(
            stream_seeds, np.diff(np.searchsorted(boundaries, offsets))
        )
        nodes = lattice.last_node[chunks.indices.to_numpy()]
        piece_by_start = _sample_backward(lattice, nodes, boundaries[1:], stream_seeds)
        starts = np.flatnonzero(piece_by_start >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), piece_by_start[starts]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes and strip the leading space."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        flat_ids = np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        data, offsets = texts_to_bytes(self._spellings.take(flat_ids))
        offsets = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = bytes_to_texts(data, offsets)
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> Lattice:
        """Build each chunk's lattice, with a node after every byte, and run the forward pass."""
        node_after, step_offsets = PackedSequences.of(np.diff(offsets))
        node_before = np.roll(node_after, 1)
        node_before[offsets[:-1]] = -1
        matches = self._matches(data, offsets)

        in_degree = np.zeros(len(data), np.int32)
        for length, starts, _ in matches:
            in_degree[starts + (length - 1)] += 1
        packed_degree = np.empty_like(in_degree)
        packed_degree[node_after] = in_degree
        first_edge = lengths_to_offsets(packed_degree)
        next_free_edge = first_edge[node_after]
        piece, origin = np.empty((2, first_edge[-1]), np.int32)
        lengths = np.empty(first_edge[-1], np.int16)
        for length, starts, piece_ids in reversed(matches):
            edges = next_free_edge[starts + (length - 1)]
            next_free_edge[starts + (length - 1)] = edges + 1
            piece[edges], origin[edges], lengths[edges] = (
                piece_ids,
                node_before[starts],
                length,
            )

        log_weights = alpha * self._log_probability
        log_weights[self._is_byte] = log_weights.min() - _BYTE_PENALTY
        forward_scores = np.zeros(len(data) + 1)
        threshold = np.empty(len(piece), np.int64)
        for start, stop in zip(step_offsets.tolist(), step_offsets[1:].tolist()):
            edges = slice(first_edge[start], first_edge[stop])
            groups = first_edge[start:stop] - edges.start
            sizes = packed_degree[start:stop]
            edge_scores = forward_scores[origin[edges]] + log_weights[piece[edges]]
            forward_scores[start:stop] = np.logaddexp.reduceat(edge_scores, groups)
            edge_probs = np.exp(
                edge_scores - np.repeat(forward_scores[start:stop], sizes)
            )
            cumsum = lengths_to_offsets(
                (edge_probs * _PROBABILITY_SCALE).astype(np.int64)
            )
            # End each CDF at exactly 1, so the longest piece absorbs the rounding error.
            threshold[edges] = (
                _PROBABILITY_SCALE
                + cumsum[1:]
                - np.repeat(cumsum[groups + sizes], sizes)
            )
        return Lattice(
            node_after[offsets[1:] - 1], first_edge, piece, lengths, origin, threshold
        )

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return all vocabulary matches as one (length, start offsets, piece ids) per length."""
        within_chunk = np.ones(len(data) + 1, bool)
        within_chunk[offsets] = False
        positions = np.arange(len(data))
        state = np.ones(len(data), np.int64)
        matches = []
        while len(positions):
            state = self._next[state << 8 | data[positions]].astype(np.int64)
            positions = positions + 1
            piece_ids = self._piece_at[state]
            length = len(matches) + 1
            hits = np.flatnonzero(piece_ids >= 0)
            matches.append((length, positions[hits] - length, piece_ids[hits]))
            active = np.flatnonzero((state > 0) & within_chunk[positions])
            positions = positions[active]
            state = state[active]
        return matches

    @staticmethod
    def _spelling(processor: SentencePieceProcessor, piece_id: int) -> bytes:
        if (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            return b""
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(_SPACE_MARK, " ").encode()

    @staticmethod
    def _log_probabilities(scores: np.ndarray) -> np.ndarray:
        """Return unigram scores as is, or estimate log probabilities from BPE ranks (Zipf's law)."""
        if np.any(scores != np.round(scores)):
            return scores
        ranks = np.arange(1.0, len(scores) + 1)
        return -np.log(ranks * np.sum(1 / ranks))


def _sample_backward(
    lattice: Lattice, nodes: np.ndarray, ends: np.ndarray, stream_seeds: np.ndarray
) -> np.ndarray:
    """Sample a path backward through each chunk. Return the piece starting at each byte, or -1."""
    piece_by_start = np.full(ends[-1] if len(ends) else 0, -1, np.int32)
    while len(nodes):
        state = stream_seeds + ends.view(np.uint64) * _GAMMA
        state = (state ^ state >> 30) * _MIX_1
        draws = ((state ^ state >> 27) * _MIX_2 >> 32).view(np.int64)
        edges = lattice.first_edge[nodes]
        pending = np.flatnonzero(lattice.threshold[edges] <= draws)
        while len(pending):
            edges[pending] += 1
            pending = pending[lattice.threshold[edges[pending]] <= draws[pending]]
        ends = ends - lattice.length[edges]
        piece_by_start[ends] = lattice.piece[edges]
        nodes = lattice.origin[edges]
        active = np.flatnonzero(nodes >= 0)
        nodes = nodes[active]
        ends = ends[active]
        stream_seeds = stream_seeds[active]
    return piece_by_start
