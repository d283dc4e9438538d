"""Compact encodings for shuffle data, since the shuffle codec barely compresses text or hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SIZE_BYTES = 4


def compress_bytes(data: bytes) -> bytes:
    return len(data).to_bytes(_SIZE_BYTES) + pa.compress(data, "zstd", asbytes=True)


def decompress_bytes(packed: bytes) -> bytes:
    size = int.from_bytes(packed[:_SIZE_BYTES])
    return pa.decompress(packed[_SIZE_BYTES:], size, "zstd", asbytes=True)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress integers, byte-shuffling first so the zero bytes of small values are contiguous."""
    return compress_bytes(
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(decompress_bytes(packed), np.uint8).reshape(8, -1).T.tobytes(),
        "<i8",
    )


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Delta-encode and compress ascending ``numbers``. Dense sequences have small deltas."""
    return pack_numbers(np.diff(numbers, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed))
