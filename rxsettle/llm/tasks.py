"""Helpers for the Arrow and NumPy code that runs inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import closing
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import rxsettle
from rxsettle.session import new_scratch_path

# Bytes of text a task processes at a time, so memory usage is independent of Spark's batch size.
SLICE_BYTES = 2 << 20


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the session's Python workers, unless it was imported from a zip."""
    package_dir = Path(rxsettle.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(zip_path)
    with closing(
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
            hadoop_path, False
        )
    ) as out:
        out.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``lengths`` to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def bounded_slices(sizes: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. A larger row gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    # Arrow would otherwise retain its working memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts), max_bytes)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and the offsets of each text."""
    _, offsets, data = (binary_texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``texts_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

    Text ``n`` consists of ``distinct[codes[offsets[n]:offsets[n + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split ``texts`` on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
        encoded = words.filter(is_word).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class PackedSequences(NamedTuple):
    """Sequences packed in time-major order, so a recurrence can be vectorized across them.

    The slice ``steps[t]:steps[t + 1]`` holds item ``t`` of every sequence that has one, longest
    sequence first. ``places`` maps each item of the concatenated sequences to its packed index.
    """

    places: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> PackedSequences:
        length_ranks = np.empty(len(lengths), np.int64)
        length_ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        )
        step_indices = np.arange(lengths.sum()) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        return cls(
            step_offsets[step_indices] + np.repeat(length_ranks, lengths), step_offsets
        )
