"""Lossless SentencePiece tokenization with sampled segmentations.

The pieces that match a text form a lattice. Forward filtering sums the weight of all paths into
each node; backward sampling then selects a path in exact proportion to its weight (Kudo,
"Subword regularization", 2018). Each random value is a hash of the seed, the row key and the text
position, so a row's token ids do not depend on partitioning, batching or retries.

Texts are processed as bytes, without truncation or normalisation. Out-of-vocabulary input falls
back to byte pieces, so decoding reproduces the original text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from rxsettle.llm.frames import text_or_empty
from rxsettle.llm.lattice import Vocabulary
from rxsettle.llm.tasks import bounded_slices, ship_library, text_slices

_SLICE_BYTES = 1 << 20


def encode_sampled(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row and return its id, sampled token ``ids``, ``n_tokens`` and ``lossless``.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples
    uniformly, and large values select the most likely one. ``lossless`` indicates whether the token
    ids decoded back to the original text. Null or empty text produces no tokens. Sampling is keyed
    on the row id, which may be null, so duplicate rows get the same token ids. Empty input produces
    no rows.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    model = _broadcast_model(docs, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load_vocabulary(model.value)
        for batch in batches:
            for chunk in map(
                batch.__getitem__, text_slices(batch["text"], _SLICE_BYTES)
            ):
                seeds = chunk["seed"].to_numpy().view(np.uint64)
                token_ids = vocabulary.sample(chunk["text"], seeds, alpha)
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        "ids": token_ids,
                        "n_tokens": pc.list_value_length(token_ids).cast(pa.int64()),
                        "lossless": pc.equal(
                            vocabulary.decode(token_ids), chunk["text"]
                        ),
                    }
                )

    input_df = docs.select(
        F.col(id_col).alias("id"),
        text_or_empty(text_col).cast("binary").alias("text"),
        F.xxhash64(F.lit(seed), id_col).alias("seed"),
    )
    schema = StructType([input_df.schema["id"]]).add("ids", ArrayType(IntegerType()))
    schema.add("n_tokens", LongType()).add("lossless", BooleanType())
    return input_df.mapInArrow(encode_batches, schema).withColumnRenamed("id", id_col)


def decode(
    encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Return each row's id and the ``text`` decoded from its token ids.

    A null list is treated as empty. Null, control and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = _broadcast_model(encoded, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _load_vocabulary(model.value)
        for batch in batches:
            token_counts = pc.list_value_length(batch["ids"])
            for chunk in map(
                batch.__getitem__, bounded_slices(token_counts, _SLICE_BYTES)
            ):
                texts = vocabulary.decode(chunk["ids"]).to_pylist()
                texts = pa.array(
                    [text.decode(errors="replace") for text in texts], pa.string()
                )
                yield pa.record_batch({"id": chunk["id"], "text": texts})

    token_ids = F.col(ids_col).cast("array<long>")
    input_df = encoded.select(F.col(id_col).alias("id"), token_ids.alias("ids"))
    schema = StructType([input_df.schema["id"]]).add("text", StringType())
    return input_df.mapInArrow(decode_batches, schema).withColumnRenamed("id", id_col)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast[bytes]:
    """Broadcast the model from the driver, so executors don't need the file and a bad one fails fast."""
    ship_library(df.sparkSession)
    model = Path(model_file).read_bytes()
    Vocabulary.check(model)
    return df.sparkSession.sparkContext.broadcast(model)


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary, caching one instance per Python worker."""
    return Vocabulary(model)
