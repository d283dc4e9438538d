"""Store token ids as Parquet list columns, optimised for selective reads.

A store is a directory containing a manifest and Parquet files sorted by document id, with one row
per document. Row groups and pages have bounded sizes and carry statistics and page indexes, so
reads by document id or token range skip unrelated pages, and reading only the lengths never scans
the token column.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.llm.frames import text_or_empty
from rxsettle.llm.tasks import lengths_to_offsets, ship_library, text_slices
from rxsettle.llm.token_encoder import encoder_for
from rxsettle.storage import Storage

_MANIFEST = "_manifest.json"
_SLICE_BYTES = 4 << 20
# ``offset`` is a document's token offset within its ``shard``; the manifest has each shard's start.
_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings. Use dictionary encoding for token ids, delta for sequential ids."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        return {
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A few long documents can fill a page, so check the page size often.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenStore:
    """Tokenized documents at ``path``, with columns ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the document's global offset in the token stream.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._storage = Storage(spark, path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_token_id: int,
        layout: StorageLayout = StorageLayout(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> TokenStore:
        """Tokenize each text in full, append ``eos_token_id``, and publish the store atomically.

        A null or empty text produces only the EOS token. Null ids sort first, and rows with
        duplicate ids are all written, in a deterministic order. Other columns are ignored. Empty
        input produces an empty store. An existing store is never overwritten.
        """
        if self._storage.exists(self.path):
            raise FileExistsError(self.path)
        ship_library(self.spark)
        definition = self.spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = encoder_for(definition.value)
            tokens_written = 0
            for batch in batches:
                for chunk in map(
                    batch.__getitem__, text_slices(batch["text"], _SLICE_BYTES)
                ):
                    ids, offsets = encoder.encode(chunk["text"])
                    ids = np.insert(ids, offsets[1:], eos_token_id)
                    offsets = offsets + np.arange(len(offsets))
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "shard": chunk["shard"],
                            "offset": tokens_written + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": pa.ListArray.from_arrays(offsets, ids),
                        }
                    )
                    tokens_written += len(ids)

        encoded = (
            docs.select(
                F.col(id_col).cast("long").alias("doc_id"),
                text_or_empty(text_col).alias("text"),
            )
            .withColumn("text_hash", F.xxhash64("text"))
            .orderBy("doc_id", "text_hash")
            .select("doc_id", "text", F.spark_partition_id().alias("shard"))
            .mapInArrow(encode_partition, _SCHEMA)
        )

        def write_to_staging(staging_path: str) -> None:
            encoded.write.options(**layout.options()).parquet(staging_path)
            staged = self.spark.read.schema(_SCHEMA).parquet(staging_path)
            sizes = dict(staged.groupBy("shard").sum("n_tokens").collect())
            ordered_sizes = (
                sizes.get(shard, 0) for shard in range(max(sizes, default=0) + 1)
            )
            manifest = {
                "end_id": eos_token_id,
                "shard_starts": list(accumulate(ordered_sizes, initial=0)),
            }
            self._storage.write_json(manifest, f"{staging_path}/{_MANIFEST}")

        self._storage.publish(self.path, write_to_staging)
        return self

    def token_count(self) -> int:
        return self._shard_starts[-1]

    def read(self) -> DataFrame:
        """Read all documents. Supports page skipping on ``doc_id`` and pruning of ``ids``."""
        return self._rows(F.lit(True))

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)``, with one row per overlapping document."""
        shard_starts = self._shard_starts
        overlaps = F.lit(False)
        start = max(start, 0)
        stop = min(stop, shard_starts[-1])
        if start < stop:
            for shard in range(
                bisect_right(shard_starts, start) - 1, bisect_left(shard_starts, stop)
            ):
                in_shard = F.col("shard") == shard
                preceding = self._files().filter(
                    in_shard & (F.col("offset") <= start - shard_starts[shard])
                )
                first_offset = (
                    preceding.select(F.max("offset")).first()[0]
                    if start > shard_starts[shard]
                    else 0
                )
                overlaps |= in_shard & F.col("offset").between(
                    first_offset, stop - shard_starts[shard] - 1
                )
        slice_offset = F.greatest(start - F.col("start"), F.lit(0))
        length = F.least("n_tokens", stop - F.col("start")) - slice_offset
        return self._rows(overlaps).select(
            "doc_id",
            (F.col("start") + slice_offset).alias("start"),
            length.alias("n_tokens"),
            F.slice("ids", (slice_offset + 1).cast("int"), length.cast("int")).alias(
                "ids"
            ),
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def _rows(self, condition: Column) -> DataFrame:
        starts_sql = ", ".join(f"{start}L" for start in self._shard_starts)
        start_expr = f"array({starts_sql})[shard] + offset AS start"
        return (
            self._files()
            .filter(condition)
            .selectExpr("doc_id", start_expr, "n_tokens", "ids")
        )

    @cached_property
    def _shard_starts(self) -> list[int]:
        return self._storage.read_json(f"{self.path}/{_MANIFEST}")["shard_starts"]


def with_checksums(df: DataFrame) -> DataFrame:
    """Replace ``ids`` in token store rows with ``ids_crc32``, their CRC-32 as little-endian int32."""
    ship_library(df.sparkSession)

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            offsets = lengths_to_offsets(pc.list_value_length(batch["ids"]).to_numpy())
            checksums = [
                zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return df.mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
