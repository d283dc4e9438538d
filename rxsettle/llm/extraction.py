"""Main-text extraction from web pages, using a suffix array to detect each host's template.

The token streams (tags and words) of a host's pages are concatenated, and a suffix array finds long
substrings shared by distinct pages. Blocks covered by those substrings are removed as template. A
host that is too large for one task gets the same result by summing per-n-gram page counts across
its shards. Most n-grams occur once, so shards first exchange compact fingerprints and aggregate
only the n-grams whose fingerprint repeats.

Repetition alone is not sufficient: reader comments never repeat, while a duplicated article does.
The remaining unique text is therefore checked against the markup, and repeated text in the host's
article slot is kept unless it appears on nearly every page.

In column and method names, ``runs`` are token n-grams and ``marks`` are their fingerprints. A
``slot`` is the hash of a block's DOM path. The ``news`` argument holds the results of earlier
passes, which are cogrouped with a shard's pages as a side input.
"""

from __future__ import annotations

import marshal
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from rxsettle.llm.frames import adaptive_lookup_join, text_or_empty
from rxsettle.llm.html_blocks import BLOCK_TYPE, parse_blocks
from rxsettle.llm.packing import (
    compress_bytes,
    pack_numbers,
    pack_sorted,
    decompress_bytes,
    unpack_numbers,
    unpack_sorted,
)
from rxsettle.llm.suffix_array import repeat_page_counts, max_covering_count
from rxsettle.llm.tasks import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    ship_library,
    text_slices,
)
from rxsettle.operators.skew import salt_bucket_count

_RESULT_SCHEMA = "text string, n_chars long, template_chars long"
# Elements that hold part of an article, never the whole article.
_PARAGRAPH_TAGS = "p li dd blockquote pre h1 h2 h3 h4 h5 h6".split()
# Weight multiplier for text marked up as main content, applied when selecting the article body.
_DECLARED_BONUS = 20
# Fixed-point scale for novel character counts, so that summation order cannot change a label.
_NUM_PARTITIONS = 1 << 16
# A host's n-grams are aggregated in buckets that each hold about this many shards' worth.
_SHARDS_PER_BUCKET = 8
# Fingerprints are fewer and carry no counts, so their buckets can cover more shards.
_SHARDS_PER_FINGERPRINT_BUCKET = 32
# Size of a host's fingerprint space per byte of HTML, chosen to keep collisions rare.
_FINGERPRINTS_PER_BYTE = 4
# Sentinel n-gram present in every non-empty page, so its total is the distinct page count.
_ANY_PAGE = 0
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# The latest marshal version without object references, so equal values serialize identically.
_MARSHAL_FORMAT = 2

# Grouping key for blocks: within a host, all blocks in a group get the same label.
_BLOCK_GROUP_COLUMNS = [
    "slot",
    "may_be_body",
    "is_declared",
    "is_own_title",
    "is_everywhere",
]
_TOTALS_SCHEMA = """
    host long, shard long, slot long, may_be_body boolean, is_declared boolean,
    is_own_title boolean, is_everywhere boolean, novel long, chars long, members array<int>
"""
_PARSED_SCHEMA = "blocks binary, stream long, layout long"
_FINGERPRINTS_SCHEMA = (
    "host long, shard long, bucket long, marks binary, keys array<long>"
)
_COUNTS_SCHEMA = "host long, shard long, bucket long, pages binary"

# A shard's blocks in columnar form.
_Blocks = dict[str, np.ndarray]


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts article text. Only repeats of at least ``min_run`` tokens are considered.

    A block is template if it repeats on at least ``template_share`` of the pages and on at least
    ``min_pages`` pages, or if it is outside any declared article and its slot holds mostly
    repeated text. A block whose link density exceeds ``max_link_share`` is treated as navigation
    unless it is inside the article.

    A host that is too large for one task is hash-partitioned into shards of about ``shard_pages``
    pages and ``shard_bytes`` bytes. These settings only bound memory use: repeat and slot
    statistics are aggregated over the whole host, so sharding does not affect the result.
    """

    min_run: int = 8
    template_share: float = 0.8
    min_pages: int = 5
    max_link_share: float = 0.6
    shard_pages: int = 200
    shard_bytes: int = 8 << 20

    def extract(
        self,
        pages: DataFrame,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> DataFrame:
        """Return the id, URL, ``text``, ``n_chars`` and ``template_chars`` of every page.

        ``text`` is the article's blocks in document order, joined by single spaces; pages are never
        truncated. Null, empty and textless pages yield an empty string. Pages without a host are
        grouped together. Duplicate rows and duplicate pages each get an output row but count as one
        page. Ties between article candidates go to the first. Empty input returns no rows.
        """
        ship_library(pages.sparkSession)
        input_df = pages.select(
            F.col(id_col).alias("id"),
            F.col(url_col).alias("url"),
            F.xxhash64(extract_host(F.col(url_col))).alias("host"),
            text_or_empty(html_col).cast("binary").alias("html"),
        )
        host_bytes = F.sum(F.length("html"))
        shard_count = F.ceil(
            F.greatest(F.count("*") / self.shard_pages, host_bytes / self.shard_bytes)
        )
        host_stats = input_df.groupBy("host").agg(
            shard_count.alias("shards"), host_bytes.alias("host_bytes")
        )
        sharded = adaptive_lookup_join(
            input_df, host_stats.where("shards > 1"), ["host"], ["id", "url"]
        )
        num_shards = F.coalesce("shards", F.lit(1))
        shard_id = F.pmod(F.xxhash64("id", "url", "html"), num_shards)
        sharded = sharded.withColumns({"shard": shard_id, "shards": num_shards})

        parsed = sharded.mapInArrow(
            _parse_batches,
            StructType(
                [*sharded.drop("html").schema, *StructType.fromDDL(_PARSED_SCHEMA)]
            ),
        )
        # Shards are expensive for their size, so many small tasks balance the load better. Every
        # pass below reuses this shuffle, so pages are parsed and shuffled only once.
        num_partitions = salt_bucket_count(pages.sparkSession)
        partitioned = parsed.repartition(num_partitions, "host", "shard")

        def repartition_by_shard(news: DataFrame) -> DataFrame:
            """Co-partition with the pages, in one shuffle that all later passes reuse."""
            return news.repartition(num_partitions, "host", "shard")

        def cogroup_with_pages(news: DataFrame, *others: DataFrame):
            for other in others:
                news = news.unionByName(other, allowMissingColumns=True)
            return _group_by_shard(partitioned).cogroup(_group_by_shard(news))

        def group_by_bucket(df: DataFrame) -> GroupedData:
            return df.repartition(num_partitions, "host", "bucket").groupBy(
                "host", "bucket"
            )

        fingerprints = _group_by_shard(partitioned).applyInArrow(
            lambda shard: _concat_tables(self._list_marks(shard), _page_keys(shard)),
            _FINGERPRINTS_SCHEMA,
        )
        repeated = repartition_by_shard(
            group_by_bucket(fingerprints).applyInArrow(
                lambda bucket: _concat_tables(
                    _find_repeated_fingerprints(bucket), _assign_key_owners(bucket)
                ),
                _FINGERPRINTS_SCHEMA,
            )
        )
        shard_counts = cogroup_with_pages(repeated).applyInArrow(
            lambda shard, news: self._count_runs(shard, news),
            f"{_COUNTS_SCHEMA}, runs binary",
        )
        host_counts = repartition_by_shard(
            group_by_bucket(shard_counts).applyInArrow(
                _sum_run_page_counts, _COUNTS_SCHEMA
            )
        )
        totals = repartition_by_shard(
            cogroup_with_pages(repeated, host_counts).applyInArrow(
                lambda shard, news: self._count_kinds(shard, news), _TOTALS_SCHEMA
            )
        )
        schema = StructType(
            [*input_df.select("id", "url").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
        )
        extracted = cogroup_with_pages(
            totals, repartition_by_shard(self._verdicts(totals))
        ).applyInArrow(_strip_boilerplate, schema)
        return extracted.toDF(id_col, url_col, *schema.names[2:])

    def _list_marks(self, shard: pa.Table) -> pa.Table:
        """Return a shard's n-gram fingerprints by bucket, listing those that repeat in it twice."""
        fingerprints = np.zeros(0, np.int64)
        bucket_width = 1
        if (num_shards := shard["shards"][0].as_py()) > 1:
            streams = _TokenStreams.of(_unpack_blocks(shard))
            limit = _fingerprint_limit(shard)
            starts, _, fingerprints = streams.runs(self.min_run, limit)
            is_new_page = np.diff(streams.pages[starts], prepend=-1) != 0
            fingerprints = np.sort(
                fingerprints[is_new_page | (np.diff(fingerprints, prepend=-1) != 0)]
            )
            fingerprints = np.append(
                fingerprints[:2],
                fingerprints[2:][fingerprints[2:] != fingerprints[:-2]],
            )
            bucket_width += limit // -(-num_shards // _SHARDS_PER_FINGERPRINT_BUCKET)
        buckets, offsets = _group_offsets(fingerprints // bucket_width)
        packed = _serialize_slices(pack_sorted, fingerprints, offsets)
        return pa.table(
            {
                **_shard_key_columns(shard, len(buckets)),
                "bucket": buckets,
                "marks": packed,
            }
        )

    def _count_runs(self, shard: pa.Table, news: pa.Table) -> pa.Table:
        """Return a shard's candidate repeated n-grams and their local page counts, by bucket."""
        ngrams = np.zeros(0, np.int64)
        page_counts = np.zeros(0)
        if (num_shards := shard["shards"][0].as_py()) > 1:
            streams = _TokenStreams.of(_unpack_blocks(shard))
            starts, ngrams, codes = streams.suspects(
                news, self.min_run, _fingerprint_limit(shard)
            )
            nonempty_pages = np.unique(streams.pages)
            codes = np.append(codes[:-1], np.full(len(nonempty_pages), codes[-1]))
            ngram_page_pairs = pd.unique(
                codes * len(shard) + np.append(streams.pages[starts], nonempty_pages)
            )
            codes, page_indices = np.divmod(ngram_page_pairs, len(shard))
            page_counts = np.bincount(
                codes,
                _is_representative_page(shard, "stream", news)[page_indices],
                len(ngrams),
            )
        # Buckets are hash ranges, so results concatenated in bucket order align with the n-grams.
        buckets, offsets = _hash_range_offsets(
            ngrams, -(-num_shards // _SHARDS_PER_BUCKET)
        )
        packed_columns = {
            "pages": _serialize_slices(pack_numbers, page_counts, offsets),
            "runs": _serialize_slices(pack_sorted, ngrams, offsets),
        }
        return pa.table(
            {
                **_shard_key_columns(shard, len(buckets)),
                "bucket": buckets,
                **packed_columns,
            }
        )

    def _count_kinds(self, shard: pa.Table, news: pa.Table) -> pa.Table:
        """Sum character counts per block group over the pages that this shard owns.

        ``members`` holds the indices of all blocks in the group, so that block features do not
        have to be recomputed later.
        """
        shard = _sort_pages(shard)
        blocks = self._measured(shard, news)
        is_representative = _is_representative_page(shard, "layout", news)[
            blocks["page"]
        ]
        masked_counts = {
            name: blocks[name] * is_representative for name in ("novel", "chars")
        }
        totals = (
            pa.table(
                {
                    **blocks,
                    **masked_counts,
                    "number": np.arange(len(is_representative), dtype=np.int32),
                }
            )
            .group_by(_BLOCK_GROUP_COLUMNS, use_threads=False)
            .aggregate([("novel", "sum"), ("chars", "sum"), ("number", "list")])
            .rename_columns(
                {"novel_sum": "novel", "chars_sum": "chars", "number_list": "members"}
            )
        )
        columns = {name: totals[name] for name in totals.column_names}
        return pa.table({**_shard_key_columns(shard, len(totals)), **columns})

    def _verdicts(self, totals: DataFrame) -> DataFrame:
        """Flag each shard's template groups, and weight groups by their slot's unique prose."""
        # Read every column of the totals, or Spark plans a separate shuffle and pass for this use.
        shard_id = F.when(F.isnotnull("members"), F.col("shard"))
        groups = totals.groupBy("host", *_BLOCK_GROUP_COLUMNS).agg(
            F.sum("novel").alias("novel"),
            F.sum("chars").alias("chars"),
            F.collect_list(shard_id).alias("shards"),
        )
        host_window = Window.partitionBy("host")
        slot_window = Window.partitionBy("host", "slot")
        may_be_body, is_body, is_sitewide = map(
            F.col, ["may_be_body", "is_body", "is_everywhere"]
        )
        slot_novel = F.col("slot_novel")
        slot_chars = F.sum("chars").over(slot_window)
        max_slot_novel = F.max(F.when(may_be_body, slot_novel)).over(host_window)
        groups = groups.withColumn(
            "slot_novel", F.sum("novel").over(slot_window)
        ).withColumn(
            "is_body",
            F.col("is_declared") | (slot_novel >= max_slot_novel).eqNullSafe(True),
        )

        def sum_over_body(value: Column) -> Column:
            return F.sum(F.when(is_body & may_be_body, value).otherwise(0)).over(
                host_window
            )

        body_chars = sum_over_body(F.col("chars"))
        # Use article novelty as the baseline, so a host full of duplicates is not all template.
        baseline_novelty = F.coalesce(
            F.try_divide(sum_over_body(F.col("novel")), body_chars),
            F.lit(_NUM_PARTITIONS),
        )
        in_low_novelty_slot = (
            (2 * slot_novel <= baseline_novelty * slot_chars)
            & ~is_body
            & ~F.col("is_own_title")
        )
        sitewide_chars = sum_over_body(F.col("chars") * is_sitewide.cast("int"))
        is_body_duplicated = sitewide_chars > self.template_share * body_chars
        is_template = in_low_novelty_slot | (
            is_sitewide & ~(is_body & is_body_duplicated)
        )
        novel_prose = F.when(
            may_be_body & ~F.col("is_template"), F.col("novel")
        ).otherwise(0)
        return (
            groups.withColumn("is_template", is_template)
            .withColumn(
                "weight", F.sum(novel_prose).over(slot_window) / _NUM_PARTITIONS
            )
            .select(
                "host",
                F.explode("shards").alias("shard"),
                *_BLOCK_GROUP_COLUMNS,
                "is_template",
                "weight",
            )
        )

    def _measured(self, shard: pa.Table, news: pa.Table) -> _Blocks:
        """Compute a shard's block features. ``novel`` weights length by inverse page frequency."""
        pages = _unpack_blocks(shard)
        streams = _TokenStreams.of(pages)
        if shard["shards"][0].as_py() > 1:
            page_freq, page_count = streams.spread_in_host(
                news, self.min_run, _fingerprint_limit(shard)
            )
        else:
            page_freq, page_count = streams.own_spread(len(pages), self.min_run)
        starts = streams.block_ends[:-1]
        novelty = np.add.reduceat(1 / page_freq, starts) / np.diff(streams.block_ends)
        min_page_freq = np.minimum.reduceat(page_freq, starts)

        flat_blocks = pages.flatten()
        markup = _fields_to_numpy(
            flat_blocks, "slot", "article_depth", "link_share", "is_furniture"
        )
        chars = pc.utf8_length(flat_blocks.field("text")).to_numpy().astype(np.int64)
        return {
            "page": pages.value_parent_indices().to_numpy(),
            "chars": chars,
            "novel": np.ceil(novelty * chars * _NUM_PARTITIONS).astype(np.int64),
            "slot": markup["slot"],
            "may_be_body": ~markup["is_furniture"]
            & (markup["link_share"] <= self.max_link_share),
            "is_declared": markup["article_depth"] > 0,
            "is_own_title": _has_tag(flat_blocks, "h1") & (min_page_freq == 1),
            "is_everywhere": min_page_freq
            >= max(self.min_pages, self.template_share * page_count),
        }


class _TokenStreams(NamedTuple):
    """Tokenized pages. ``tokens`` holds each block's tag, then its words, as ``names`` indices."""

    tokens: np.ndarray
    names: pa.Array
    pages: np.ndarray
    block_ends: np.ndarray

    @classmethod
    def of(cls, pages: pa.ListArray) -> _TokenStreams:
        blocks = pages.flatten()
        words = DictionaryEncodedWords.of(blocks.field("text"))
        tags = blocks.field("tag").dictionary_encode()
        tag_codes = len(words.distinct) + tags.indices.to_numpy()
        # Words never contain spaces, so a leading space keeps tags from colliding with them.
        tag_names = pa.array(
            [f" {tag}" for tag in tags.dictionary.to_pylist()], pa.string()
        )
        block_ends = words.offsets + np.arange(len(words.offsets))
        return cls(
            np.insert(words.codes, words.offsets[:-1], tag_codes),
            pa.concat_arrays([words.distinct, tag_names]).cast(pa.binary()),
            np.repeat(pages.value_parent_indices().to_numpy(), np.diff(block_ends)),
            block_ends,
        )

    def runs(
        self, ngram_size: int, limit: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offsets, hashes and fingerprints of the n-grams within each page.

        A fingerprint is a minimizer: the smallest hash among windows three quarters as long as the
        n-gram, modulo ``limit``. Equal n-grams therefore have equal fingerprints in all shards, and
        adjacent n-grams often share one.
        """
        vocabulary = self.names.to_numpy(zero_copy_only=False)
        token_hashes = pd.util.hash_array(vocabulary, categorize=False)[self.tokens]
        num_ngrams = max(len(token_hashes) - ngram_size + 1, 0)
        window_size = ngram_size - ngram_size // 4
        hashes = np.zeros(len(token_hashes), np.uint64)
        for step in range(ngram_size):
            hashes = hashes[: len(token_hashes[step:])]
            hashes *= _HASH_BASE
            hashes += token_hashes[step:]
            if step + 1 == window_size:
                min_hashes = reduce(
                    np.minimum,
                    (
                        hashes[offset:][:num_ngrams]
                        for offset in range(ngram_size - step)
                    ),
                )
                fingerprints = (min_hashes % np.uint64(limit)).view(np.int64)
        starts = np.flatnonzero(self.pages[:num_ngrams] == self.pages[ngram_size - 1 :])
        return starts, hashes[starts].view(np.int64), fingerprints[starts]

    def suspects(
        self, news: pa.Table, ngram_size: int, limit: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return offsets, sorted distinct hashes and codes of n-grams whose fingerprint repeats.

        The codes index into the hashes: one per start offset, plus a final one for ``_ANY_PAGE``.
        """
        starts, hashes, fingerprints = self.runs(ngram_size, limit)
        repeated_by_bucket = map(unpack_sorted, news["marks"].drop_null().to_pylist())
        repeated = pa.array(
            np.concatenate([np.zeros(0, np.int64), *repeated_by_bucket])
        )
        is_candidate = pc.is_in(fingerprints, repeated).to_numpy(zero_copy_only=False)
        ngrams, codes = np.unique(
            np.append(hashes[is_candidate], _ANY_PAGE), return_inverse=True
        )
        return starts[is_candidate], ngrams, codes

    def own_spread(self, num_pages: int, ngram_size: int) -> tuple[np.ndarray, int]:
        """Return per-token page frequencies and the distinct page count of a single-shard host."""
        streams = np.split(
            self.tokens, np.searchsorted(self.pages, range(1, num_pages))
        )
        codes, distinct = pd.factorize(
            pd.Series([stream.tobytes() for stream in streams])
        )
        lengths = np.array([len(stream) // self.tokens.itemsize for stream in distinct])
        concatenated = np.frombuffer(b"".join(distinct), self.tokens.dtype)
        page_freq = repeat_page_counts(
            concatenated, np.repeat(np.arange(len(distinct)), lengths), ngram_size
        )
        freq_by_page = np.split(page_freq, np.cumsum(lengths)[:-1])
        return np.concatenate([freq_by_page[code] for code in codes]), np.count_nonzero(
            lengths
        )

    def spread_in_host(
        self, news: pa.Table, ngram_size: int, limit: int
    ) -> tuple[np.ndarray, int]:
        """Compute ``own_spread`` for one of several shards, from host-wide candidate counts."""
        starts, _, codes = self.suspects(news, ngram_size, limit)
        packed_counts = (
            news.select(["bucket", "pages"]).drop_null().sort_by("bucket")["pages"]
        )
        counts = np.concatenate(list(map(unpack_numbers, packed_counts.to_pylist())))[
            codes
        ]
        counts_by_start = np.ones(len(self.tokens), np.int32)
        counts_by_start[starts] = counts[:-1]
        return max_covering_count(counts_by_start, ngram_size), int(counts[-1])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's ``html`` with its serialized ``blocks`` and two hashes of them.

    Pages with equal ``stream`` hashes have the same n-grams. Pages with equal ``layout`` hashes
    also have the same slots.
    """
    for batch in batches:
        for chunk in map(batch.__getitem__, text_slices(batch["html"])):
            blocks, *hashes = zip(*map(_parse_page, chunk["html"].to_pylist()))
            chunk = chunk.drop_columns("html").append_column("blocks", pa.array(blocks))
            for name, keys in zip(
                ["stream", "layout"], np.array(hashes, np.uint64).view(np.int64)
            ):
                chunk = chunk.append_column(name, pa.array(keys))
            yield chunk


def _parse_page(html: bytes) -> tuple[bytes, int, int]:
    """Return a page's compressed blocks, stream hash and layout hash.

    Text is stored as UTF-8 because every later pass reads it in that encoding.
    """
    parsed = parse_blocks(html.decode(errors="replace"))
    blocks = [(block.text.encode(), *block[1:]) for block in parsed]
    texts_and_tags = [block[:2] for block in blocks]
    stream = marshal.dumps(texts_and_tags, _MARSHAL_FORMAT)
    layout = marshal.dumps(blocks, _MARSHAL_FORMAT)
    return compress_bytes(layout), xxh64_intdigest(stream), xxh64_intdigest(layout)


def _unpack_blocks(shard: pa.Table) -> pa.ListArray:
    pages = [
        marshal.loads(decompress_bytes(page)) for page in shard["blocks"].to_pylist()
    ]
    return pa.array(pages, pa.list_(BLOCK_TYPE))


def _fields_to_numpy(blocks: pa.StructArray, *names: str) -> _Blocks:
    return {name: blocks.field(name).to_numpy(zero_copy_only=False) for name in names}


def _has_tag(blocks: pa.StructArray, *tags: str) -> np.ndarray:
    return pc.is_in(blocks.field("tag"), pa.array(tags)).to_numpy(zero_copy_only=False)


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group by host and shard, re-aliasing the columns to avoid self-join ambiguity."""
    return df.toDF(*df.columns).groupBy("host", "shard")


def _shard_key_columns(shard: pa.Table, num_rows: int) -> dict[str, pa.Array]:
    return {name: pa.repeat(shard[name][0], num_rows) for name in ("host", "shard")}


def _sort_pages(shard: pa.Table) -> pa.Table:
    """Sort pages so that block indices are stable across passes, regardless of input order."""
    return shard.sort_by("layout")


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _page_keys(shard: pa.Table) -> pa.Table:
    """Return a shard's stream and layout hashes by bucket, or no rows for a single-shard host."""
    keys = np.zeros(0, np.int64)
    if (num_shards := shard["shards"][0].as_py()) > 1:
        keys = np.union1d(shard["stream"].to_numpy(), shard["layout"].to_numpy())
    buckets, offsets = _hash_range_offsets(
        keys, -(-num_shards // _SHARDS_PER_FINGERPRINT_BUCKET)
    )
    keys_by_bucket = pa.ListArray.from_arrays(offsets, keys)
    return pa.table(
        {
            **_shard_key_columns(shard, len(buckets)),
            "bucket": buckets,
            "keys": keys_by_bucket,
        }
    )


def _assign_key_owners(bucket: pa.Table) -> pa.Table:
    """Assign each key to the lowest-numbered shard that has it, and return the keys per shard."""
    exploded = bucket.select(["host", "shard"]).take(
        pc.list_parent_indices(bucket["keys"])
    )
    exploded = exploded.append_column("key", pc.list_flatten(bucket["keys"]))
    owners = exploded.group_by(["host", "key"], use_threads=False).aggregate(
        [("shard", "min")]
    )
    keys_by_owner = owners.group_by(["host", "shard_min"], use_threads=False).aggregate(
        [("key", "list")]
    )
    return keys_by_owner.rename_columns({"shard_min": "shard", "key_list": "keys"})


def _is_representative_page(
    shard: pa.Table, key_col: str, news: pa.Table
) -> np.ndarray:
    """Return a mask that deduplicates pages by ``key_col`` across the whole host."""
    is_first = ~shard[key_col].to_pandas().duplicated().to_numpy()
    if shard["shards"][0].as_py() == 1:
        return is_first
    return is_first & np.isin(
        shard[key_col].to_numpy(), pc.list_flatten(news["keys"]).to_numpy()
    )


def _fingerprint_limit(shard: pa.Table) -> int:
    return _FINGERPRINTS_PER_BYTE * shard["host_bytes"][0].as_py() + 1


def _find_repeated_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return each shard's fingerprints in this bucket that occur more than once in the host."""
    shard_arrays = [
        unpack_sorted(packed.as_py()) for packed in bucket["marks"] if packed.is_valid
    ]
    fingerprints = np.concatenate([np.zeros(0, np.int64), *shard_arrays])
    fingerprints.sort()
    # Append a sentinel above the maximum to keep every searchsorted index in bounds.
    repeated = np.append(
        fingerprints[1:][fingerprints[1:] == fingerprints[:-1]],
        fingerprints.max(initial=0) + 1,
    )
    matches = [
        pack_sorted(values[repeated[np.searchsorted(repeated, values)] == values])
        for values in shard_arrays
    ]
    shard_keys = bucket.select(["host", "shard", "bucket"]).filter(
        bucket["marks"].is_valid()
    )
    return shard_keys.append_column("marks", pa.array(matches, pa.binary()))


def _sum_run_page_counts(bucket: pa.Table) -> pa.Table:
    """Return host-wide page counts for each shard's n-grams, in the order the shard listed them."""
    ngrams = np.concatenate(list(map(unpack_sorted, bucket["runs"].to_pylist())))
    page_counts = list(map(unpack_numbers, bucket["pages"].to_pylist()))
    codes = pd.factorize(ngrams)[0]
    totals = np.bincount(codes, np.concatenate(page_counts))[codes]
    packed_totals = _serialize_slices(
        pack_numbers, totals, lengths_to_offsets(list(map(len, page_counts)))
    )
    return bucket.drop_columns(["runs", "pages"]).append_column("pages", packed_totals)


def _group_offsets(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and offsets of ``groups``, which must be ascending and >= 0."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return groups[starts], np.append(starts, len(groups))


def _hash_range_offsets(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``_group_offsets`` for ascending ``hashes`` split into equal-width range buckets."""
    return _group_offsets((((hashes >> 32) + (1 << 31)) * num_buckets) >> 32)


def _serialize_slices(
    serialize: Callable[[np.ndarray], bytes], values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.array(
        [serialize(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without ``www.``, or an empty string if it has none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), pattern, 1)


def _strip_boilerplate(shard: pa.Table, news: pa.Table) -> pa.Table:
    """Extract the main text of a shard's pages, using its block groups and their host's labels."""
    shard = _sort_pages(shard)
    pages = _unpack_blocks(shard)
    texts = pages.flatten().field("text")
    blocks = _label_blocks(pages, news)
    is_article = _article_mask(blocks)
    page_offsets = lengths_to_offsets(pc.list_value_length(pages).to_numpy())
    article_texts = pa.ListArray.from_arrays(
        lengths_to_offsets(is_article)[page_offsets], texts.filter(is_article)
    )
    text = pc.binary_join(article_texts, pa.scalar(" ", texts.type))
    template_chars = pc.utf8_length(texts).to_numpy() * blocks["is_template"]
    return pa.table(
        {
            "id": shard["id"],
            "url": shard["url"],
            "text": text,
            "n_chars": pc.utf8_length(text).cast(pa.int64()),
            "template_chars": np.bincount(
                blocks["page"], template_chars, len(pages)
            ).astype(np.int64),
        }
    )


def _label_blocks(pages: pa.ListArray, news: pa.Table) -> _Blocks:
    """Return a shard's blocks, each annotated with the labels of its block group."""
    # Each group has one member list and one label row, so sorting by the group key aligns them.
    news = news.sort_by([(name, "ascending") for name in _BLOCK_GROUP_COLUMNS])
    labels = news.select(["may_be_body", "is_template", "weight"]).drop_null()
    members = news["members"].drop_null().combine_chunks()
    group_indices = members.value_parent_indices().to_numpy()[
        np.argsort(members.flatten().to_numpy())
    ]

    flat_blocks = pages.flatten()
    blocks = _fields_to_numpy(
        flat_blocks, "slot", "depth", "shared_depth", "article_depth", "is_furniture"
    )
    blocks |= {
        name: labels[name].to_numpy()[group_indices] for name in labels.column_names
    }
    is_content = ~blocks["is_template"] & ~blocks["is_furniture"]
    return blocks | {
        "page": pages.value_parent_indices().to_numpy(),
        "is_left": is_content,
        "is_prose": ~blocks["is_template"] & blocks["may_be_body"],
        "is_title": is_content & _has_tag(flat_blocks, "h1"),
        "is_paragraph": _has_tag(flat_blocks, *_PARAGRAPH_TAGS),
    }


def _article_mask(blocks: _Blocks) -> np.ndarray:
    """Return a mask of the non-boilerplate blocks in the element enclosing each article body.

    The computation is vectorized over all pages, so per-page values are repeated for each block.
    """
    is_candidate = blocks["is_prose"]
    shared_depth = blocks["shared_depth"]
    indices, (_, page_offsets) = np.arange(len(is_candidate)), _group_offsets(
        blocks["page"]
    )

    def reduce_by_page(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            ufunc.reduceat(values, page_offsets[:-1]), np.diff(page_offsets)
        )

    def find_first(mask: np.ndarray) -> np.ndarray:
        return reduce_by_page(np.minimum, np.where(mask, indices, len(indices) - 1))

    def find_last(mask: np.ndarray) -> np.ndarray:
        return reduce_by_page(np.maximum, np.where(mask, indices, -1))

    weights = (
        is_candidate
        * blocks["weight"]
        * np.where(blocks["article_depth"], _DECLARED_BONUS, 1)
    )
    best_index = find_first(weights == reduce_by_page(np.maximum, weights))
    is_body = is_candidate & (blocks["slot"] == blocks["slot"][best_index])
    first = find_first(is_body)
    last = find_last(is_body)

    container_depth = blocks["depth"][first] - blocks["is_paragraph"][first]
    ancestor_depths = np.where(
        (first < indices) & (indices <= last), shared_depth, container_depth
    )
    depth = reduce_by_page(np.minimum, ancestor_depths)
    article_depth = blocks["article_depth"][first]
    depth = np.where(article_depth, np.minimum(depth, article_depth), depth)
    element_ids = np.cumsum(shared_depth < depth)
    in_article = element_ids == element_ids[first]
    # If a title precedes that element, include it and the lead paragraphs in between.
    title_index = find_last(blocks["is_title"] & (indices < first))
    is_text = is_candidate | blocks["is_title"]
    in_article |= (
        is_text & (title_index >= 0) & (title_index <= indices) & (indices < first)
    )
    is_article_text = in_article & is_text
    in_article &= (find_first(is_article_text) <= indices) & (
        indices <= find_last(is_article_text)
    )
    return in_article & blocks["is_left"] & reduce_by_page(np.logical_or, is_candidate)
