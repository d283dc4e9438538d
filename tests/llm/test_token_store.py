from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxsettle.llm.queries import WORD_TOKENIZER, token_files
from rxsettle.llm.token_encoder import TextEncoder, WordEncoder, encoder_for
from rxsettle.llm.token_store import StorageLayout, TokenStore
from tests.builders import create_dataframe, values
from tests.comparison import get_executed_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_reference_token_ids(tokenizer_path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / WORD_TOKENIZER).read_text("utf-8")
    return encoder_for(tokenizer_json), TextEncoder(tokenizer_json)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("aZJé~'s.,)3<|> \n ́̌Σ") | st.text(), min_size=1))
def test_word_encoder_matches_text_encoder(encoders, texts):
    word_encoder, text_encoder = encoders
    assert isinstance(word_encoder, WordEncoder)
    assert word_encoder.packed_ids(pa.array(texts)) == text_encoder.packed_ids(
        pa.array(texts)
    )


def test_part_files_contain_all_token_ids_in_order(
    spark, tmp_path, tokenizer_dir, configured
):
    configured(NO_COALESCE_CONF)
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), *map(prose, range(40))]
    docs = add_conflicting_columns(documents(spark, texts)).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    index_df = token_files(spark, str(tmp_path), str(tmp_path / "store"))

    expected = compute_reference_token_ids(tokenizer_dir / WORD_TOKENIZER, texts)
    offsets = accumulate(map(len, expected), initial=0)
    assert values(index_df, *index_df.columns) == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, (ids, offset) in enumerate(zip(expected, offsets))
    ]
    part_files = sorted((tmp_path / "store").glob("part-*"))
    assert len(part_files) > 1
    assert [
        ids for path in part_files for ids in pq.read_table(path)["ids"].to_pylist()
    ] == expected


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, tokenizer_dir, configured, encoding, stored_as
):
    configured({**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "3"})
    texts = list(map(prose, range(300)))
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    layout = StorageLayout(encoding, row_group_bytes=16_000, page_rows=4)
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, texts), str(tokenizer_path), 1, layout)

    footer = pq.read_metadata(min((tmp_path / "store").glob("part-*")))
    doc_id_chunk = footer.row_group(0).column(0)
    ids_chunk = footer.row_group(0).column(4)
    assert (
        footer.num_row_groups > 1
        and doc_id_chunk.has_column_index
        and ids_chunk.has_offset_index
    )
    assert any(stored_as in name for name in ids_chunk.encodings)

    expected = compute_reference_token_ids(tokenizer_path, texts)
    all_tokens = [token for doc_tokens in expected for token in doc_tokens]
    assert store.token_count() == len(all_tokens)
    for start, stop in [
        (0, 1),
        (7, 7),
        (900, len(all_tokens) - 900),
        (len(all_tokens) - 3, 10**12),
    ]:
        span_rows = store.read_span(start, stop).orderBy("start").collect()
        assert [token for row in span_rows for token in row.ids] == all_tokens[
            start:stop
        ]
    assert store.read_span(len(all_tokens) + 5, 10**12).isEmpty()
    filtered_df = store.read().filter("doc_id = 150")
    assert (
        "EqualTo(doc_id,150)" in get_executed_plan(filtered_df)
        and filtered_df.first().ids == expected[150]
    )
    assert (
        "ids" not in get_executed_plan(store.read().drop("ids")).split("ReadSchema")[1]
    )


def test_write_preserves_null_and_duplicate_doc_ids(spark, tmp_path, tokenizer_dir):
    docs = create_dataframe(spark, DOCS_SCHEMA, [(4, "a"), (None, "b c"), (4, "a")])
    tokenizer_path = tokenizer_dir / WORD_TOKENIZER
    store = TokenStore(spark, str(tmp_path / "store")).write(
        docs, str(tokenizer_path), 1
    )
    assert values(store.read(), "start", "doc_id") == [(0, None), (3, 4), (5, 4)]
    with pytest.raises(FileExistsError):
        store.write(docs, str(tokenizer_path), 1)


def test_empty_input_creates_empty_store(spark, tmp_path, tokenizer_dir):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), str(tokenizer_dir / WORD_TOKENIZER), 1)
    assert store.read().collect() == store.read_span(0, 9).collect() == []
