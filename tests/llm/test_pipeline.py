from __future__ import annotations

import pytest

import corpus_pipeline
from rxsettle.llm.pieces import decode
from rxsettle.llm.queries import PIECE_MODEL
from tests.builders import create_dataframe, values
from tests.llm.corpus import prose, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def write_corpus(
    spark, corpus_dir, rows: list[tuple], labels: list[tuple]
) -> list[str]:
    docs = add_conflicting_columns(create_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_dataframe(spark, LABELS_SCHEMA, labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return docs.columns


def test_pipeline_applies_each_stage_and_resumes_on_rerun(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    texts = {n: prose(n) for n in range(160)}
    # Made-up words serve as placeholders for insults.
    texts |= {n: f"{prose(n)} zwark fleeb" for n in range(160, 200)}
    texts |= {
        200: texts[1],
        201: f" {texts[2]}",
        202: texts[3].upper(),
        203: None,
        204: "",
    }
    texts[205] = prose(205, 20_000)
    rows = [(n, text, None, ["a", "b", None][n % 3], None) for n, text in texts.items()]
    labels = [(n, int(n >= 160)) for n in range(0, 200, 2)]
    columns = write_corpus(
        spark, tmp_path, [*rows, rows[7]], [*labels, (1, None), labels[-1]]
    )
    output_dir = str(tmp_path / "output")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted(tmp_path.glob("output/[1-4]-*"))
    ]
    assert [df.columns for df in stage_dfs] == [columns] * 4
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        values(df, "doc_id") for df in stage_dfs
    )
    assert non_toxic_ids == sorted([*range(160), 7, *range(200, 206)])
    assert exact_dedup_ids == sorted({*non_toxic_ids} - {200, 2, 204})
    assert near_dedup_ids == sorted({*exact_dedup_ids} - {202})
    assert {*mixed_ids} < {*near_dedup_ids} and 1 < max(
        map(mixed_ids.count, mixed_ids)
    ) <= 3
    decoded_df = decode(encoded_df, str(tokenizer_dir / PIECE_MODEL))
    assert values(decoded_df, "doc_id", "text") == [(n, texts[n]) for n in mixed_ids]

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == len(
        mixed_ids
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
