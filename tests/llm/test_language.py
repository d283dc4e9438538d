from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from rxsettle.llm.language import LanguageModel, viterbi
from rxsettle.llm.queries import document_languages, read_table
from tests.builders import create_dataframe, values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
SENTENCES = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft nicht zurück",
    "en": "the quick brown fox jumps over the lazy dog and walks away with the others",
    "ja": "素早い 茶色の 狐が のろまな 犬を 飛び越える",
    "ru": "быстрая рыжая лиса прыгает через ленивую собаку",
    "zh": "敏捷的 棕色 狐狸 跳过 懒狗",
}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [*SENTENCES.items(), (None, "ignored"), ("xx", None), ("yy", "123")]
    return LanguageModel.fit(
        add_conflicting_columns(create_dataframe(spark, LABELLED_SCHEMA, rows))
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 50)) * 2
    lengths = rng.integers(0, 7, 60)
    codes = rng.integers(0, 50, lengths.sum())
    offsets = np.cumsum(lengths)[:-1]

    def score_path(words, labels) -> float:
        return scores[list(labels), words].sum() - 1.5 * sum(
            a != b for a, b in pairwise(labels)
        )

    predicted_paths = np.split(viterbi(scores, codes, lengths, 1.5), offsets)
    for words, labels in zip(np.split(codes, offsets), predicted_paths):
        best_score = max(
            score_path(words, path) for path in product(range(3), repeat=len(words))
        )
        assert score_path(words, labels) == pytest.approx(best_score)


def test_spans_split_at_language_boundaries(spark, model):
    parts = [
        f"12 {SENTENCES['en']} 😀\n",
        f"{SENTENCES['de']}, {SENTENCES['de']}  ",
        "лиса!",
    ]
    [row] = model.identify(documents(spark, ["".join(parts)])).collect()
    text = "".join(parts)
    assert [(span.lang, text[span.start : span.stop]) for span in row.spans] == [
        *zip(["en", "de", "ru"], parts)
    ]
    assert row.lang_pred == "de" and 0.6 < row.score < 0.7


def test_unseen_characters_fall_back_to_unicode_script(spark, model):
    result_df = model.identify(documents(spark, ["ЩЭФ ЦЁЖ", "狐狸カタカナ"]))
    assert values(result_df, "doc_id", "lang_pred", "score") == [
        (0, "ru", 1.0),
        (1, "ja", 1.0),
    ]


def test_identify_handles_edge_case_rows(spark, model):
    long_text = f"{SENTENCES['en']} " * 1_000 + f"{SENTENCES['de']} " * 2_000
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    predictions = model.identify(
        add_conflicting_columns(create_dataframe(spark, DOCS_SCHEMA, rows))
    ).collect()
    assert model.languages == list(SENTENCES) and len(predictions) == len(rows)
    for row in predictions:
        text = dict(rows)[row.doc_id] or ""
        if any(map(str.isalpha, text)):
            assert row.lang_pred in SENTENCES and 0 < row.score <= 1
            assert "".join(text[span.start : span.stop] for span in row.spans) == text
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert [row.lang_pred for row in predictions if row.doc_id is None] == ["de", "de"]


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        create_dataframe(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert values(
        tied_model.identify(documents(spark, ["same"])), "lang_pred", "score"
    ) == [("a", 0.5)]


def test_fit_and_identify_handle_empty_input(spark, model):
    untrained_model = LanguageModel.fit(create_dataframe(spark, LABELLED_SCHEMA, []))
    assert values(
        untrained_model.identify(documents(spark, ["word"])), "lang_pred"
    ) == ["und"]
    assert model.identify(documents(spark, [])).collect() == []


def test_accuracy_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    result_df = document_languages(spark, input_dir).join(
        read_table(spark, input_dir, "documents"), "doc_id"
    )
    assert (
        result_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        > 0.98
    )
