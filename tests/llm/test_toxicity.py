from __future__ import annotations

import random
import zlib
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxsettle.llm.queries import read_table, train_toxicity_model, toxicity_scores
from rxsettle.llm.toxicity import (
    THRESHOLD,
    SparseFeatures,
    ToxicityModel,
    TrainingConfig,
    minimise_risk,
)
from tests.builders import create_dataframe, values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)

# Made-up words serve as placeholders for insults.
INSULTS = ["grobnik", "zwark", "fleeb", "quonzle"]


def toxic_text(seed: int) -> str:
    return " ".join([prose(seed, 100), *random.Random(seed).sample(INSULTS, 2)])


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    positives = [None, *map(toxic_text, range(60)), *[toxic_text(0)] * 200]
    unlabelled = [None, *map(toxic_text, range(100, 220)), *map(prose, range(300, 580))]
    toxic_df, unlabelled_df = (
        add_conflicting_columns(documents(spark, texts))
        for texts in (positives, unlabelled)
    )
    return ToxicityModel.fit(toxic_df, unlabelled_df, prior=0.3)


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    docs = documents(
        spark, [*map(toxic_text, range(1000, 1050)), *map(prose, range(2000, 2100))]
    )
    assert values(model.drop_toxic(docs), "doc_id") == list(range(50, 150))


@pytest.mark.parametrize(
    ("copies", "broadcasts"), [(19, True), (300, True), (300, False)]
)
def test_duplicate_toxic_texts_do_not_change_model(spark, request, copies, broadcasts):
    def fit_model(texts: list[str]) -> ToxicityModel:
        labels = [
            (n, int(not 60 <= n < 600)) for n in range(len(texts)) if n < 600 or n % 2
        ]
        labels_df = create_dataframe(spark, "doc_id long, toxic int", labels)
        return train_toxicity_model(
            documents(spark, texts), labels_df, TrainingConfig(max_examples=60)
        )

    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    texts = [*map(toxic_text, range(60)), *map(prose, range(60, 600))]
    duplicate_text = next(texts[n] for n in range(60) if zlib.crc32(b"%d" % n) % 3 != 1)
    baseline = fit_model(texts)
    with_duplicates = fit_model([*texts, *[duplicate_text] * copies])
    assert values(
        with_duplicates.drop_toxic(documents(spark, [duplicate_text, prose(700)])),
        "doc_id",
    ) == [1]
    assert with_duplicates.vocabulary.tolist() == baseline.vocabulary.tolist()
    assert (with_duplicates.weights.tolist(), with_duplicates.bias) == (
        baseline.weights.tolist(),
        baseline.bias,
    )


def test_large_vocabulary_retains_rare_predictive_word(spark):
    def fit_vocabulary(shared_text: str) -> set[int]:
        toxic_df = documents(
            spark, [f"zwark {shared_text}", f"{shared_text} zwark", shared_text]
        )
        return set(ToxicityModel.fit(toxic_df, unlabelled_df, prior=0.3).vocabulary)

    unlabelled_df = documents(spark, map(prose, range(100)))
    words = map("".join, islice(product(ascii_lowercase, repeat=4), 210_000))
    base_vocab = fit_vocabulary("")
    large_vocab = fit_vocabulary(" ".join(words))
    assert base_vocab and base_vocab <= large_vocab and len(large_vocab) > 210_000


def test_class_prior_corrects_for_unlabelled_positives():
    def build_features(num_nonzero: int, num_rows: int) -> SparseFeatures:
        return SparseFeatures(
            num_rows,
            np.arange(num_nonzero),
            np.zeros(num_nonzero, int),
            np.ones(num_nonzero),
        )

    def score_with_feature(prior: float) -> float:
        [weight], bias = minimise_risk(
            build_features(50, 50),
            build_features(40, 100),
            np.ones(1),
            prior,
            TrainingConfig(),
        )
        return 1 / (1 + np.exp(-weight - bias))

    assert score_with_feature(0.4) > 0.95
    assert score_with_feature(0.05) < 0.05


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    text_with_toxic_suffix = " ".join(
        [prose(5, 50_000), *["ZWARK!", "(Grobniks)"] * 500]
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, text_with_toxic_suffix)]
    docs = add_conflicting_columns(create_dataframe(spark, DOCS_SCHEMA, rows))
    scores = values(model.score(docs), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= THRESHOLD] == [None]
    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns and values(non_toxic_df, "score") == [
        "score"
    ] * (len(rows) - 1)
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("toxic", "unlabelled"), [([], ["a"]), (["a b", "a c"], [])])
def test_empty_training_set_falls_back_to_prior(spark, toxic, unlabelled):
    model = ToxicityModel.fit(
        documents(spark, toxic), documents(spark, unlabelled), prior=0.2
    )
    assert values(model.score(documents(spark, ["a", None])), "score") == pytest.approx(
        [0.2, 0.2]
    )


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, input_dir).join(
        read_table(spark, input_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.005


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    docs, labels_df = (
        read_table(spark, str(data_dir / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    flipped_label = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    baseline = train_toxicity_model(docs, labels_df)
    retrained = train_toxicity_model(
        docs.repartition(3), labels_df.withColumn("toxic", flipped_label)
    )
    assert (
        len(baseline.weights)
        and baseline.weights.tolist() == retrained.weights.tolist()
    )
