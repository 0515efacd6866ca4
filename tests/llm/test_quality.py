"""Tests for the quality classifier. The high- and low-quality texts defined here are synthetic."""

import math
import random

import numpy as np
import pytest
import zstandard

from sunledger.llm import labelled, quality, queries
from sunledger.llm.corpus import select_texts
from sunledger.workspace import create_small_df
from tests.llm.support import (
    collect_by_key,
    corpus,
    random_text,
    read_column_by_key,
    make_rows_with_edge_cases,
)
from tests.support import data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def make_document(rng: random.Random, is_good: bool, n_words: int = 150) -> str:
    text = random_text(rng, n_words, vocabulary=300)
    return (
        text
        if is_good
        else text.upper().replace(" ", rng.choice(["!! ", " | ", "### "]))
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [(doc_id, make_document(rng, doc_id % 4 > 0)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    edge_case_rows = [(400, None), (401, ""), (None, "w1"), rows[0], (402, "w1 w2")]
    edge_case_labels = [
        (400, 1),
        (401, 0),
        (None, 1),
        (402, None),
        (403, 1),
        (1, 0),
        (2, None),
        (4, 0),
    ]
    return corpus(spark, rows + edge_case_rows), create_small_df(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return quality.train(*examples)


def reference_score(text: bytes, model: quality.QualityModel) -> float:
    def compressed_size(dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False).compress
        return sum(
            len(compress(text[offset : offset + 1024]))
            for offset in range(0, len(text), 1024)
        )

    margin = (
        compressed_size(model.dictionaries.bad)
        - compressed_size(model.dictionaries.good)
    ) / max(len(text), 1)
    return (
        0.999 * np.interp(margin, model.margins, model.chances)
        + (1 + math.tanh(margin)) / 2000
    )


def test_scores_match_reference_and_classify_unseen_texts(spark, model):
    rng = random.Random(1)
    unseen = {make_document(rng, is_good): is_good for is_good in [True, False] * 20}
    rows, expected_texts = make_rows_with_edge_cases(unseen)
    scores = collect_by_key(
        quality.score(corpus(spark, rows), model), "score", "margin"
    )
    assert scores.keys() == expected_texts.keys()
    for doc_id, (score, margin) in scores.items():
        text = expected_texts[doc_id]
        assert score == pytest.approx(reference_score(text.encode(), model))
        assert text or margin == 0
        assert text not in unseen or abs(score - unseen[text]) < 0.1


def test_long_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(2)
    good_prefix = make_document(rng, True, 100_000)
    bad_suffix = make_document(rng, False, 400_000)
    documents_df = corpus(spark, [(1, good_prefix), (2, good_prefix + bad_suffix)])
    scores = collect_by_key(quality.score(documents_df, model), "score")
    assert scores[1][0] > 0.9 and scores[2][0] < 0.1


def test_calibration_recovers_logistic_curve_and_smooths_extremes():
    rng = np.random.default_rng(0)
    values = rng.normal(0, 2, 50_000)
    grid = np.linspace(-3, 3, 13)
    labels = 1.5 * values - 1 + rng.logistic(size=len(values)) > 0
    knots, probabilities = quality.fit_isotonic_calibration(
        values, labels, np.ones(len(values))
    )
    assert list(probabilities) == sorted(probabilities)
    expected = 1 / (1 + np.exp(1 - 1.5 * grid))
    assert np.interp(grid, knots, probabilities) == pytest.approx(expected, abs=0.04)
    knots, probabilities = quality.fit_isotonic_calibration(
        np.arange(8.0), np.arange(8) > 1, np.ones(8)
    )
    assert knots == (0, 1, 2, 7) and probabilities == pytest.approx(
        (1 / 4, 1 / 4, 7 / 8, 7 / 8)
    )


def test_training_respects_size_limits_and_is_independent_of_partitioning(examples):
    documents_df, labels_df = examples
    sample = labelled.sample(select_texts(documents_df), labels_df, "quality", 20, 9000)
    assert sample.available == {False: 101, True: 301}
    for label in (False, True):
        texts = [
            row["text"] for row in sample.rows.to_pylist() if row["label"] == label
        ]
        assert 0 < len(texts) <= 20 and sum(map(len, texts)) <= 9000
    first_model, second_model = (
        quality.train(documents_df.repartition(n), labels_df, 60, dictionary_bytes=4096)
        for n in (1, 5)
    )
    assert first_model == second_model and len(first_model.dictionaries.good) <= 4096


def test_uninformative_texts_score_at_base_rate_despite_sampling(spark):
    rng = random.Random(3)
    documents_df = corpus(
        spark, [(doc_id, make_document(rng, True)) for doc_id in range(1200)]
    )
    labels_df = create_small_df(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(1000)], LABELS_SCHEMA
    )
    model = quality.train(documents_df, labels_df, max_documents=150)
    scores = collect_by_key(
        quality.score(documents_df.filter("doc_id >= 1000"), model), "score"
    )
    assert np.mean(list(scores.values())) == pytest.approx(0.8, abs=0.05)


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.5),
        ([(1, None)], 0.5),
        ([(1, 1)], 2 / 3),
        ([(2, 0)], 1 / 3),
        ([(1, 1), (2, 0)], 0.5),
    ],
)
def test_too_few_labels_produce_constant_score(spark, labels, expected):
    documents_df = corpus(spark, [(1, "w1 w2."), (2, None)])
    model = quality.train(documents_df, create_small_df(spark, labels, LABELS_SCHEMA))
    scores = collect_by_key(quality.score(documents_df, model), "score")
    assert [score for (score,) in scores.values()] == pytest.approx(
        [expected] * 2, abs=1e-3
    )
    assert quality.score(corpus(spark, []), model).count() == 0


def test_held_out_accuracy_and_calibration(spark):
    labels = read_column_by_key("labels", "doc_id", "quality", "sf0.1")
    rows = collect_by_key(
        queries.quality_scores(spark, data_dir("sf0.1")),
        "held_out",
        "predicted",
        "score",
    )
    y_true, y_pred, scores = np.array(
        [(label, *rows[i][1:]) for i, label in labels.items() if rows[i][0]]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.1
    assert np.mean((scores - y_true) ** 2) <= 0.02


def test_held_out_labels_do_not_leak_into_training(examples):
    documents_df, labels_df = examples
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    flipped_df = labels_df.selectExpr(
        "doc_id", f"if({is_held_out}, 0, quality) AS quality"
    )
    assert queries.train_quality_model(
        documents_df, labels_df
    ) == queries.train_quality_model(documents_df, flipped_df)
