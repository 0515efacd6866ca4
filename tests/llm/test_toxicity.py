"""Tests for the toxicity classifier. The insults and all other texts defined here are synthetic."""

import math
import random
import re
from functools import cache

import numpy as np
import pytest

from sunledger.llm import arrays, labelled, queries, toxicity
from sunledger.workspace import create_small_df
from tests.llm.support import (
    collect_by_key,
    corpus,
    random_text,
    read_column_by_key,
    make_rows_with_edge_cases,
)
from tests.support import data_dir

INSULTS = ("blorf", "snarkle", "grümp")
LABELS_SCHEMA = "doc_id long, toxic int"


def make_document(rng: random.Random, toxic: bool) -> str:
    sentences = [
        f"{random_text(rng, 8, vocabulary=300)}." for _ in range(rng.randrange(1, 12))
    ]
    if toxic:
        sentences[rng.randrange(len(sentences))] = (
            f"{random_text(rng, 2, vocabulary=300)} {rng.choice(INSULTS)} {random_text(rng, 2, 300)}!"
        )
    return " ".join(sentences)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [(doc_id, make_document(rng, doc_id % 5 == 0)) for doc_id in range(600)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    edge_case_rows = [(600, None), (601, ""), (None, "blorf"), rows[0], (602, "w1 w2")]
    edge_case_labels = [
        (600, 1),
        (601, 0),
        (None, 1),
        (602, None),
        (603, 1),
        (0, 0),
        (1, None),
        (1, 0),
    ]
    return corpus(spark, rows + edge_case_rows), create_small_df(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(*examples)


@pytest.fixture(scope="module")
def given_model(spark):
    tables = (
        queries.read(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    return queries.train_toxicity_model(*tables)


@cache
def features_of(word: bytes) -> list[int]:
    word_hash = arrays.hash_ranges(
        np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
    )
    prefix_lengths = range(4, min(len(word), 9))
    prefix_keys = [
        int.from_bytes(word[:length].rjust(8, b"\0"), "little") + length
        for length in prefix_lengths
    ]
    return [
        *word_hash.tolist(),
        *arrays.mix64(np.array(prefix_keys, np.uint64)).tolist(),
    ]


def reference_score(text: str, model: toxicity.ToxicityModel) -> float:
    weights = dict(zip(model.features.tolist(), model.weights.tolist()))
    p_clean = 1.0
    for sentence in re.split(rb"\n|(?<=[.!?])\s", text.lower().encode()):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", sentence)
        weight_sum = sum(
            weights.get(feature, 0) for word in words for feature in features_of(word)
        )
        p_clean *= (1 + math.exp(-5)) / (1 + math.exp(min(weight_sum - 5, 700)))
    return 1 - p_clean


def test_scores_match_reference(spark, given_model):
    sample_texts = list(read_column_by_key("documents", "doc_id", "text").values())
    rows, expected_texts = make_rows_with_edge_cases(
        [*sample_texts[:300], "a b. " * 250_000 + "c " * 700_000]
    )
    scores = collect_by_key(toxicity.score(corpus(spark, rows), given_model), "score")
    expected = {
        doc_id: reference_score(text, given_model)
        for doc_id, text in expected_texts.items()
    }
    assert {doc_id: score for doc_id, (score,) in scores.items()} == pytest.approx(
        expected
    )


def test_non_toxic_padding_scores_zero_and_never_lowers_scores(spark, given_model):
    rng = random.Random(0)
    texts = list(read_column_by_key("documents", "doc_id", "text").values())[:100]
    padding = " ".join(f"{random_text(rng, 10)}." for _ in range(2000))
    base_scores, padded_scores = (
        collect_by_key(
            toxicity.score(corpus(spark, enumerate(variant)), given_model), "score"
        )
        for variant in (texts, [f"{text}\n{padding}" for text in (*texts, "")])
    )
    assert sum(score >= 0.5 for (score,) in base_scores.values()) >= 5
    assert all(padded_scores[doc_id] >= base_scores[doc_id] for doc_id in base_scores)
    assert padded_scores[len(texts)] == (0,)


def test_learns_toxic_sentences_from_document_level_labels(spark, model):
    text = "Ünï w3 w4. w5 GRÜMP w6? w7 w8.\nw9 snarkled\nw10."
    ((score, toxic_spans),) = collect_by_key(
        toxicity.score(corpus(spark, [(1, text)]), model), "score", "offending"
    ).values()
    assert score > 0.9
    assert [span["sentence"] for span in toxic_spans] == [
        "w5 GRÜMP w6? ",
        "w9 snarkled\n",
    ]
    for span in toxic_spans:
        assert text.encode()[span["start"] : span["stop"]].decode() == span["sentence"]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    sentences = ["w1 w2.", "w3 blorf.", "w4 w5 w6."]
    rows = enumerate([*sentences, " ".join(sentences)])
    scores = collect_by_key(toxicity.score(corpus(spark, rows), model), "score")
    assert 1 - scores[3][0] == pytest.approx(
        math.prod(1 - scores[i][0] for i in range(3))
    )


def test_edge_case_and_long_texts_are_scored_without_truncation(spark, model):
    rng = random.Random(1)
    long_text = " ".join(make_document(rng, toxic=False) for _ in range(30))
    rows, expected_texts = make_rows_with_edge_cases(
        ["w1", "w2", "w3", long_text, f"{'w1 ' * 400_000}. blorf", "..."]
    )
    scores = collect_by_key(toxicity.score(corpus(spark, rows), model), "score")
    assert scores.keys() == expected_texts.keys()
    for doc_id, text in expected_texts.items():
        assert (scores[doc_id][0] >= 0.5) == ("blorf" in text)
        assert scores[doc_id][0] == 0 or any(map(str.isalnum, text))


def test_training_respects_size_limits_and_is_independent_of_partitioning(examples):
    documents_df, labels_df = examples
    sample = labelled.sample(
        toxicity.select_texts(documents_df), labels_df, "toxic", 50, 4000
    ).rows
    assert 0 < sum(sample["label"].to_pylist()) <= 50
    assert sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 2 * 4000
    first_model, second_model = (
        toxicity.train(documents_df.repartition(n), labels_df, 60) for n in (1, 5)
    )
    assert first_model.weights.tolist() == second_model.weights.tolist()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, None)], [(1, 1)], [(2, 1)]])
def test_too_few_labels_produce_valid_scores(spark, labels):
    documents_df = corpus(spark, [(1, "w1 w2."), (2, None)])
    model = toxicity.train(documents_df, create_small_df(spark, labels, LABELS_SCHEMA))
    scores = collect_by_key(toxicity.score(documents_df, model), "score")
    assert scores[2] == (0,)
    assert 0 <= scores[1][0] <= (1 if labels == [(1, 1)] else 0.01)
    assert toxicity.score(corpus(spark, []), model).count() == 0


def test_held_out_recall_and_precision(spark):
    labels = read_column_by_key("labels", "doc_id", "toxic", "sf0.1")
    rows = collect_by_key(
        queries.toxicity_scores(spark, data_dir("sf0.1")), "held_out", "predicted"
    )
    outcomes = [(label, rows[i][1]) for i, label in labels.items() if rows[i][0]]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, examples):
    documents_df, labels_df = examples
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1, toxic) AS toxic"
    )
    first_model, second_model = (
        queries.train_toxicity_model(documents_df, df) for df in (labels_df, flipped_df)
    )
    assert first_model.weights.tolist() == second_model.weights.tolist()
