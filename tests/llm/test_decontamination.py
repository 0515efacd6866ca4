import hashlib
import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from sunledger.llm import decontamination, queries
from sunledger.llm.corpus import select_texts
from sunledger.workspace import create_small_df
from tests.llm.support import (
    collect_by_key,
    corpus,
    random_text,
    read_column_by_key,
    make_rows_with_edge_cases,
)
from tests.support import data_dir, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string, token string"


def split_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_window_index(items) -> dict[tuple, set]:
    windows = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 10, 0) + 1) if words else ():
            windows[words[start : start + 10]] |= {str(item_id)} - {"None"}
    return windows


def reference_contamination(
    texts: dict[int, str], items, containment: float = 1
) -> dict:
    windows, result = build_window_index(items), {}

    def find_matching_windows(ngram: tuple) -> list[tuple]:
        if containment == 1:
            return [ngram] * (ngram in windows)
        starts = range(max(len(ngram) - 3, 0) + 1)
        return [
            window
            for window in windows
            if len(window) == len(ngram)
            and sum(window[i : i + 3] == ngram[i : i + 3] for i in starts)
            >= math.ceil(containment * len(starts))
        ]

    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, windows)):
            for start in range(len(words) - size + 1):
                for window in find_matching_windows(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= windows[window]
        result[doc_id] = (len(words), len(hit_positions), sorted(item_ids))
    return result


@pytest.mark.parametrize(("containment", "long"), [(1, 200_000), (0.5, 500)])
def test_occurrences_match_brute_force(spark, containment, long):
    rng = random.Random(0)
    a = random_text(rng, 25).split()
    b = random_text(rng, 10).split()
    items = [(9, " ".join(a)), (10, " ".join(a[5:20])), (2, "-".join(b)), (3, "ünï")]
    items += [
        (4, "x " * 11),
        (5, None),
        (6, "?!"),
        (None, "a b c d"),
        *[(2, "Two Words")] * 2,
    ]
    texts = [
        " ".join(a[i:j])
        for i, j in ((0, 25), (0, 9), (0, 10), (15, 25), (16, 25), (6, 19))
    ]
    texts += [f"{random_text(rng, long)} {'_'.join(b).upper()}", "x " * 9, "x " * 30]
    texts += [" ".join(words) for words in (b[::-1], b * 2, [*b[:4], "other", *b[5:]])]
    texts += ["a b", "c d", "z A,b;c\nd z", "ÜNÏ"]
    rows, texts_by_id = make_rows_with_edge_cases(texts + [" ".join(b)] * 20)
    benchmark_df = create_small_df(
        spark, [(*item, "clash") for item in items], ITEMS_SCHEMA
    )
    documents_df = corpus(spark, rows)
    result_df = decontamination.find_contamination(
        documents_df, benchmark_df, min_containment=containment
    )
    assert collect_by_key(
        result_df, "n_words", "n_hit", "item_ids"
    ) == reference_contamination(texts_by_id, items, containment)


def test_query_matches_brute_force(spark):
    expected = reference_contamination(
        read_column_by_key("documents", "doc_id", "text"),
        read_column_by_key("benchmark", "item_id", "text").items(),
    )
    result_df = queries.benchmark_contamination(spark, data_dir("sf0.01"))
    assert collect_by_key(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in expected.items()
    }


def test_prefix_filter_selects_only_rarest_shingle_in_corpus(spark):
    benchmark_df = create_small_df(spark, [(1, "a b c d e", None)], ITEMS_SCHEMA)
    windows_df = decontamination._build_item_windows(benchmark_df, 10, 3).drop(
        "item_id"
    )
    texts_df = select_texts(
        corpus(spark, enumerate(["a b c", "a b c", "b c d", "c d e", "c d e"]))
    )
    assert collect_sorted_rows(
        decontamination._select_prefix_tokens(windows_df, texts_df, Fraction(1)),
        "offset",
    ) == [(1,)]


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    rng = random.Random(0)
    items = [(item_id, random_text(rng, 30)) for item_id in range(20)]
    texts = dict(enumerate([random_text(rng, 100), items[3][1]]))
    benchmark_df = create_small_df(
        spark, [(*item, None) for item in items], ITEMS_SCHEMA
    )
    result_df = decontamination.find_contamination(
        corpus(spark, texts.items()), benchmark_df
    )
    assert collect_by_key(
        result_df, "n_words", "n_hit", "item_ids"
    ) == reference_contamination(texts, items)


def test_shared_prompt_is_joined_once_per_document_item_pair(spark, monkeypatch):
    rng = random.Random(0)
    joined_dfs = []
    original_items_met = decontamination._items_met
    prompt = random_text(rng, 30)
    items = [(item_id, f"{prompt} {random_text(rng, 12)}") for item_id in range(300)]
    texts = {doc_id: f"{random_text(rng, 20)} {prompt}" for doc_id in range(50)} | {
        50: items[7][1]
    }

    def items_met_spy(*dfs):
        joined_dfs.append(original_items_met(*dfs))
        return joined_dfs[-1]

    monkeypatch.setattr(decontamination, "_items_met", items_met_spy)
    benchmark_df = create_small_df(
        spark, [(*item, None) for item in items], ITEMS_SCHEMA
    )
    result_df = decontamination.find_contamination(
        corpus(spark, texts.items()), benchmark_df
    )
    assert collect_by_key(
        result_df, "n_words", "n_hit", "item_ids"
    ) == reference_contamination(texts, items)
    assert joined_dfs[0].count() <= len(items) * len(texts) + 3


def test_empty_tables(spark):
    benchmark_df = create_small_df(spark, [(1, "a b", None)], ITEMS_SCHEMA)
    documents_df = corpus(spark, [(1, "a b")])
    assert (
        decontamination.find_contamination(documents_df.limit(0), benchmark_df).count()
        == 0
    )
    result_df = decontamination.find_contamination(documents_df, benchmark_df.limit(0))
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [])]
