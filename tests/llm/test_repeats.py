"""Tests for word- and byte-level substring deduplication, and the suffix sorter used by the latter."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sunledger.llm import (
    arrays,
    minimisers,
    parcels,
    queries,
    substring_dedup,
    suffix_dedup,
)
from sunledger.llm.corpus import select_texts
from sunledger.llm.difference_cover import COVER, PERIOD, SuffixSorter
from sunledger.llm.minimisers import PIECE_DTYPE, Cutter
from sunledger.llm.parcels import make_structured_array
from sunledger.workspace import create_small_df
from tests.llm.support import (
    collect_by_key,
    corpus,
    random_text,
    read_column_by_key,
    make_rows_with_edge_cases,
)
from tests.support import data_dir

BYTE_FRAGMENTS = [b"a" * 17, b"a" * 40, b"ab" * 9, b"\0" * 30, b"\xff", b"b"]


def runs(removed: list[bool]) -> list[dict]:
    spans, offset = [], 0
    for is_removed, run in groupby(removed):
        size = len(list(run))
        spans += [{"start": offset, "stop": offset + size}] * is_removed
        offset += size
    return spans


def reference_remove_repeated_words(texts: dict[int, str], window: int) -> dict:
    words_by_doc = {doc_id: text.encode().split() for doc_id, text in texts.items()}
    ngrams_by_doc = {
        doc_id: [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    result = {}
    for doc_id, words in words_by_doc.items():
        removed = [False] * len(words)
        for start, ngram in enumerate(ngrams_by_doc[doc_id]):
            if counts[ngram] > 1:
                removed[start : start + window] = [True] * window
        cleaned_text = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ).decode()
        result[doc_id] = (cleaned_text, len(words), sum(removed), runs(removed))
    return result


def reference_remove_repeated_bytes(texts: dict[int, str], length: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (substring := data[start : start + length]) in seen:
                removed[start : start + length] = [True] * length
            seen.add(substring)
        cleaned_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        result[doc_id] = (cleaned_bytes, len(data), sum(removed), runs(removed))
    return result


def make_repetitive_texts() -> list[str]:
    rng = random.Random(0)
    passage = random_text(rng, 60)
    line = random_text(rng, 12)
    intra_doc_repeat = random_text(rng, 50)
    texts = [random_text(rng, rng.randrange(200)) for _ in range(30)]
    texts += [
        f"{random_text(rng, 40)} {passage}\n{random_text(rng, 40)}" for _ in range(20)
    ]
    texts += [
        f"{random_text(rng, 40)} {line} {random_text(rng, 40)}" for _ in range(60)
    ]
    texts += [texts[0]] * 3 + [
        f"{intra_doc_repeat} gap {intra_doc_repeat}",
        passage.replace(" ", " \t"),
        passage.upper(),
    ]
    texts += [" ".join(passage.split()[:size]) for size in (34, 35, 36)]
    texts += [passage[:size] for size in (99, 100, 101)]
    texts += [
        "a" * 3000,
        "ab " * 900,
        "c" * 100,
        "d" * 101,
        "e " * 35,
        "f " * 36,
        "é字" * 70,
    ]
    texts += [
        "".join(rng.choices("xy", [30, 1], k=3000)),
        random_text(rng, 3000, vocabulary=1),
    ]
    return [
        *texts,
        f"{random_text(rng, 120_000)} {passage}",
        "y" * 50 + "q",
        "q" + "y" * 50,
    ]


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (35, {}),
        (35, {"bucket_bytes": 50_000, "crowded_pieces": 2}),
        (2, {"crowded_pieces": 2}),
    ],
)
def test_repeated_windows_match_brute_force(spark, window, limits):
    rows, expected_texts = make_rows_with_edge_cases(make_repetitive_texts())
    cleaned_df = substring_dedup.remove_repeated_windows(
        corpus(spark, rows), window, **limits
    )
    expected = reference_remove_repeated_words(expected_texts, window)
    assert (
        collect_by_key(cleaned_df, "text", "n_words", "n_removed", "spans") == expected
    )


@pytest.mark.parametrize(
    ("length", "limits"),
    [
        (100, {}),
        (100, {"shard_bytes": 100_000, "block_suffixes": 64, "crowded_pieces": 2}),
        (32, {}),
    ],
)
def test_later_repeats_match_brute_force(spark, length, limits):
    rows, expected_texts = make_rows_with_edge_cases(make_repetitive_texts())
    cleaned_df = suffix_dedup.remove_later_repeats(
        corpus(spark, rows), length, **limits
    )
    expected = reference_remove_repeated_bytes(expected_texts, length)
    assert (
        collect_by_key(cleaned_df, "text", "n_bytes", "n_removed", "spans") == expected
    )


def test_byte_dedup_finds_repeats_across_segment_boundaries(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SEGMENT", 37)
    texts = dict(
        enumerate(text for text in make_repetitive_texts() if len(text) < 10_000)
    )
    cleaned_df = suffix_dedup.remove_later_repeats(corpus(spark, texts.items()))
    expected = reference_remove_repeated_bytes(texts, 100)
    assert (
        collect_by_key(cleaned_df, "text", "n_bytes", "n_removed", "spans") == expected
    )


def test_word_dedup_finds_repeats_across_segment_boundaries(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SEGMENT_WORDS", 11)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = dict(
        enumerate(text for text in make_repetitive_texts() if len(text) < 10_000)
    )
    cleaned_df = substring_dedup.remove_repeated_windows(corpus(spark, texts.items()))
    expected = reference_remove_repeated_words(texts, 35)
    assert (
        collect_by_key(cleaned_df, "text", "n_words", "n_removed", "spans") == expected
    )


def test_passage_repeated_across_partitions_mostly_skips_shuffle(spark, monkeypatch):
    monkeypatch.setattr(minimisers, "_PROBED_SHARE", 0.5)
    rng = random.Random(0)
    passage = random_text(rng, 150)
    texts = {
        doc_id: f"{random_text(rng, doc_id % 3)} {passage}" for doc_id in range(16)
    }
    documents_df = corpus(spark, texts.items(), partitions=16)

    segments_df = select_texts(documents_df).withColumn("offset", lit(0))
    cutter = Cutter(substring_dedup._to_word_symbols, 35, 4).avoiding_crowds(
        segments_df, 4
    )
    later_batch = pa.record_batch({"doc_id": [99], "offset": [0], "text": [passage]})
    ((_, shuffled_pieces, _, known_repeats),) = cutter.distinct_pieces([later_batch])
    assert len(shuffled_pieces) <= 1 < len(known_repeats)

    cleaned_df = substring_dedup.remove_repeated_windows(documents_df, crowded_pieces=4)
    expected = reference_remove_repeated_words(texts, 35)
    assert (
        collect_by_key(cleaned_df, "text", "n_words", "n_removed", "spans") == expected
    )
    cleaned_df = suffix_dedup.remove_later_repeats(documents_df, crowded_pieces=4)
    expected = reference_remove_repeated_bytes(texts, 100)
    assert (
        collect_by_key(cleaned_df, "text", "n_bytes", "n_removed", "spans") == expected
    )


def test_word_dedup_query_matches_brute_force(spark):
    expected = reference_remove_repeated_words(
        read_column_by_key("documents", "doc_id", "text"), 35
    )
    result_df = queries.repeated_windows_removed(spark, data_dir("sf0.01"))
    assert collect_by_key(result_df, "n_words", "n_removed", "kept_sha256") == {
        doc_id: (n_words, n_removed, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for doc_id, (cleaned_text, n_words, n_removed, _) in expected.items()
    }


def test_byte_dedup_query_matches_brute_force(spark):
    expected = reference_remove_repeated_bytes(
        read_column_by_key("documents", "doc_id", "text"), 100
    )
    result_df = queries.later_repeats_removed(spark, data_dir("sf0.01"))
    assert collect_by_key(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, (cleaned_bytes, n_bytes, n_removed, spans) in expected.items()
    }


@pytest.mark.parametrize(
    "remove",
    [substring_dedup.remove_repeated_windows, suffix_dedup.remove_later_repeats],
)
def test_removes_nothing_from_texts_shorter_than_window(spark, remove):
    assert remove(corpus(spark, [])).count() == 0
    cleaned_df = remove(corpus(spark, enumerate([None, "", "short", "short"])))
    assert collect_by_key(cleaned_df, "n_removed") == dict.fromkeys(range(4), (0,))


@pytest.mark.parametrize(
    "remove",
    [substring_dedup.remove_repeated_windows, suffix_dedup.remove_later_repeats],
)
def test_retried_task_shuffle_output_is_independent_of_row_order(
    spark, remove, monkeypatch
):
    original_exchange = parcels.exchange
    shuffle_outputs = []

    def exchange_spy(df, map_fn, *args):
        packed_df = df.mapInArrow(map_fn, "bucket long, records binary, payload binary")
        shuffle_outputs[-1].append(sorted(map(tuple, packed_df.collect())))
        return original_exchange(df, map_fn, *args)

    monkeypatch.setattr(parcels, "exchange", exchange_spy)
    monkeypatch.setattr(minimisers, "_BUFFER_BYTES", 1)
    monkeypatch.setattr(suffix_dedup, "_SIGHTINGS_PER_BUFFER", 1)
    long_text = random_text(random.Random(0), 60_000)
    rows = [(doc_id, f"{long_text} {doc_id}") for doc_id in range(4)]
    for ordered_rows in (rows, rows[::-1]):
        shuffle_outputs.append([])
        remove(
            create_small_df(spark, ordered_rows, "doc_id long, text string").coalesce(1)
        )
    assert shuffle_outputs[0] == shuffle_outputs[1]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        arrays, "hash_windows", lambda hashes, width: np.zeros_like(hashes)
    )
    pieces = make_structured_array(PIECE_DTYPE, n_windows=np.array([2, 2]), n_bytes=5)
    assert substring_dedup._flag_repeated_windows(
        pieces, b"a b cb c d", 2
    ).tolist() == [0, 1, 1, 0]


def test_common_line_does_not_cause_bucket_skew(spark):
    rng = random.Random(0)
    line = random_text(rng, 30)
    texts = [
        f"{random_text(rng, 40)} {line} {random_text(rng, 40)}" for _ in range(300)
    ]
    segments_df = select_texts(corpus(spark, enumerate(texts))).withColumn(
        "offset", lit(0)
    )
    base_cutter = Cutter(substring_dedup._to_word_symbols, 35, 4)

    def max_pieces_per_key(cutter: Cutter) -> int:
        return max(
            Counter(cutter.cut(cutter.read(pa.array(texts))).keys.tolist()).values()
        )

    assert max_pieces_per_key(base_cutter) > 200
    assert (
        max_pieces_per_key(base_cutter.avoiding_crowds(segments_df, max_pieces=20))
        <= 20
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40),
    st.integers(32, 110),
    st.sampled_from([8, 200, 10_000]),
)
def test_concatenated_blocks_form_suffix_array(fragments, depth, block_size):
    data = b"".join(fragments)
    positions = np.arange(max(len(data) - depth + 1, 0))
    blocks = list(
        SuffixSorter(np.frombuffer(data, np.uint8), depth).blocks(positions, block_size)
    )
    expected = sorted(positions.tolist(), key=lambda start: data[start : start + depth])
    assert [start for suffixes, _ in blocks for start in suffixes] == expected
    run_starts = [
        bool(is_start) for _, ranks in blocks for is_start in arrays.is_run_start(ranks)
    ]
    prefixes = [data[start : start + depth] for start in expected]
    assert run_starts == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]
