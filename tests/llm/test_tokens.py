"""Tests for tokenization, sequence packing and token counting."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32, lit
from tokenizers import Tokenizer

from sunledger.llm import packing, queries, tokens
from sunledger.llm.token_counts import TokenLedger, count_tokens, tokenizer_version
from sunledger.sources.files import FileSystem
from sunledger.workspace import create_small_df
from tests.llm.plain_runs import collapse_runs, reference_runs
from tests.llm.support import (
    collect_by_key,
    corpus,
    random_text,
    read_column_by_key,
    make_rows_with_edge_cases,
)
from tests.support import data_dir, collect_sorted_rows, write_parquet

WORDS = tokens.resolve_tokenizer_path()
BYTES = tokens.resolve_tokenizer_path("byte_bpe_50k.json")
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORDS, BYTES)}
COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_bytes long, n_tokens long"
)
EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\x1c\x85  aJİΣ字😀́̌1.,'",
    "'s",
    "<|endoftext|>",
    "word",
    "Éß",
]


def ids_of(text: str, path: str = WORDS) -> list[int]:
    return TOKENIZERS[path].encode(text, add_special_tokens=False).ids


def make_encoder(path: str) -> tokens.Encoder:
    return tokens.Encoder(TOKENIZERS[path].to_str())


ENCODERS = {path: make_encoder(path) for path in TOKENIZERS}


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    ),
    st.sampled_from([WORDS, BYTES]),
)
def test_encoder_matches_reference_tokenizer(texts, path):
    ids, offsets = ENCODERS[path].encode(pa.array(["before", *texts])[1:])
    ids_per_text = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [ids_of(text, path) for text in texts]


def test_segmented_encoding_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "BUFFER_BYTES", 7)
    texts = [
        "",
        random_text(random.Random(0), 50),
        "",
        "ünï\tçödé  字 unbreakable-long-word ",
        "x",
    ]
    ids, offsets = ENCODERS[WORDS].encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_word_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 50)
    encoder = make_encoder(WORDS)
    rng = random.Random(0)
    for text in (random_text(rng, 30, vocabulary=200) for _ in range(10)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_tournament_tree_finds_first_fit_bin(lengths):
    tree = packing.TournamentTree(20)
    bin_loads = [0] * 200
    for length in lengths:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.first_fit(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def assert_valid_packing(
    pieces: list[dict], texts: dict[int, str], max_length: int
) -> float:
    """Assert that each token is in exactly one piece of a valid sequence. Return the padding fraction."""
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[start : start + piece["length"]].tobytes()
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= max_length
    return 1 - sequence_lengths.total() / (max_length * len(sequence_lengths))


def test_multi_group_packing_is_complete_and_deterministic(spark):
    rng = random.Random(0)
    texts = [random_text(rng, rng.randrange(20)) for _ in range(300)] + [
        random_text(rng, 5000)
    ]
    rows, expected_texts = make_rows_with_edge_cases(
        texts + ["a " * size for size in (62, 63, 64, 127)] + ["tie"] * 30
    )
    first_df, second_df = (
        packing.pack_documents(
            corpus(spark, rows, n_partitions), WORDS, 64, group_size=100
        )
        for n_partitions in (1, 4)
    )
    pieces = first_df.withColumn("ids_crc32", crc32("ids")).toArrow().to_pylist()
    assert assert_valid_packing(pieces, expected_texts, 64) < 0.05
    assert len({piece["sequence_id"] >> 32 for piece in pieces}) > 1
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)

    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        expected[piece["sequence_id"]] += piece["ids"]
    assert collect_by_key(
        packing.build_sequences(first_df, 64, pad_id=7), "ids", key="sequence_id"
    ) == {
        sequence_id: (
            ids if len(ids).bit_count() == 1 else (ids + b"\7\0\0\0" * 64)[:256],
        )
        for sequence_id, ids in expected.items()
    }


def test_packing_query_has_low_padding_overhead(spark):
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).toArrow().to_pylist()
    assert (
        assert_valid_packing(
            pieces, read_column_by_key("documents", "doc_id", "text"), 2048
        )
        < 0.005
    )


def test_padded_sequences_contain_each_token_exactly_once(spark):
    expected, actual = Counter(), Counter()
    for text in read_column_by_key("documents", "doc_id", "text").values():
        expected.update([*ids_of(text), 1])
    for _, length, data in collect_sorted_rows(
        queries.padded_sequences(spark, data_dir("sf0.01"))
    ):
        ids = np.frombuffer(data, "<u4")
        assert (
            len(ids) == (length if length.bit_count() == 1 else 2048)
            and not ids[length:].any()
        )
        actual.update(ids[:length].tolist())
    assert actual == expected


def test_empty_corpus_produces_no_pieces_or_counts(spark):
    documents_df = corpus(spark, []).withColumns(
        {"source": lit("s"), "lang": lit("en")}
    )
    assert packing.pack_documents(documents_df, WORDS).count() == 0
    assert count_tokens(documents_df, WORDS).count() == 0


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_count_tokens_handles_edge_cases(spark, path):
    rows, expected_texts = make_rows_with_edge_cases(
        ["a b", "c d", "e f", random_text(random.Random(0), 30_000)]
    )
    documents_df = corpus(spark, rows).withColumns(
        {"source": lit(None), "lang": lit("en")}
    )
    assert collect_by_key(
        count_tokens(documents_df, path), "source", "tokenizer", "n_bytes", "n_tokens"
    ) == {
        doc_id: (
            None,
            tokenizer_version(path),
            len(text.encode()),
            len(ids_of(text, path)),
        )
        for doc_id, text in expected_texts.items()
    }


def test_ledger_totals_are_independent_of_commit_order(spark, tmp_path):
    def make_counts_df(*rows):
        return create_small_df(spark, rows, COUNTS_SCHEMA).withColumn(
            "n_documents", lit("clash")
        )

    a = ("web", "en", "v1", 10, 3)
    b = ("web", None, "v1", 20, None)
    c = ("book", "de", "v1", 5, 2)
    batches = {
        "first": {"inserted": make_counts_df(a, a, b, c)},
        "second": {
            "deleted": make_counts_df(a),
            "revised": (make_counts_df(b), make_counts_df((*b[:4], 6))),
        },
        "third": {
            "revised": (make_counts_df(c), make_counts_df(("book", "de", "v2", 5, 1)))
        },
        "nothing": {"inserted": make_counts_df()},
    }
    for name, commit_order in (
        ("forward", list(batches)),
        ("backward", list(batches)[::-1]),
    ):
        ledger = TokenLedger(spark, str(tmp_path / name))
        assert ledger.totals().count() == ledger.history().count() == 0
        assert all(
            ledger.commit(batch_id, **batches[batch_id]) for batch_id in commit_order
        )
        assert collect_sorted_rows(ledger.totals()) == [
            ("book", "de", "v2", 1, 5, 1),
            ("web", "en", "v1", 1, 10, 3),
            ("web", None, "v1", 1, 20, 6),
        ]
    assert ("book", "de", "v1", -1, -5, -2) in collect_sorted_rows(
        ledger.totals(as_of="third")
    )


def test_commit_is_idempotent_across_crashes_and_restarts(spark, tmp_path, monkeypatch):
    def failing_rename(*_):
        raise OSError("lost before the commit")

    counts_df = create_small_df(spark, [("web", "en", "v1", 10, 3)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", failing_rename)
        TokenLedger(spark, str(tmp_path)).commit("7", inserted=counts_df)
    assert [
        TokenLedger(spark, str(tmp_path)).commit("7", counts_df) for _ in range(2)
    ] == [True, False]
    totals_df = TokenLedger(spark, str(tmp_path)).totals()
    assert collect_sorted_rows(totals_df) == [("web", "en", "v1", 1, 10, 3)]


def test_totals_match_reference_after_inserts_deletes_and_updates(spark, tmp_path):
    def reference_totals(batch: tuple, rows: list[tuple]) -> list[tuple]:
        sums = defaultdict(lambda: np.zeros(3, int))
        for _, source, lang, text in rows:
            sums[source, lang] += (1, len(text.encode()), len(ids_of(text)))
        version = tokenizer_version(WORDS)
        return [(*batch, *key, version, *sums[key].tolist()) for key in sorted(sums)]

    def collapse_repeats(text: str) -> str:
        runs = reference_runs(words := text.encode().split())
        return b" ".join(collapse_runs(words, runs)).decode() if runs else text

    table = pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
    inserted = sorted(
        zip(*table.select(["doc_id", "source", "lang", "text"]).to_pydict().values())
    )
    deduped = list(
        {re.sub(rb"\s+", b" ", row[3].encode()): row for row in inserted[::-1]}.values()
    )
    updated = [(*row[:3], collapse_repeats(row[3])) for row in deduped]
    assert len(deduped) < len(inserted) and updated != deduped
    assert collect_sorted_rows(queries.token_totals(spark, data_dir("sf0.01"))) == [
        *reference_totals((0, "arrived"), inserted),
        *reference_totals((1, "copies-deleted"), deduped),
        *reference_totals((2, "loops-collapsed"), updated),
    ]
    schema = "doc_id long, source string, lang string, text string"
    write_parquet(tmp_path / "documents.parquet", [], schema)
    assert queries.token_totals(spark, str(tmp_path)).count() == 0
