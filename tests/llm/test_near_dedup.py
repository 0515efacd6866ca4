import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import arrays, near_dedup, queries, sketches
from sunledger.operators.networks import connected_components
from sunledger.workspace import create_small_df
from tests.llm.support import (
    collect_by_key,
    corpus,
    random_text,
    read_column_by_key,
    make_rows_with_edge_cases,
)
from tests.support import data_dir

COLUMNS = ("n_shingles", "component_id", "kept")


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    members = {node: [node] for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots.update(dict.fromkeys(members[high], low))
            members[low] += members.pop(high)
    return roots


def reference_near_dedup(texts: dict[int, str], width: int, threshold: str) -> dict:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }
    roots = find_component_roots(
        shingles,
        (
            (a, b)
            for a, b in candidate_pairs
            if Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
            >= Fraction(threshold)
        ),
    )
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    }


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    rng = random.Random(0)
    base = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    long_text = random_text(rng, 100_000)
    texts = [random_text(rng, rng.randrange(1, 100)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(120)
    ] + [base] * 30
    suffixes = [random_text(rng, rng.randrange(5, 25)) for _ in range(60)]
    texts += [
        f"{boilerplate} {apply_random_edits(rng, rng.choice(suffixes), 1)}"
        for _ in range(120)
    ]
    chain = [random_text(rng, 200)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # With 3-word shingles, Jaccard similarity is exactly at the 0.85 threshold (17/20) or just below (16/19).
    at_threshold = random_text(rng, 22).split()
    below_threshold = random_text(rng, 21).split()
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:-3],
            below_threshold,
            below_threshold[:-3],
        )
    ]
    return [
        *texts,
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 50),
        base.upper(),
        "a b a b a b",
        "b a b a",
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_size"), [(3, "0.85", 128), (5, "0.8", 7)]
)
def test_components_match_brute_force(spark, width, threshold, block_size):
    rows, expected_texts = make_rows_with_edge_cases(make_near_duplicate_texts())
    result_df = near_dedup.find_near_duplicates(
        corpus(spark, rows), width, float(threshold), block_size=block_size
    )
    assert collect_by_key(result_df, *COLUMNS) == reference_near_dedup(
        expected_texts, width, threshold
    )


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of tile rows passed to each `_verify` call. Each row carries a full text."""
    row_counts = []
    original_verify = near_dedup._verify

    def verify_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    return row_counts


def test_large_cluster_with_low_id_outliers_scales_linearly(spark, seats):
    rng = random.Random(0)
    base = random_text(rng, 200)
    # The lowest ids are outliers: they share LSH buckets with the large cluster and most shingles
    # with each other, but fall below the similarity threshold.
    outliers = [apply_random_edits(rng, base, 8) for _ in range(6)]
    texts = [*outliers, *(f"{text} x" for text in outliers)]
    texts += [apply_random_edits(rng, base, rng.randrange(1, 4)) for _ in range(400)]
    result_df = near_dedup.find_near_duplicates(
        corpus(spark, enumerate(texts)), 3, 0.85, block_size=16
    )
    assert collect_by_key(result_df, *COLUMNS) == reference_near_dedup(
        dict(enumerate(texts)), 3, "0.85"
    )
    # Each document has 32 bands. Comparing all block pairs would replicate it about 20 times per band.
    assert seats[0] < 32 / 4 * len(texts)
    assert sum(seats[1:]) < 32 * 2 * len(texts)


def test_templated_pages_scale_linearly(spark, seats):
    def count_verified_rows(n_pages: int) -> int:
        slot_values = np.random.default_rng(n_pages).integers(20, size=(n_pages, 8))
        pages = [
            " ".join(
                f"w{i}" if i % 25 != 12 else f"s{i}v{values[i // 25]}"
                for i in range(200)
            )
            for values in slot_values
        ]
        seats.clear()
        result_df = near_dedup.find_near_duplicates(
            corpus(spark, enumerate(pages)), 3, 0.85
        )
        # Each template slot that differs between two pages changes 3 of their 198 shingles.
        n_diff = 3 * (slot_values[:, None] != slot_values).sum(axis=2)
        roots = find_component_roots(
            range(n_pages),
            np.argwhere(100 * (198 - n_diff) >= 85 * (198 + n_diff)).tolist(),
        )
        assert collect_by_key(result_df, *COLUMNS) == {
            i: (198, roots[i], roots[i] == i) for i in roots
        }
        return sum(seats)

    # Fully tiling every bucket would take 100,000 rows for 1,000 pages and over 3x that for 2,000.
    assert count_verified_rows(2000) < 2.2 * count_verified_rows(1000) < 100_000


@pytest.mark.parametrize("width", [1, 3, 5])
def test_intersections_are_exact_across_multiple_passes(monkeypatch, width):
    monkeypatch.setattr(near_dedup, "_SHINGLES_PER_PASS", 100)
    monkeypatch.setattr(near_dedup, "_MATRIX_CELLS", 200)
    rng = random.Random(0)
    texts = [
        random_text(rng, n, vocabulary=3)
        for n in (1, 1, 2, 2, 3, 4, 5, 30, 30, 400, 400)
    ]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        for words in map(str.split, texts)
    ]
    table = pa.table(
        {"text": pa.chunked_array([texts[:4], [text.upper() for text in texts[4:]]])}
    )
    actual = near_dedup._SimilarityConfig(width, Fraction(1), 1).intersections(table)
    assert actual.tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


def test_query_matches_brute_force(spark):
    expected = reference_near_dedup(
        read_column_by_key("documents", "doc_id", "text"), 3, "0.85"
    )
    assert (
        collect_by_key(queries.near_duplicates(spark, data_dir("sf0.01")), *COLUMNS)
        == expected
    )


def test_null_and_blank_texts_are_not_duplicates(spark):
    assert near_dedup.find_near_duplicates(corpus(spark, [])).count() == 0
    result_df = near_dedup.find_near_duplicates(
        corpus(spark, enumerate([None, "", " ", ""]))
    )
    assert collect_by_key(result_df, *COLUMNS) == {
        doc_id: (0, doc_id, True) for doc_id in range(4)
    }


@pytest.mark.parametrize("union", [1, 4, 20, 2000])
def test_sketches_have_no_empty_bins_and_give_unbiased_estimates(union):
    n_pairs = 200
    sketch_size = 192
    n_common = -(-3 * union // 4)
    elements = arrays.mix64(np.arange(n_pairs * union)).reshape(n_pairs, union)
    full_sketches, subset_sketches = (
        sketches.compute_fast_sketches(
            sets.ravel(), np.arange(n_pairs).repeat(sets.shape[1]), n_pairs, sketch_size
        )
        for sets in (elements, elements[:, :n_common])
    )
    assert (
        np.concatenate((full_sketches, subset_sketches)) < np.iinfo(np.uint64).max
    ).all()
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    similarity = n_common / union
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() <= 1.15 * np.sqrt(
        similarity * (1 - similarity) / sketch_size
    )


def test_rows_per_band_is_largest_within_false_negative_rate():
    assert sketches.choose_rows_per_band(0.85, 192, 1e-6) == 6
    assert sketches.choose_rows_per_band(0.8, 192, 1e-6) == 5
    with pytest.raises(ValueError, match="too few"):
        sketches.choose_rows_per_band(0.1, 8, 1e-6)


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(300, 800)),
        (7, 7),
        (950, 950),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    result_df = connected_components(
        create_small_df(spark, edges * 2, "a long, b long")
    )
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert dict(result_df.collect()) == {
        node: root for node, root in roots.items() if root != node
    }
