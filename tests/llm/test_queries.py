"""Compare the built-in corpus queries with their reference SQL on sample and synthetic tables."""

import random

import pytest

from sunledger.llm import queries
from sunledger.plans.expected_sql import load_expected_sql
from tests.llm.support import EDGE_CASE_TEXTS, random_text
from tests.support import assert_same_rows, data_dir, connect_duckdb, write_parquet

QUERIES_WITH_SQL = (
    queries.exact_duplicates,
    queries.warc_round_trip,
    queries.repeated_windows_removed,
    queries.benchmark_contamination,
)


@pytest.fixture(scope="module", params=["typical", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "typical":
        return data_dir("sf0.01")
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    passage = random_text(rng, 40)
    long_text = random_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        long_text.replace(" ", "\t\v"),
        f"{long_text}\r\n\r\nWARC/1.1\r\n",
    ]
    texts += [
        "a " * 36,
        "b " * 35,
        *(f"{random_text(rng, n)} {passage.upper()}" for n in range(4)),
    ]
    benchmark_items = [
        (9, passage),
        (10, passage[:100]),
        (11, "Two, words!"),
        (12, None),
        (13, "字"),
    ]
    pages = [(page_id, None, html) for page_id, html in enumerate(texts * 2)]
    write_parquet(
        corpus_dir / "documents.parquet",
        list(enumerate(texts)),
        "doc_id long, text string",
    )
    write_parquet(
        corpus_dir / "benchmark.parquet", benchmark_items, "item_id long, text string"
    )
    write_parquet(
        corpus_dir / "pages.parquet", pages, "page_id long, url string, html string"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    expected = connect_duckdb(folder).sql(load_expected_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, folder), expected)
