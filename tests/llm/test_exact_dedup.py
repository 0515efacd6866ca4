import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sunledger.llm import exact_dedup, queries
from tests.llm.support import (
    collect_by_key,
    corpus,
    random_text,
    read_column_by_key,
    make_rows_with_edge_cases,
)
from tests.support import data_dir

COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(texts: dict[int, str]) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return {
        doc_id: (
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    }


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (11, 2), (10, 3)])
def test_groups_are_independent_of_partition_count_and_fan_in(
    spark, partitions, fan_in
):
    rng = random.Random(0)
    texts = [random_text(rng, 2, vocabulary=20) for _ in range(400)] + [
        "hot text"
    ] * 200
    texts += ["hot\ttext", "hot \r\n\v\ftext", " hot text", "hot text", "Hot text", " "]
    rows, texts_by_id = make_rows_with_edge_cases(
        texts + ["x" * 2_000_000] * 2 + ["x" * 1_999_999 + "y"]
    )
    result_df = exact_dedup.find_exact_duplicates(
        corpus(spark, rows, partitions), fan_in=fan_in
    )
    assert collect_by_key(result_df, *COLUMNS) == reference_exact_dedup(texts_by_id)


def test_query_matches_brute_force(spark):
    result_df = queries.exact_duplicates(spark, data_dir("sf0.01"))
    assert collect_by_key(result_df, *COLUMNS) == reference_exact_dedup(
        read_column_by_key("documents", "doc_id", "text")
    )


def test_sha256_collisions_are_resolved_by_secondary_checks(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00" * 32))
    result_df = exact_dedup.find_exact_duplicates(
        corpus(spark, enumerate(["a", "b", "a", "bb"]))
    )
    assert collect_by_key(result_df, "keep_id") == {0: (0,), 1: (1,), 2: (0,), 3: (3,)}


def test_fingerprint_collision_raises_instead_of_dropping_document(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_fingerprint", lambda: lit(bytes(48)))
    with pytest.raises(RuntimeError, match="Different texts"):
        exact_dedup.find_exact_duplicates(corpus(spark, enumerate("ab")))


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(corpus(spark, [])).count() == 0
