import random

import pytest
from pyspark.sql.functions import col, lit

from sunledger.operators.ranks import ranked
from sunledger.workspace import create_small_df
from tests.support import setting, collect_sorted_rows


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


@pytest.mark.parametrize("partitions", [1, 5])
def test_rank_counts_preceding_rows_matching_condition(spark, partitions):
    rng = random.Random(0)
    rows = [
        (key, rng.choice([True, False, None]) if key > 300 else False)
        for key in range(900)
    ]
    df = create_small_df(spark, rows, "key int, chosen boolean").repartition(partitions)

    ranked_df, total = ranked(df.withColumn("rank", lit("clash")), ["key"])
    assert (collect_sorted_rows(ranked_df), total) == (
        [(*row, row[0]) for row in rows],
        900,
    )

    conditional_df, total = ranked(df, ["key"], col("chosen"))
    prefix_counts = [
        sum(bool(chosen) for _, chosen in rows[:key]) for key in range(901)
    ]
    assert (collect_sorted_rows(conditional_df, "key", "rank"), total) == (
        list(enumerate(prefix_counts[:-1])),
        prefix_counts[-1],
    )


def test_empty_input_returns_empty_ranking(spark):
    ranked_df, total = ranked(create_small_df(spark, [], "key int"), ["key"])
    assert (ranked_df.columns, ranked_df.count(), total) == (["key", "rank"], 0, 0)
