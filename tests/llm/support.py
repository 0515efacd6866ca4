"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunledger.workspace import materialize, create_small_df
from tests.support import data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "spans",
    "offset",
    "start",
    "length",
    "bucket",
    "token",
    "row",
    "id",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "One",
    "two words",
    "ünï çödé 字 😀 x",
    "\x00 nul \x1f",
)


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a partitioned ``doc_id, text`` DataFrame with extra columns to test name conflicts."""
    df = create_small_df(spark, list(rows), "doc_id long, text string").repartition(
        partitions
    )
    return materialize(df).withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS}
    )


def make_rows_with_edge_cases(
    texts: Iterable[str],
) -> tuple[list[tuple], dict[int, str]]:
    """Return rows of the texts plus edge cases, with random IDs, and the expected text per ID."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = random.Random(1).sample(range(-50, 10 * len(texts)), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts))
    texts_by_id = {doc_id: text or "" for doc_id, text in rows}
    duplicate_id_rows = [rows[0], rows[0], (rows[1][0], None), (rows[2][0], "")]
    return [*rows, *duplicate_id_rows, (None, texts[0]), (None, None)], texts_by_id


def collect_by_key(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect the given columns into a dict keyed by ``key``, which must be unique."""
    rows = df.toArrow().to_pylist()
    result = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(result) == len(rows)
    return result


def read_column_by_key(
    table_name: str, key: str, value_column: str, scale: str = "sf0.01"
) -> dict:
    """Read a test table as a dict that maps ``key`` to ``value_column``."""
    table = pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")
    return dict(zip(table[key].to_pylist(), table[value_column].to_pylist()))
