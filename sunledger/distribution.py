"""Partitioning, broadcast and skew helpers. They affect data distribution, never query results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from sunledger.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 1_000_000

_COPIES_PER_TASK = 100_000


def _materialize_with_size(lookup_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table of numeric, string and binary columns, and estimate its size in bytes."""
    variable_width_cols = [
        name for name, dtype in lookup_df.dtypes if dtype in ("string", "binary")
    ]
    row_bytes_sql = " + ".join(
        [
            f"{8 * len(lookup_df.columns)}L",
            *(f"nvl(octet_length({name}), 0)" for name in variable_width_cols),
        ]
    )
    lookup_df = materialize(lookup_df)
    return lookup_df, lookup_df.selectExpr(f"nvl(sum({row_bytes_sql}), 0)").first()[0]


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a table of numeric and string columns, and add a broadcast hint if it is small.

    Spark cannot estimate the size of an aggregate in advance, and would shuffle the large side of
    a join before finding out. Above ``max_bytes``, the join falls back to that shuffle.
    """
    lookup_df, size_bytes = _materialize_with_size(lookup_df)
    return broadcast(lookup_df) if size_bytes <= max_bytes else lookup_df


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a lookup table on ``join_keys`` without shuffling all rows of a hot key to one task.

    A lookup too large to broadcast is first replicated for each ``salt_col`` value of its key.
    """
    lookup_df, size_bytes = _materialize_with_size(lookup_df)
    if size_bytes <= max_bytes:
        return df.join(broadcast(lookup_df), list(join_keys))
    replicated_df = (
        df.select(*join_keys, salt_col).distinct().join(lookup_df, list(join_keys))
    )
    return df.join(replicated_df, [*join_keys, salt_col])


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping key, where the other side may be skewed.

    Spark splits a skewed join only if both sides come directly from a shuffle. The rebalance hint
    gives the aggregate, which has one row per key, its own shuffle.
    """
    return agg_df.hint("rebalance")


def estimate_num_partitions(df: DataFrame) -> int:
    """Count rows and return enough partitions to use all cores with at most ``ROWS_PER_TASK`` each.

    Spark sizes partitions by compressed bytes, and a reading compresses to only about three bytes.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / ROWS_PER_TASK), parallelism)


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition evenly by ``keys``, ahead of a step that buffers a whole partition.

    Rows with equal keys share a partition. Pass ``num_partitions`` if counting rows is expensive.
    """
    return df.repartitionByRange(num_partitions or estimate_num_partitions(df), *keys)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks that are exploded in parallel.
    """
    chunks_df = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_TASK}L)) AS _done"
    )
    repeat_array = expr(
        f"array_repeat(0, int(least({count_col} - _done, {_COPIES_PER_TASK})))"
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        chunks_df.repartition(num_partitions, "_done")
        .withColumn("_copy", explode(repeat_array))
        .drop(count_col, "_done", "_copy")
    )
