"""Exact ranks and medians, computed without shuffling all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    shiftright,
)

from sunledger.workspace import materialize, create_small_df

_DIGIT_BITS = 4
# ``monotonically_increasing_id`` has the row offset in its low bits and the partition ID above.
_ROW_BITS = 33


def ranked(
    df: DataFrame, order_by: Sequence[str], count_condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Add ``rank``, the number of preceding rows that match ``count_condition``.

    Also returns the total number of matching rows. All rows match by default. ``order_by`` should
    be a unique key. Spark samples the range partition boundaries, so they vary between runs, but
    the ranks are deterministic: each is the row's offset in its partition plus the sizes of the
    preceding partitions. Only those sizes are collected to the driver.
    """
    is_counted = (
        lit(True) if count_condition is None else nvl(count_condition, lit(False))
    )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumns(
        {"_counts": is_counted, "_place": monotonically_increasing_id()}
    )
    if count_condition is not None:
        # Uncounted rows sort first, so each one's offset drops by the number of counted rows that
        # preceded it.
        sorted_df = sorted_df.sortWithinPartitions("_counts", "_place")
    sorted_df = materialize(
        sorted_df.withColumn("_moved_to", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_place", _ROW_BITS))

    partition_sizes = (
        sorted_df.groupBy("_range").agg(count_if("_counts"), count("*")).collect()
    )
    offsets, total = [], 0
    for partition_id, n_counted, n_rows in sorted(partition_sizes):
        offsets.append(
            (partition_id, (partition_id << _ROW_BITS) + n_rows - n_counted, total)
        )
        total += n_counted
    offsets = create_small_df(
        df.sparkSession, offsets, "_range long, _first long, _before long"
    )
    rank = expr("_before + if(_counts, _moved_to - _first, _place - _moved_to)").alias(
        "rank"
    )
    passthrough_cols = [f"`{name}`" for name in df.columns if name != "rank"]
    return (
        sorted_df.join(broadcast(offsets), "_range").select(*passthrough_cols, rank),
        total,
    )


def compute_union_medians(
    part_refs: DataFrame, part_values: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the size ``n`` and the ``median`` of multisets that are unions of shared parts.

    ``part_refs`` maps each multiset's key, which includes ``group_cols``, to a ``part``.
    ``part_values`` has ``group_cols``, ``part``, ``value`` and a count ``n``, which may be negative.

    Uses radix selection: values are dense-ranked, and each iteration resolves one more digit of
    the two middle values' ranks. Each reference joins to at most 16 bucket counts per iteration,
    regardless of the size of its part.
    """
    group_cols = list(group_cols)
    key_cols = [name for name in part_refs.columns if name != "part"]
    value_rank = dense_rank().over(Window.partitionBy(*group_cols).orderBy("value")) - 1
    ranked_values = materialize(
        part_values.select(*group_cols, "value")
        .distinct()
        .withColumn("number", value_rank)
    )
    part_values = materialize(part_values.join(ranked_values, [*group_cols, "value"]))
    part_refs = materialize(part_refs)

    part_sizes = part_values.groupBy(*group_cols, "part").agg(F.sum("n").alias("n"))
    set_sizes = (
        part_refs.join(part_sizes, [*group_cols, "part"])
        .groupBy(*key_cols)
        .agg(F.sum("n").alias("n"))
    )
    set_sizes = materialize(set_sizes)
    # ``wanted`` is the middle value's 1-based position among values with rank prefix ``known``.
    median_targets = set_sizes.filter("n > 0").selectExpr(
        *key_cols,
        "posexplode(array((n + 1) DIV 2, n DIV 2 + 1)) AS (middle, wanted)",
        "0 AS known",
    )
    cumulative_window = Window.partitionBy(*key_cols, "middle").orderBy("longer")
    n_bits = ranked_values.selectExpr("nvl(max(number), 0)").first()[0].bit_length()
    for shift in reversed(range(0, n_bits, _DIGIT_BITS)):
        bucket_counts = part_values.groupBy(
            *group_cols,
            "part",
            shiftright("number", shift + _DIGIT_BITS).alias("known"),
            shiftright("number", shift).alias("longer"),
        ).agg(F.sum("n").alias("n"))
        median_targets = materialize(
            median_targets.join(part_refs, key_cols)
            .join(bucket_counts, [*group_cols, "part", "known"])
            .groupBy(*key_cols, "middle", "wanted", "longer")
            .agg(F.sum("n").alias("n"))
            .withColumn(
                "wanted", col("wanted") - F.sum("n").over(cumulative_window) + col("n")
            )
            .filter("wanted BETWEEN 1 AND n")
            .selectExpr(*key_cols, "middle", "wanted", "longer AS known")
        )
    middle_values = median_targets.withColumnRenamed("known", "number").join(
        ranked_values, [*group_cols, "number"]
    )
    return set_sizes.join(
        middle_values.groupBy(*key_cols).agg(avg("value").alias("median")),
        key_cols,
        "left",
    )
