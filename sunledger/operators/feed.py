"""Batch analyses of historical observations from the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lag, unix_micros

from sunledger.functions.advice import ADVICE_INTERVAL_S, advice, advice_band
from sunledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    interval_index,
    interval_start,
    local_day,
    utc_day,
)
from sunledger.operators.messages import OBSERVATION_FIELDS

DEFAULT_VIEW = "observations"


def compute_overall_average(observations: DataFrame) -> DataFrame:
    """Compute the mean UV over all cities. Always returns one row, null if there are no values."""
    return observations.agg(avg("uv_index").alias("avg_uv"))


def with_advice(means: DataFrame) -> DataFrame:
    return means.withColumn("advice", advice("avg_uv"))


def query_view(
    observations: DataFrame, view_name: str = DEFAULT_VIEW, statement: str | None = None
) -> DataFrame:
    """Register the observations as a temporary view and run a SQL statement against it.

    The default statement returns the message count, the mean UV and the corresponding advice.
    """
    spark = observations.sparkSession
    observations.select(*OBSERVATION_FIELDS).createOrReplaceTempView(view_name)
    if statement is not None:
        return spark.sql(statement)
    default_sql = (
        "SELECT count(*) AS n_messages, avg(uv_index) AS avg_uv FROM IDENTIFIER(:view)"
    )
    return with_advice(spark.sql(default_sql, args={"view": view_name}))


def compute_window_means(
    observations: DataFrame, interval_s: int = ADVICE_INTERVAL_S
) -> DataFrame:
    """Compute each city's mean UV per tumbling event-time window."""
    window_start = interval_start("observed_at", interval_s).alias("window_start")
    return observations.groupBy("city", window_start).agg(
        avg("uv_index").alias("avg_uv")
    )


def compute_band_shares_by_local_day(
    observations: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute the count and share of advice windows in each band, per city and local date.

    Cities without settings default to UTC.
    """
    total_windows = F.sum("n_windows").over(Window.partitionBy("city", "local_day"))
    return (
        compute_window_means(observations)
        .join(cities.select("city", "utc_offset_min"), "city", "left")
        .groupBy(
            "city",
            local_day("window_start", "coalesce(utc_offset_min, 0)").alias("local_day"),
            advice_band("avg_uv").alias("band"),
        )
        .agg(count("*").alias("n_windows"))
        .withColumn("share", col("n_windows") / total_windows)
    )


def compare_arrival_and_event_time(
    observations: DataFrame, interval_s: int = ADVICE_INTERVAL_S
) -> DataFrame:
    """Compare each interval's advice band by arrival time and by event time."""
    unpivoted = observations.selectExpr(
        "uv_index",
        "stack(2, true, arrived_at, false, observed_at) AS (by_arrival, time)",
    ).filter("time IS NOT NULL")
    return (
        unpivoted.groupBy(interval_start("time", interval_s).alias("interval_start"))
        .agg(
            expr("count_if(by_arrival) AS n_arrived"),
            expr("count_if(NOT by_arrival) AS n_observed"),
            expr("avg(uv_index) FILTER (WHERE by_arrival) AS arrival_avg"),
            expr("avg(uv_index) FILTER (WHERE NOT by_arrival) AS event_avg"),
        )
        .withColumns(
            {
                "arrival_band": advice_band("arrival_avg"),
                "event_band": advice_band("event_avg"),
            }
        )
        .withColumn("differs", expr("arrival_band != event_band"))
    )


def compute_reported_max_accuracy(observations: DataFrame) -> DataFrame:
    """Compare the service's forecast of each city's daily maximum with the observed maximum."""
    first_reported = "min(struct(observed_at, -uv_max, uv_max)).uv_max"
    return (
        observations.filter("uv_index IS NOT NULL AND uv_max IS NOT NULL")
        .groupBy("city", utc_day("observed_at").alias("day"))
        .agg(
            expr(f"{first_reported} AS first_reported"),
            expr("max(struct(observed_at, uv_max)).uv_max AS last_reported"),
            expr("max(uv_index) AS observed_max"),
            expr(f"max(uv_index) - {first_reported} AS shortfall"),
            expr("count(*) AS n_messages"),
            expr("count_if(uv_index > uv_max) AS n_above"),
        )
    )


def detect_clock_skew(
    observations: DataFrame,
    tolerance_s: int = SECONDS_PER_MINUTE,
    max_gap_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Sessionize each city's messages whose event time is ahead of their arrival time.

    Latency can only make a clock appear slower, so a session's maximum lead, ``ahead_s``, is the
    best estimate of the skew. A gap of more than ``max_gap_s`` ends a session.
    """
    lead_s = expr("(unix_micros(observed_at) - unix_micros(arrived_at)) / 1e6")
    # Pre-aggregate into buckets of max_gap_s, whose messages always belong to the same session.
    buckets = (
        observations.withColumn("lead_s", lead_s)
        .filter(col("lead_s") > tolerance_s)
        .groupBy("city", interval_index("arrived_at", max_gap_s))
        .agg(
            expr("min(arrived_at) AS started_at"),
            expr("max(arrived_at) AS ended_at"),
            expr("count(*) AS n_messages"),
            expr("max(lead_s) AS ahead_s"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("started_at")
    gap_us = unix_micros("started_at") - unix_micros(lag("ended_at").over(city_window))
    return (
        buckets.withColumn("opens", gap_us > max_gap_s * 1_000_000)
        .withColumn("spell", count_if("opens").over(city_window))
        .groupBy("city", "spell")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(n_messages) AS n_messages"),
            expr("max(ahead_s) AS ahead_s"),
        )
        .drop("spell")
    )
