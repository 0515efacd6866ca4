"""UV exposure by territory: subtotals, anomalies, profiles and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    month,
    percentile_approx,
    row_number,
)

from sunledger.functions.advice import (
    LEVELS_WITHOUT_ADVICE,
    SUNSCREEN_UV_THRESHOLD,
    uv_level,
)
from sunledger.functions.clock import hour_of_day, utc_day
from sunledger.operators.readings import (
    HAS_POSITION_SQL,
    STATION_KEY,
    compute_daily_totals,
    merge_totals_aggs,
    summarise,
    with_territory,
)

# Accuracy for percentile_approx: the reciprocal of the maximum relative rank error.
QUANTILE_ACCURACY = 1_000
# 2^14 HyperLogLog buckets estimate a distinct count with a standard error below 1%.
SKETCH_BITS = 14


def rollup(partial_totals: DataFrame) -> DataFrame:
    """Compute totals over the cube of territory, year and month. A null key means "all"."""
    keys = ("territory", "year", "month")
    return (
        summarise(partial_totals, *keys)
        .cube(*keys)
        .agg(*merge_totals_aggs())
        .drop("uv_sum")
    )


def compute_monthly_anomaly(partial_totals: DataFrame) -> DataFrame:
    """Compare monthly mean UV with the territory's calendar-month average and the prior year."""
    month_window = Window.partitionBy("territory", "month")
    prev_year_window = month_window.orderBy("year").rangeBetween(-1, -1)
    baseline_uv = avg("avg_uv").over(month_window)
    return (
        summarise(partial_totals, "territory", "year", "month")
        .filter("n_values > 0")
        .select(
            "territory",
            "year",
            "month",
            "avg_uv",
            baseline_uv.alias("usual_uv"),
            (col("avg_uv") - baseline_uv).alias("anomaly"),
            F.max("avg_uv").over(prev_year_window).alias("year_before_uv"),
        )
    )


def get_top_days(daily_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` days by maximum UV per territory and year. Earlier dates win ties."""
    rank_window = Window.partitionBy("territory", "year").orderBy(desc("max_uv"), "day")
    return (
        summarise(daily_totals, "territory", "year", "day")
        .filter("max_uv IS NOT NULL")
        .select(
            "territory",
            "year",
            row_number().over(rank_window).alias("position"),
            "day",
            "max_uv",
        )
        .filter(col("position") <= k)
    )


def compute_balanced_average(daily_totals: DataFrame) -> DataFrame:
    """Compute a yearly mean that weights stations, and the days within each station, equally.

    The plain mean is also returned; it is dominated by the stations that log most often.
    """
    station_year_keys = ("territory", "year", *STATION_KEY)
    stations = (
        summarise(
            daily_totals.filter(f"{HAS_POSITION_SQL} AND n_values > 0"),
            *station_year_keys,
            "day",
        )
        .groupBy(*station_year_keys)
        .agg(
            expr("count(*) AS n_days"),
            expr("sum(n_values) AS n_values"),
            expr("sum(uv_sum) AS uv_sum"),
            expr("avg(avg_uv) AS station_avg"),
        )
    )
    return stations.groupBy("territory", "year").agg(
        expr("count(*) AS n_stations"),
        expr("sum(n_days) AS n_station_days"),
        expr("sum(uv_sum) / sum(n_values) AS plain_avg"),
        expr("avg(station_avg) AS balanced_avg"),
    )


def compute_band_shares(
    raw_readings: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Compute the share of readings per territory and year by advice band or no-advice reason."""
    totals_by_level = compute_daily_totals(
        raw_readings, by=[uv_level("uv_index").alias("level")]
    )
    total_readings = F.sum("n_readings").over(Window.partitionBy("territory", "year"))
    return summarise(
        with_territory(totals_by_level, sites), "territory", "year", "level"
    ).select(
        "territory",
        "year",
        "level",
        (~col("level").isin(*LEVELS_WITHOUT_ADVICE)).alias("has_advice"),
        "n_readings",
        (col("n_readings") / total_readings).alias("share"),
    )


def compute_diurnal_profile(readings: DataFrame) -> DataFrame:
    """Aggregate UV by territory, calendar month and local hour of day."""
    return (
        readings.filter("read_at IS NOT NULL AND uv_index IS NOT NULL")
        .groupBy(
            "territory",
            month(utc_day("read_at")).alias("month"),
            hour_of_day("read_at").alias("hour"),
        )
        .agg(
            expr("count(*) AS n_values"),
            expr("avg(uv_index) AS avg_uv"),
            expr("max(uv_index) AS max_uv"),
            expr(
                f"count_if(uv_index > {SUNSCREEN_UV_THRESHOLD}D) / count(*) AS share_above_2"
            ),
        )
    )


def estimate_daylight_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the positive UV values, using sketches that merge across tasks."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        readings.filter("uv_index > 0")
        .groupBy("territory", "year")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("uv_index", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "territory",
            "year",
            "n_values",
            *(
                f"quantiles[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_active_stations(daily_totals: DataFrame) -> DataFrame:
    """Estimate distinct counts of stations and station-days per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the subtotals.
    """
    monthly_sketches = (
        daily_totals.filter(HAS_POSITION_SQL)
        .groupBy("year", "month")
        .agg(
            expr("sum(n_readings) AS n_readings"),
            expr(f"hll_sketch_agg(xxhash64(lat, lon), {SKETCH_BITS}) AS stations"),
            expr(
                f"hll_sketch_agg(xxhash64(lat, lon, day), {SKETCH_BITS}) AS station_days"
            ),
        )
    )
    return monthly_sketches.rollup("year", "month").agg(
        expr("sum(n_readings) AS n_readings"),
        expr("hll_sketch_estimate(hll_union_agg(stations)) AS n_stations"),
        expr("hll_sketch_estimate(hll_union_agg(station_days)) AS n_station_days"),
    )
