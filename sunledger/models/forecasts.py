"""Forecast the next day's peak UV and the next ten minutes' mean UV.

Both models fit a correction to a persistence baseline on data before a cutoff, then return
predictions alongside actual values from the cutoff onwards. Every feature is known before the time
being predicted, so there is no leakage.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from sunledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    interval_index,
)
from sunledger.functions.parsing import finite_or_null_sql
from sunledger.functions.solar import clear_sky_uv
from sunledger.models.regression import fit_ridge, weighted_sum_sql
from sunledger.operators.readings import STATION_DAY_KEY
from sunledger.operators.series import station_history_window
from sunledger.workspace import materialize

FIRST_FORECAST_DAY = date(2016, 1, 1)
FIRST_NOWCAST_SLOT = datetime(2024, 6, 22, tzinfo=UTC)
SLOT_S = 10 * SECONDS_PER_MINUTE

# Maximum plausible ratio of measured to clear-sky UV; anything higher is a spike.
MAX_CLEARNESS = 1.5


def _predict(
    examples: DataFrame,
    features: Sequence[str],
    is_training: Column,
    baseline_sql: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression to the baseline's residuals on training rows, and predict the rest."""
    examples = materialize(examples)
    weights = fit_ridge(
        examples.filter(is_training), features, f"(actual_uv - {baseline_sql})", penalty
    )
    corrected_sql = finite_or_null_sql(
        f"({baseline_sql} + {weighted_sum_sql(features, weights)})"
    )
    prediction = expr(f"greatest(coalesce({corrected_sql}, previous_uv), 0)")
    return examples.filter(~is_training).withColumn("predicted_uv", prediction)


def forecast_peaks(peaks: DataFrame, first_day: date = FIRST_FORECAST_DAY) -> DataFrame:
    """Forecast each station's daily peak from ``first_day`` onwards, where the previous day has one.

    Sun height is known in advance, so the model works on clearness, the ratio of measured to
    clear-sky UV. It combines the previous day's clearness with the station's 7-day and historical
    means.
    """
    history_window = station_history_window()
    windows = {
        "yesterday": history_window.rangeBetween(-1, -1),
        "last_week": history_window.rangeBetween(-7, -1),
        "so_far": history_window.rangeBetween(Window.unboundedPreceding, -1),
    }
    clearness = expr(f"least(peak / (clear + 0.1D), {MAX_CLEARNESS}D)")
    examples = (
        peaks.withColumn("clear", clear_sky_uv("lat", "dayofyear(day)"))
        .withColumn("clearness", clearness)
        .select(
            *STATION_DAY_KEY,
            "clear",
            F.max("peak").over(windows["yesterday"]).alias("previous_uv"),
            col("peak").alias("actual_uv"),
            *(
                (avg("clearness").over(window) * (col("clear") + 0.1)).alias(name)
                for name, window in windows.items()
            ),
        )
        .filter("previous_uv IS NOT NULL")
    )
    features = ("1", "clear", "previous_uv", *windows)
    baseline_sql = "((yesterday + last_week) / 2)"
    predictions = _predict(
        examples, features, col("day") < first_day, baseline_sql, penalty=100.0
    )
    return predictions.select(
        *STATION_DAY_KEY, "previous_uv", "actual_uv", "predicted_uv"
    )


def _clear_sky_uv_at(epoch_s: str) -> Column:
    day_of_year = (
        f"dayofyear(date_from_unix_date(int(floor({epoch_s} / {SECONDS_PER_DAY}))))"
    )
    return clear_sky_uv(
        "lat", day_of_year, f"({epoch_s} / {SECONDS_PER_HOUR} + lon / 15)"
    )


def nowcast(
    observations: DataFrame,
    cities: DataFrame,
    first_slot: datetime = FIRST_NOWCAST_SLOT,
) -> DataFrame:
    """Predict mean UV per ten-minute slot for each of ``cities``, where the previous slot has data.

    The baseline extrapolates the previous slot's mean along the clear-sky curve. The model corrects
    for changing cloud cover using the latest reading and the earlier slots of the past hour.
    """
    slot_stats = (
        observations.filter("uv_index IS NOT NULL")
        .groupBy("city", interval_index("observed_at", SLOT_S).alias("slot"))
        .agg(
            expr("avg(uv_index) AS actual_uv"),
            expr("avg(unix_seconds(observed_at)) AS middle_s"),
            expr("max(struct(observed_at, uv_index)) AS last"),
        )
        .join(cities.select("city", "lat", "lon"), "city")
        .withColumns(
            {
                "clear_slot": _clear_sky_uv_at(f"((slot + 0.5D) * {SLOT_S})"),
                "clear_middle": _clear_sky_uv_at("middle_s"),
                "clear_last": _clear_sky_uv_at("unix_seconds(last.observed_at)"),
            }
        )
    )
    city_window = Window.partitionBy("city").orderBy("slot")
    clearness_sql = "(actual_uv + 0.1D) / (clear_middle + 0.1D)"
    lag_specs = {
        "previous_uv": ("actual_uv", 1, 1),
        "previous": (clearness_sql, 1, 1),
        "latest": ("(last.uv_index + 0.1D) / (clear_last + 0.1D)", 1, 1),
        "before": (clearness_sql, 2, 6),
        "clear_before": ("clear_middle", 1, 1),
    }
    examples = (
        slot_stats.withColumns(
            {
                name: avg(expr(value_sql)).over(
                    city_window.rangeBetween(-max_lag, -min_lag)
                )
                for name, (value_sql, min_lag, max_lag) in lag_specs.items()
            }
        )
        .filter("previous_uv IS NOT NULL")
        .selectExpr(
            "city",
            f"timestamp_seconds(slot * {SLOT_S}) AS slot_start",
            "previous_uv",
            "actual_uv",
            f"least(previous, {MAX_CLEARNESS}D) * (clear_slot - clear_before) AS by_sun",
            "clear_slot - clear_before AS sun_change",
            "greatest(least(latest - previous, 1), -1) * clear_slot AS by_latest",
            "greatest(least(nvl(before - previous, 0), 1), -1) * clear_slot AS by_last_hour",
        )
    )
    features = ("by_sun", "sun_change", "by_latest", "by_last_hour")
    is_training = col("slot_start") < first_slot
    predictions = _predict(
        examples, features, is_training, "(previous_uv + by_sun)", penalty=5.0
    )
    return predictions.select(
        "city", "slot_start", "previous_uv", "actual_uv", "predicted_uv"
    )
