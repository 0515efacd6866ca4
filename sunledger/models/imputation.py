"""Impute missing or invalid UV readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dayofmonth, expr, last, struct, when

from sunledger.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, hour_of_day
from sunledger.functions.parsing import finite_or_null_sql
from sunledger.functions.solar import clear_sky_uv
from sunledger.operators.readings import STATION_KEY, STATION_DAY_KEY
from sunledger.operators.series import station_day_window

# Added to the numerator and denominator to keep the ratio stable when the sun is low.
_DAMPING_UV = 0.1


def held_out() -> Column:
    """Return the default holdout condition for evaluation: 10:00 to 11:00 on three days a month."""
    return (hour_of_day("read_at") == 10) & dayofmonth("day").isin(5, 15, 25)


def _damped_clear_sky_uv_at(time_col: str) -> Column:
    solar_hour = (
        f"pmod(unix_seconds({time_col}), {SECONDS_PER_DAY}) / {SECONDS_PER_HOUR}"
    )
    return clear_sky_uv("lat", "dayofyear(day)", solar_hour) + _DAMPING_UV


def impute(readings: DataFrame, is_holdout: Column | None = None) -> DataFrame:
    """Estimate null and held-out UV values from other readings of the same station-day.

    The nearest known readings before and after give the ratio of measured to clear-sky UV, and the
    interpolation between them follows the clear-sky curve. Rows with no earlier known reading are
    skipped. Held-out readings are returned as ``check`` rows with their ``actual_uv`` for evaluation.
    """
    is_known = col("uv_index").isNotNull() & ~(
        held_out() if is_holdout is None else is_holdout
    )
    day_window = station_day_window()
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    to_impute = (
        readings.withColumn("known", when(is_known, struct("read_at", "uv_index")))
        .withColumns(
            {
                "before": last("known", ignorenulls=True).over(running_window),
                "after": expr("lead(known) IGNORE NULLS").over(day_window),
            }
        )
        .filter("known IS NULL AND before IS NOT NULL")
        .selectExpr(
            *STATION_DAY_KEY,
            "read_at",
            "uv_index",
            "before",
            "nvl(after, before) AS after",
        )
    )
    progress_sql = """nvl(try_divide(unix_seconds(read_at) - unix_seconds(before.read_at),
                                 unix_seconds(after.read_at) - unix_seconds(before.read_at)), 0)"""
    measured_sql = f"((1 - progress) * before.uv_index + progress * after.uv_index + {_DAMPING_UV}D)"
    clear_sky_sql = "((1 - progress) * clear_before + progress * clear_after)"
    estimate_sql = finite_or_null_sql(
        f"({measured_sql} / {clear_sky_sql} * clear_now - {_DAMPING_UV}D)"
    )
    return to_impute.withColumns(
        {
            "progress": expr(progress_sql),
            "clear_before": _damped_clear_sky_uv_at("before.read_at"),
            "clear_now": _damped_clear_sky_uv_at("read_at"),
            "clear_after": _damped_clear_sky_uv_at("after.read_at"),
        }
    ).selectExpr(
        *STATION_KEY,
        "read_at",
        "if(uv_index IS NULL, 'missing', 'check') AS kind",
        "uv_index AS actual_uv",
        f"greatest(nvl({estimate_sql}, before.uv_index), 0) AS estimated_uv",
    )
