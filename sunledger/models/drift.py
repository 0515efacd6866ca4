"""Detect persistent shifts in sensor calibration.

A station's daily peaks are compared with its neighbours' on the same day to control for weather.
Stations with too few days of neighbour data use clear-sky UV as the reference instead. The best
single change point in the series of log ratios is flagged as drift if the shift is large,
significant and persists to the end of the series.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from sunledger.functions.solar import clear_sky_uv
from sunledger.operators.networks import LINK_KM
from sunledger.operators.readings import STATION_KEY
from sunledger.operators.register import (
    TRUSTED_RATIO_RANGE,
    with_neighbour_stats,
    get_registered_peaks,
)

# Minimum days on each side of a change point. Cloud can last for weeks, so clear-sky needs more.
MIN_DAYS = {"neighbours": 4, "clear_sky": 60}
MIN_SCORE = 6.0
# With fewer neighbours than this, a single drifting neighbour shifts their median.
_MIN_RELIABLE_NEIGHBOURS = 3
# Even well-calibrated sensors show this much noise in the log ratio.
_NOISE_FLOOR = 0.02
# Ratios of smaller peaks are dominated by rounding error.
_MIN_PEAK = 0.5


def _compute_log_ratios(peaks: DataFrame, radius_km: float) -> DataFrame:
    """Compute daily log ratios to the station's reference (``ratio``) and to clear sky (``to_sky``)."""
    n_neighbour_days = count("neighbour_median").over(Window.partitionBy(*STATION_KEY))
    has_neighbours = n_neighbour_days >= 2 * MIN_DAYS["neighbours"]
    return (
        with_neighbour_stats(peaks, radius_km)
        .withColumn(
            "clear", greatest(clear_sky_uv("lat", "dayofyear(day)"), lit(_MIN_PEAK))
        )
        .withColumn(
            "yardstick", when(has_neighbours, "neighbours").otherwise("clear_sky")
        )
        .selectExpr(
            *STATION_KEY,
            "day",
            "yardstick",
            "n_neighbours",
            "ln(peak / if(yardstick = 'neighbours', neighbour_median, clear)) AS ratio",
            "ln(peak / clear) AS to_sky",
        )
        .filter("ratio IS NOT NULL")
    )


def _mark_change_point(log_ratios: DataFrame) -> DataFrame:
    """Add ``later``, which flags the days after each station's best-fitting change point."""
    station_window = Window.partitionBy(*STATION_KEY)
    day_window = station_window.orderBy("day")
    min_days_cases = " ".join(
        f"WHEN '{name}' THEN {days}" for name, days in MIN_DAYS.items()
    )
    adjacent_ratios = array(
        lag("ratio").over(day_window), "ratio", lead("ratio").over(day_window)
    )
    # A three-day rolling median removes isolated spikes without moving the change point. The first
    # and last days have incomplete windows, so they use the nearest available median.
    smoothed = (
        log_ratios.withColumn("trio", adjacent_ratios)
        .withColumn(
            "calm", expr("if(isnull(trio[0] + trio[2]), NULL, sort_array(trio)[1])")
        )
        .withColumn(
            "calm",
            coalesce(
                "calm",
                lag("calm").over(day_window),
                lead("calm").over(day_window),
                "ratio",
            ),
        )
    )
    running_stats = smoothed.withColumns(
        {
            "k": row_number().over(day_window),
            "n": count("*").over(station_window),
            "running": F.sum("calm").over(day_window),
            "mean": avg("calm").over(station_window),
        }
    )
    explained_variance = f"""if(least(k, n - k) >= CASE yardstick {min_days_cases} END,
                       pow(running - k * mean, 2) / (k * (n - k)), NULL)"""
    change_point = max_by(
        "k",
        expr(
            f"if({explained_variance} IS NULL, NULL, struct({explained_variance}, k))"
        ),
    )
    return (
        running_stats.withColumn("later", col("k") > change_point.over(station_window))
        .filter("later IS NOT NULL")
        .withColumn("jitter", expr("abs(ratio - trio[0])"))
    )


def detect_drift(
    peaks: DataFrame, stations: DataFrame, radius_km: float = LINK_KM
) -> DataFrame:
    """Return one drift assessment for each registered station with at least one peak.

    ``status`` is ``judged``, ``peaks_too_low`` or ``too_few_days``; ``drifted`` is null for the
    last two. If ``drifted`` is true, the shift occurred after ``last_sound_day``, and readings from
    ``shifted_on`` onwards should be multiplied by ``correction_factor``. Otherwise the factor is 1.
    """
    registered_peaks = get_registered_peaks(peaks, stations)
    usable_peaks = registered_peaks.filter(col("peak") >= _MIN_PEAK)
    usable_counts = registered_peaks.groupBy(*STATION_KEY).agg(
        expr(f"count_if(peak >= {_MIN_PEAK}) AS n_usable")
    )

    def median_shift_sql(col_name: str) -> str:
        return f"median({col_name}) FILTER (WHERE later) - median({col_name}) FILTER (WHERE NOT later)"

    shifts = (
        _mark_change_point(_compute_log_ratios(usable_peaks, radius_km))
        .groupBy(*STATION_KEY, "yardstick")
        .agg(
            expr("count_if(NOT later) AS n_before"),
            expr("count_if(later) AS n_after"),
            expr("max(day) FILTER (WHERE NOT later) AS last_before"),
            expr("min(day) FILTER (WHERE later) AS first_after"),
            expr(f"{median_shift_sql('ratio')} AS step"),
            expr(f"{median_shift_sql('to_sky')} AS own_step"),
            expr(
                "median(ratio) FILTER (WHERE later AND n - k < greatest(3, n / 10))"
                " - median(ratio) FILTER (WHERE NOT later) AS final_step"
            ),
            expr(f"greatest(median(jitter), {_NOISE_FLOOR}D) AS noise"),
            expr(f"median(n_neighbours) >= {_MIN_RELIABLE_NEIGHBOURS} AS outvoted"),
        )
        .withColumn(
            "score", expr("abs(step) / (noise * sqrt(1 / n_before + 1 / n_after))")
        )
    )
    is_significant = (
        f"abs(step) > {math.log(TRUSTED_RATIO_RANGE[1])}D AND score >= {MIN_SCORE}D"
    )
    is_persistent = "abs(final_step - step) < abs(final_step)"
    # With only one or two neighbours, the drift may be theirs, so cross-check against clear-sky UV.
    is_own_shift = "(outvoted OR abs(own_step - step) < abs(own_step))"
    evaluated = shifts.withColumn(
        "drifted", expr(f"{is_significant} AND {is_persistent} AND {is_own_shift}")
    )
    all_stations = usable_counts.join(stations, list(STATION_KEY)).join(
        evaluated, list(STATION_KEY), "left"
    )
    return all_stations.selectExpr(
        "station_id",
        *STATION_KEY,
        """CASE WHEN yardstick IS NOT NULL THEN 'judged'
                WHEN n_usable = 0 THEN 'peaks_too_low'
                ELSE 'too_few_days' END AS status""",
        "yardstick",
        "nvl(n_before + n_after, n_usable) AS n_days",
        "drifted",
        "if(drifted, last_before, NULL) AS last_sound_day",
        "if(drifted, first_after, NULL) AS shifted_on",
        "if(drifted, exp(-step), 1) AS correction_factor",
        "score",
    )
