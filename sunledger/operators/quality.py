"""Data quality checks for duplicates, unparseable fields, outages, spikes and stuck sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from sunledger.distribution import (
    MAX_BROADCAST_BYTES,
    repartition_by_key_range,
    join_skewed_lookup,
)
from sunledger.functions.clock import SECONDS_PER_HOUR, seconds_between, utc_day
from sunledger.functions.parsing import normalize_date_string, number, reading_date
from sunledger.operators.readings import (
    HAS_POSITION_SQL,
    STATION_KEY,
    STATION_DAY_KEY,
    timed,
)
from sunledger.operators.series import (
    mask_distant_neighbours,
    station_day_window,
    with_adjacent,
    with_neighbours,
    with_previous,
)
from sunledger.sources.schemas import READING_FIELDS
from sunledger.workspace import materialize

SPIKE_JUMP = 3.0
STUCK_MIN_POINTS = 4
STUCK_MIN_DURATION_S = 2 * SECONDS_PER_HOUR


def deduplicate(raw_df: DataFrame) -> DataFrame:
    """Return the maximum value per station and timestamp, with row and distinct value counts."""
    return (
        timed(raw_df)
        .groupBy(*STATION_KEY, "read_at")
        .agg(
            expr("max(uv_index) AS uv_index"),
            expr("count(*) AS n_copies"),
            expr("count(DISTINCT uv_index) AS n_values"),
        )
    )


def profile_stations(raw_df: DataFrame) -> DataFrame:
    """Profile data quality and coverage per station. Readings with no position share a null key."""
    # Nearly all rows are distinct, so a task that counts duplicates has to hold its entire input.
    distinct_rows = (
        repartition_by_key_range(raw_df, READING_FIELDS)
        .groupBy(*READING_FIELDS)
        .count()
    )
    counts_by_raw_key = (
        distinct_rows.withColumn("uv_index", number("uv_index"))
        .groupBy(*STATION_KEY, normalize_date_string("ts").alias("day"))
        .agg(
            expr("sum(count) AS n_readings"),
            expr("sum(if(uv_index IS NULL, count, 0)) AS n_no_uv"),
            expr("sum(if(uv_index < 0, count, 0)) AS n_negative"),
            expr("sum(count - 1) AS n_repeats"),
        )
    )
    return (
        counts_by_raw_key.withColumns(
            {"lat": number("lat"), "lon": number("lon"), "day": reading_date("day")}
        )
        .groupBy(
            *(
                expr(f"if({HAS_POSITION_SQL}, {axis}, NULL) AS {axis}")
                for axis in STATION_KEY
            )
        )
        .agg(
            expr("sum(n_readings) AS n_readings"),
            expr("sum(if(day IS NULL, n_readings, 0)) AS n_undated"),
            expr("sum(n_no_uv) AS n_no_uv"),
            expr("sum(n_negative) AS n_negative"),
            expr("sum(n_repeats) AS n_repeats"),
            expr("count(DISTINCT day) AS n_days"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        )
    )


def _compute_median_intervals(intervals: DataFrame) -> DataFrame:
    """Compute each station's lower median interval from a histogram of at most 86,400 rows."""
    station_window = Window.partitionBy(*STATION_KEY)
    cumulative_count = F.sum("count").over(station_window.orderBy("step_s"))
    return (
        intervals.groupBy(*STATION_KEY, "step_s")
        .count()
        .withColumn(
            "past_half", 2 * cumulative_count >= F.sum("count").over(station_window)
        )
        .filter("past_half")
        .groupBy(*STATION_KEY)
        .agg(F.min("step_s").alias("usual_step_s"))
    )


def gaps(
    points: DataFrame, factor: float = 3, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Find intraday outages: intervals longer than ``factor`` times the station's median."""
    intervals = with_previous(points).filter("step_s IS NOT NULL")
    intervals = materialize(
        intervals.select(*STATION_DAY_KEY, "before_at", "read_at", "step_s")
    )
    return (
        join_skewed_lookup(
            intervals,
            _compute_median_intervals(intervals),
            STATION_KEY,
            "day",
            max_broadcast_bytes,
        )
        .filter(col("step_s") > factor * col("usual_step_s"))
        .selectExpr(
            *STATION_KEY,
            "before_at AS gap_start",
            "read_at AS gap_end",
            "step_s AS gap_s",
            "usual_step_s",
        )
    )


def _is_spike(threshold: float) -> Column:
    # The unrounded comparison comes first so that most rows short-circuit the slow round() call.
    condition_sql = " AND ".join(
        f"uv_index - {neighbour_col} > {threshold}D AND round(uv_index - {neighbour_col}, 6) > {threshold}D"
        for neighbour_col in ("before_uv", "after_uv")
    )
    return expr(condition_sql)


def detect_spikes(
    points: DataFrame, threshold: float = SPIKE_JUMP, max_gap_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return points that exceed both the previous and next values by more than ``threshold``."""
    return (
        with_neighbours(points, max_gap_s)
        .filter(_is_spike(threshold))
        .select(*STATION_KEY, "read_at", "uv_index", "before_uv", "after_uv")
    )


def _with_runs(adjacent_df: DataFrame) -> DataFrame:
    """Add the start, end and length of each point's run of equal values within its day.

    The lag and lead columns identify run boundaries, so only one more pass in the same sort order
    is needed.
    """

    def is_run_boundary(side: str) -> Column:
        is_same_run = (col(f"{side}_uv") == col("uv_index")) & (
            utc_day(f"{side}_at") == col("day")
        )
        return ~is_same_run.eqNullSafe(True)

    def get_run_start(col_name: str) -> Column:
        cumulative_window = station_day_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.max(when(is_run_boundary("before"), col(col_name))).over(
            cumulative_window
        )

    def get_run_end(col_name: str) -> Column:
        next_run_end = expr(f"lead(closing_{col_name}) IGNORE NULLS").over(
            station_day_window()
        )
        return coalesce(f"closing_{col_name}", next_run_end)

    run_end_cols = {
        f"closing_{c}": when(is_run_boundary("after"), col(c))
        for c in ("read_at", "place")
    }
    return adjacent_df.withColumns(run_end_cols).select(
        *adjacent_df.columns,
        get_run_start("read_at").alias("started_at"),
        get_run_end("read_at").alias("ended_at"),
        (get_run_end("place") - get_run_start("place") + 1)
        .cast("long")
        .alias("n_points"),
    )


def _is_stuck(min_points: int, min_length_s: int) -> Column:
    meets_min_duration = seconds_between("started_at", "ended_at") >= min_length_s
    return meets_min_duration & (col("n_points") >= min_points) & (col("uv_index") > 0)


def stuck_runs(
    points: DataFrame,
    min_points: int = STUCK_MIN_POINTS,
    min_length_s: int = STUCK_MIN_DURATION_S,
) -> DataFrame:
    """Find intraday periods in which a sensor repeatedly reported the same positive value."""
    return (
        _with_runs(with_adjacent(points))
        .filter(
            _is_stuck(min_points, min_length_s) & (col("read_at") == col("started_at"))
        )
        .select(*STATION_KEY, "started_at", "ended_at", "n_points", "uv_index")
    )


def with_faults(points: DataFrame) -> DataFrame:
    """Add each point's neighbours and a ``fault`` column: ``spike``, ``stuck`` or null."""
    runs_df = mask_distant_neighbours(
        _with_runs(with_adjacent(points, SECONDS_PER_HOUR)), SECONDS_PER_HOUR
    )
    fault = when(_is_spike(SPIKE_JUMP), "spike").when(
        _is_stuck(STUCK_MIN_POINTS, STUCK_MIN_DURATION_S), "stuck"
    )
    return runs_df.withColumn("fault", fault).drop(
        "place", "started_at", "ended_at", "n_points"
    )
