"""Per-station UV time series operations on points and daily peaks.

Windows over points are partitioned by station and day, plus any overlap margin. This limits skew:
a station that accounts for a large share of the archive is still spread across many tasks.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    unix_date,
    when,
)

from sunledger.functions.advice import (
    EXTREME_UV_THRESHOLD,
    FAIR_SKIN_TYPE,
    SUNSCREEN_UV_THRESHOLD,
    burning_dose,
)
from sunledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
)
from sunledger.operators.readings import STATION_KEY, STATION_DAY_KEY


def station_day_window() -> WindowSpec:
    """Return a window partitioned by station and day, ordered by reading time."""
    return Window.partitionBy("day", *STATION_KEY).orderBy("read_at")


def with_previous(points: DataFrame) -> DataFrame:
    """Add the time and value of the previous point on the same day, and the elapsed ``step_s``."""
    window = station_day_window()
    return points.withColumns(
        {
            "before_at": lag("read_at").over(window),
            "before_uv": lag("uv_index").over(window),
        }
    ).withColumn("step_s", seconds_between("before_at", "read_at"))


def with_adjacent(points: DataFrame, margin_s: int = 0) -> DataFrame:
    """Add the time and value of the previous and next points, and a row number, ``place``.

    The window covers the same day plus ``margin_s`` seconds on either side. Points near midnight
    are replicated into the adjacent day's partition, and the copies are dropped afterwards.
    """
    first_day, last_day = (
        f"int(floor((unix_seconds(read_at) {op} {margin_s}) / {SECONDS_PER_DAY}))"
        for op in "-+"
    )
    replicated_df = points.selectExpr(
        *STATION_KEY,
        "read_at",
        "uv_index",
        f"explode(sequence({first_day}, {last_day})) AS day_number",
    ).selectExpr(
        *STATION_KEY, "read_at", "uv_index", "date_from_unix_date(day_number) AS day"
    )

    window = station_day_window()
    offset_fns = {"before": lag, "after": lead}
    neighbour_cols = {
        f"{prefix}_{suffix}": offset_fn(source_col).over(window)
        for prefix, offset_fn in offset_fns.items()
        for suffix, source_col in (("at", "read_at"), ("uv", "uv_index"))
    }
    windowed_df = replicated_df.withColumns(
        {**neighbour_cols, "place": row_number().over(window)}
    )
    is_original = f"unix_date(day) = floor(unix_seconds(read_at) / {SECONDS_PER_DAY})"
    return windowed_df.filter(is_original).select(
        *STATION_DAY_KEY, "read_at", "uv_index", *neighbour_cols, "place"
    )


def mask_distant_neighbours(adjacent_df: DataFrame, max_gap_s: int) -> DataFrame:
    """Null out the time and value of neighbours more than ``max_gap_s`` seconds away."""
    return adjacent_df.withColumns(
        {
            f"{prefix}_{suffix}": when(
                F.abs(seconds_between(f"{prefix}_at", "read_at")) <= max_gap_s,
                col(f"{prefix}_{suffix}"),
            )
            for prefix in ("before", "after")
            for suffix in ("at", "uv")
        }
    )


def with_neighbours(points: DataFrame, max_gap_s: int) -> DataFrame:
    """Add the time and value of the previous and next points, including across midnight.

    Neighbours more than ``max_gap_s`` seconds away are set to null.
    """
    return mask_distant_neighbours(with_adjacent(points, max_gap_s), max_gap_s).drop(
        "place"
    )


def summarise_station_days(
    points: DataFrame, sunscreen_threshold: float = SUNSCREEN_UV_THRESHOLD
) -> DataFrame:
    """Return the maximum and mean UV, peak time and sunscreen advice period per station-day."""
    advised_at = when(col("uv_index") > sunscreen_threshold, col("read_at"))
    return points.groupBy(*STATION_DAY_KEY).agg(
        expr("count(*) AS n_points"),
        expr("max(uv_index) AS max_uv"),
        expr("avg(uv_index) AS avg_uv"),
        expr("min(struct(-uv_index, read_at)).read_at AS peak_at"),
        F.min(advised_at).alias("sunscreen_from"),
        F.max(advised_at).alias("sunscreen_until"),
    )


def _with_spans(points: DataFrame, max_gap_s: int) -> DataFrame:
    """Add ``span_s`` since the previous point, and its trapezoidal ``area`` in UV-index seconds.

    Both are 0 for the first point of a day and after a gap longer than ``max_gap_s``.
    """
    return (
        with_previous(points)
        .withColumn("span_s", expr(f"if(step_s <= {max_gap_s}, step_s, 0)"))
        .withColumn(
            "area", expr("if(span_s > 0, (before_uv + uv_index) / 2 * span_s, 0)")
        )
    )


def daily_dose(points: DataFrame, max_gap_s: int = SECONDS_PER_HOUR) -> DataFrame:
    """Integrate UV per station-day, in UV-index hours, skipping gaps longer than ``max_gap_s``."""
    return (
        _with_spans(points, max_gap_s)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            expr("sum(span_s) AS covered_s"),
            expr(f"sum(area) / {SECONDS_PER_HOUR} AS dose"),
        )
    )


def fastest_burn(
    points: DataFrame,
    skin_type: int = FAIR_SKIN_TYPE,
    max_gap_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find the shortest exposure that burns unprotected skin, for each station-day that has one.

    Each point is a candidate start, with a target of its cumulative dose plus the burn dose.
    Sorting targets and points together by dose finds the span that reaches each target without
    a self-join.
    """
    # Scale doses to whole thousandths so that sums are exact and floating-point error cannot
    # affect whether a target is reached.
    scaled_burn_dose = round(burning_dose(skin_type) * SECONDS_PER_HOUR * 1_000)
    dose_levels_df = (
        _with_spans(points, max_gap_s)
        .withColumn("gain", expr("rint(area * 1000)"))
        .withColumn("level", F.sum("gain").over(station_day_window()))
        .selectExpr(
            *STATION_DAY_KEY,
            "read_at",
            f"""stack(2, level + {scaled_burn_dose}, NULL,
                         level, struct(level, gain, span_s, read_at)) AS (level, span)""",
        )
        .filter("span IS NULL OR span.gain > 0")
    )
    # Sort targets first on ties, so that lead() picks up a span that reaches the target exactly.
    dose_window = Window.partitionBy(*STATION_DAY_KEY).orderBy(
        "level", col("span").isNotNull()
    )
    overshoot_s = "try_divide(span.level - level, span.gain) * span.span_s"
    return (
        dose_levels_df.withColumn("is_goal", col("span").isNull())
        .withColumn("span", expr("lead(span) IGNORE NULLS").over(dose_window))
        .filter("is_goal AND span IS NOT NULL")
        .withColumn(
            "stay_s", seconds_between("read_at", "span.read_at") - expr(overshoot_s)
        )
        .groupBy(*STATION_DAY_KEY)
        .agg(expr("min(struct(rint(stay_s), read_at, stay_s)) AS best"))
        .selectExpr(
            *STATION_DAY_KEY,
            "best.read_at AS starts_at",
            f"best.stay_s / {SECONDS_PER_MINUTE} AS minutes",
        )
    )


def find_high_uv_episodes(
    points: DataFrame,
    threshold: float = EXTREME_UV_THRESHOLD,
    max_gap_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Find continuous periods in which a station measured UV at or above ``threshold``.

    Points are first sessionized within each day. Only segments that cross midnight, at most two
    per day, are then merged per station.
    """
    high_uv_df = (
        with_neighbours(points, max_gap_s)
        .filter(col("uv_index") >= threshold)
        .selectExpr(
            *STATION_DAY_KEY,
            "read_at",
            "uv_index",
            f"coalesce(before_uv < {threshold}D, true) AS opens",
            f"coalesce(after_uv < {threshold}D, true) AS closes",
        )
    )
    segments_df = (
        high_uv_df.withColumn("piece", count_if("opens").over(station_day_window()))
        .groupBy(*STATION_DAY_KEY, "piece")
        .agg(
            expr("min(read_at) AS started_at"),
            expr("max(read_at) AS ended_at"),
            expr("count(*) AS n_points"),
            expr("max(uv_index) AS max_uv"),
            expr("bool_or(opens) AS opens"),
            expr(
                "if(bool_or(opens) AND bool_or(closes), min(read_at), NULL) AS whole_from"
            ),
        )
    )
    merge_window = Window.partitionBy(*STATION_KEY, "whole_from").orderBy("started_at")
    return (
        segments_df.withColumn("episode", count_if("opens").over(merge_window))
        .groupBy(*STATION_KEY, "whole_from", "episode")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(n_points) AS n_points"),
            expr("max(max_uv) AS max_uv"),
        )
        .drop("whole_from", "episode")
    )


def hourly_grid(points: DataFrame, max_gap_s: int = 3 * SECONDS_PER_HOUR) -> DataFrame:
    """Resample each station's UV hourly, interpolating linearly over gaps up to ``max_gap_s``."""
    spans_df = with_neighbours(points, max_gap_s).selectExpr(
        *STATION_KEY,
        "before_uv",
        "uv_index",
        "coalesce(unix_seconds(before_at), unix_seconds(read_at) - 1) AS from_s",
        "unix_seconds(read_at) AS to_s",
    )
    # Each point emits one row per hour boundary in the interval (from_s, to_s].
    first_hour = f"floor(from_s / {SECONDS_PER_HOUR}) + 1"
    last_hour = f"floor(to_s / {SECONDS_PER_HOUR})"
    interpolated_uv = (
        "before_uv + (uv_index - before_uv) * (hour_s - from_s) / (to_s - from_s)"
    )
    return (
        spans_df.filter(f"{first_hour} <= {last_hour}")
        .withColumn("hour", expr(f"explode(sequence({first_hour}, {last_hour}))"))
        .withColumn("hour_s", col("hour") * SECONDS_PER_HOUR)
        .selectExpr(
            *STATION_KEY,
            "timestamp_seconds(hour_s) AS hour_at",
            f"if(hour_s = to_s, uv_index, {interpolated_uv}) AS uv_index",
            "hour_s != to_s AS interpolated",
        )
    )


def station_history_window() -> WindowSpec:
    """Return a per-station window ordered by epoch day, for range frames in calendar days."""
    return Window.partitionBy(*STATION_KEY).orderBy(unix_date("day"))


def find_extreme_streaks(
    peaks_df: DataFrame, threshold: float = EXTREME_UV_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive days on which a station's peak reached ``threshold``."""
    # Gaps and islands: date minus row number is constant within a streak, so it serves as an ID.
    streak_id = unix_date("day") - row_number().over(station_history_window())
    return (
        peaks_df.filter(col("peak") >= threshold)
        .withColumn("spell", streak_id)
        .groupBy(*STATION_KEY, "spell")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("int(count(*)) AS n_days"),
            expr("max(peak) AS max_uv"),
            expr("avg(peak) AS avg_peak"),
        )
        .filter(col("n_days") >= min_days)
        .drop("spell")
    )


def compute_rolling_peaks(peaks_df: DataFrame) -> DataFrame:
    """Return daily peaks with 7-day and 30-day rolling means and a flag for new station highs."""
    window = station_history_window()
    window_7d = window.rangeBetween(-6, 0)
    window_30d = window.rangeBetween(-29, 0)
    previous_max = F.max("peak").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return peaks_df.select(
        *STATION_DAY_KEY,
        col("peak").alias("max_uv"),
        avg("peak").over(window_7d).alias("avg_7d"),
        avg("peak").over(window_30d).alias("avg_30d"),
        count("*").over(window_30d).cast("int").alias("n_days_30d"),
        coalesce(col("peak") > previous_max, lit(True)).alias("is_record"),
    )
