"""Parse raw sensor readings (four string columns) into the typed tables used by all analyses.

A *station* is a coordinate pair, compared numerically. Its *points* are its distinct timestamps,
each with the maximum non-negative value recorded. Its *daily peak* is the maximum non-negative
value for a date. *Totals* are partial aggregates (counts, a sum and a maximum) that can be rolled
up to any coarser grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sunledger.distribution import estimate_num_partitions
from sunledger.functions.clock import calendar_parts, utc_day
from sunledger.functions.parsing import (
    clock_time,
    normalize_date_string,
    year_range_prefilter,
    number,
    once,
    reading_date,
)
from sunledger.functions.territory import DEFAULT_TERRITORY, lookup_territory

STATION_KEY = ("lat", "lon")
STATION_DAY_KEY = (*STATION_KEY, "day")
HAS_POSITION_SQL = "lat IS NOT NULL AND lon IS NOT NULL"


def parse_readings(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric columns and add ``day`` and ``read_at``. No rows are dropped.

    Only the columns used downstream are actually parsed.
    """
    parsed_cols = {
        "lat": number("lat"),
        "lon": number("lon"),
        "uv_index": number("uv_index"),
        "day": reading_date("ts"),
        "read_at": clock_time("ts"),
    }
    return raw_df.withColumns({name: once(expr) for name, expr in parsed_cols.items()})


def filter_dated(readings: DataFrame) -> DataFrame:
    """Keep readings that have a date, even if the value is null, and add calendar columns."""
    return readings.filter("day IS NOT NULL").withColumns(calendar_parts("day"))


def with_territory(
    df: DataFrame,
    sites: DataFrame | None = None,
    default: str | None = DEFAULT_TERRITORY,
) -> DataFrame:
    """Add ``territory`` by exact coordinate match, falling back to ``default``.

    ``sites`` has ``territory``, ``lat`` and ``lon``; if omitted, the built-in lookup is used.
    Duplicate positions resolve to the alphabetically first name, so the join cannot fan out.
    """
    if sites is None:
        return df.withColumn(
            "territory", lookup_territory("lat", "lon", default=default)
        )
    lookup = sites.groupBy(*STATION_KEY).agg(F.min("territory").alias("territory"))
    return df.join(lookup, list(STATION_KEY), "left").select(
        *df.columns, coalesce("territory", lit(default)).alias("territory")
    )


def enrich(raw_df: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Return parsed, dated readings with calendar columns and territory. Duplicates are kept."""
    return with_territory(filter_dated(parse_readings(raw_df)), sites).select(
        "ts", "lat", "lon", "uv_index", "year", "month", "day_of_year", "territory"
    )


def totals() -> list[Column]:
    """Return the aggregate expressions that compute totals from ``uv_index``."""
    return [
        F.expr("count(*) AS n_readings"),
        F.expr("count(uv_index) AS n_values"),
        F.expr("sum(uv_index) AS uv_sum"),
        F.expr("max(uv_index) AS max_uv"),
        F.expr("avg(uv_index) AS avg_uv"),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return the aggregate expressions that merge totals. The mean weights readings equally."""
    return [
        F.expr("sum(n_readings) AS n_readings"),
        F.expr("sum(n_values) AS n_values"),
        F.expr("sum(uv_sum) AS uv_sum"),
        F.expr("max(max_uv) AS max_uv"),
        F.expr("try_divide(sum(uv_sum), sum(n_values)) AS avg_uv"),
    ]


def summarise(partial_totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to one row per key."""
    return partial_totals.groupBy(*keys).agg(*merge_totals_aggs())


def compute_daily_totals(
    raw_df: DataFrame, by_station: bool = True, by: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``uv_index`` totals per date, station and any ``by`` keys, with calendar columns.

    Readings are grouped by their raw strings first, so dates and positions are parsed once per
    station and day rather than once per reading. A station whose coordinates are formatted in two
    ways gets two rows per day, which is safe as totals are mergeable. Undated readings are dropped.
    """
    station_cols = STATION_KEY if by_station else ()
    totals_by_raw_key = (
        raw_df.select(
            *station_cols,
            normalize_date_string("ts").alias("day"),
            number("uv_index").alias("uv_index"),
        )
        .groupBy(*station_cols, "day", *by)
        .agg(*totals())
    )
    parsed_cols = {
        "day": reading_date("day"),
        **{name: number(name) for name in station_cols},
    }
    return filter_dated(
        totals_by_raw_key.withColumns(
            {name: once(expr) for name, expr in parsed_cols.items()}
        )
    )


def compute_daily_totals_for_years(
    raw_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute daily totals for a year range, filtering other years at the scan, before parsing."""
    candidates = raw_df.filter(year_range_prefilter("ts", first_year, last_year))
    return compute_daily_totals(candidates).filter(
        col("year").between(first_year, last_year)
    )


def compute_daily_peaks(raw_df: DataFrame) -> DataFrame:
    """Return one row per station and ``day`` with its maximum non-negative value as ``peak``."""
    return (
        compute_daily_totals(raw_df)
        .filter(f"{HAS_POSITION_SQL} AND max_uv >= 0")
        .groupBy(*STATION_DAY_KEY)
        .agg(F.max("max_uv").alias("peak"))
    )


def timed(raw_df: DataFrame) -> DataFrame:
    """Return readings that have a position and a timestamp, as ``lat, lon, read_at, uv_index``."""
    return (
        parse_readings(raw_df)
        .filter(f"{HAS_POSITION_SQL} AND read_at IS NOT NULL")
        .select(*STATION_KEY, "read_at", "uv_index")
    )


def moments(raw_df: DataFrame, by_day: bool = False) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the maximum non-negative value or null.

    Also adds ``day``. Duplicates are combined map-side, before the shuffle. The result has at most
    86,400 rows per station and day, so windows on that key stay small even for skewed stations.

    With ``by_day``, rows are repartitioned by station and day and deduplicated after the shuffle.
    Unless most readings are duplicates, this makes that shuffle and later shuffles and sorts cheaper.
    """
    readings = timed(raw_df)
    dedup_key = [*STATION_KEY, "read_at"]
    max_valid_uv = F.expr("max(if(uv_index >= 0, uv_index, NULL)) AS uv_index")
    if not by_day:
        return (
            readings.groupBy(*dedup_key)
            .agg(max_valid_uv)
            .withColumn("day", utc_day("read_at"))
        )
    partitioned = readings.withColumn("day", utc_day("read_at")).repartition(
        estimate_num_partitions(raw_df), *STATION_DAY_KEY
    )
    return (
        partitioned.groupBy(*dedup_key, "day")
        .agg(max_valid_uv)
        .select(*dedup_key, "uv_index", "day")
    )


def points(raw_df: DataFrame, by_day: bool = False) -> DataFrame:
    """Return the deduplicated readings from :func:`moments` that have a non-null ``uv_index``."""
    return moments(raw_df, by_day).filter("uv_index IS NOT NULL")
