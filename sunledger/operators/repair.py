"""Repair formatting and data entry errors that cause reports to drop or misattribute rows.

Repaired rows keep the raw schema, so every report and analysis can run on them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    lower,
    regexp_replace,
    trim,
    try_element_at,
    upper,
    when,
)

from sunledger.distribution import broadcast_if_small
from sunledger.functions.parsing import number
from sunledger.operators.readings import STATION_KEY
from sunledger.operators.register import (
    MATCH_RADIUS_KM,
    match_unregistered_positions,
    count_readings_by_position,
)
from sunledger.workspace import materialize

# A position with more than this fraction of the nearest station's readings is a separate station.
MAX_MISLOCATED_SHARE = 0.1

# Standard abbreviations of the states and territories.
TERRITORY_ABBREVIATIONS = {
    "ACT": "Australian Capital Territory",
    "NSW": "New South Wales",
    "NT": "Northern Territory",
    "QLD": "Queensland",
    "SA": "South Australia",
    "TAS": "Tasmania",
    "VIC": "Victoria",
    "WA": "Western Australia",
}

_LABEL_COLUMNS = ("data_type", "cancer_group", "sex", "area")


def _replace_full_match(
    col_name: str, marker: str, pattern: str, replacement: str
) -> Column:
    """Replace values that fully match ``pattern``, testing only those that contain ``marker``."""
    replaced = regexp_replace(col_name, rf"^\s*{pattern}\s*\z", replacement)
    return when(col(col_name).contains(marker), replaced).otherwise(col(col_name))


def _apply_repairs(df: DataFrame, repairs: dict[str, Column]) -> DataFrame:
    """Overwrite columns with their repaired values and list the changed ones in ``repaired``."""
    changed_cols = (when(expr != col(name), name) for name, expr in repairs.items())
    return df.withColumns({**repairs, "repaired": concat_ws(" ", *changed_cols)})


def find_position_fixes(
    raw_df: DataFrame, stations: DataFrame, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Map each incorrect position to its registered coordinates, ``true_lat`` and ``true_lon``.

    Handles swapped latitude and longitude, and low-volume positions close to a registered station.
    """
    position_counts = materialize(count_readings_by_position(raw_df))
    register = stations.selectExpr("station_id", "lat AS true_lat", "lon AS true_lon")
    swapped = (
        position_counts.join(stations, list(STATION_KEY), "left_anti")
        .selectExpr(*STATION_KEY, "lon AS true_lat", "lat AS true_lon")
        .join(register, ["true_lat", "true_lon"], "left_semi")
    )
    station_reading_counts = position_counts.selectExpr(
        "lat AS true_lat", "lon AS true_lon", "n_readings AS n_own"
    )
    nearby = (
        match_unregistered_positions(position_counts, stations, radius_km)
        .filter("station_id IS NOT NULL")
        .join(register, "station_id")
        .join(station_reading_counts, ["true_lat", "true_lon"])
        .filter(col("n_readings") <= MAX_MISLOCATED_SHARE * col("n_own"))
        .join(swapped, list(STATION_KEY), "left_anti")
    )
    return swapped.unionByName(nearby.select(swapped.columns))


def repair_readings(raw_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Fix day-first timestamps, decimal commas and incorrect positions. No rows are dropped.

    ``repaired`` is a space-separated list of the columns that changed.
    """
    fixes = find_position_fixes(raw_df, stations).selectExpr(
        "lat AS wrong_lat",
        "lon AS wrong_lon",
        "nullif(true_lat, lat) AS true_lat",
        "nullif(true_lon, lon) AS true_lon",
    )
    join_conditions = [number(axis) == col(f"wrong_{axis}") for axis in STATION_KEY]
    repairs = {
        "ts": _replace_full_match(
            "ts", "/", r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", "$3-$2-$1 $4:00"
        ),
        **{
            axis: F.expr(f"coalesce(string(true_{axis}), {axis})")
            for axis in STATION_KEY
        },
        # A comma followed by three digits may be a thousands separator, so it is left unchanged.
        "uv_index": _replace_full_match("uv_index", ",", r"(-?\d+),(\d\d?)", "$1.$2"),
    }
    joined = raw_df.join(broadcast_if_small(fixes), join_conditions, "left")
    return _apply_repairs(joined, repairs).select(*raw_df.columns, "repaired")


def find_misspellings(area_stats: DataFrame) -> DataFrame:
    """Map each label variant (``written``) in a ``field`` to its most frequent ``spelling``.

    Labels are compared ignoring case and surrounding spaces, and territory abbreviations are
    expanded to full names. Only labels that need correcting are returned.
    """
    stack_args = ", ".join(f"'{field}', {field}" for field in _LABEL_COLUMNS)
    abbreviation_map = create_map(
        *(lit(name) for pair in TERRITORY_ABBREVIATIONS.items() for name in pair)
    )
    full_name = when(
        col("field") == "area", try_element_at(abbreviation_map, upper("tidy"))
    )
    label_counts = materialize(
        area_stats.selectExpr(
            f"stack({len(_LABEL_COLUMNS)}, {stack_args}) AS (field, written)"
        )
        .filter("written IS NOT NULL")
        .groupBy("field", "written")
        .count()
        .withColumn("tidy", trim("written"))
        .withColumn("tidy", coalesce(full_name, "tidy"))
        .withColumn("label", lower("tidy"))
    )
    canonical_spellings = label_counts.groupBy("field", "label").agg(
        F.expr("min(struct(-count, tidy)).tidy AS spelling")
    )
    return (
        label_counts.join(canonical_spellings, ["field", "label"])
        .filter("written != spelling")
        .select("field", "written", "spelling")
    )


def repair_statistics(area_stats: DataFrame) -> DataFrame:
    """Normalize label variants, year ranges like ``2014–15`` and thousands separators.

    Expects raw statistics by area. No rows are dropped, and suppressed values are left unchanged.
    ``repaired`` is a space-separated list of the columns that changed.
    """
    fixes = broadcast_if_small(find_misspellings(area_stats))
    joined = area_stats
    for field in _LABEL_COLUMNS:
        field_fixes = fixes.filter(col("field") == field)
        spelling_lookup = field_fixes.selectExpr(
            f"written AS {field}", f"spelling AS usual_{field}"
        )
        joined = joined.join(spelling_lookup, field, "left")
    has_thousands_separator = r"case_count RLIKE r'^\s*\d{1,3}(,\d{3})+\s*\z'"
    repairs = {
        **{field: coalesce(f"usual_{field}", field) for field in _LABEL_COLUMNS},
        "stat_year": regexp_replace("stat_year", r"^\s*(\d{4})[-–/]\d\d\s*\z", "$1"),
        "case_count": F.expr(
            f"if({has_thousands_separator}, replace(case_count, ',', ''), case_count)"
        ),
    }
    return _apply_repairs(joined, repairs).select(*area_stats.columns, "repaired")
