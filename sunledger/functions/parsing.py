"""Lenient parsers for string fields: invalid values become null instead of failing the job.

Each parser takes a column name or any SQL expression that evaluates to a string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Spark's casts validate date and time values, but accept many more formats than this one.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how many downstream filters and joins use it.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    which nearly doubles the parsing cost. Spark does not inline partition-dependent expressions,
    so this wraps the value in an always-true condition on the partition id.
    """
    return when(expr("spark_partition_id() >= 0"), value)


def finite_or_null_sql(expression: str) -> str:
    """Return SQL that replaces NaN and infinite doubles with null."""
    # x % infinity is x when x is finite and NaN otherwise. Unlike a conditional, it uses x once.
    return f"nanvl({expression} % double('inf'), NULL)"


def number(column: str) -> Column:
    """Parse decimal or scientific notation as a finite double. ``NaN`` and ``3,20`` become null."""
    # Letters sort after digits. The cast would also reject them, but through a slow exception.
    is_non_numeric = f"{column} >= ':'"
    # The cast would accept Java literals such as 1.5d, 2f and 0x1p3.
    is_java_literal = " OR ".join(
        f"contains({column}, '{letter}')" for letter in "dDfFxX"
    )
    value_sql = finite_or_null_sql(f"try_cast({column} AS double)")
    return expr(f"if({is_non_numeric} OR {is_java_literal}, NULL, {value_sql})")


def whole_number(column: str) -> Column:
    """Parse digits as an integer, ignoring padding. ``2014.0`` and ``+2014`` become null."""
    return expr(rf"if({column} RLIKE r'^\s*\d+\s*\z', try_cast({column} AS int), NULL)")


def normalize_date_string(column: str) -> Column:
    """Truncate standard timestamp strings to their date prefix, preserving :func:`reading_date`."""
    is_standard_format = f"{column} >= '!' AND substring({column}, 11, 1) IN (' ', 'T')"
    return expr(f"if({is_standard_format}, substring({column}, 1, 11), {column})")


def year_range_prefilter(column: str, first_year: int, last_year: int) -> Column:
    """Match timestamp strings in the inclusive year range, plus left-padded ones from any year.

    It uses only string comparisons, so it can be pushed down to skip Parquet row groups.
    """
    return expr(
        f"({column} >= '{first_year:04d}' AND {column} < '{last_year:04d}.') OR {column} < '!'"
    )


def reading_date(column: str) -> Column:
    """Parse a valid leading ``yyyy-mm-dd`` from a sensor timestamp, alone or before a space or T.

    No time zone conversion is applied, so ``2014-12-31T23:30:00-05:00`` stays in 2014.
    """
    return expr(
        rf"if({column} RLIKE r'^\s*{_DATE_PATTERN}(?:[ T]|\s*\z)', try_cast({column} AS date), NULL)"
    )


def clock_time(column: str) -> Column:
    """Parse a sensor's local wall-clock time to the second, treating it as UTC.

    Fractional seconds and zone offsets are ignored. A timestamp without seconds becomes null.
    """
    timestamp_sql = (
        rf"regexp_extract({column}, r'^\s*({_DATE_PATTERN}[ T]\d\d:\d\d:\d\d)')"
    )
    # timestamp_ntz converts to epoch seconds as if it were UTC, avoiding a per-row zone lookup.
    return expr(
        f"timestamp_seconds(unix_timestamp(try_cast({timestamp_sql} AS timestamp_ntz)))"
    )


def feed_time(column: str) -> Column:
    """Parse a live feed timestamp in the format ``yyyy-mm-ddThh:mm[:ss[.SSS]]Z``."""
    with_seconds = (
        f"if(octet_length({column}) = 17, replace({column}, 'Z', ':00Z'), {column})"
    )
    return expr(
        rf"""if({column} RLIKE r'^{_DATE_PATTERN}T\d\d:\d\d(?::\d\d(?:\.\d{{3}})?)?Z\z',
                try_cast({with_seconds} AS timestamp_ltz),
                NULL)"""
    )
