"""UTC timestamp arithmetic. Spark's built-in datetime functions use the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofyear, expr, month, year

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _utc_day_sql(column: str, offset_min: str = "0") -> str:
    seconds_sql = f"unix_seconds({column}) + {offset_min} * {SECONDS_PER_MINUTE}L"
    return f"date_from_unix_date(int(floor(({seconds_sql}) / {SECONDS_PER_DAY})))"


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(_utc_day_sql(column))


def local_day(column: str, offset_min: str) -> Column:
    """Return the local date of a timestamp at a UTC offset of ``offset_min`` minutes."""
    return expr(_utc_day_sql(column, offset_min))


def hour_of_day(column: str) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return expr(
        f"int(pmod(unix_seconds({column}), {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")


def interval_index(column: str, window_seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of a timestamp's tumbling window."""
    return expr(f"floor(unix_seconds({column}) / {window_seconds})")


def interval_start(column: str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains a timestamp."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({column}) / {window_seconds}) * {window_seconds})"
    )


def iso_millis(column: str) -> Column:
    """Format a timestamp as ``yyyy-mm-ddThh:mm:ss.SSSZ`` in UTC, truncated to milliseconds."""

    def format_field(unit_ms: int, modulus: int, width: int) -> str:
        value_sql = f"pmod(unix_millis({column}), {unit_ms * modulus}) DIV {unit_ms}"
        return f"lpad(string({value_sql}), {width}, '0')"

    return expr(
        f"""concat(string({_utc_day_sql(column)}), 'T', {format_field(3_600_000, 24, 2)},
                   ':', {format_field(60_000, 60, 2)}, ':', {format_field(1_000, 60, 2)},
                   '.', {format_field(1, 1_000, 3)}, 'Z')"""
    )


def calendar_parts(day: str) -> dict[str, Column]:
    """Return the year, month and day of year (1 to 366) of a date, for ``withColumns``."""
    date_col = col(day)
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day_of_year": dayofyear(date_col),
    }
