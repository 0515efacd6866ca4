"""Yearly and monthly UV reports, built from pre-aggregated totals at any finer grain."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from sunledger.distribution import repeat_rows
from sunledger.operators.readings import merge_totals_aggs, summarise, totals
from sunledger.workspace import materialize_report

# Years covered by the archive. These are always included in the default pivot columns.
ARCHIVE_YEARS = range(2011, 2018)
MONTHS = range(1, 13)

PREVIEW_ROWS = 20


def by_year(report_df: DataFrame) -> DataFrame:
    return report_df.orderBy("year")


def first_rows(
    report_df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows. With ``order_by``, each task keeps only its local top ``n``."""
    return (report_df.orderBy(*order_by) if order_by else report_df).limit(n)


def yearly_max_avg(totals_df: DataFrame) -> DataFrame:
    """Return the maximum and average UV per year across all stations."""
    return summarise(totals_df, "year").select("year", "max_uv", "avg_uv")


def compute_yearly_max(totals_df: DataFrame) -> DataFrame:
    return yearly_max_avg(totals_df).drop("avg_uv")


def aggregate_by_territory_year(
    totals_df: DataFrame, measure: str = "max_uv"
) -> DataFrame:
    """Aggregate one measure, ``max_uv`` or ``avg_uv``, by territory and year."""
    return summarise(totals_df, "territory", "year").select(
        "territory", "year", measure
    )


def compute_monthly_max(totals_df: DataFrame) -> DataFrame:
    return summarise(totals_df, "year", "month").select("year", "month", "max_uv")


def crosstab(long_df: DataFrame, pivot_values: Iterable[int]) -> DataFrame:
    """Pivot ``(row, column, value)`` records from long to wide format. Missing cells are null."""
    row_col, pivot_col, value_col = long_df.columns
    return long_df.groupBy(row_col).pivot(pivot_col, list(pivot_values)).max(value_col)


def get_pivot_years(long_df: DataFrame) -> list[int]:
    """Return the archive years plus any others in the data. Four-digit years bound the collect."""
    return sorted(
        {
            *ARCHIVE_YEARS,
            *(row.year for row in long_df.select("year").distinct().collect()),
        }
    )


def build_territory_crosstab(
    totals_df: DataFrame, measure: str = "max_uv", years: Iterable[int] | None = None
) -> DataFrame:
    """Build a territory-by-year pivot table of one measure.

    If ``years`` is omitted, the pivot columns are inferred from the data. The aggregate is
    materialized first, so the readings are still scanned only once.
    """
    long_df = aggregate_by_territory_year(totals_df, measure)
    if years is None:
        long_df = materialize_report(long_df)
        years = get_pivot_years(long_df)
    return crosstab(long_df, years)


def build_month_crosstab(
    totals_df: DataFrame, months: Iterable[int] = MONTHS
) -> DataFrame:
    """Build a year-by-month pivot table of maximum UV."""
    return crosstab(totals_df.select("year", "month", "max_uv"), months)


def compute_monthly_totals(readings_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate dated readings by key and month, counting ties for the maximum in ``n_at_max``.

    Counting ties during aggregation avoids joining the maxima back to the readings.
    """
    group_cols = (*keys, "year", "month")
    value_totals_df = readings_df.groupBy(*group_cols, "uv_index").agg(*totals())
    return value_totals_df.groupBy(*group_cols).agg(
        *merge_totals_aggs(), max_by("n_values", "uv_index").alias("n_at_max")
    )


def find_peak_months(monthly_df: DataFrame, distinct: bool = False) -> DataFrame:
    """Find the month of each year's maximum in the output of :func:`compute_monthly_totals`.

    Returns one row per reading tied for the maximum, unless ``distinct`` is set.
    """
    peaks_df = (
        monthly_df.withColumn(
            "year_max", F.max("max_uv").over(Window.partitionBy("year"))
        )
        .filter("max_uv = year_max")
        .select("year", "month", "max_uv", "n_at_max")
    )
    return (
        peaks_df.drop("n_at_max").distinct()
        if distinct
        else repeat_rows(peaks_df, "n_at_max")
    )
