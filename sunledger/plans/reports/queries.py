"""The eight UV and melanoma reports, as individual queries and as a complete job."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs.batch_reports import (
    PREVIEW_SCHEMA,
    build_previews,
    cohort_of,
    run_batch_reports,
    union_reports,
)
from sunledger.jobs.refresh import ReportTables, refresh_reports
from sunledger.operators import outcomes, readings, reports
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import delivered
from sunledger.sources.csv_files import read_readings, read_statistics
from sunledger.workspace import new_temp_path


def batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on the input CSV files and return the union of its reports."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "reports")
    return union_reports(
        run_batch_reports(
            spark,
            inputs.reading_files(),
            inputs.release_files(),
            output_dir,
            inputs.sites(),
        )
    )


def batch_job_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return all rows of the three tables it previews before its reports."""
    inputs = Inputs(spark, data_dir)
    readings_path = inputs.reading_files()
    release_path = inputs.release_files()
    run_batch_reports(
        spark,
        readings_path,
        release_path,
        new_temp_path(spark, "reports"),
        inputs.sites(),
    )
    raw_df = read_readings(spark, readings_path)
    cohort_df = cohort_of(read_statistics(spark, release_path))
    return union_reports(
        build_previews(raw_df, cohort_df, inputs.sites()), PREVIEW_SCHEMA
    )


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new readings and statistics, and return each yearly metric before and after."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "refresh")
    report_tables = ReportTables(spark, f"{output_dir}/tables", inputs.sites())
    report_tables.load(inputs.raw(spread=True), inputs.table("cancer_stats"))
    lines_df = inputs.table("reading_lines", spread=True)
    return refresh_reports(
        report_tables, lines_df, inputs.table("cancer_lines"), f"{output_dir}/update"
    )


def yearly_max_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and average UV index per year across all stations."""
    return reports.by_year(reports.yearly_max_avg(Inputs(spark, data_dir).totals()))


def pivot_max_territory_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the maximum UV index to one row per territory and one column per year."""
    totals_df = Inputs(spark, data_dir).territory_totals()
    return delivered(reports.build_territory_crosstab(totals_df, "max_uv"), "territory")


def pivot_avg_territory_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the average UV index to one row per territory and one column per year."""
    totals_df = Inputs(spark, data_dir).territory_totals()
    return delivered(reports.build_territory_crosstab(totals_df, "avg_uv"), "territory")


def pivot_max_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the maximum UV index to one row per year and one column per month."""
    return delivered(
        reports.build_month_crosstab(Inputs(spark, data_dir).totals()), "year"
    )


def peak_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of every reading that equals its year's maximum."""
    dated_df = readings.filter_dated(
        readings.parse_readings(Inputs(spark, data_dir).raw())
    )
    return delivered(
        reports.find_peak_months(reports.compute_monthly_totals(dated_df)),
        "year",
        "month",
    )


def uv_vs_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each territory's maximum UV with its melanoma incidence for 2014 and 2015."""
    report_df = Inputs(spark, data_dir).beside_max_uv(outcomes.INCIDENCE)
    return delivered(
        outcomes.with_count_rank(report_df), "count_rank", "territory", "year"
    )


def uv_vs_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each territory's maximum UV with its melanoma deaths for 2014 and 2015."""
    report_df = Inputs(spark, data_dir).beside_max_uv(outcomes.MORTALITY)
    return delivered(
        outcomes.with_count_rank(report_df), "count_rank", "territory", "year"
    )


def top_mortality_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five territories by melanoma deaths in 2014, with their maximum UV."""
    return outcomes.get_top_territories(
        Inputs(spark, data_dir).beside_max_uv(outcomes.MORTALITY)
    )
