"""Batch job that builds eight UV and melanoma reports from two CSV inputs.

Readings are scanned once and aggregated by territory and month. All reports use that aggregate.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunledger.operators import outcomes, reports
from sunledger.operators.readings import enrich
from sunledger.sources.csv_files import read_readings, read_statistics, write_report
from sunledger.sources.files import FileSystem
from sunledger.workspace import materialize, materialize_report, create_small_df

PREVIEW_SCHEMA = (
    "preview string, ts string, lat double, lon double, uv_index double, "
    "year int, month int, day_of_year int, territory string, case_count double"
)
REPORT_SCHEMA = (
    "report string, territory string, year int, month int, "
    "max_uv double, avg_uv double, case_count double"
)


@dataclass(frozen=True)
class Report:
    """A report's data with its pivot, sort order and output settings."""

    name: str
    title: str
    rows: DataFrame
    order: tuple[Column | str, ...]
    crosstab_columns: tuple[int, ...] = ()
    saved: bool = True

    def laid_out(self) -> DataFrame:
        if not self.crosstab_columns:
            return self.rows
        return reports.crosstab(self.rows, self.crosstab_columns)

    def first_rows(self) -> DataFrame:
        """Eagerly collect the preview rows and return them as a DataFrame."""
        report_df = self.laid_out()
        preview_df = (
            report_df.orderBy(*self.order) if self.order else report_df
        ).limit(reports.PREVIEW_ROWS)
        return report_df.sparkSession.createDataFrame(
            preview_df.toArrow(), report_df.schema
        )

    def save(self, output_dir: str) -> None:
        write_report(self.laid_out(), f"{output_dir}/{self.name}", self.order)


def cohort_of(raw_statistics: DataFrame) -> DataFrame:
    """Parse and materialize the melanoma statistics for reuse by the previews and reports."""
    return materialize(outcomes.cohort(outcomes.parse_statistics(raw_statistics)))


def build_previews(
    raw_readings_df: DataFrame, cohort_df: DataFrame, sites_df: DataFrame | None = None
) -> list[Report]:
    """Build previews of the reports' source tables: parsed readings, incidence and mortality."""
    sort_order = (outcomes.case_count_desc(), "territory", "year")
    outcome_specs = (
        ("incidence", "New melanoma cases", outcomes.INCIDENCE),
        ("mortality", "Melanoma deaths", outcomes.MORTALITY),
    )
    return [
        Report(
            "readings", "Readings", enrich(raw_readings_df, sites_df), (), saved=False
        ),
        *(
            Report(
                name,
                title,
                outcomes.filter_by_data_type(cohort_df, data_type),
                sort_order,
                saved=False,
            )
            for name, title, data_type in outcome_specs
        ),
    ]


def build_reports(monthly_df: DataFrame, cohort_df: DataFrame) -> list[Report]:
    """Build the eight reports from the totals by territory and month."""
    years = tuple(reports.get_pivot_years(monthly_df))
    yearly_max_df = reports.aggregate_by_territory_year(monthly_df, "max_uv")

    joined_df = materialize(
        outcomes.join_exposure_to_outcomes(yearly_max_df, cohort_df)
    )
    incidence_df = outcomes.filter_by_data_type(joined_df, outcomes.INCIDENCE)
    mortality_df = outcomes.filter_by_data_type(joined_df, outcomes.MORTALITY)
    sort_order = (outcomes.case_count_desc(), "territory")

    return [
        Report(
            "year_summary",
            "Maximum and average UV index by year",
            reports.yearly_max_avg(monthly_df),
            ("year",),
            saved=False,
        ),
        Report(
            "territory_max",
            "Maximum UV index by territory and year",
            yearly_max_df,
            ("territory",),
            years,
        ),
        Report(
            "territory_avg",
            "Average UV index by territory and year",
            reports.aggregate_by_territory_year(monthly_df, "avg_uv"),
            ("territory",),
            years,
        ),
        Report(
            "month_max",
            "Maximum UV index by year and month",
            reports.compute_monthly_max(monthly_df),
            ("year",),
            tuple(reports.MONTHS),
        ),
        Report(
            "peak_month",
            "Month of each year's maximum",
            reports.find_peak_months(monthly_df),
            ("year", "month"),
        ),
        Report(
            "incidence",
            "Maximum UV index and new melanoma cases",
            incidence_df,
            sort_order,
        ),
        Report(
            "mortality",
            "Maximum UV index and melanoma deaths",
            mortality_df,
            sort_order,
        ),
        Report(
            "top_mortality",
            f"Territories with the most melanoma deaths in {outcomes.FIRST_YEAR}",
            outcomes.get_top_territories(mortality_df),
            ("position",),
            saved=False,
        ),
    ]


def run_batch_reports(
    spark: SparkSession,
    readings_path: str,
    statistics_path: str,
    output_dir: str,
    sites_df: DataFrame | None = None,
) -> list[Report]:
    """Print the first rows of three previews and eight reports, and save six to ``output_dir``.

    Raises ``FileExistsError`` before doing any work if ``output_dir`` exists.
    """
    if FileSystem(spark, output_dir).exists(output_dir):
        raise FileExistsError(f"The output folder {output_dir} already exists")
    raw_df = read_readings(spark, readings_path)
    # Most steps are small Spark jobs, so run the independent ones concurrently.
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args) -> Future:
            return pool.submit(inheritable_thread_target(spark)(func), *args)

        cohort_future = submit(cohort_of, read_statistics(spark, statistics_path))
        monthly_future = submit(
            materialize_report,
            reports.compute_monthly_totals(enrich(raw_df, sites_df), "territory"),
        )
        previews = build_previews(raw_df, cohort_future.result(), sites_df)
        preview_futures = [submit(report.first_rows) for report in previews]
        report_list = build_reports(monthly_future.result(), cohort_future.result())
        preview_futures += [submit(report.first_rows) for report in report_list]
        save_futures = [
            submit(report.save, output_dir) for report in report_list if report.saved
        ]
        for report, preview_future in zip((*previews, *report_list), preview_futures):
            print(report.title)
            preview_future.result().show(reports.PREVIEW_ROWS, truncate=False)
        for save_future in save_futures:
            save_future.result()
    return report_list


def union_reports(report_list: list[Report], schema: str = REPORT_SCHEMA) -> DataFrame:
    """Union reports into ``schema``, with the report name first and nulls for missing columns."""
    empty_df = create_small_df(report_list[0].rows.sparkSession, [], schema)
    labeled_dfs = (
        report.rows.withColumn(empty_df.columns[0], lit(report.name))
        for report in report_list
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        labeled_dfs,
        empty_df,
    )
    return union_df.select(empty_df.columns)
