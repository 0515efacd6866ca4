"""Individual steps of the reports and the live job, exposed as standalone queries.

Use these to inspect intermediate results when debugging a report.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from sunledger.functions.advice import advice
from sunledger.functions.clock import calendar_parts as parts_of
from sunledger.functions.clock import iso_millis
from sunledger.functions.parsing import number
from sunledger.operators import feed, messages, outcomes, readings, reports, responses
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import delivered, published
from sunledger.sources import csv_files, topics
from sunledger.streaming import sinks
from sunledger.streaming.advice import batch_advice, print_batches
from sunledger.workspace import new_temp_path

_STATISTIC_COLUMNS = (
    "level",
    "area",
    "data_type",
    "cancer_group",
    "year",
    "sex",
    "case_count",
)


def _load_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.parse_readings(Inputs(spark, data_dir).raw(spread=True))


def _load_area_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.cohort(Inputs(spark, data_dir).area_stats())


def _run_per_batch(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    output_dir = new_temp_path(spark, "batches")
    sinks.await_queries(
        sinks.write_each_batch(Inputs(spark, data_dir).replay(), transform, output_dir)
    )
    return sinks.read_appended(spark, output_dir)


def scan_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one column of the CSV readings. Rows are still validated against the full schema."""
    return csv_files.read_readings(
        spark, Inputs(spark, data_dir).reading_files()
    ).select("ts")


def delimited_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly maxima to a single pipe-delimited file and read it back."""
    return delivered(
        reports.compute_monthly_max(Inputs(spark, data_dir).totals()), "year", "month"
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each reading's year, month and day of year, or null if it has no date."""
    date_parts = parts_of("day")
    return (
        _load_typed_readings(spark, data_dir)
        .withColumns(date_parts)
        .select("ts", *date_parts)
    )


def lenient_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's raw UV string and its numeric value, or null if it is not numeric."""
    raw_df = Inputs(spark, data_dir).raw()
    return raw_df.select(
        col("uv_index").alias("uv_text"), number("uv_index").alias("uv_index")
    )


def territory_from_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reading's coordinates to a territory using the built-in lookup."""
    return readings.with_territory(
        _load_typed_readings(spark, data_dir).select(*readings.STATION_KEY)
    )


def filter_valid_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with a valid date, including those with a null UV value."""
    return readings.filter_dated(_load_typed_readings(spark, data_dir)).select(
        "ts", "lat", "lon", "uv_index", "year"
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top twenty typed readings by UV index."""
    inputs = Inputs(spark, data_dir)
    enriched_df = readings.enrich(inputs.raw(spread=True), inputs.sites())
    return reports.first_rows(
        enriched_df, order_by=(desc("uv_index"), "ts", "lat", "lon")
    )


def yearly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum UV index per year."""
    return reports.compute_yearly_max(Inputs(spark, data_dir).totals())


def territory_year_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum UV index per territory and year."""
    return reports.aggregate_by_territory_year(
        Inputs(spark, data_dir).territory_totals()
    )


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the monthly maxima by year, ascending."""
    return reports.by_year(
        reports.compute_monthly_max(Inputs(spark, data_dir).totals())
    )


def filter_cancer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the territory and district statistics to melanoma."""
    return outcomes.filter_by_cancer_group(Inputs(spark, data_dir).area_stats()).select(
        *_STATISTIC_COLUMNS
    )


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the territory and district statistics to 2014 and 2015."""
    return outcomes.filter_by_year_range(Inputs(spark, data_dir).area_stats()).select(
        *_STATISTIC_COLUMNS
    )


def filter_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the territory and district statistics to the rows for both sexes combined."""
    return outcomes.filter_by_sex(Inputs(spark, data_dir).area_stats()).select(
        *_STATISTIC_COLUMNS
    )


def project_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three cohort filters and select the area, year, count and data type."""
    return _load_area_cohort(spark, data_dir)


def cohort_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's incidence rows, sorted by count descending."""
    return outcomes.sort_by_count(
        outcomes.filter_by_data_type(
            _load_area_cohort(spark, data_dir), outcomes.INCIDENCE
        )
    )


def cohort_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's mortality rows, sorted by count descending."""
    return outcomes.sort_by_count(
        outcomes.filter_by_data_type(
            _load_area_cohort(spark, data_dir), outcomes.MORTALITY
        )
    )


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all statistics by numeric count, descending with nulls last."""
    return outcomes.sort_by_count(
        Inputs(spark, data_dir).area_stats().select(*_STATISTIC_COLUMNS)
    )


def filter_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the report of maximum UV and melanoma deaths to 2014."""
    return outcomes.filter_by_year(
        Inputs(spark, data_dir).beside_max_uv(outcomes.MORTALITY)
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five observation fields of every decodable message."""
    return Inputs(spark, data_dir).observations().select(*messages.OBSERVATION_FIELDS)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode the observations as messages in the plain format."""
    encoded_df = messages.encode_observations(
        Inputs(spark, data_dir).timed_observations()
    )
    return encoded_df.select("msg_partition", "msg_offset", "msg_key", "msg_value")


def format_event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request timestamp as a message key."""
    responses_df = Inputs(spark, data_dir).table("api_responses")
    return responses_df.select(
        "response_id", iso_millis("requested_at").alias("msg_key")
    )


def global_avg_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean UV index across all observations."""
    return feed.compute_overall_average(Inputs(spark, data_dir).observations())


def uv_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each individual observation's UV index to its advice."""
    observations_df = Inputs(spark, data_dir).observations()
    return observations_df.select(
        "msg_partition", "msg_offset", "uv_index", advice("uv_index").alias("advice")
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored responses in one batch write and return the published keys and values."""
    address = new_temp_path(spark, "topics")
    topics.publish(responses.to_messages(Inputs(spark, data_dir).responses()), address)
    return published(spark, address).select("response_id", "msg_key", "msg_value")


def stream_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and append its raw records to a table."""
    output_dir = new_temp_path(spark, "records")
    sinks.await_queries(
        sinks.append_to_table(Inputs(spark, data_dir).topic(), output_dir)
    )
    return sinks.read_appended(spark, output_dir)


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per city by running a batch query on each micro-batch independently."""
    return _run_per_batch(
        spark,
        data_dir,
        lambda batch_df: messages.decode(batch_df).groupBy("city").count(),
    )


def stream_batch_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean UV and advice for each micro-batch."""
    return _run_per_batch(spark, data_dir, batch_advice)


def stream_console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch's time, first observations and advice, and return the advice."""
    output_dir = new_temp_path(spark, "console")
    sinks.await_queries(print_batches(Inputs(spark, data_dir).replay(), output_dir))
    return sinks.read_appended(spark, output_dir)
