"""Loading, validating, merging and publishing data."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs import deliveries, publishing
from sunledger.operators import quality, responses
from sunledger.plans.inputs import Inputs
from sunledger.plans.outputs import published
from sunledger.sources import csv_files
from sunledger.workspace import new_temp_path


def scan_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered readings as strings, dropping lines without exactly four fields."""
    return csv_files.read_readings(spark, Inputs(spark, data_dir).reading_files())


def scan_cancer_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered statistics as strings, dropping lines without exactly eight fields."""
    return csv_files.read_statistics(spark, Inputs(spark, data_dir).release_files())


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dated readings, add their territory and write a table partitioned by year."""
    inputs = Inputs(spark, data_dir)
    output_path = new_temp_path(spark, "enriched")
    return deliveries.write_enriched_readings(
        inputs.raw(spread=True), output_path, inputs.sites()
    )


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered lines and return accepted and quarantined counts per file."""
    lines_df = Inputs(spark, data_dir).table("reading_lines")
    return deliveries.validate_deliveries(lines_df, new_temp_path(spark, "validated"))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station and timestamp, counting copies and distinct values."""
    return quality.deduplicate(Inputs(spark, data_dir).raw(spread=True))


def merge_reading_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive, upsert the deliveries and return each reading with its source."""
    inputs = Inputs(spark, data_dir)
    store = deliveries.ReadingStore(spark, new_temp_path(spark, "readings"))
    store.load_archive(inputs.raw(spread=True))
    store.merge_deliveries(inputs.table("reading_lines", spread=True))
    return store.read()


def merge_cancer_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statistics, upsert the new release and flag inserted and updated records."""
    inputs = Inputs(spark, data_dir)
    store = deliveries.StatisticsStore(spark, new_temp_path(spark, "statistics"))
    store.load(inputs.table("cancer_stats"))
    store.merge_release(inputs.table("cancer_lines"))
    return store.read()


def extract_api_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored response's parse outcome, current UV, and daily maximum with its time."""
    parsed_df = responses.extract_fields(Inputs(spark, data_dir).responses())
    return parsed_df.select(
        "response_id",
        "city",
        "requested_at",
        "outcome",
        "uv_index",
        "uv_max_at",
        "uv_max",
    )


def replay_readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic and return the published messages."""
    inputs = Inputs(spark, data_dir)
    address = new_temp_path(spark, "topics")
    publishing.replay_archive(inputs.raw(spread=True), address, sites=inputs.sites())
    return published(spark, address)
