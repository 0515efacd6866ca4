"""Prepared input DataFrames shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import messages, outcomes, readings, reports
from sunledger.sources.line_tables import export_csv
from sunledger.sources.schemas import READING_FIELDS, STATISTIC_FIELDS
from sunledger.sources.tables import read_table
from sunledger.sources.topics import subscribe
from sunledger.streaming import replay
from sunledger.workspace import new_temp_path

# Stored messages use the file-based topic layout, so a data directory is a valid topic address.
STORED_TOPIC_FILE = "uv_messages.parquet"


class Inputs:
    """Lazy accessors for the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)

    def table(self, name: str, spread: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, spread)

    def raw(self, spread: bool = False) -> DataFrame:
        return self.table("uv_readings", spread)

    def sites(self) -> DataFrame:
        return self.table("territory_sites")

    def stations(self) -> DataFrame:
        return self.table("stations")

    def totals(self) -> DataFrame:
        """Return daily totals across all stations."""
        return readings.compute_daily_totals(self.raw(), by_station=False)

    def territory_totals(self) -> DataFrame:
        """Return daily totals per station, enriched with territory."""
        return readings.with_territory(
            readings.compute_daily_totals(self.raw()), self.sites()
        )

    def cohort_year_totals(self) -> DataFrame:
        """Return :meth:`territory_totals` for the melanoma cohort years only."""
        totals_df = readings.compute_daily_totals_for_years(
            self.raw(), outcomes.FIRST_YEAR, outcomes.LAST_YEAR
        )
        return readings.with_territory(totals_df, self.sites())

    def points(self, by_day: bool = False) -> DataFrame:
        return readings.points(self.raw(spread=True), by_day)

    def peaks(self) -> DataFrame:
        return readings.compute_daily_peaks(self.raw())

    def territory_stats(self) -> DataFrame:
        return outcomes.parse_statistics(self.table("cancer_stats"))

    def district_stats(self) -> DataFrame:
        return outcomes.parse_statistics(self.table("district_stats"))

    def area_stats(self) -> DataFrame:
        return outcomes.union_area_levels(self.territory_stats(), self.district_stats())

    def cohort(self) -> DataFrame:
        return outcomes.cohort(self.territory_stats())

    def beside_max_uv(self, data_type: str) -> DataFrame:
        """Join the cohort's counts for ``data_type`` to maximum UV on territory and year."""
        exposure_df = reports.aggregate_by_territory_year(
            self.cohort_year_totals(), "max_uv"
        )
        return outcomes.join_exposure_to_outcomes(
            exposure_df, outcomes.filter_by_data_type(self.cohort(), data_type)
        )

    def responses(self) -> DataFrame:
        return self.table("api_responses", spread=True)

    def observations(self) -> DataFrame:
        return messages.decode(self.table("uv_messages"))

    def timed_observations(self) -> DataFrame:
        return self.observations().filter("observed_at IS NOT NULL")

    def topic(self) -> DataFrame:
        """Read the stored messages as a stream."""
        return subscribe(self.spark, self.data_dir, STORED_TOPIC_FILE)

    def replayed_topic(self) -> tuple[str, int]:
        """Write all stored messages, in arrival order, to the default topic in a temp directory.

        Returns the topic address and the files per micro-batch needed for six equal batches.
        """
        address = new_temp_path(self.spark, "replay")
        return address, replay.write_replay_topic(self.table("uv_messages"), address)

    def replay(self) -> DataFrame:
        """Replay the stored messages as a stream of six micro-batches."""
        address, files_per_batch = self.replayed_topic()
        return subscribe(self.spark, address, max_per_batch=files_per_batch)

    def reading_files(self) -> str:
        """Export the delivered readings as CSV and return the output directory."""
        return self._exported("reading_lines", READING_FIELDS)

    def release_files(self) -> str:
        """Export the delivered statistics release as CSV and return the output directory."""
        return self._exported("cancer_lines", STATISTIC_FIELDS)

    def _exported(self, table_name: str, fields: tuple[str, ...]) -> str:
        output_dir = new_temp_path(self.spark, table_name)
        export_csv(self.table(table_name), fields, output_dir)
        return output_dir
