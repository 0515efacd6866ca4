"""Incremental aggregation of the sensor archive as new files arrive."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators.readings import compute_daily_totals, summarise, with_territory
from sunledger.streaming.summary import StreamingSummary


class MonthlySummary(StreamingSummary):
    """Totals per territory and month, aggregated from a stream of raw readings.

    The yearly and monthly reports accept the stored aggregates in place of raw readings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sites: DataFrame | None = None
    ):
        super().__init__(spark, folder)
        self.sites = sites

    def summarise(self, batch: DataFrame) -> DataFrame:
        return self.combine(with_territory(compute_daily_totals(batch), self.sites))

    def combine(self, df: DataFrame) -> DataFrame:
        return summarise(df, "territory", "year", "month")

    def present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.drop("uv_sum")
