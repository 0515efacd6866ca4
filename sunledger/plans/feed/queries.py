"""Batch analysis of stored messages and API responses."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import feed, responses
from sunledger.plans.inputs import Inputs


def sql_over_view(
    spark: SparkSession,
    data_dir: str,
    view: str = feed.DEFAULT_VIEW,
    statement: str | None = None,
) -> DataFrame:
    """Run SQL against a view of the observations. By default, return mean UV and its advice."""
    return feed.query_view(Inputs(spark, data_dir).observations(), view, statement)


def advice_shares_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each advice band per city and local date."""
    inputs = Inputs(spark, data_dir)
    return feed.compute_band_shares_by_local_day(
        inputs.timed_observations(), inputs.table("cities")
    )


def late_message_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where advice based on arrival time differs from advice based on event time."""
    return feed.compare_arrival_and_event_time(Inputs(spark, data_dir).observations())


def poller_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a city's poller clock ran ahead, and measure the clock skew."""
    return feed.detect_clock_skew(Inputs(spark, data_dir).timed_observations())


def reported_max_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's API-reported daily maximum with the observed maximum."""
    return feed.compute_reported_max_accuracy(
        Inputs(spark, data_dir).timed_observations()
    )


def api_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed UV API polls by city, hour and failure type."""
    return responses.summarise_poll_health(Inputs(spark, data_dir).responses())
