"""UV exposure by territory."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import exposure, readings, register
from sunledger.plans.inputs import Inputs


def uv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up maximum and average UV by territory, year and month, with all subtotals."""
    return exposure.rollup(Inputs(spark, data_dir).territory_totals())


def monthly_uv_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's monthly mean UV with its baseline and with the previous year."""
    return exposure.compute_monthly_anomaly(Inputs(spark, data_dir).territory_totals())


def top_uv_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the highest UV per territory and year."""
    return exposure.get_top_days(Inputs(spark, data_dir).territory_totals())


def day_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-weighted and unweighted mean UV per territory and year.

    The weighting prevents high-volume stations from dominating the mean.
    """
    return exposure.compute_balanced_average(Inputs(spark, data_dir).territory_totals())


def advice_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of archived readings per advice band, with reasons for unknown advice."""
    inputs = Inputs(spark, data_dir)
    return exposure.compute_band_shares(inputs.raw(), inputs.sites())


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate UV by territory, month and hour of day to show when protection is needed."""
    inputs = Inputs(spark, data_dir)
    parsed_df = readings.parse_readings(inputs.raw(spread=True))
    return exposure.compute_diurnal_profile(
        readings.with_territory(parsed_df, inputs.sites())
    )


def approx_uv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daylight UV per territory and year."""
    inputs = Inputs(spark, data_dir)
    return exposure.estimate_daylight_quantiles(
        readings.enrich(inputs.raw(spread=True), inputs.sites())
    )


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-day counts per month, per year and overall."""
    return exposure.estimate_active_stations(
        readings.compute_daily_totals(Inputs(spark, data_dir).raw())
    )


def register_territory_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly UV by registered station territory and compare with the built-in lookup."""
    inputs = Inputs(spark, data_dir)
    daily_totals_df = readings.compute_daily_totals(inputs.raw())
    return register.aggregate_by_registered_territory(
        daily_totals_df, inputs.stations(), inputs.sites()
    )


def uv_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly UV onto a half-degree grid from stations within 50 km of each point."""
    inputs = Inputs(spark, data_dir)
    return register.interpolate_to_grid(inputs.peaks(), inputs.stations())
