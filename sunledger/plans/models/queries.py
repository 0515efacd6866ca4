"""Fitted models and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.models import (
    day_shapes,
    drift,
    forecasts,
    imputation,
    melanoma,
    seasons,
    small_areas,
)
from sunledger.operators import readings, register
from sunledger.plans.inputs import Inputs


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal curve per station to estimate the expected peak for any day of the year."""
    return seasons.fit_seasonal_curves(Inputs(spark, data_dir).peaks())


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly UV trend, controlling for station effects."""
    return seasons.fit_station_and_month_effects(Inputs(spark, data_dir).peaks())


def cluster_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station-days into five clusters by their daily UV profile."""
    return day_shapes.cluster_profiles(
        day_shapes.build_day_profiles(Inputs(spark, data_dir).points())
    )


def forecast_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-day peak from 2016 onwards, training on earlier years."""
    return forecasts.forecast_peaks(Inputs(spark, data_dir).peaks())


def nowcast_city_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city's UV for the next ten minutes, training on the feed's first days."""
    inputs = Inputs(spark, data_dir)
    return forecasts.nowcast(inputs.timed_observations(), inputs.table("cities"))


def impute_missing_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid UV values, along with known values held out for validation."""
    return imputation.impute(readings.moments(Inputs(spark, data_dir).raw(spread=True)))


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect permanent sensor calibration shifts, with their change point and correction factor."""
    inputs = Inputs(spark, data_dir)
    return drift.detect_drift(inputs.peaks(), inputs.stations())


def melanoma_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate district melanoma rate ratios per unit of exposure, per year and for males."""
    inputs = Inputs(spark, data_dir)
    exposure_df = register.district_exposure(inputs.peaks(), inputs.stations())
    return melanoma.estimate_rate_ratios(exposure_df, inputs.district_stats())


def uv_attributable_melanoma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate district melanoma cases and deaths due to long-term UV, with a 95% interval."""
    inputs = Inputs(spark, data_dir)
    exposure_df = melanoma.estimate_long_term_exposure(
        inputs.peaks(), inputs.stations()
    )
    return melanoma.attributable(
        exposure_df, inputs.district_stats(), inputs.territory_stats()
    )


def melanoma_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare district melanoma rates with the baseline and flag those significantly above it."""
    inputs = Inputs(spark, data_dir)
    return small_areas.detect_hotspots(
        inputs.district_stats(), inputs.table("district_population")
    )


def melanoma_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project melanoma cases and deaths per territory and district for the next three years."""
    return small_areas.project_melanoma_counts(Inputs(spark, data_dir).area_stats())
