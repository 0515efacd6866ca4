"""Station-level queries: time series, data quality checks and neighbour analysis."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import networks, quality, register, series
from sunledger.plans.inputs import Inputs


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maximum and mean UV, peak time and hours of sunscreen advice per station-day."""
    return series.summarise_station_days(Inputs(spark, data_dir).points())


def daily_uv_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily UV dose per station, comparable across different sampling rates."""
    return series.daily_dose(Inputs(spark, data_dir).points())


def time_to_sunburn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest exposure that burns fair skin, and its start time, per station-day."""
    return series.fastest_burn(Inputs(spark, data_dir).points())


def high_uv_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of UV 8 or more, which is above the highest advice band."""
    return series.find_high_uv_episodes(Inputs(spark, data_dir).points())


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stations to a common hourly grid, filling gaps of up to three hours."""
    return series.hourly_grid(Inputs(spark, data_dir).points())


def extreme_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive days on which a station reached UV 8."""
    return series.find_extreme_streaks(Inputs(spark, data_dir).peaks())


def rolling_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth daily peaks over rolling 7- and 30-day windows and flag station record highs."""
    return series.compute_rolling_peaks(Inputs(spark, data_dir).peaks())


def station_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality issues and coverage per station to show which readings are reliable."""
    return quality.profile_stations(Inputs(spark, data_dir).raw(spread=True))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intraday outages relative to each station's sampling rate."""
    return quality.gaps(Inputs(spark, data_dir).points())


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers far above the adjacent readings, which would distort reported maxima."""
    return quality.detect_spikes(Inputs(spark, data_dir).points())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of two hours or more in which a sensor reported a constant daylight value."""
    return quality.stuck_runs(Inputs(spark, data_dir).points())


def nearest_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unregistered position to the nearest registered station within 2 km."""
    inputs = Inputs(spark, data_dir)
    positions_df = register.count_readings_by_position(inputs.raw())
    return register.match_unregistered_positions(positions_df, inputs.stations())


def neighbour_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily peaks with neighbours within 10 km to detect miscalibration."""
    inputs = Inputs(spark, data_dir)
    return register.compute_neighbour_disagreement(inputs.peaks(), inputs.stations())


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph that links stations up to 10 km apart."""
    return networks.find_station_networks(Inputs(spark, data_dir).stations())
