"""Queries that repair malformed records and correct sensor errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from sunledger.functions.clock import utc_day
from sunledger.models.drift import detect_drift
from sunledger.operators import cleaning, outcomes, readings, repair
from sunledger.plans.inputs import Inputs


def repair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readings after fixing day-first timestamps, decimal commas and bad coordinates."""
    inputs = Inputs(spark, data_dir)
    repaired_df = readings.parse_readings(
        repair.repair_readings(inputs.raw(spread=True), inputs.stations())
    )
    return repaired_df.select(
        *readings.STATION_DAY_KEY, "read_at", "uv_index", "repaired"
    )


def repair_cancer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all cancer statistics after normalising labels, years and thousands separators."""
    inputs = Inputs(spark, data_dir)
    raw_df = outcomes.union_area_levels(
        inputs.table("cancer_stats"), inputs.table("district_stats")
    )
    repaired_df = outcomes.parse_statistics(repair.repair_statistics(raw_df))
    dimension_cols = ("level", "area", "data_type", "cancer_group", "year", "sex")
    return repaired_df.select(*dimension_cols, "case_count", "rate", "repaired")


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate over spikes, remove stuck values and correct calibration drift in all points."""
    inputs = Inputs(spark, data_dir)
    drift_df = detect_drift(inputs.peaks(), inputs.stations())
    return cleaning.clean(inputs.points(by_day=True), drift_df)


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's yearly maximum and average UV before and after cleaning."""
    cleaned_df = cleaned_readings(spark, data_dir).withColumn(
        "year", year(utc_day("read_at"))
    )
    enriched_df = readings.with_territory(cleaned_df, Inputs(spark, data_dir).sites())
    return cleaning.summarise_cleaning_effect(enriched_df, "territory", "year")
