"""Cancer statistics and their relationship to UV exposure."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.models import small_areas
from sunledger.operators import health, outcomes, readings, register, reports
from sunledger.plans.inputs import Inputs


def melanoma_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank melanoma cases and deaths per territory in 2014 and 2015 by descending count."""
    ranked_df = outcomes.with_count_rank(
        outcomes.filter_by_data_type(Inputs(spark, data_dir).cohort())
    )
    columns = ("data_type", "territory", "year", "case_count", "count_rank")
    return ranked_df.select(*columns).orderBy("data_type", "count_rank")


def avg_uv_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each territory's average UV to its melanoma cases and deaths in 2014 and 2015."""
    inputs = Inputs(spark, data_dir)
    exposure_df = reports.aggregate_by_territory_year(
        inputs.cohort_year_totals(), "avg_uv"
    )
    report_df = outcomes.join_exposure_to_outcomes(
        exposure_df, outcomes.filter_by_data_type(inputs.cohort())
    )
    return outcomes.with_count_rank(report_df)


def outcome_join_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find territory-years that the UV-melanoma join drops, duplicates or leaves without counts."""
    inputs = Inputs(spark, data_dir)
    return outcomes.diagnose_join_gaps(inputs.cohort_year_totals(), inputs.cohort())


def cancer_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statistics whose male and female counts do not sum to the all-persons total."""
    return health.find_total_mismatches(Inputs(spark, data_dir).area_stats())


def mortality_incidence_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per new case for each district and cancer group."""
    return health.compute_mortality_incidence_ratio(
        Inputs(spark, data_dir).district_stats()
    )


def melanoma_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual growth in melanoma rates for each territory and district."""
    return health.fit_rate_trend(Inputs(spark, data_dir).area_stats())


def district_uv_vs_melanoma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join UV exposure to melanoma cases and deaths by district and year."""
    inputs = Inputs(spark, data_dir)
    exposure_df = register.district_exposure(inputs.peaks(), inputs.stations())
    return health.join_melanoma_counts(exposure_df, inputs.district_stats())


def top_mortality_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five districts by melanoma deaths per year, with their maximum UV."""
    inputs = Inputs(spark, data_dir)
    max_uv_df = register.compute_district_max(
        readings.compute_daily_totals(inputs.raw()), inputs.stations()
    )
    return health.get_top_mortality_districts(max_uv_df, inputs.district_stats())


def uv_cancer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate UV exposure with each cancer group's rates at lags of up to three years."""
    inputs = Inputs(spark, data_dir)
    exposure_df = register.district_exposure(inputs.peaks(), inputs.stations())
    return health.correlate_exposure_with_rates(exposure_df, inputs.district_stats())


def district_melanoma_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district melanoma cases and deaths per 100,000, with 95% confidence intervals."""
    inputs = Inputs(spark, data_dir)
    return small_areas.compute_crude_rates(
        inputs.district_stats(), inputs.table("district_population")
    )
