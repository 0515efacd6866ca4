"""Analyses of cancer statistics by district. Duplicates are resolved by taking the maximum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, when

from sunledger.operators.outcomes import (
    FEMALES,
    INCIDENCE,
    MALES,
    MORTALITY,
    PERSONS,
    filter_by_cancer_group,
    filter_by_sex,
    filter_by_data_type,
)

# Rates are expressed per this many persons.
RATE_BASE_POPULATION = 100_000


def _max_count_where(column: str, value: str) -> Column:
    return F.max(when(col(column) == value, col("case_count")))


def _case_and_death_aggs() -> list[Column]:
    return [
        _max_count_where("data_type", INCIDENCE).alias("cases"),
        _max_count_where("data_type", MORTALITY).alias("deaths"),
    ]


def find_total_mismatches(area_stats: DataFrame) -> DataFrame:
    """Return the groups whose male and female counts do not sum to the all-persons count."""
    keys = ["level", "area", "data_type", "cancer_group", "year"]
    return (
        area_stats.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            *(
                _max_count_where("sex", sex).alias(sex.lower())
                for sex in (MALES, FEMALES, PERSONS)
            )
        )
        .withColumn("difference", expr("persons - males - females"))
        .filter("difference != 0")
    )


def compute_mortality_incidence_ratio(district_stats: DataFrame) -> DataFrame:
    """Compute deaths per new case by district and cancer group, over years with both counts."""
    keys = ["district", "cancer_group"]
    paired_years = (
        filter_by_sex(district_stats)
        .dropna(subset=[*keys, "year"])
        .groupBy(*keys, "year")
        .agg(*_case_and_death_aggs())
        .filter("cases IS NOT NULL AND deaths IS NOT NULL")
    )
    return paired_years.groupBy(*keys).agg(
        expr("int(count(*)) AS n_years"),
        expr("sum(cases) AS cases"),
        expr("sum(deaths) AS deaths"),
        expr("try_divide(sum(deaths), sum(cases)) AS ratio"),
    )


def get_melanoma_counts(district_stats: DataFrame) -> DataFrame:
    """Return all-persons melanoma ``cases`` and ``deaths`` per district and year."""
    return (
        filter_by_sex(filter_by_cancer_group(district_stats))
        .dropna(subset=["district", "year"])
        .groupBy("district", "year")
        .agg(*_case_and_death_aggs())
    )


def get_published_counts(stats: DataFrame, *area_keys: str) -> DataFrame:
    """Return the all-persons melanoma count per area, data type and year; null if suppressed."""
    return (
        filter_by_data_type(filter_by_sex(filter_by_cancer_group(stats)))
        .dropna(subset=[*area_keys, "year"])
        .groupBy(*area_keys, "data_type", "year")
        .agg(expr("max(case_count) FILTER (WHERE case_count >= 0) AS published"))
    )


def infer_populations(district_stats: DataFrame) -> DataFrame:
    """Infer each district's ``population`` from its counts and rates across all cancer groups."""
    return (
        filter_by_sex(district_stats)
        .filter("year IS NOT NULL AND case_count > 0 AND rate > 0")
        .groupBy("district")
        .agg(
            expr(f"{RATE_BASE_POPULATION} * sum(case_count) / sum(rate) AS population")
        )
    )


def get_resident_populations(population: DataFrame) -> DataFrame:
    """Return the non-null, positive ``population`` per district, ``year`` and sex.

    A missing all-persons population falls back to the sum of males and females.
    """

    def population_sql(sex: str) -> str:
        return f"max(population) FILTER (WHERE sex = '{sex}')"

    return (
        population.filter("population > 0")
        .groupBy("district", col("stat_year").alias("year"))
        .agg(
            expr(f"{population_sql(MALES)} AS {MALES}"),
            expr(f"{population_sql(FEMALES)} AS {FEMALES}"),
            expr(
                f"nvl({population_sql(PERSONS)}, {population_sql(MALES)} + {population_sql(FEMALES)}) AS {PERSONS}"
            ),
        )
        .unpivot(["district", "year"], [MALES, FEMALES, PERSONS], "sex", "population")
        .filter("population IS NOT NULL")
    )


def join_melanoma_counts(exposure: DataFrame, district_stats: DataFrame) -> DataFrame:
    """Left-join the melanoma counts to an exposure table on district and year."""
    return exposure.join(
        get_melanoma_counts(district_stats), ["district", "year"], "left"
    )


def get_top_mortality_districts(
    district_max: DataFrame, district_stats: DataFrame, k: int = 5
) -> DataFrame:
    """Return each year's top ``k`` districts by melanoma deaths, among those with readings."""
    deaths = get_melanoma_counts(district_stats).filter("deaths IS NOT NULL")
    rank_window = Window.partitionBy("year").orderBy(desc("deaths"), "district")
    return (
        district_max.join(deaths, ["district", "year"])
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select("year", "position", "district", "deaths", "max_uv")
    )


def fit_rate_trend(area_stats: DataFrame, min_years: int = 5) -> DataFrame:
    """Estimate the yearly growth factor of each area's melanoma rates with a log-linear fit."""
    keys = ["level", "area", "data_type"]
    yearly_rates = (
        filter_by_data_type(filter_by_sex(filter_by_cancer_group(area_stats)))
        .filter("area IS NOT NULL AND year IS NOT NULL AND rate > 0")
        .groupBy(*keys, "year")
        .agg(F.max("rate").alias("rate"))
    )
    return (
        yearly_rates.groupBy(*keys)
        .agg(
            expr("int(count(*)) AS n_years"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
            expr("exp(regr_slope(ln(rate), year)) AS yearly_factor"),
        )
        .filter(col("n_years") >= min_years)
    )


def correlate_exposure_with_rates(
    exposure: DataFrame,
    district_stats: DataFrame,
    max_lag_years: int = 3,
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate districts' mean daily UV peak with cancer rates at lags up to ``max_lag_years``."""
    series_keys = ["data_type", "cancer_group", "sex"]
    rates = (
        district_stats.dropna(subset=[*series_keys, "district", "year"])
        .groupBy(*series_keys, "district", "year")
        .agg(F.max("rate").alias("rate"))
        .filter("rate IS NOT NULL")
    )
    lagged = exposure.withColumn(
        "lag_years", expr(f"explode(sequence(0, {max_lag_years}))")
    )
    lagged = lagged.selectExpr(
        "district", "year + lag_years AS year", "lag_years", "avg_peak"
    )
    both_vary = "min(avg_peak) < max(avg_peak) AND min(rate) < max(rate)"
    pearson = (
        "try_divide(covar_pop(rate, avg_peak), stddev_pop(rate) * stddev_pop(avg_peak))"
    )
    # Force a sort-merge join: both sides grow with the number of districts, and the statistics
    # compress so well that Spark's file-size estimate would lead it to broadcast millions of rows.
    return (
        lagged.join(rates.hint("merge"), ["district", "year"])
        .groupBy(*series_keys, "lag_years")
        .agg(
            expr("count(*) AS n_pairs"),
            expr(f"if({both_vary}, {pearson}, NULL) AS correlation"),
            expr(f"if({both_vary}, regr_slope(rate, avg_peak), NULL) AS slope"),
        )
        .filter(col("n_pairs") >= min_pairs)
    )
