"""Small-area estimation of melanoma statistics for districts and territories.

A district may record three deaths in one year and eight in the next by chance alone. Each area's
estimate is therefore shrunk towards the pooled estimate, more strongly when it has fewer cases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, try_add

from sunledger.models.regression import Z_95
from sunledger.operators.health import (
    RATE_BASE_POPULATION,
    infer_populations,
    get_published_counts,
    get_resident_populations,
)
from sunledger.operators.outcomes import (
    filter_by_cancer_group,
    filter_by_sex,
    filter_by_data_type,
)
from sunledger.workspace import materialize

# Prior standard deviation of an area's yearly growth rate around the pooled growth rate.
GROWTH_PRIOR_STDDEV = 0.01


def compute_crude_rates(district_stats: DataFrame, population: DataFrame) -> DataFrame:
    """Compute melanoma cases and deaths per 100,000 residents by district, year and sex.

    The 95% confidence interval uses Byar's approximation for a Poisson count. Rows with a
    suppressed count or an unknown population are kept with a null rate.
    """
    join_keys = ["district", "year", "sex"]
    counts = (
        filter_by_data_type(filter_by_cancer_group(district_stats))
        .dropna(subset=join_keys)
        .groupBy(*join_keys, "data_type")
        .agg(expr("max(case_count) FILTER (WHERE case_count >= 0) AS case_count"))
    )

    def bound_sql(count: str, z: float) -> str:
        return f"{count} * pow(greatest(1 - 1 / (9 * {count}) + {z}D / (3 * sqrt({count})), 0), 3)"

    rate_factor = f"{RATE_BASE_POPULATION} / population"
    return counts.join(
        get_resident_populations(population), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "data_type",
        "case_count",
        "population",
        f"case_count * {rate_factor} AS rate",
        f"if(case_count = 0, 0, {bound_sql('case_count', -Z_95)}) * {rate_factor} AS rate_low",
        f"{bound_sql('(case_count + 1)', Z_95)} * {rate_factor} AS rate_high",
    )


def _compute_observed_and_expected(
    district_stats: DataFrame, population: DataFrame | None
) -> DataFrame:
    """Compute each district's observed count and its expected count at the pooled rate."""
    yearly = get_published_counts(district_stats, "district").join(
        infer_populations(district_stats), "district", "left"
    )
    if population is not None:
        known_populations = filter_by_sex(
            get_resident_populations(population)
        ).selectExpr("district", "year", "population AS known")
        yearly = yearly.join(known_populations, ["district", "year"], "left")
        yearly = yearly.withColumn("population", coalesce("known", "population"))
    yearly = materialize(yearly.dropna(subset=["published", "population"]))
    pooled_rates = yearly.groupBy("data_type", "year").agg(
        expr("sum(published) / sum(population) AS per_person")
    )
    return (
        yearly.join(pooled_rates, ["data_type", "year"])
        .groupBy("district", "data_type")
        .agg(
            expr("int(count(*)) AS n_years"),
            expr("sum(published) AS observed"),
            expr("sum(per_person * population) AS expected"),
        )
        .filter("expected > 0")
    )


def detect_hotspots(
    district_stats: DataFrame, population: DataFrame | None = None
) -> DataFrame:
    """Estimate each district's observed-to-expected melanoma ``ratio``, with a 95% interval.

    The ratio is an empirical Bayes estimate (Marshall, "Mapping disease and mortality rates using
    empirical Bayes estimators", 1991). A district is a ``hotspot`` if its interval lies above 1.
    Years with a suppressed count are excluded from both observed and expected totals. If
    ``population`` lacks a district-year, it is inferred from the district's counts and rates.
    """
    districts = materialize(_compute_observed_and_expected(district_stats, population))
    # The variance of the true ratios is the observed variance in excess of Poisson noise.
    excess_variance = (
        "(sum(pow(observed - expected, 2) / expected) - count(*)) / sum(expected)"
    )
    prior_variance = districts.groupBy("data_type").agg(
        expr(f"greatest({excess_variance}, 0) AS spread")
    )

    def bound_sql(z: float) -> str:
        # Wilson-Hilferty approximation of a gamma distribution quantile.
        return f"ratio * pow(greatest(1 - doubt / 9 + {z}D * sqrt(doubt) / 3, 0), 3)"

    return (
        districts.join(prior_variance, "data_type")
        .withColumn("ratio", expr("(1 + spread * observed) / (1 + spread * expected)"))
        .withColumn("doubt", expr("spread / (1 + spread * observed)"))
        .selectExpr(
            *districts.columns,
            "ratio",
            f"{bound_sql(-Z_95)} AS ratio_low",
            f"{bound_sql(Z_95)} AS ratio_high",
            f"{bound_sql(-Z_95)} > 1 AS hotspot",
        )
    )


def project_melanoma_counts(
    area_stats: DataFrame,
    horizon_years: int = 3,
    base_years: int = 10,
    min_years: int = 3,
) -> DataFrame:
    """Project each area's melanoma counts beyond its last published year.

    Assumes a constant growth rate, fitted on the last ``base_years``. The 95% prediction interval
    covers both Poisson noise and the uncertainty in the estimated level and growth.
    """
    series_keys = ["level", "area", "data_type"]
    last_year = F.max("year").over(Window.partitionBy(*series_keys))
    fits = materialize(
        get_published_counts(area_stats, "level", "area")
        .filter("published IS NOT NULL")
        .withColumn("last_year", last_year)
        .filter(col("year") > col("last_year") - base_years)
        .groupBy(*series_keys, "last_year")
        .agg(
            expr("count(*) AS n_years"),
            expr("avg(year) AS mid_year"),
            expr("var_pop(year) AS year_spread"),
            expr("sum(published) AS total"),
            # The unpooled growth estimate is rise / evidence, where evidence is its precision.
            expr("count(*) * covar_pop(year, published) AS rise"),
            expr("sum(published) * var_pop(year) AS evidence"),
        )
        .filter(col("n_years") >= min_years)
    )
    pooled_growth = fits.groupBy("level", "data_type").agg(
        expr("nvl(try_divide(sum(rise), sum(evidence)), 0) AS common_growth")
    )
    prior_precision = f"{GROWTH_PRIOR_STDDEV**-2!r}D"
    # Under exponential growth, the mean of the base years slightly exceeds the middle year's level.
    baseline = "total / n_years * exp(-growth * growth * year_spread / 2)"
    relative_variance = f"1 / greatest(total, 1) + pow(year - mid_year, 2) / (evidence + {prior_precision})"
    margin = f"{Z_95}D * sqrt(greatest(projected, 1 / n_years) + pow(projected, 2) * ({relative_variance}))"
    return (
        fits.join(pooled_growth, ["level", "data_type"])
        .withColumn(
            "growth",
            expr(
                f"(rise + {prior_precision} * common_growth) / (evidence + {prior_precision})"
            ),
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_years))))
        .withColumn("year", try_add("last_year", "ahead"))
        .withColumn("projected", expr(f"{baseline} * exp(growth * (year - mid_year))"))
        .selectExpr(
            *series_keys,
            "year",
            "exp(growth) AS yearly_factor",
            "projected",
            f"greatest(projected - {margin}, 0) AS projected_low",
            f"projected + {margin} AS projected_high",
        )
    )
