"""Model the association between melanoma rates and UV exposure across districts.

This is an ecological analysis: it compares districts, not individuals. Any confounder that differs
between high-UV and low-UV districts is attributed to UV exposure.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, mode

from sunledger.functions.solar import clear_sky_uv
from sunledger.models.forecasts import MAX_CLEARNESS
from sunledger.models.regression import Z_95, fit_poisson
from sunledger.operators.health import (
    RATE_BASE_POPULATION,
    infer_populations,
    get_published_counts,
)
from sunledger.operators.outcomes import (
    FEMALES,
    FIRST_YEAR,
    MALES,
    filter_by_cancer_group,
    filter_by_sex,
    filter_by_data_type,
)
from sunledger.operators.readings import STATION_KEY
from sunledger.operators.register import deduplicate_by_position
from sunledger.workspace import materialize, create_small_df

_RATE_TERMS = {
    "intercept": "1",
    "exposure": "avg_peak",
    "year": f"(year - {FIRST_YEAR})",
    "male": "male",
}

# Weight of the prior that shrinks a station's clearness towards the network mean, in units of
# cumulative clear-sky UV (about one week's worth).
_CLEAR_SKY_PRIOR_WEIGHT = 50.0


def estimate_rate_ratios(exposure: DataFrame, district_stats: DataFrame) -> DataFrame:
    """Estimate melanoma rate ratios per unit of exposure, per year and for males versus females.

    Fits one Poisson regression per ``data_type``. The ratios are null if the fit has no unique
    solution.
    """
    rates = (
        filter_by_data_type(filter_by_cancer_group(district_stats))
        .filter(col("sex").isin(MALES, FEMALES) & (col("rate") >= 0))
        .groupBy("data_type", "district", "year", "sex")
        .agg(F.max("rate").alias("rate"))
    )
    examples = rates.join(exposure, ["district", "year"]).selectExpr(
        "data_type",
        "rate",
        "1D AS weight",
        "avg_peak",
        "year",
        f"int(sex = '{MALES}') AS male",
    )
    fits = fit_poisson(materialize(examples), "data_type", list(_RATE_TERMS.values()))
    rows = [
        (
            data_type,
            term,
            fit.n_examples,
            None if fit.weights is None else float(fit.weights[i]),
        )
        for data_type, fit in fits.items()
        for i, term in enumerate(_RATE_TERMS)
    ]
    schema = "data_type string, term string, n_examples bigint, weight double"
    return create_small_df(exposure.sparkSession, rows, schema).selectExpr(
        "data_type", "term", "n_examples", "exp(weight) AS rate_ratio"
    )


def estimate_long_term_exposure(peaks: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each district's territory and estimated annual mean of daily peak UV.

    Most stations record intermittently, so a simple mean would have a seasonal bias. Instead, the
    readings are only used to estimate each station's clearness (measured over clear-sky UV), which
    is then multiplied by the annual clear-sky mean. Stations with few or no readings are shrunk
    towards the network-wide clearness.
    """
    station_totals = materialize(
        peaks.withColumn("clear", clear_sky_uv("lat", "dayofyear(day)"))
        .groupBy(*STATION_KEY)
        .agg(
            expr(f"sum(least(peak, {MAX_CLEARNESS}D * clear)) AS arrived"),
            expr("sum(clear) AS possible"),
        )
        .join(deduplicate_by_position(stations), list(STATION_KEY), "right")
    )
    network_clearness = station_totals.selectExpr(
        "try_divide(sum(arrived), sum(possible))"
    ).first()[0]
    clearness = (
        expr("nvl(arrived, 0)") + lit(network_clearness) * _CLEAR_SKY_PRIOR_WEIGHT
    ) / expr(f"nvl(possible, 0) + {_CLEAR_SKY_PRIOR_WEIGHT}D")
    mid_month_days = expr("explode(sequence(15, 350, 30))")
    return (
        station_totals.filter("district IS NOT NULL")
        .withColumn("day_of_year", mid_month_days)
        .groupBy("district")
        .agg(
            mode("territory", deterministic=True).alias("territory"),
            avg(clearness * clear_sky_uv("lat", "day_of_year")).alias("exposure"),
        )
        .filter("exposure IS NOT NULL")
    )


def _estimate_melanoma_burden(
    exposure: DataFrame, district_stats: DataFrame, territory_stats: DataFrame
) -> DataFrame:
    """Sum each district's melanoma counts across all years, imputing suppressed counts.

    A suppressed count is estimated from the territory's rate for that year.
    """
    territory_rates = (
        filter_by_data_type(filter_by_sex(filter_by_cancer_group(territory_stats)))
        .groupBy("territory", "data_type", "year")
        .agg(expr("max(rate) FILTER (WHERE rate >= 0) AS territory_rate"))
    )
    return (
        get_published_counts(district_stats, "district")
        .join(exposure, "district")
        .join(infer_populations(district_stats), "district", "left")
        .join(territory_rates, ["territory", "data_type", "year"], "left")
        .withColumn(
            "count",
            expr(
                f"nvl(published, territory_rate * population / {RATE_BASE_POPULATION})"
            ),
        )
        .groupBy("district", "territory", "data_type", "exposure", "population")
        .agg(
            expr("int(count(count)) AS n_years"),
            expr("int(count(count) - count(published)) AS n_years_filled"),
            expr("sum(count) AS total_count"),
            expr("sum(published) AS published"),
        )
        .filter("n_years > 0")
    )


def attributable(
    exposure: DataFrame,
    district_stats: DataFrame,
    territory_stats: DataFrame,
    baseline_quantile: float = 0.05,
) -> DataFrame:
    """Estimate each district's UV-attributable cases and deaths, with a 95% confidence interval.

    These are the excess counts relative to the exposure at ``baseline_quantile``. That baseline is
    an observed exposure level, so the result is a lower bound on the total UV-attributable burden.
    The dose-response model is fitted to published counts only, weighting districts by person-years,
    and the interval reflects its uncertainty. Estimates are null if the model cannot be fitted.
    """
    burden = materialize(
        _estimate_melanoma_burden(exposure, district_stats, territory_stats)
    )
    person_years = f"population * (n_years - n_years_filled) / {RATE_BASE_POPULATION}"
    examples = burden.selectExpr("*", f"{person_years} AS weight").filter("weight > 0")
    fits = fit_poisson(
        examples.withColumn("rate", expr("published / weight")),
        "data_type",
        ("1", "exposure"),
    )
    slopes = [
        (data_type, float(fit.weights[1]), float(fit.standard_errors[1]))
        for data_type, fit in fits.items()
        if fit.weights is not None
        and fit.n_examples > 2
        and math.isfinite(fit.standard_errors[1])
    ]
    slopes = create_small_df(
        burden.sparkSession, slopes, "data_type string, slope double, error double"
    )
    baseline = burden.selectExpr(
        f"percentile_approx(exposure, {baseline_quantile})"
    ).first()[0]

    def attributable_fraction_sql(slope: str) -> str:
        return f"-expm1(-({slope}) * greatest(exposure - baseline_exposure, 0))"

    return (
        burden.join(slopes, "data_type", "left")
        .withColumn("baseline_exposure", lit(baseline).cast("double"))
        .selectExpr(
            "district",
            "territory",
            "data_type",
            "exposure",
            "baseline_exposure",
            "n_years",
            "n_years_filled",
            "total_count",
            "exp(slope) AS rate_ratio",
            f"{attributable_fraction_sql('slope')} AS attributable_fraction",
            f"total_count * {attributable_fraction_sql('slope')} AS attributable",
            f"total_count * {attributable_fraction_sql(f'slope - {Z_95}D * error')} AS attributable_low",
            f"total_count * {attributable_fraction_sql(f'slope + {Z_95}D * error')} AS attributable_high",
        )
    )
