"""Models of seasonality and station effects in daily UV peaks."""

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, broadcast, expr, from_json, lit

from sunledger.functions.solar import DAYS_PER_YEAR
from sunledger.operators.readings import STATION_KEY
from sunledger.workspace import materialize, create_small_df

_MEAN_RESIDUAL_TOLERANCE = 1e-9
# In exact arithmetic, conjugate gradient would need at most one iteration per month.
_MAX_ITERATIONS_PER_MONTH = 10


def fit_seasonal_curves(peaks: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit ``level + cos_term * cos(w) + sin_term * sin(w)`` to each station's daily peaks.

    ``w`` is the day of the year as an angle. Stations with data in fewer than ``min_months``
    calendar months are excluded, since their fit would be unreliable.
    """
    angle = f"2 * pi() * dayofyear(day) / {DAYS_PER_YEAR}D"
    station_window = Window.partitionBy(*STATION_KEY)
    agg_exprs = {
        "n_months": "bit_or(shiftleft(1, month(day)))",
        **{f"mean_{x}": f"avg({x})" for x in "csy"},
        **{
            f"{a}{b}": f"covar_pop({a}, {b})" for a, b in ("cc", "cs", "ss", "cy", "sy")
        },
    }
    fitted = (
        peaks.selectExpr(
            *STATION_KEY, "day", f"cos({angle}) AS c", f"sin({angle}) AS s", "peak AS y"
        )
        .withColumns(
            {
                name: expr(agg_sql).over(station_window)
                for name, agg_sql in agg_exprs.items()
            }
        )
        .filter(bit_count("n_months") >= min_months)
        .selectExpr(
            "*",
            "try_divide(cy * ss - sy * cs, cc * ss - cs * cs) AS cos_term",
            "try_divide(sy * cc - cy * cs, cc * ss - cs * cs) AS sin_term",
        )
        .withColumn("level", expr("mean_y - cos_term * mean_c - sin_term * mean_s"))
    )
    return fitted.groupBy(*STATION_KEY).agg(
        expr("count(*) AS n_days"),
        *(
            expr(f"first({term}) AS {term}")
            for term in ("level", "cos_term", "sin_term")
        ),
        expr("sqrt(avg(pow(y - level - cos_term * c - sin_term * s, 2))) AS rmse"),
    )


def _sum_by_month(stations: DataFrame, value_sql: str) -> np.ndarray:
    """Sum a SQL expression across stations for each month, ordered by month index."""
    station_months = stations.selectExpr("*", "explode(months) AS month")
    sums = (
        station_months.groupBy("month.place")
        .agg(expr(f"sum({value_sql}) AS total"))
        .collect()
    )
    return np.array([row.total for row in sorted(sums)], float)


def _solve_month_effects(stations: DataFrame, n_peaks: np.ndarray) -> np.ndarray:
    """Solve for the month effects by conjugate gradient, with the station effects eliminated.

    Each iteration makes one pass over the station-months and collects one value per month.
    """

    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_col = from_json(lit(json.dumps(vector.tolist())), "array<double>")
        mean_sql = "aggregate(months, 0D, (sum, month) -> sum + month.n * given[month.place]) / n_peaks"
        station_means = stations.withColumn("given", vector_col).selectExpr(
            "months", f"{mean_sql} AS mean"
        )
        return n_peaks * vector - _sum_by_month(station_means, "month.n * mean")

    effects = np.zeros(len(n_peaks))
    residual = _sum_by_month(stations, "month.total - month.n * mean_peak")
    direction = residual / n_peaks
    sq_norm = residual @ (residual / n_peaks)
    iterations_left = _MAX_ITERATIONS_PER_MONTH * len(n_peaks)
    while np.abs(residual / n_peaks).max(initial=0) > _MEAN_RESIDUAL_TOLERANCE:
        if (iterations_left := iterations_left - 1) < 0:
            raise RuntimeError("The month effects do not settle")
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / n_peaks), sq_norm
        direction = residual / n_peaks + sq_norm / prev_sq_norm * direction
    # Centre the month effects. The station effects absorb the offset, so residuals are unchanged.
    return effects - effects.sum() / max(len(effects), 1)


def fit_station_and_month_effects(peaks: DataFrame) -> DataFrame:
    """Fit a two-way fixed effects model (station plus month) to daily peaks by least squares.

    The month effects give UV over time, adjusted for the changing mix of stations. The mean
    residual of every month and of every station is zero to nine decimal places.
    """
    spark = peaks.sparkSession
    station_months = materialize(
        peaks.groupBy(*STATION_KEY, expr("year(day) * 100 + month(day) AS period")).agg(
            expr("count(*) AS n"), expr("sum(peak) AS total")
        )
    )
    # Safe to collect and broadcast: these results have only one row per month.
    month_counts = sorted(station_months.groupBy("period").sum("n").collect())
    month_indices = [(period, index) for index, (period, _) in enumerate(month_counts)]
    station_months = station_months.join(
        broadcast(create_small_df(spark, month_indices, "period int, place int")),
        "period",
    )
    stations = materialize(
        station_months.groupBy(*STATION_KEY).agg(
            expr("sum(n) AS n_peaks"),
            expr("sum(total) / sum(n) AS mean_peak"),
            expr("collect_list(struct(place, n, total)) AS months"),
        )
    )
    effects = _solve_month_effects(
        stations, np.array([n for _, n in month_counts], float)
    )
    effect_rows = [
        (*row, effect) for row, effect in zip(month_counts, effects.tolist())
    ]
    months = create_small_df(
        spark, effect_rows, "period int, n_peaks bigint, effect double"
    )
    station_effects = (
        station_months.join(broadcast(months.select("period", "effect")), "period")
        .groupBy(*STATION_KEY)
        .agg(
            expr("sum(n) AS n_peaks"),
            expr("sum(total - n * effect) / sum(n) AS effect"),
        )
        .withColumn("kind", lit("station"))
    )
    month_effects = months.selectExpr(
        "'month' AS kind",
        "int(period DIV 100) AS year",
        "period % 100 AS month",
        "n_peaks",
        "effect",
    )
    return station_effects.unionByName(month_effects, allowMissingColumns=True).select(
        "kind", *STATION_KEY, "year", "month", "n_peaks", "effect"
    )
