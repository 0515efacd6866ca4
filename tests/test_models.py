"""Validate models against their equations, held-out values and known effects in synthetic data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from sunledger.models import (
    day_shapes,
    drift,
    forecasts,
    imputation,
    melanoma,
    regression,
    seasons,
)
from sunledger.operators import readings
from sunledger.plans.inputs import Inputs
from sunledger.plans.models import queries
from sunledger.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    data_dir,
    query_prepared_inputs,
    collect_rows,
    to_pandas,
    parse_utc,
)

PEAKS_SCHEMA = "lat double, lon double, day date, peak double"
STATION_KEY_COLUMNS = ["lat", "lon"]


def rmse(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def assert_finite_non_negative(predictions: pd.Series) -> None:
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_seasonal_fit_recovers_known_coefficients(spark):
    days = [date(2015, 1, 1) + timedelta(days=11 * i) for i in range(40)]
    angles = [2 * math.pi * day.timetuple().tm_yday / 365.25 for day in days]
    rows = [
        (1.0, 2.0, d, 6 + 4 * math.cos(w) - math.sin(w)) for d, w in zip(days, angles)
    ]
    single_season_rows = [(3.0, 4.0, day, 5.0) for day in days[:13]]
    fitted = collect_rows(
        seasons.fit_seasonal_curves(
            create_small_df(spark, rows + single_season_rows, PEAKS_SCHEMA)
        )
    )
    assert fitted == [pytest.approx((1, 2, 40, 6, 4, -1, 0), abs=1e-10)]


def assert_effects_centered(effects: pd.DataFrame, peaks: pd.DataFrame) -> None:
    station_effects = effects[effects.kind == "station"].set_index(STATION_KEY_COLUMNS)
    month_effects = effects[effects.kind == "month"].set_index(["year", "month"])
    peaks = peaks.join(
        station_effects.effect.rename("of_station"), on=STATION_KEY_COLUMNS
    )
    peaks = peaks.join(month_effects.effect.rename("of_month"), on=["year", "month"])
    peaks["residual"] = peaks.peak - peaks.of_station - peaks.of_month
    for keys, group_effects in (
        (STATION_KEY_COLUMNS, station_effects),
        (["year", "month"], month_effects),
    ):
        assert peaks.groupby(keys).size().to_dict() == group_effects.n_peaks.to_dict()
        assert peaks.groupby(keys).residual.mean().abs().max() < 1e-8
    assert abs(month_effects.effect.mean()) < 1e-8


def test_station_and_month_effects_have_zero_mean_residuals(spark, folder):
    assert_effects_centered(
        to_pandas(queries.network_adjusted_trend(spark, folder)),
        query_prepared_inputs(folder, "FROM peaks"),
    )


def test_effects_are_centered_for_stations_without_overlapping_months(spark):
    station_months = {1.0: (1, 2), 2.0: (2, 3), 3.0: (7, 8), 4.0: (11,)}
    rows = [
        (s, 0.0, date(2015, m, 1), s * s + m % 3)
        for s, months in station_months.items()
        for m in months
    ]
    peaks_df = create_small_df(spark, rows, PEAKS_SCHEMA)
    peaks_with_month = to_pandas(
        peaks_df.selectExpr("*", "year(day) AS year", "month(day) AS month")
    )
    assert_effects_centered(
        to_pandas(seasons.fit_station_and_month_effects(peaks_df)), peaks_with_month
    )


def test_day_profile_clustering_converges_and_matches_or_beats_quintile_baseline(
    spark, folder
):
    slots = list(day_shapes.SLOT_COLUMNS)
    slot_means_sql = ", ".join(
        f"avg(uv_index) FILTER (hour(read_at) // 2 = {s[3:]} / 2) AS {s}" for s in slots
    )
    expected = query_prepared_inputs(
        folder, f"SELECT lat, lon, day, {slot_means_sql} FROM points GROUP BY ALL"
    ).dropna()
    clustered = to_pandas(queries.cluster_day_profiles(spark, folder))
    keys = [*STATION_KEY_COLUMNS, "day"]
    profiles = clustered.sort_values(keys)[slots].to_numpy()
    assert profiles == pytest.approx(expected.sort_values(keys)[slots].to_numpy())

    centroids = np.stack(clustered.groupby("cluster").centre.first())
    squared_distances = ((clustered[slots].to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert (
        len(centroids) == 5
        and (squared_distances.argmin(axis=1) == clustered.cluster).all()
    )
    assert (
        np.abs(clustered.groupby("cluster")[slots].mean().to_numpy() - centroids).max()
        <= 0.05
    )
    quintiles = np.array_split(profiles[profiles.sum(axis=1).argsort()], 5)
    assert squared_distances.min(axis=1).sum() <= sum(
        ((q - q.mean(axis=0)) ** 2).sum() for q in quintiles
    )


def test_identical_profiles_form_single_cluster(spark):
    profiles_df = spark.range(20).withColumns(
        {slot: lit(2.0) for slot in day_shapes.SLOT_COLUMNS}
    )
    clusters_df = (
        day_shapes.cluster_profiles(profiles_df).select("cluster", "centre").distinct()
    )
    assert collect_rows(clusters_df) == [(0, [2.0] * 4)]


def test_forecast_covers_all_eligible_days(spark, folder):
    expected = query_prepared_inputs(
        folder,
        """SELECT now.lat, now.lon, now.day, earlier.peak AS previous_uv, now.peak AS actual_uv
           FROM peaks now JOIN peaks earlier USING (lat, lon)
           WHERE earlier.day = now.day - 1 AND now.year >= 2016 ORDER BY ALL""",
    )
    forecast = to_pandas(
        queries.forecast_daily_max(spark, folder).orderBy(*STATION_KEY_COLUMNS, "day")
    )
    pd.testing.assert_frame_equal(
        forecast[expected.columns], expected, check_dtype=False
    )
    assert_finite_non_negative(forecast.predicted_uv)


def test_forecast_beats_persistence_baseline(spark):
    result = to_pandas(queries.forecast_daily_max(spark, data_dir("sf0.01")))
    assert rmse(result.predicted_uv - result.actual_uv) < 0.9 * rmse(
        result.previous_uv - result.actual_uv
    )


def test_forecast_has_no_lookahead_leakage(spark):
    peaks_df = Inputs(spark, data_dir("sf0.01")).peaks()
    cutoff = (
        forecasts.forecast_peaks(peaks_df)
        .selectExpr("percentile_approx(day, 0.3)")
        .first()[0]
    )
    perturbed_df = peaks_df.withColumn(
        "peak", expr(f"if(day >= '{cutoff}', 20 - peak / 2, peak)")
    )
    assert_same_rows(
        *(
            forecasts.forecast_peaks(df).where(col("day") <= cutoff).drop("actual_uv")
            for df in (peaks_df, perturbed_df)
        )
    )


def test_nowcast_covers_all_eligible_slots(spark, folder):
    expected = query_prepared_inputs(
        folder,
        """WITH levels AS (
               SELECT city, time_bucket(INTERVAL 10 MINUTE, observed_at) AS slot_start,
                      avg(uv_index) AS level
               FROM timed SEMI JOIN cities USING (city) WHERE uv_index IS NOT NULL GROUP BY ALL)
           SELECT city, now.slot_start, earlier.level AS previous_uv, now.level AS actual_uv
           FROM levels now JOIN levels earlier USING (city)
           WHERE earlier.slot_start = now.slot_start - INTERVAL 10 MINUTE
             AND now.slot_start >= '2024-06-22' ORDER BY ALL""",
    )
    nowcast = to_pandas(
        queries.nowcast_city_uv(spark, folder).orderBy("city", "slot_start")
    )
    pd.testing.assert_frame_equal(
        nowcast[expected.columns], expected, check_dtype=False
    )
    assert_finite_non_negative(nowcast.predicted_uv)


def test_nowcast_beats_persistence_baseline(spark):
    result = to_pandas(queries.nowcast_city_uv(spark, data_dir("sf0.1")))
    assert rmse(result.predicted_uv - result.actual_uv) < 0.9 * rmse(
        result.previous_uv - result.actual_uv
    )


def test_nowcast_has_no_lookahead_leakage(spark):
    tables = Inputs(spark, data_dir("sf0.01"))
    input_df = tables.timed_observations()
    cutoff = parse_utc("2024-06-22T10:00")
    perturbed_df = input_df.withColumn(
        "uv_index", input_df.uv_index + (input_df.observed_at >= cutoff).cast("int") * 5
    )
    predictions = (
        forecasts.nowcast(df, tables.table("cities")) for df in (input_df, perturbed_df)
    )
    assert_same_rows(
        *(p.where(col("slot_start") <= cutoff).drop("actual_uv") for p in predictions)
    )


TO_IMPUTE_SQL = """
    WITH moments AS (
        SELECT lat, lon, day, read_at, max(uv_index) FILTER (uv_index >= 0) AS actual_uv,
               actual_uv IS NULL OR (hour(read_at) = 10 AND day(day) IN (5, 15, 25)) AS unknown
        FROM readings WHERE lat + lon IS NOT NULL AND read_at IS NOT NULL GROUP BY 1, 2, 3, 4)
    SELECT lat, lon, read_at, if(actual_uv IS NULL, 'missing', 'check') AS kind, actual_uv,
           last(if(unknown, NULL, actual_uv) IGNORE NULLS)
               OVER (PARTITION BY lat, lon, day ORDER BY read_at) AS last_known
    FROM moments QUALIFY unknown AND last_known IS NOT NULL ORDER BY ALL"""


def test_imputation_covers_eligible_timestamps_and_beats_forward_fill(
    spark, folder, odd
):
    expected = query_prepared_inputs(folder, TO_IMPUTE_SQL)
    imputed = to_pandas(
        queries.impute_missing_uv(spark, folder).orderBy(
            *STATION_KEY_COLUMNS, "read_at"
        )
    )
    pd.testing.assert_frame_equal(
        imputed.drop(columns="estimated_uv"), expected.drop(columns="last_known")
    )
    assert_finite_non_negative(imputed.estimated_uv)
    if folder != odd:
        mae = (imputed.estimated_uv - imputed.actual_uv).abs().mean()
        assert mae < 0.4 * (expected.last_known - expected.actual_uv).abs().mean()


def test_held_out_values_do_not_leak_into_imputation(spark):
    readings_df = readings.moments(Inputs(spark, data_dir("sf0.001")).raw())
    perturbed_df = readings_df.withColumn(
        "uv_index", readings_df.uv_index + imputation.held_out().cast("int") * 9
    )
    assert_same_rows(
        *(imputation.impute(df).drop("actual_uv") for df in (readings_df, perturbed_df))
    )


def test_rate_ratios_solve_the_likelihood_equations(spark, folder):
    examples = query_prepared_inputs(
        folder,
        """SELECT data_type, district, year, sex, 1 AS intercept, avg_peak AS exposure,
                  year - 2014 AS since, (sex = 'Males')::INT AS male, max(rate) AS rate
           FROM statistics JOIN district_exposure USING (year)
           WHERE level = 'district' AND area = district AND cancer_group = 'Melanoma of the skin'
             AND sex IN ('Males', 'Females') AND data_type IN ('Incidence', 'Mortality')
             AND rate >= 0
           GROUP BY ALL""",
    )
    fitted = to_pandas(queries.melanoma_rate_model(spark, folder)).set_index(
        ["data_type", "term"]
    )
    assert len(fitted) == 8
    for data_type, rows in examples.groupby("data_type"):
        ratios = fitted.loc[data_type].loc[["intercept", "exposure", "year", "male"]]
        design_matrix = rows[["intercept", "exposure", "since", "male"]].to_numpy(float)
        residuals = rows.rate - np.exp(design_matrix @ np.log(ratios.rate_ratio))
        assert (ratios.n_examples == len(rows)).all()
        assert np.abs(design_matrix.T @ residuals).max() < 1e-6


def test_poisson_weights_are_null_without_a_unique_solution(spark):
    groups = {
        "sound": [(0, 2), (1, 6), (2, 18)],
        "one value": [(3, 2), (3, 6)],
        "all zero": [(0, 0), (1, 0), (2, 0)],
        "separated": [(0, 0), (0, 0), (1, 4)],
    }
    rows = [
        (name, x, rate, 1) for name, examples in groups.items() for x, rate in examples
    ]
    examples = create_small_df(
        spark, rows, "name string, x double, rate double, weight double"
    )
    fits = regression.fit_poisson(examples, "name", ("1", "x"))
    assert np.exp(fits.pop("sound").weights) == pytest.approx([2, 3])
    assert [fit.weights for fit in fits.values()] == [None] * 3


def test_poisson_fit_raises_when_not_converged(spark):
    rows = [("slow", x, rate, 1) for x, rate in [(0, 2), (1, 90), (2, 5), (3, 700)]]
    examples = create_small_df(
        spark, rows, "name string, x double, rate double, weight double"
    )
    with pytest.raises(RuntimeError, match="unfinished"):
        regression.fit_poisson(examples, "name", ("1", "x"), max_steps=2)


def test_month_effects_collect_one_row_per_month(spark, monkeypatch):
    days = [date(2000 + month // 12, month % 12 + 1, 1) for month in range(60)]
    rows = [
        (float(s), 0.0, day, s + i % 5 + 0.5)
        for s in range(3)
        for i, day in enumerate(days)
    ]
    peaks_df = create_small_df(spark, rows, PEAKS_SCHEMA)
    row_counts = []
    original_collect = type(peaks_df).collect

    def collect_spy(df):
        row_counts.append(len(collected := original_collect(df)))
        return collected

    monkeypatch.setattr(type(peaks_df), "collect", collect_spy)
    seasons.fit_station_and_month_effects(peaks_df)
    assert max(row_counts) == len(days)


def test_detect_drift_reports_status_for_stations_with_insufficient_data(spark):
    rows = [(1.0, 0.0, date(2014, 1, 1), 5.0), (2.0, 0.0, date(2014, 1, 1), 0.1)]
    station_rows = [(station_id, float(station_id), 0.0) for station_id in (1, 2, 3)]
    stations_df = create_small_df(
        spark, station_rows, "station_id bigint, lat double, lon double"
    )
    result_df = drift.detect_drift(
        create_small_df(spark, rows, PEAKS_SCHEMA), stations_df
    ).orderBy("station_id")
    assert collect_rows(
        result_df, "station_id", "status", "drifted", "correction_factor"
    ) == [
        (1, "too_few_days", None, 1),
        (2, "peaks_too_low", None, 1),
    ]


def clear_sky_noon_uv(lat: float, day: date) -> float:
    declination = -23.44 * math.cos(
        2 * math.pi * (day.timetuple().tm_yday + 10) / 365.25
    )
    return 12.5 * math.cos(math.radians(lat - declination)) ** 2.42


def test_detect_drift_identifies_station_change_point_and_correction(spark):
    rng = np.random.default_rng(6)
    days = [date(2014, 1, 1) + timedelta(days=3 * i) for i in range(200)]
    change_point = days[120]
    gains = {
        # A cluster of neighbouring stations, a pair, and two isolated stations.
        (-30.00, 140.0): lambda day: 0.7 if day >= change_point else 1,
        (-30.01, 140.0): lambda day: 0.55,
        (-30.02, 140.0): lambda day: 0.6 if change_point <= day < days[185] else 1,
        (-30.03, 140.0): lambda day: 3 if day.day == 7 else 1,
        (-30.04, 140.0): lambda day: 1,
        (-30.05, 140.0): lambda day: 1,
        (-30.06, 140.0): lambda day: 1,
        (-25.00, 130.0): lambda day: 1.5 if day >= change_point else 1,
        (-25.01, 130.0): lambda day: 1,
        (-20.00, 120.0): lambda day: 0.6 if day >= change_point else 1,
        (-35.00, 120.0): lambda day: 1,
    }
    cloud_factors = {
        (day, lon): rng.uniform(0.7, 1) for day in days for lon in (120.0, 130.0, 140.0)
    }
    rows = [
        (
            lat,
            lon,
            day,
            clear_sky_noon_uv(lat, day)
            * cloud_factors[day, lon]
            * gain(day)
            * rng.normal(1, 0.015),
        )
        for (lat, lon), gain in gains.items()
        for day in days
    ]
    station_rows = [(i, *position) for i, position in enumerate(gains)]
    stations_df = create_small_df(
        spark, station_rows, "station_id bigint, lat double, lon double"
    )
    result = to_pandas(
        drift.detect_drift(create_small_df(spark, rows, PEAKS_SCHEMA), stations_df)
    )
    drifted = result[result.drifted].sort_values("station_id")

    assert (
        len(result) == len(gains)
        and (result[~result.drifted].correction_factor == 1).all()
    )
    assert drifted.station_id.tolist() == [0, 7, 9]
    assert drifted.correction_factor.tolist() == pytest.approx(
        [1 / 0.7, 1 / 1.5, 1 / 0.6], rel=0.05
    )
    assert (
        drifted.shifted_on - pd.Timestamp(change_point)
    ).abs().max() <= pd.Timedelta(days=3)


def test_long_term_exposure_is_independent_of_observation_season(spark):
    start_date_by_lon = {140.0: date(2014, 1, 1), 141.0: date(2014, 6, 1)}
    rows = [
        (-30.0, lon, day, 0.8 * clear_sky_noon_uv(-30, day))
        for lon, start_date in start_date_by_lon.items()
        for day in (start_date + timedelta(days=i) for i in range(30))
    ]
    station_rows = [
        (i, -30.0, 140.0 + i, "T", name)
        for i, name in enumerate(("summer", "winter", "silent"))
    ]
    schema = (
        "station_id bigint, lat double, lon double, territory string, district string"
    )
    exposure_df = melanoma.estimate_long_term_exposure(
        create_small_df(spark, rows, PEAKS_SCHEMA),
        create_small_df(spark, station_rows, schema),
    )
    annual_mean_uv = np.mean(
        [
            clear_sky_noon_uv(-30, date(2014, 1, 1) + timedelta(days=i))
            for i in range(365)
        ]
    )
    assert (
        collect_rows(exposure_df, "exposure")
        == [(pytest.approx(0.8 * annual_mean_uv, rel=0.02),)] * 3
    )


def test_attributable_cases_recover_simulated_effect(spark):
    rng = np.random.default_rng(7)
    exposures = {f"D{i:02d}": 5 + i / 20 for i in range(80)}
    rows = []
    for district, uv in exposures.items():
        for year in range(2010, 2015):
            count = float(rng.poisson(30 * 1.15 ** (uv - 5) * rng.lognormal(0, 0.05)))
            measures = (
                (None, None) if (district, year) == ("D79", 2014) else (count, count)
            )
            rows.append(
                (
                    "Incidence",
                    "Melanoma of the skin",
                    "Persons",
                    year,
                    *measures,
                    district,
                )
            )
    dimensions_schema = "data_type string, cancer_group string, sex string, year int"
    schema = f"{dimensions_schema}, case_count double, rate double"
    territory_rows = [
        ("Incidence", "Melanoma of the skin", "Persons", 2014, 900.0, 44.0, "T")
    ]
    result = to_pandas(
        melanoma.attributable(
            create_small_df(
                spark,
                [(district, "T", uv) for district, uv in exposures.items()],
                "district string, territory string, exposure double",
            ),
            create_small_df(spark, rows, f"{schema}, district string"),
            create_small_df(spark, territory_rows, f"{schema}, territory string"),
        )
    ).set_index("district")

    most_exposed = result.loc["D79"]
    expected_cases = most_exposed.total_count * (
        1 - 1.15 ** (most_exposed.baseline_exposure - most_exposed.exposure)
    )
    assert most_exposed.rate_ratio == pytest.approx(1.15, abs=0.02)
    assert (
        most_exposed.attributable_low < expected_cases < most_exposed.attributable_high
    )
    assert most_exposed.attributable_high < most_exposed.total_count
    assert (most_exposed.n_years, most_exposed.n_years_filled) == (5, 1)
    assert most_exposed.total_count == pytest.approx(
        44 + sum(row[4] or 0 for row in rows[-5:])
    )
    assert result.loc["D00"].attributable == 0
    assert result.sort_values("exposure").attributable_fraction.is_monotonic_increasing
