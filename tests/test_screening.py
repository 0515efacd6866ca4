"""Tests for feed screening. The readings, faults and messages are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from sunledger.jobs import feed_screening
from sunledger.models import ceiling
from sunledger.plans.live.queries import screen_live_feed_job
from sunledger.sources.schemas import MESSAGES_SCHEMA, TABLE_SCHEMAS
from sunledger.sources.tables import read_table
from sunledger.streaming import sinks
from sunledger.workspace import create_small_df
from tests.feeds import run_with_crash_recovery, make_message
from tests.support import (
    data_dir,
    query_prepared_inputs,
    make_raw_readings,
    collect_rows,
    to_pandas,
    parse_utc,
)

KEY_COLUMNS = ["msg_partition", "msg_offset"]
SCREENABLE_MESSAGES_SQL = """SELECT msg_partition, msg_offset, city, observed_at, uv_index
               FROM timed SEMI JOIN cities USING (city) WHERE uv_index IS NOT NULL"""
CITIES = [("North", 45.0, 0.0, 0), ("South", -45.0, 0.0, 0), ("East", 45.0, 180.0, 720)]


def true_uv(lat: float, time: datetime) -> float:
    """Return ground-truth UV that differs from the built-in clear-sky formula and must be learned."""
    declination = math.radians(
        -23.44 * math.cos(2 * math.pi * (time.timetuple().tm_yday + 10) / 365.25)
    )
    hour_angle = math.radians(15 * (time.hour + time.minute / 60 - 12))
    lat = math.radians(lat)
    sin_elevation = math.sin(lat) * math.sin(declination) + math.cos(lat) * math.cos(
        declination
    ) * math.cos(hour_angle)
    return 8 * max(sin_elevation, 0) ** 2


def station(lat: float, uv_fn=true_uv, minutes: int = 20) -> list[tuple]:
    timestamps = (
        datetime(2015, month, 1) + timedelta(minutes=minute)
        for month, minute in product((3, 4, 10), range(0, 1440, minutes))
    )
    return [(ts, lat, 135, uv_fn(lat, ts)) for ts in timestamps]


@pytest.fixture(scope="module")
def sound() -> list[tuple]:
    return [row for lat in range(-45, -5) for row in station(lat)]


@pytest.fixture(scope="module")
def curve(spark, sound):
    return ceiling.learn_curve(make_raw_readings(spark, sound))


def collect_ceilings(curve) -> np.ndarray:
    return to_pandas(curve).ceiling_uv.to_numpy()


def assert_each_screened_once(screened_pdf, folder: str) -> None:
    expected_pdf = query_prepared_inputs(folder, SCREENABLE_MESSAGES_SQL).sort_values(
        KEY_COLUMNS
    )
    assert (
        screened_pdf.sort_values(KEY_COLUMNS)[list(expected_pdf)].values.tolist()
        == expected_pdf.values.tolist()
    )
    assert screened_pdf.plausible.equals(
        screened_pdf.uv_index.between(0, screened_pdf.ceiling_uv)
    )
    assert (
        screened_pdf.groupby(["city", "observed_at"]).ceiling_uv.nunique() == 1
    ).all()
    assert screened_pdf.ceiling_uv.between(0, 50).all()


def test_learned_curve_is_robust_to_faulty_readings(spark, sound, curve):
    expected = 1.1 * 8 * np.linspace(0, 1, 41) ** 2 + 0.15
    assert collect_ceilings(curve) == pytest.approx(expected, rel=0.06, abs=0.06)

    stuck = station(-20.5, lambda *_: 1.9, minutes=1)
    doubled = station(-30.5, lambda lat, time: 2 * true_uv(lat, time), minutes=1)
    spikes = [(*row[:3], row[3] + 30) for row in sound[::50]]
    invalid = [
        ("2015-01-01 12:00:00", *fields)
        for fields in ((135, -30, 20), (-30, 135, -999))
    ]
    invalid += [("2015-01-01", -30, 135, 20), (None, None, None, None)]
    noisy_curve = ceiling.learn_curve(
        make_raw_readings(spark, sound + stuck + doubled + spikes + invalid * 500)
    )
    assert collect_ceilings(noisy_curve) == pytest.approx(expected, rel=0.06, abs=0.06)


def test_curve_covers_solar_elevations_missing_from_archive(spark, sound):
    low_sun_curve = ceiling.learn_curve(
        make_raw_readings(spark, [row for row in sound if row[0].hour < 9])
    )
    assert (
        collect_rows(low_sun_curve, "n_stations")[-1] == (0,)
        and 8 < collect_ceilings(low_sun_curve)[-1] < 12
    )
    fallback_ceilings = collect_ceilings(
        ceiling.learn_curve(make_raw_readings(spark, []))
    )
    assert 0 < fallback_ceilings[0] < 0.5 < 12 < fallback_ceilings[-1] < 15


def test_screening_accounts_for_hemisphere_season_and_local_time(spark, curve):
    june = "2024-06-21T12:00:00"
    december = "2024-12-21T12:00:00"
    cases = [
        (make_message(june, 6, "North"), "plausible", None),
        (make_message(june, 6, "South"), "quarantine", None),
        (make_message(december, 6, "North"), "quarantine", None),
        (make_message(december, 6, "South"), "plausible", None),
        (make_message(june, 1, "East"), "quarantine", None),
        (make_message(june, 0, "East"), "plausible", None),
        (make_message("2024-06-21T00:00:00", 6, "East"), "plausible", None),
        (make_message(june, -1, "North"), "quarantine", None),
        (make_message(june, 8, "Nowhere"), "plausible", None),
        (make_message(june, "nan", "North"), "set_aside", "no_value"),
        (make_message(june, 1, "NORTH"), "set_aside", "unknown_city"),
        (make_message("junk", 1, "North", parse_utc(june)), "set_aside", "bad_key"),
        ((parse_utc(june), None, b"short"), "set_aside", "too_few_fields"),
    ]
    messages_df = create_small_df(
        spark, [(0, i, *case[0]) for i, case in enumerate(cases)], MESSAGES_SCHEMA
    )
    cities = [*CITIES, CITIES[0], ("Nowhere", math.nan, math.inf, 0)]
    screened_df = feed_screening.screen(
        messages_df, curve, create_small_df(spark, cities, TABLE_SCHEMAS["cities"])
    )
    assert collect_rows(screened_df.orderBy(KEY_COLUMNS), "verdict", "reason") == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_ceilings_are_tight_upper_bounds_for_most_readings(spark, scale):
    screened_pdf = to_pandas(screen_live_feed_job(spark, data_dir(scale)))
    assert_each_screened_once(screened_pdf, data_dir(scale))
    plausible_pdf = screened_pdf[screened_pdf.plausible]
    assert len(plausible_pdf) >= 0.97 * (screened_pdf.uv_index >= 0).sum()
    assert plausible_pdf.ceiling_uv.mean() <= 2 * plausible_pdf.uv_index.mean()


def test_resumed_job_processes_every_message_without_retraining(
    spark, odd, tmp_path, monkeypatch
):
    def run_job() -> None:
        feed_screening.train_model_if_missing(
            read_table(spark, odd, "uv_readings"), model_dir
        )
        monkeypatch.setattr(ceiling, "learn_curve", None)
        args = str(tmp_path), work_dir, model_dir, read_table(spark, odd, "cities")
        sinks.await_queries(feed_screening.start_screening(spark, *args, interval=None))

    work_dir = str(tmp_path / "work")
    model_dir = str(tmp_path / "model")
    messages_file = "uv_messages.parquet"
    run_with_crash_recovery(
        pq.read_table(f"{odd}/{messages_file}"),
        tmp_path / "uv_index",
        tmp_path,
        run_job,
    )
    screened_pdf = to_pandas(feed_screening.read_screened(spark, work_dir))
    assert_each_screened_once(screened_pdf, odd)

    messages_df = spark.read.parquet(f"{odd}/{messages_file}")
    quarantine_df = feed_screening.read_quarantine(spark, work_dir).where(
        "ceiling_uv >= 0"
    )
    rejected_df = feed_screening.read_set_aside(spark, work_dir).where(
        "reason IS NOT NULL"
    )
    assert quarantine_df.count() == (~screened_pdf.plausible).sum() > 0
    assert rejected_df.count() == messages_df.count() - len(screened_pdf)
    for output_df in (quarantine_df, rejected_df):
        assert output_df.select(messages_df.columns).exceptAll(messages_df).isEmpty()
