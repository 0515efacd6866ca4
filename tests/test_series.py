"""Edge cases for station time series: midnight, exact thresholds, duplicates and missing data."""

from datetime import date

import pytest

from sunledger.operators import quality, readings, series
from tests.support import (
    make_raw_readings,
    collect_rows,
    collect_sorted_rows,
    parse_utc,
)


def make_station_points(spark, uv_by_ts: dict):
    """Build one station's points, adding an exact and a lower-valued duplicate of each reading."""
    rows = [(ts, -30, 140, uv) for ts, uv in uv_by_ts.items()]
    lower_uv_rows = [(ts, "-30.0", " 140", -1) for ts in uv_by_ts]
    return readings.points(make_raw_readings(spark, rows * 2 + lower_uv_rows))


def test_episode_spans_multiple_days(spark):
    uv_by_ts = {
        f"2014-01-0{day} {hour:02d}:00:00": 9 for day in (1, 2, 3) for hour in range(24)
    }
    uv_by_ts |= {
        "2014-01-01 21:00:00": 7.99,
        "2014-01-02 05:30:00": "n/a",
        "2014-01-03 00:00:00": 12,
    }
    del uv_by_ts["2014-01-03 02:00:00"]
    episodes_df = series.find_high_uv_episodes(make_station_points(spark, uv_by_ts))
    assert collect_sorted_rows(
        episodes_df, "started_at", "ended_at", "n_points", "max_uv"
    ) == [
        (parse_utc("2014-01-01T00:00"), parse_utc("2014-01-01T20:00"), 21, 9.0),
        (parse_utc("2014-01-01T22:00"), parse_utc("2014-01-03T01:00"), 28, 12.0),
        (parse_utc("2014-01-03T03:00"), parse_utc("2014-01-03T23:00"), 21, 9.0),
    ]


def test_spike_detection_compares_readings_across_midnight(spark):
    uv_by_ts = {
        "2014-12-31 23:00:00": 1,
        "2015-01-01 00:00:00": 9,
        "2015-01-01 01:00:00": 2,
    }
    uv_by_ts |= {"2015-01-01 02:00:01": 9, "2015-01-01 02:10:00": 0}
    uv_by_ts |= {
        "2015-01-02 10:00:00": 1.15,
        "2015-01-02 10:10:00": 4.15,
        "2015-01-02 10:20:00": 0,
    }
    spikes_df = quality.detect_spikes(make_station_points(spark, uv_by_ts))
    assert collect_rows(spikes_df, "read_at", "before_uv", "after_uv") == [
        (parse_utc("2015-01-01"), 1.0, 2.0)
    ]


def test_hourly_grid_interpolates_gaps_of_at_most_three_hours(spark):
    uv_by_ts = {
        "2014-01-01 22:30:00": 0,
        "2014-01-02 01:30:00": 6,
        "2014-01-02 04:30:01": 1,
    }
    grid_df = series.hourly_grid(
        make_station_points(spark, uv_by_ts | {"2014-01-02 09:00:00": 5})
    )
    assert collect_sorted_rows(grid_df, "hour_at", "uv_index", "interpolated") == [
        (parse_utc("2014-01-01T23:00"), 1.0, True),
        (parse_utc("2014-01-02T00:00"), 3.0, True),
        (parse_utc("2014-01-02T01:00"), 5.0, True),
        (parse_utc("2014-01-02T09:00"), 5.0, False),
    ]


def test_daily_dose_is_independent_of_sampling_rate(spark):
    sparse = {
        "2014-01-01 10:00:00": 2,
        "2014-01-01 11:00:00": 8,
        "2014-01-01 12:00:01": 8,
    }
    dense = {
        f"2014-01-02 {10 + m // 60}:{m % 60:02d}:00": 2 + m / 10 for m in range(61)
    }
    doses_df = series.daily_dose(
        make_station_points(spark, sparse | dense | {"2014-01-03 00:00:00": 9})
    )
    assert collect_sorted_rows(doses_df, "day", "covered_s", "dose") == [
        (date(2014, 1, 1), 3600, 5.0),
        (date(2014, 1, 2), 3600, pytest.approx(5.0)),
        (date(2014, 1, 3), 0, 0.0),
    ]


def test_gap_detection_uses_lower_median_interval(spark):
    minutes = (0, 1, 2, 5, 9)
    points_df = make_station_points(
        spark, {f"2014-01-01 10:{m:02d}:00": 1 for m in minutes}
    )
    assert collect_rows(quality.gaps(points_df), "gap_s", "usual_step_s") == [(240, 60)]


def test_stuck_run_ends_at_zero_reading_or_midnight(spark):
    uv_by_ts = {
        f"2014-01-01 {hour:02d}:00:00": 3 for hour in (8, 9, 10, 15, 21, 22, 23)
    }
    uv_by_ts |= {"2014-01-01 16:00:00": 0, "2014-01-02 00:00:00": 3}
    runs_df = quality.stuck_runs(make_station_points(spark, uv_by_ts))
    assert collect_rows(runs_df, "started_at", "ended_at", "n_points") == [
        (parse_utc("2014-01-01T08:00"), parse_utc("2014-01-01T15:00"), 4)
    ]


def test_streaks_and_rolling_means_count_calendar_days(spark):
    uv_by_day = {
        "2014-12-30": 8,
        "2014-12-31": 9,
        "2015-01-01": 10,
        "2015-01-03": 10,
        "2015-01-08": 2,
    }
    peaks_df = readings.compute_daily_peaks(
        make_raw_readings(spark, [(day, 1, 2, uv) for day, uv in uv_by_day.items()])
    )
    assert collect_rows(
        series.find_extreme_streaks(peaks_df), "first_day", "n_days", "avg_peak"
    ) == [(date(2014, 12, 30), 3, 9.0)]
    assert collect_sorted_rows(
        series.compute_rolling_peaks(peaks_df), "day", "avg_7d", "is_record"
    )[-2:] == [
        (date(2015, 1, 3), 9.25, False),
        (date(2015, 1, 8), 6.0, False),
    ]


def test_fastest_burn_depends_on_skin_type(spark):
    # At UV 10, fair skin reaches its burn threshold of 10,000 UV-index seconds in 1,000 seconds.
    uv_by_time = {"10:00": 0, "11:00": 10, "11:10": 10, "11:20": 10, "15:00": 2}
    rows = [(f"2014-01-01 {time}:00", 1, 2, uv) for time, uv in uv_by_time.items()]
    low_uv_rows = [("2014-01-02 11:00:00", 1, 2, 2), ("2014-01-02 12:00:00", 1, 2, 2)]
    points_df = readings.points(make_raw_readings(spark, rows + low_uv_rows))
    assert collect_rows(series.fastest_burn(points_df), "starts_at", "minutes") == [
        (parse_utc("2014-01-01T11:00"), pytest.approx(1_000 / 60))
    ]
    assert collect_rows(
        series.fastest_burn(points_df, skin_type=4), "starts_at", "minutes"
    ) == [(parse_utc("2014-01-01T10:00"), 60)]
