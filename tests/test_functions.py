from datetime import date

import pytest
from pyspark.sql.functions import expr

from sunledger.functions import clock, parsing
from sunledger.functions.advice import (
    ADVICE_BANDS,
    AdviceBand,
    advice,
    advice_band,
    uv_level,
)
from sunledger.functions.geo import distance_km
from sunledger.functions.solar import clear_sky_uv
from sunledger.functions.territory import SITES, lookup_territory
from sunledger.workspace import create_small_df
from tests.support import collect_rows, parse_utc


def apply_column_function(spark, column_fn, inputs, data_type="string") -> dict:
    """Apply ``column_fn`` to a column ``x`` of inputs and map each input to its result."""
    df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(
        zip(inputs, (row[0] for row in collect_rows(df.select(column_fn("x")))))
    )


def test_number_parses_decimal_and_scientific_notation(spark):
    cases = {
        "3.5": 3.5,
        " 7 ": 7.0,
        "\t-0.01\n": -0.01,
        "+.5": 0.5,
        "5.": 5.0,
        "9.51E+00": 9.51,
    }
    assert apply_column_function(spark, parsing.number, cases) == cases


def test_number_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        " nan",
        "-Infinity",
        "inf",
        "1e999",
        "3,20",
        "1,234",
        "n.p.",
    ]
    invalid_inputs += ["1.5d", "2F", "0x1p3", "1 2", "1e", "--1", "１２", "9" * 400]
    assert apply_column_function(
        spark, parsing.number, invalid_inputs
    ) == dict.fromkeys(invalid_inputs)


def test_whole_number_accepts_only_digits(spark):
    cases = {"2014": 2014, " 2014 ": 2014, "02014": 2014}
    cases |= dict.fromkeys(["2014.0", "2014–15", "+2014", "-1", "", "9" * 20, None])
    assert apply_column_function(spark, parsing.whole_number, cases) == cases


READING_DATES = {
    "2014-01-15 12:00:00": date(2014, 1, 15),
    "2014-12-31T23:30:00-05:00": date(2014, 12, 31),
    " 2016-02-29 ": date(2016, 2, 29),
    "\t\t2016-02-29T": date(2016, 2, 29),
    "2014-01-01 99:00:00": date(2014, 1, 1),
    **dict.fromkeys(
        ["2015-02-29", "0000-00-00", "0000-01-01", "2014-1-5", "2014", "2014-01-155"]
    ),
    **dict.fromkeys(["15/01/2014 10:00", "2014-01-15x", "+2014-01-15", "", None]),
    **dict.fromkeys(["2014-01-01\t12:00:00", "2014-01-01\n1", " 2014-01-01\t12:00:00"]),
    "2014-01-01\t\n": date(2014, 1, 1),
    "          2014-01-01": date(2014, 1, 1),
}


def test_reading_date_parses_without_timezone_conversion(spark):
    assert (
        apply_column_function(spark, parsing.reading_date, READING_DATES)
        == READING_DATES
    )


def test_normalize_date_string_preserves_parsed_date(spark):
    raw_df = create_small_df(spark, [(text,) for text in READING_DATES], "x string")
    dates_df = raw_df.select(parsing.normalize_date_string("x").alias("x")).select(
        parsing.reading_date("x")
    )
    assert [row[0] for row in collect_rows(dates_df)] == list(READING_DATES.values())


def test_year_range_prefilter_keeps_all_timestamps_in_range(spark):
    cases = {"2014-01-01": True, "2015-12-31T23:59:59": True, " 2014-06-01": True}
    cases |= {"2013-12-31 23:59:59": False, "2016-01-01": False}
    assert (
        apply_column_function(
            spark, lambda x: parsing.year_range_prefilter(x, 2014, 2015), cases
        )
        == cases
    )


def test_clock_time_ignores_fractional_seconds_offset_and_session_timezone(spark):
    cases = {
        "2014-01-15 12:00:01": parse_utc("2014-01-15T12:00:01"),
        " 2014-12-31T23:30:00.999-05:00": parse_utc("2014-12-31T23:30:00"),
        # This time falls in a daylight saving gap in the session time zone.
        "2014-10-05 02:30:00": parse_utc("2014-10-05T02:30:00"),
        "1969-12-31 23:59:59": parse_utc("1969-12-31T23:59:59"),
        **dict.fromkeys(
            ["2014-01-15", "2014-01-15 12:00", "2014-01-15 24:00:00", None]
        ),
        **dict.fromkeys(
            ["2014-02-30 12:00:00", "2014-01-15 12:00:60", "2014-01-15  12:00:00"]
        ),
    }
    assert apply_column_function(spark, parsing.clock_time, cases) == cases


def test_feed_time_accepts_only_supported_iso_formats(spark):
    cases = {
        "2024-06-01T10:00:05.123Z": parse_utc("2024-06-01T10:00:05.123"),
        "2024-06-01T10:00:05Z": parse_utc("2024-06-01T10:00:05"),
        "2024-06-01T10:00Z": parse_utc("2024-06-01T10:00"),
        **dict.fromkeys(
            ["2024-06-01T10:00:05.1Z", "2024-06-01T10:00:05", "2024-06-31T10:00Z"]
        ),
        **dict.fromkeys(
            ["2024-06-01 10:00Z", "2024-06-01T10:00Z\n", "2024-06-01T24:00Z", None]
        ),
        **dict.fromkeys(
            ["2024-06-01T10:60Z", "2024-06-30T23:59:60Z", "0000-06-01T10:00Z"]
        ),
    }
    assert apply_column_function(spark, parsing.feed_time, cases) == cases


def test_iso_millis_truncates_and_pads_to_milliseconds(spark):
    cases = {
        parse_utc("2024-06-01T10:00:05.123999"): "2024-06-01T10:00:05.123Z",
        parse_utc("2024-12-31T23:59:00"): "2024-12-31T23:59:00.000Z",
        parse_utc("1969-12-31T23:59:59.999999"): "1969-12-31T23:59:59.999Z",
        None: None,
    }
    assert apply_column_function(spark, clock.iso_millis, cases, "timestamp") == cases


def test_intervals_are_aligned_to_the_epoch(spark):
    cases = {
        parse_utc("1970-01-01T00:00:20.999"): parse_utc("1970-01-01T00:00:00"),
        parse_utc("1970-01-01T00:00:21"): parse_utc("1970-01-01T00:00:21"),
        parse_utc("1969-12-31T23:59:59.5"): parse_utc("1969-12-31T23:59:39"),
    }
    assert (
        apply_column_function(
            spark, lambda x: clock.interval_start(x, 21), cases, "timestamp"
        )
        == cases
    )


def test_calendar_parts_returns_year_month_and_day_of_year(spark):
    days_df = create_small_df(
        spark, [(date(2016, 12, 31),), (date(2015, 3, 1),), (None,)], "day date"
    )
    parts_df = days_df.withColumns(clock.calendar_parts("day")).drop("day")
    assert collect_rows(parts_df) == [
        (2016, 12, 366),
        (2015, 3, 60),
        (None, None, None),
    ]


def test_advice_maps_each_band_and_returns_unknown_for_gaps(spark):
    cases = {
        0.0: 0,
        0.01: 1,
        1.99: 1,
        2.01: 2,
        3.99: 2,
        4.01: 3,
        5.99: 3,
        6.01: 4,
        7.99: 4,
    }
    cases |= dict.fromkeys([-1.0, 2.0, 4.0, 6.0, 8.0, 11.0, float("nan"), None], -1)
    assert apply_column_function(spark, advice_band, cases, "double") == cases
    expected_advice = {
        uv: ADVICE_BANDS[band].advice if band >= 0 else "Unknown"
        for uv, band in cases.items()
    }
    assert apply_column_function(spark, advice, cases, "double") == expected_advice


def test_advice_band_tolerates_floating_point_error(spark):
    cases = {2 + 1e-13: -1, 2 - 1e-13: -1, 1e-13: 0, 2 + 2e-9: 2}
    assert apply_column_function(spark, advice_band, cases, "double") == cases


def test_advice_accepts_custom_contiguous_bands(spark):
    bands = (
        AdviceBand(0, 8, "It's fine", includes_low=True),
        AdviceBand(8, float("inf"), "Stay in", True),
    )
    cases = {2.0: "It's fine", 8.0: "Stay in", 30.0: "Stay in", -1.0: "?"}
    assert (
        apply_column_function(
            spark, lambda x: advice(x, bands, default="?"), cases, "double"
        )
        == cases
    )


def test_uv_level_labels_values_inside_and_outside_advice_bands(spark):
    cases = {
        0.0: "zero",
        1.0: "0-2",
        7.0: "6-8",
        4.0: "boundary",
        8.0: "8+",
        -0.01: "negative",
    }
    assert apply_column_function(spark, uv_level, [*cases, None], "double") == cases | {
        None: "missing"
    }


def test_lookup_territory_requires_exact_coordinates(spark):
    unmatched = [(-34.04, 151.11), (151.1, -34.04), (None, 151.1), (None, None)]
    positions_df = create_small_df(
        spark, [site[1:] for site in SITES] + unmatched, "lat double, lon double"
    )
    result_df = positions_df.select(
        lookup_territory("lat", "lon"), lookup_territory("lat", "lon", default=None)
    )
    assert collect_rows(result_df.toDF("usual", "exposed")) == [
        *((name, name) for name, _, _ in SITES),
        *[("Northern Territory", None)] * len(unmatched),
    ]


def test_distance_km_across_antimeridian_and_between_poles(spark):
    pairs_df = create_small_df(
        spark,
        [(0, 179.5, 0, -179.5), (90, 0, -90, 7)],
        "a int, b double, c int, d double",
    )
    distances = [
        row[0] for row in collect_rows(pairs_df.select(distance_km("a", "b", "c", "d")))
    ]
    assert distances == pytest.approx([111.1949, 20015.0868], abs=1e-3)


def test_clear_sky_uv_varies_with_solar_elevation(spark):
    cases = (("-23.44", "355", "12"), ("-34", "172", "12"), ("-34", "355", "0"))
    uv_columns = [clear_sky_uv(*case).alias(f"uv_{i}") for i, case in enumerate(cases)]
    overhead, winter, night = spark.range(1).select(*uv_columns).first()
    assert (overhead, winter, night) == (
        pytest.approx(12.5, abs=0.01),
        pytest.approx(2.8, abs=0.1),
        0,
    )


def test_once_preserves_value_and_prevents_reevaluation_in_filter(spark):
    hashed_df = spark.range(4).select(
        parsing.once(expr("sha1(string(id))")).alias("hash")
    )
    filtered_df = hashed_df.filter("hash > '8'")
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1
    )
    assert (
        filtered_df.count() == spark.range(4).filter("sha1(string(id)) > '8'").count()
    )
