"""Tests for data repair and cleaning. The malformed rows are synthetic."""

from datetime import date

import numpy as np
import pytest

from sunledger.operators import cleaning, outcomes, readings, repair
from sunledger.plans.cleaning import queries
from sunledger.plans.expected_sql import load_expected_sql
from sunledger.plans.inputs import Inputs
from sunledger.plans.stations.queries import spike_readings, stuck_sensor_runs
from sunledger.sources.schemas import STATISTICS_SCHEMA, TABLE_SCHEMAS
from sunledger.workspace import create_small_df
from tests.support import (
    connect_duckdb,
    query_prepared_inputs,
    make_raw_readings,
    collect_sorted_rows,
    to_pandas,
    parse_utc,
)

DRIFTS_SCHEMA = (
    "lat double, lon double, drifted boolean, shifted_on date, correction_factor double"
)
READING_KEY_COLUMNS = ["lat", "lon", "read_at"]


def test_repair_readings_fixes_only_unambiguous_errors(spark):
    stations_df = create_small_df(
        spark, [(1, "Pool", -34.0, 151.0, "T", None, 0)], TABLE_SCHEMAS["stations"]
    )
    noon = "2014-01-02 12:00:00"
    repair_cases = {
        (" 02/01/2014 12:00 ", "-34", "151", "3,2"): (
            noon,
            "-34",
            "151",
            "3.2",
            "ts uv_index",
        ),
        (noon, "151", "-34", "1"): (noon, "-34.0", "151.0", "1", "lat lon"),
        (noon, "-34.001", "151", "2"): (noon, "-34.0", "151", "2", "lat"),
    }
    unchanged_rows = [
        *[(noon, "-34", "151.00", "4")] * 20,
        # These coordinates occur too often to be treated as a typo.
        *[(noon, "-34.01", "151", "5")] * 3,
        ("2/1/2014", "-35", "151", "1,234"),
        (None, None, "n/a", None),
    ]
    repaired_df = repair.repair_readings(
        make_raw_readings(spark, [*repair_cases, *unchanged_rows]), stations_df
    )
    expected = [*repair_cases.values(), *((*row, "") for row in unchanged_rows)]
    assert collect_sorted_rows(repaired_df) == sorted(
        expected, key=lambda row: [(v is None, v) for v in row]
    )


def test_repair_statistics_normalizes_to_most_frequent_spelling(spark):
    valid_row = (
        "Incidence",
        "Lip cancer",
        "2014",
        "Males",
        "Tasmania",
        "1234",
        "1.5",
        "C00",
    )
    repair_cases = {
        ("incidence", "lip cancer", *valid_row[2:]): "data_type cancer_group",
        (*valid_row[:3], "MALES", "Tasmania ", *valid_row[5:]): "sex area",
        (
            *valid_row[:2],
            "2014–15",
            "Males",
            "tas",
            " 1,234",
            *valid_row[6:],
        ): "area stat_year case_count",
    }
    unchanged_rows = [
        (None, "Footnote", "14–15", None, "Victoria", count, None, None)
        for count in ("n.p.", "12,34")
    ]
    territories_df = create_small_df(
        spark, [valid_row, valid_row, *repair_cases, *unchanged_rows], STATISTICS_SCHEMA
    )
    districts_df = create_small_df(spark, [], TABLE_SCHEMAS["district_stats"])
    repaired_df = outcomes.parse_statistics(
        repair.repair_statistics(
            outcomes.union_area_levels(territories_df, districts_df)
        )
    )
    columns = (
        "data_type",
        "cancer_group",
        "year",
        "sex",
        "area",
        "case_count",
        "repaired",
    )
    expected_row = ("Incidence", "Lip cancer", 2014, "Males", "Tasmania", 1234.0)
    assert collect_sorted_rows(repaired_df, *columns) == [
        *(
            (*expected_row, fields)
            for fields in sorted(["", "", *repair_cases.values()])
        ),
        *[(None, "Footnote", None, None, "Victoria", None, "")] * 2,
    ]


def test_repair_statistics_preserves_row_count_and_parseable_values(spark, folder):
    before_pdf = query_prepared_inputs(folder, "FROM statistics")
    after_pdf = to_pandas(queries.repair_cancer_stats(spark, folder))
    assert len(after_pdf) == len(before_pdf)
    assert after_pdf.rate.sum() == pytest.approx(before_pdf.rate.sum())
    unchanged_counts_pdf = after_pdf[~after_pdf.repaired.str.contains("case_count")]
    assert unchanged_counts_pdf.case_count.sum() == pytest.approx(
        before_pdf.case_count.sum()
    )
    for column in ("data_type", "cancer_group", "sex", "area"):
        assert (
            after_pdf[column].nunique()
            == after_pdf[column].str.strip().str.lower().nunique()
        )


def test_clean_handles_each_fault_type(spark):
    cases = {
        "2014-01-01 23:40:00": (1, 1, None),
        "2014-01-01 23:50:00": (9, 2, "spike"),
        "2014-01-02 00:10:00": (4, 8, "drift"),
        **{f"2014-01-02 1{hour}:00:00": (5, None, "stuck") for hour in range(4)},
        "2014-01-02 14:00:00": (3, 6, "drift"),
    }
    raw_df = make_raw_readings(
        spark, [(ts, 1, 2, uv) for ts, (uv, *_) in cases.items()]
    )
    drift_rows = [(1.0, 2.0, True, date(2014, 1, 2), 2.0)] * 2 + [
        (3.0, 4.0, False, None, 1.0)
    ]
    cleaned_df = cleaning.clean(
        readings.points(raw_df), create_small_df(spark, drift_rows, DRIFTS_SCHEMA)
    )
    assert collect_sorted_rows(cleaned_df) == [
        (1, 2, parse_utc(ts), *expected) for ts, expected in cases.items()
    ]
    summary_df = cleaning.summarise_cleaning_effect(cleaned_df, "lat")
    assert collect_sorted_rows(summary_df) == [(1, 8, 1, 4, 2, 9, 8, 4.625, 4.25)]


def test_clean_flags_exactly_the_detected_spikes_and_stuck_runs(spark, folder):
    empty_drifts_df = create_small_df(spark, [], DRIFTS_SCHEMA)
    cleaned_pdf = to_pandas(
        cleaning.clean(Inputs(spark, folder).points(), empty_drifts_df)
    )
    connection = connect_duckdb(folder)
    spikes_pdf, runs_pdf = (
        connection.sql(load_expected_sql(q)).df()
        for q in (spike_readings, stuck_sensor_runs)
    )

    original_uv = (
        query_prepared_inputs(folder, "FROM points")
        .set_index(READING_KEY_COLUMNS)
        .uv_index
    )
    assert (
        cleaned_pdf.set_index(READING_KEY_COLUMNS).logged_uv.to_dict()
        == original_uv.to_dict()
    )
    flagged_pdf = cleaned_pdf[cleaned_pdf.fault == "spike"].merge(
        spikes_pdf, on=READING_KEY_COLUMNS, how="outer", suffixes=("", "_x")
    )
    assert len(flagged_pdf) == len(spikes_pdf) > 0
    assert (
        flagged_pdf.uv_index
        <= np.maximum(flagged_pdf.before_uv, flagged_pdf.after_uv) + 1e-9
    ).all()
    in_runs_pdf = cleaned_pdf.merge(runs_pdf, on=["lat", "lon"]).query(
        "started_at <= read_at <= ended_at"
    )
    n_stuck = (cleaned_pdf.fault == "stuck").sum()
    assert (in_runs_pdf.fault == "stuck").sum() == n_stuck == runs_pdf.n_points.sum()
    valid_pdf = cleaned_pdf[cleaned_pdf.fault.isna()]
    assert (valid_pdf.uv_index == valid_pdf.logged_uv).all()
