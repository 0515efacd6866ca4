"""Tests for correlating UV exposure with cancer rates, using synthetic data."""

import pytest

from sunledger.operators import health
from sunledger.workspace import create_small_df
from tests.support import collect_sorted_rows

RATES_SCHEMA = "data_type string, cancer_group string, sex string, district string, year int, rate double"


def test_rates_are_not_broadcast_even_when_small(spark, capsys):
    peaks = [(district, 2014, float(n)) for n, district in enumerate("ABC")]
    rates = [
        ("Incidence", "G", "Males", district, 2015, 2 * peak)
        for district, _, peak in peaks
    ]
    exposure_df = create_small_df(
        spark, peaks, "district string, year int, avg_peak double"
    )
    result_df = health.correlate_exposure_with_rates(
        exposure_df, create_small_df(spark, rates * 2, RATES_SCHEMA)
    )

    (row,) = collect_sorted_rows(
        result_df, "lag_years", "n_pairs", "correlation", "slope"
    )
    assert row == pytest.approx((1, 3, 1.0, 2.0))
    result_df.collect()
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
