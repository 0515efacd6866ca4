"""Compare approximate aggregations with exact results."""

import pytest

from sunledger.plans.exposure import queries
from tests.support import (
    assert_quantiles,
    data_dir,
    query_prepared_inputs,
    collect_rows,
)


@pytest.fixture(params=["typical", "odd"])
def folder(request, odd) -> str:
    """Use the large dataset for the typical case so that the sketches have to compress."""
    return odd if request.param == "odd" else data_dir("sf0.1")


def test_approx_uv_quantiles_are_within_tolerance(spark, folder):
    daylight = query_prepared_inputs(
        folder, "SELECT territory, year, uv_index FROM readings WHERE uv_index > 0"
    )
    groups = daylight.groupby(["territory", "year"]).uv_index
    estimated = collect_rows(queries.approx_uv_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in estimated} == groups.size().to_dict()
    for territory, year, _, *quantiles in estimated:
        assert_quantiles(
            groups.get_group((territory, year)), dict(zip((0.5, 0.9, 0.99), quantiles))
        )


def test_approx_active_stations_are_within_tolerance(spark, folder):
    exact = query_prepared_inputs(
        folder,
        """SELECT coalesce(year, 0) AS y, coalesce(month, 0) AS m, count(*) AS n_readings,
                  count(DISTINCT (lat, lon)) AS stations, count(DISTINCT (lat, lon, day)) AS days
           FROM readings WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ROLLUP (year, month)""",
    ).set_index(["y", "m"])
    estimated = collect_rows(queries.approx_active_stations(spark, folder))
    assert len(estimated) == len(exact)
    for year, month, n_readings, *approx_counts in estimated:
        exact_n_readings, *exact_counts = exact.loc[(year or 0, month or 0)]
        assert n_readings == exact_n_readings
        assert approx_counts == pytest.approx(exact_counts, rel=0.03, abs=1)
