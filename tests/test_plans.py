"""Test the physical plan properties required to scale to large inputs."""

import pytest

from sunledger.operators import messages, quality, readings, reports, series
from sunledger.plans.inputs import Inputs
from tests.support import assert_same_rows, data_dir


@pytest.fixture
def tables(spark) -> Inputs:
    return Inputs(spark, data_dir("sf0.01"))


@pytest.fixture
def points(tables):
    return readings.points(tables.raw())


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_enrich_and_decode_do_not_shuffle(tables, plan_of):
    for df in (
        readings.enrich(tables.raw()),
        messages.decode(tables.table("uv_messages")),
    ):
        assert "Exchange" not in plan_of(df)


def test_report_uses_column_pruning_and_partial_aggregation(tables, plan_of):
    plan = plan_of(reports.yearly_max_avg(tables.totals()))
    assert "ReadSchema: struct<ts:string,uv_index:string>" in plan
    assert "partial_max" in plan.rpartition("Exchange")[2]


def test_cohort_year_filter_is_pushed_down(tables, plan_of):
    assert "GreaterThanOrEqual(ts,2014)" in plan_of(
        tables.cohort_year_totals(), "formatted"
    )


def test_site_lookup_uses_broadcast_join(tables, plan_of):
    plan = plan_of(readings.enrich(tables.raw(), tables.sites()))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_timestamp_is_parsed_once(points, plan_of):
    assert plan_of(points, "formatted").count("regexp_extract(") == 1


def find_shuffles(plan: str) -> list[tuple[str, str]]:
    """Return each Exchange node paired with its child, in reverse execution order."""
    nodes = plan.splitlines()
    return [
        (node, child) for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]


@pytest.mark.parametrize(
    "analysis",
    [series.hourly_grid, quality.stuck_runs, quality.with_faults, messages.replay],
)
def test_window_functions_share_one_shuffle_by_station_and_day(
    points, plan_of, analysis
):
    plan = plan_of(analysis(readings.with_territory(points)))
    (window_shuffle, _), (dedup_shuffle, partial_agg) = find_shuffles(plan)
    assert (
        "day#" in window_shuffle
        and "read_at#" in dedup_shuffle
        and "partial_max" in partial_agg
    )
    assert "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize("analysis", [quality.stuck_runs, quality.with_faults])
def test_fault_detection_uses_one_sort_and_two_window_operators(
    points, plan_of, analysis
):
    plan = plan_of(analysis(points))
    assert (plan.count("Sort ["), plan.count("Window [")) == (1, 2)


@pytest.mark.parametrize("analysis", [series.daily_dose, series.fastest_burn])
def test_daily_results_are_partially_aggregated_before_final_shuffle(
    points, plan_of, analysis
):
    (agg_shuffle, partial_agg), (window_shuffle, _), _ = find_shuffles(
        plan_of(analysis(points))
    )
    assert (
        "day#" in window_shuffle and "day#" in agg_shuffle and "partial_" in partial_agg
    )


def test_gaps_scans_input_once_and_avoids_partitioning_by_station_alone(
    spark, points, plan_of
):
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold_key, -1)
    try:
        broadcast_df = quality.gaps(points)
        shuffled_df = quality.gaps(points, max_broadcast_bytes=0)
        plans = plan_of(broadcast_df), plan_of(shuffled_df)
        assert_same_rows(broadcast_df, shuffled_df)
    finally:
        spark.conf.unset(threshold_key)
    assert all("FileScan" not in plan for plan in plans)
    assert "hashpartitioning" not in plans[0]
    last_join = next(line for line in plans[1].splitlines() if "Join" in line)
    assert "day#" in last_join
