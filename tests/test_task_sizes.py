"""Test that task count, not task size, grows with input volume, using synthetic readings."""

from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sunledger import distribution
from sunledger.jobs import deliveries, refresh
from sunledger.operators import quality, readings
from sunledger.sources.schemas import STATISTICS_SCHEMA, TABLE_SCHEMAS
from sunledger.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    make_raw_readings,
    collect_sorted_rows,
    parse_utc,
)

ROWS_PER_TASK = 100
TIMES = [
    f"2014-01-01 {hour:02d}:{minute:02d}:00"
    for hour, minute in product(range(20), range(60))
]


@pytest.fixture
def raw(spark, monkeypatch):
    """Return one day of readings for two stations, with a few duplicates, in one partition."""
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", ROWS_PER_TASK)
    rows = [(ts, lat, 2, 5) for ts, lat in product(TIMES, (0, 1))]
    return make_raw_readings(
        spark, [*rows, *rows[:6], (TIMES[0], "-0.0", 2, 9)]
    ).coalesce(1)


def test_enriched_table_is_sorted_and_written_in_small_tasks(raw, tmp_path):
    stored_df = deliveries.write_enriched_readings(raw, str(tmp_path / "enriched"))
    assert_same_rows(stored_df, readings.enrich(raw))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert max(row_counts) <= 2 * ROWS_PER_TASK


def make_corrections(spark):
    lines = ["head", f"{TIMES[0]},0,2,7", f"{TIMES[0]},0,2,5", f"{TIMES[0]},3,2,5"]
    rows = [
        (1, line_number, parse_utc("2018-01-01"), line)
        for line_number, line in enumerate(lines)
    ]
    return create_small_df(spark, rows, TABLE_SCHEMAS["reading_lines"])


def assert_small_sorted_files(folder: Path) -> None:
    file_contents = [
        pq.read_table(path).to_pydict() for path in folder.rglob("*.parquet")
    ]
    assert file_contents
    for columns in file_contents:
        sort_keys = list(zip(columns["lat"], columns["lon"], columns["read_at"]))
        assert sort_keys == sorted(sort_keys) and len(sort_keys) <= 2 * ROWS_PER_TASK


def test_load_and_merge_each_shuffle_readings_once(spark, raw, tmp_path, capsys):
    def explain_and_write(df, *args, **kwargs):
        df.explain()
        plans.append(capsys.readouterr().out.partition("InMemoryRelation")[0])
        return original_write(df, *args, **kwargs)

    store = deliveries.ReadingStore(spark, str(tmp_path))
    plans = []
    original_write, store.table.write = store.table.write, explain_and_write
    store.load_archive(raw)
    assert store.merge_deliveries(make_corrections(spark)) == [201401]
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert_small_sorted_files(tmp_path)
    assert collect_sorted_rows(store.read().groupBy("origin", "uv_index").count()) == [
        ("archive", 5.0, 2399),
        ("inserted", 5.0, 1),
        ("replaced", 5.0, 1),
    ]


def test_profile_range_partitions_readings_before_counting_duplicates(raw, capsys):
    profile_df = quality.profile_stations(raw)
    day = date(2014, 1, 1)
    profile_df.explain()
    first_shuffle = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "rangepartitioning" in first_shuffle and "Aggregate" not in first_shuffle
    assert collect_sorted_rows(profile_df) == [
        (0.0, 2.0, 1204, 0, 0, 0, 3, 1, day, day),
        (1.0, 2.0, 1203, 0, 0, 0, 3, 1, day, day),
    ]


def test_refresh_keeps_stored_readings_in_small_sorted_files(spark, raw, tmp_path):
    tables = refresh.ReportTables(spark, str(tmp_path))
    output_dir = str(tmp_path / "update")
    tables.load(raw, create_small_df(spark, [], STATISTICS_SCHEMA))
    release_df = create_small_df(spark, [], TABLE_SCHEMAS["cancer_lines"])
    refresh.refresh_reports(tables, make_corrections(spark), release_df, output_dir)
    assert_small_sorted_files(tmp_path / "readings")
    changes_df = refresh.read_changes(spark, output_dir)
    assert collect_sorted_rows(changes_df, "measure", "old_value", "new_value") == [
        ("avg_uv", pytest.approx(5 + 4 / 2400), 5.0),
        ("max_uv", 9.0, 5.0),
    ]


def test_points_are_unchanged_when_partitioned_by_day(raw, capsys):
    by_day_df = readings.points(raw, by_day=True)
    by_day_df.explain()
    (shuffle,) = (
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    )
    assert "day#" in shuffle and "read_at#" not in shuffle
    assert_same_rows(by_day_df, readings.points(raw))
