"""Tests for validating and merging deliveries. The malformed lines are synthetic."""

import re
from datetime import date
from itertools import count

import pytest

from sunledger.jobs import deliveries, refresh
from sunledger.sources.files import FileSystem
from sunledger.sources.schemas import STATISTICS_SCHEMA, TABLE_SCHEMAS
from sunledger.workspace import create_small_df
from tests.support import (
    make_raw_readings,
    collect_rows,
    collect_sorted_rows,
    parse_utc,
)

NT = "Northern Territory"


def make_delivery(spark, file_id: int, day: int, *lines: str):
    rows = [
        (file_id, i, parse_utc(f"2018-01-{day:02d}"), line)
        for i, line in enumerate(("head", *lines), 1)
    ]
    return create_small_df(spark, rows, TABLE_SCHEMAS["reading_lines"])


def test_enriched_table_is_parquet_partitioned_by_year(spark, tmp_path, capsys):
    path = str(tmp_path / "enriched")
    initial_df = make_raw_readings(
        spark, [("2013-01-01", 1, 2, 3), ("2014-01-01", 1, 2, 3)]
    )
    for _ in range(3):
        deliveries.write_enriched_readings(initial_df, path)
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == spark.read.parquet(path).count() == 2
    )
    spark.read.parquet(path).filter("year = 2014").explain("formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2014", capsys.readouterr().out)

    rewritten_df = deliveries.write_enriched_readings(
        initial_df.filter("ts > '2014'"), path
    )
    assert collect_rows(rewritten_df) == [
        ("2014-01-01", 1.0, 2.0, 3.0, 2014, 1, 1, "Northern Territory")
    ]
    assert spark.read.parquet(path).count() == 1
    assert collect_rows(spark.read.parquet(f"{path}.superseded/*"), "ts") == [
        ("2013-01-01",)
    ]


@pytest.mark.parametrize("renames_done", range(2, 6))
def test_rerun_completes_interrupted_table_swap(
    spark, tmp_path, monkeypatch, renames_done
):
    def make_yearly_readings(uv_by_year: dict[int, int]):
        return make_raw_readings(
            spark, [(f"{year}-01-01", 1, 2, uv) for year, uv in uv_by_year.items()]
        )

    def list_part_files() -> set[tuple[str, str]]:
        return {(part.parent.name, part.name) for part in tmp_path.rglob("*.parquet")}

    def rename_or_fail(*args):
        if next(rename_counter) == renames_done:
            raise OSError("stopped midway")
        original_rename(*args)

    path = str(tmp_path / "enriched")
    rename_counter = count()
    original_rename = FileSystem.rename
    deliveries.write_enriched_readings(
        make_yearly_readings({2011: 1, 2012: 1, 2013: 1, 2014: 1}), path
    )
    new_uv_by_year = {2012: 1, 2013: 1, 2014: 7, 2015: 7}
    initial_files = list_part_files()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", rename_or_fail)
        deliveries.write_enriched_readings(make_yearly_readings(new_uv_by_year), path)
    files_after_failure = list_part_files()
    assert sorted(
        partition for partition, _ in files_after_failure - initial_files
    ) == ["year=2014", "year=2015"]
    assert (tmp_path / "enriched").exists() == (renames_done == 2)

    stored_df = deliveries.write_enriched_readings(
        make_yearly_readings(new_uv_by_year), path
    )
    assert collect_sorted_rows(stored_df, "year", "uv_index") == list(
        new_uv_by_year.items()
    )
    assert (
        list_part_files() == files_after_failure
        and not (tmp_path / "enriched.next").exists()
    )


def test_enriched_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        deliveries.write_enriched_readings(make_raw_readings(spark, []), str(tmp_path))


def test_refresh_is_resumable_idempotent_and_order_independent(
    spark, tmp_path, monkeypatch
):
    def fail_merge(*_):
        raise OSError("stopped midway")

    def make_stats_row(year: int, case_count: str) -> tuple:
        return (
            "Incidence",
            "Melanoma of the skin",
            str(year),
            "Persons",
            NT,
            case_count,
            "1",
            "C",
        )

    noon_in_year = "{}-06-01 12:00:00".format
    archive_rows = [
        (noon_in_year(2014), 1, 2, 9),
        (noon_in_year(2014), 3, 4, 5),
        (noon_in_year(2013), 1, 2, 2),
    ]
    archive_df = make_raw_readings(spark, archive_rows)
    earlier_df = make_delivery(
        spark, 1, 1, f"{noon_in_year(2014)},1,2,8", f"{noon_in_year(2015)},1,2,n/a"
    )
    later_df = make_delivery(spark, 2, 2, f"{noon_in_year(2014)},1,2,1")
    lines = enumerate(["head", ",".join(make_stats_row(2014, "12"))])
    release_df = create_small_df(spark, list(lines), TABLE_SCHEMAS["cancer_lines"])
    tables = refresh.ReportTables(spark, str(tmp_path / "tables"))
    output_path = str(tmp_path / "update")
    tables.load(
        archive_df,
        create_small_df(
            spark,
            [make_stats_row(2014, "10"), make_stats_row(2015, "7")],
            STATISTICS_SCHEMA,
        ),
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables.statistics, "merge_release", fail_merge)
        refresh.refresh_reports(tables, later_df, release_df, output_path)
    for deliveries_df in (earlier_df.union(later_df), earlier_df):
        metrics_df = refresh.refresh_reports(
            tables, deliveries_df, release_df, output_path
        )
        assert collect_sorted_rows(refresh.read_changes(spark, output_path)) == [
            (NT, 2014, "avg_uv", 7.0, 3.0),
            (NT, 2014, "cases", 10.0, 12.0),
            (NT, 2014, "max_uv", 9.0, 5.0),
        ]
        assert metrics_df.count() == 2 + 4 + 4
        assert (NT, 2015, "cases", 7.0, 7.0, False) in collect_rows(metrics_df)


def test_validation_accounts_for_every_line(spark, tmp_path):
    lines_df = make_delivery(
        spark, 1, 1, "2014-01-02,1,2,3", " ", "a,b", "soon,1,2,3", "2014-03-04,n/a,2,"
    )
    counts_df = deliveries.validate_deliveries(
        lines_df.union(make_delivery(spark, 2, 1)), str(tmp_path)
    )
    assert collect_sorted_rows(counts_df) == [
        (1, 5, 1, 1, 1, 2, 1, 1, date(2014, 1, 2), date(2014, 3, 4)),
        (2, 0, 0, 0, 0, 0, 0, 0, None, None),
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (1, 4, "malformed", "a,b"),
        (1, 5, "undated", "soon,1,2,3"),
    ]
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    assert collect_sorted_rows(accepted_df, "line_no", "lat", "uv_index") == [
        (2, 1.0, 3.0),
        (6, None, None),
    ]


def test_merge_deliveries_is_idempotent_and_order_independent(spark, tmp_path):
    noon_in_month = "2014-{:02d}-01 12:00:00".format
    archive_df = make_raw_readings(
        spark,
        [
            (noon_in_month(1), 1, 2, 3),
            (noon_in_month(1), 1, 2, 4),
            (noon_in_month(2), 1, 2, 5),
        ],
    )
    earlier_df = make_delivery(
        spark,
        9,
        1,
        f"{noon_in_month(2)},1,2,6",
        f"{noon_in_month(3)},1,2,7",
        f"{noon_in_month(3)},1.0,2,1",
    )
    later_df = make_delivery(spark, 8, 2, f"{noon_in_month(2)},1,2,n/a")
    steps = {
        "archive": lambda store: store.load_archive(archive_df),
        "early": lambda store: store.merge_deliveries(earlier_df),
        "late": lambda store: store.merge_deliveries(later_df),
    }
    for order in (
        ("archive", "early", "late"),
        ("late", "archive", "early", "early", "archive"),
    ):
        store = deliveries.ReadingStore(spark, str(tmp_path / order[0]))
        for step in order:
            steps[step](store)
        assert collect_sorted_rows(
            store.read(), "read_at", "uv_index", "origin", "file_id"
        ) == [
            (parse_utc(noon_in_month(1)), 4.0, "archive", None),
            (parse_utc(noon_in_month(2)), None, "replaced", 8),
            (parse_utc(noon_in_month(3)), 1.0, "inserted", 9),
        ]


def test_merging_release_twice_preserves_case_counts(spark, tmp_path):
    counts_by_year = {"2011": "1", "2012": "2", "2013": "3", "2014": "n.p."}
    existing_rows = [
        ("Incidence", "G", year, "Males", "T", n, "1", "C")
        for year, n in counts_by_year.items()
    ]
    release_counts = (
        ("2012", "9"),
        ("2012", "2"),
        ("2013", '"1,234"'),
        ("2014", ""),
        ("2015", "5"),
    )
    lines = [
        "head",
        *(f"Incidence,G,{year},Males,T,{n},1,C" for year, n in release_counts),
    ]
    release_df = create_small_df(
        spark, list(enumerate(lines)), TABLE_SCHEMAS["cancer_lines"]
    )

    store = deliveries.StatisticsStore(spark, str(tmp_path))
    store.load(create_small_df(spark, existing_rows, STATISTICS_SCHEMA))
    store.merge_release(release_df)
    merged_rows = collect_sorted_rows(
        store.read(), "year", "case_count", "previous_count", "change"
    )
    assert merged_rows == [
        (2011, 1.0, 1.0, "kept"),
        (2012, 2.0, 2.0, "unchanged"),
        (2013, None, 3.0, "revised"),
        (2014, None, None, "unchanged"),
        (2015, 5.0, None, "inserted"),
    ]
    store.merge_release(release_df)
    assert collect_sorted_rows(store.read(), "year", "case_count") == [
        row[:2] for row in merged_rows
    ]
