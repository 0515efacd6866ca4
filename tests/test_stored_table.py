from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sunledger.sources.files import FileSystem
from sunledger.sources.stored_table import StoredTable
from sunledger.workspace import create_small_df
from tests.feeds import spy_on_listings
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "key int, n bigint")


def make_partitioned_table(spark, path: Path, **options) -> StoredTable:
    return StoredTable(spark, str(path), expr("floor(key / 10)"), **options)


def add(stored, changes):
    return stored.union(changes).groupBy("key").agg(F.sum("n").alias("n"))


def list_data_files(path: Path) -> set[Path]:
    return set(path.rglob("*.parquet"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = make_partitioned_table(spark, tmp_path)
    table.merge(rows((1, 1), (-5, 1), (25, 1)), add)
    files_before = list_data_files(tmp_path)
    table.merge(rows((1, 4), (2, 1)), add)
    assert collect_sorted_rows(table.read()) == [(-5, 1), (1, 5), (2, 1), (25, 1)]
    assert {path.parent.name for path in list_data_files(tmp_path) - files_before} == {
        "slice=0"
    }
    assert collect_sorted_rows(table.read([-1, 99])) == [(-5, 1)]


def test_batch_merge_is_idempotent_across_restarts(spark, tmp_path, rows):
    for batch_id in (0, 0, 1, 1):
        make_partitioned_table(spark, tmp_path).merge(rows((1, 1)), add, batch_id)
    assert collect_sorted_rows(make_partitioned_table(spark, tmp_path).read()) == [
        (1, 2)
    ]


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, rows, monkeypatch
):
    table = make_partitioned_table(spark, tmp_path)
    table.merge(rows((1, 1)), add, 0)

    def raise_os_error(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "create_text", raise_os_error)
        table.merge(rows((1, 1), (30, 1)), add, 1)
    assert collect_sorted_rows(table.read()) == [(1, 1)]

    make_partitioned_table(spark, tmp_path).merge(rows((1, 1), (30, 1)), add, 1)
    assert collect_sorted_rows(table.read()) == [(1, 2), (30, 1)]


def test_upsert_and_replace(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.upsert(rows((1, 1), (None, 1), (2, 1)), ["key"])
    table.upsert(rows((1, 7), (None, 8)), ["key"])
    assert collect_sorted_rows(table.read()) == [(1, 7), (2, 1), (None, 8)]
    table.replace(table.read().filter("n > 100"))
    assert (table.read().columns, table.read().count()) == (["key", "n"], 0)


def test_writer_removes_only_its_own_superseded_files(spark, tmp_path, rows):
    make_partitioned_table(spark, tmp_path).merge(rows((1, 1)), add)
    previous_run_files = list_data_files(tmp_path)
    table = make_partitioned_table(spark, tmp_path, keep=2)
    table.merge(rows((50, 1)), add)
    for _ in range(3):
        table.merge(rows((1, 1)), add)
    assert collect_sorted_rows(table.read()) == [(1, 4), (50, 1)]
    assert previous_run_files <= list_data_files(tmp_path)
    assert len(list((tmp_path / "data").iterdir())) == 4


def test_rejects_mismatched_partition_expression(spark, tmp_path, rows):
    make_partitioned_table(spark, tmp_path).merge(rows((1, 1)), add)
    with pytest.raises(ValueError, match="sliced by"):
        StoredTable(spark, str(tmp_path), col("key")).merge(rows((1, 1)), add)


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()


def test_writer_detects_external_commits_without_listing_commit_log(
    spark, tmp_path, rows, monkeypatch
):
    table = make_partitioned_table(spark, tmp_path)
    other_writer = make_partitioned_table(spark, tmp_path, keep=1)
    table.write(rows((1, 1)))
    for _ in range(3):
        other_writer.write(rows((1, 1)))
    table.write(rows((1, 1)))

    listed_folders = spy_on_listings(monkeypatch)
    table.merge(rows((1, 1)), add, batch_id=0)
    assert collect_sorted_rows(table.read()) == [(1, 6)]
    assert [Path(folder).parent.name for folder in listed_folders] == ["data"]
