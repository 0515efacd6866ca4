"""Tests that micro-batch writes and file listings scale with batch size, not table size."""

from itertools import count, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sunledger.jobs.feed_archive import FeedArchive
from sunledger.sources.files import FileSystem
from sunledger.sources.schemas import MESSAGES_SCHEMA, TABLE_SCHEMAS
from sunledger.streaming.advice import CityAdvice
from sunledger.workspace import meanwhile, create_small_df
from tests.feeds import make_message, spy_on_listings
from tests.support import assert_same_rows, collect_rows

CITIES = "ABCDE"


def at(time: str, uv=1, city: str = "A") -> tuple:
    return make_message(f"2024-06-01T{time}", uv, city)


def make_city_messages(hour: int, minutes: range) -> list[tuple]:
    return [
        at(f"{hour:02d}:{m:02d}:00", m % 7, city)
        for m, city in product(minutes, CITIES)
    ]


class MicroBatchDriver:
    """Simulates a stream by sending micro-batches to a live table and counting the rows written."""

    def __init__(self, spark, table, folder: Path):
        self.spark = spark
        self.table = table
        self.folder = folder
        self.sent, self.batch_id = [], -1

    def frame(self, messages):
        return create_small_df(
            self.spark, [(0, 0, *fields) for fields in messages], MESSAGES_SCHEMA
        )

    def send(self, *messages) -> int:
        """Process the messages as a new micro-batch and return the number of Parquet rows written."""
        self.sent, self.last, self.batch_id = (
            [*self.sent, *messages],
            messages,
            self.batch_id + 1,
        )
        return self.send_again()

    def send_again(self) -> int:
        existing_files = set(self.folder.rglob("*.parquet"))
        self.table.update(self.frame(self.last), self.batch_id)
        new_files = set(self.folder.rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    def assert_whole(self) -> None:
        expected_df = self.table.present(self.table.summarise(self.frame(self.sent)))
        assert_same_rows(self.table.read(), expected_df)


@pytest.fixture
def windows(spark, tmp_path, monkeypatch) -> MicroBatchDriver:
    monkeypatch.setattr(CityAdvice, "fold_from", 3)
    return MicroBatchDriver(spark, CityAdvice(spark, str(tmp_path)), tmp_path)


def make_archive(spark, folder: Path) -> FeedArchive:
    city_rows = [(city, float(lat), 2.0, 0) for lat, city in enumerate(CITIES)]
    return FeedArchive(
        spark, str(folder), create_small_df(spark, city_rows, TABLE_SCHEMAS["cities"])
    )


@pytest.fixture
def archive(spark, tmp_path, monkeypatch) -> MicroBatchDriver:
    monkeypatch.setattr(FeedArchive, "fold_from", 2)
    return MicroBatchDriver(spark, make_archive(spark, tmp_path), tmp_path)


def read_csv_files(folder: Path) -> dict[tuple, list[str]]:
    """Return the data lines of each CSV file, keyed by file name and modification time."""
    return {
        (path.name, path.stat().st_mtime_ns): path.read_text().splitlines()[1:]
        for path in folder.glob("*.csv")
    }


def read_csv_lines(folder: Path) -> list[str]:
    return sorted(line for lines in read_csv_files(folder).values() for line in lines)


def test_batch_writes_only_affected_windows_and_compacts_completed_hour_once(windows):
    assert windows.send(at("10:01:00")) == 1
    assert windows.send(*make_city_messages(10, range(1, 59))) == 290
    assert windows.send(at("10:58:00", "None"), at("10:59:00"), at("10:59:00", 4)) == 2
    windows.assert_whole()

    assert windows.send(at("11:01:00")) == 1 + 291
    assert windows.table.table.fragmented() == []
    assert windows.send(at("10:30:00", 9)) == windows.send(at("11:02:00")) == 1
    assert windows.send_again() == 0
    windows.assert_whole()


def test_active_partition_is_compacted_at_fragment_limit(windows, monkeypatch):
    monkeypatch.setattr(CityAdvice, "max_pieces", 4)
    assert [windows.send(at("10:01:00", uv)) for uv in range(5)] == [1, 1, 1, 2, 1]
    assert collect_rows(windows.table.read(), "n_messages", "avg_uv") == [(5, 2.0)]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, windows, monkeypatch
):
    def fail_second_commit(*args):
        if next(commit_counter) == 1:
            raise OSError("stopped midway")
        original_create_text(*args)

    commit_counter = count()
    original_create_text = FileSystem.create_text
    for uv in range(3):
        windows.send(at("10:01:00", uv))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "create_text", fail_second_commit)
        windows.send(at("11:01:00"))
    windows.table = CityAdvice(spark, str(tmp_path))
    windows.send_again()
    windows.assert_whole()
    assert windows.send(at("11:02:00")) == 1 + 1
    windows.assert_whole()


def test_archive_writes_only_new_and_corrected_files(archive, tmp_path, monkeypatch):
    def send_and_count_lines(*messages) -> int:
        existing_files = read_csv_files(tmp_path)
        archive.send(*messages)
        return sum(
            len(lines)
            for key, lines in read_csv_files(tmp_path).items()
            if key not in existing_files
        )

    assert send_and_count_lines(*make_city_messages(10, range(58))) == 290
    listed_paths = spy_on_listings(monkeypatch)
    assert send_and_count_lines(at("10:59:00", "None"), at("10:59:01", 2)) == 2
    assert send_and_count_lines(at("11:00:00")) == 1
    # A duplicate or lower value rewrites nothing; a higher one rewrites only the affected file.
    assert send_and_count_lines(at("10:59:01", 2), at("10:05:00", 3)) == 0
    assert send_and_count_lines(at("10:59:00", -1)) == 2
    assert not {str(tmp_path), f"{tmp_path}/_job/table/commits"} & set(listed_paths)

    stored_rows = collect_rows(archive.table.read(), "ts", "lat", "lon", "uv_index")
    assert read_csv_lines(tmp_path) == sorted(
        ",".join(map(str, row)) for row in stored_rows
    )
    assert archive.table.read().groupBy().sum("n_messages").first()[0] == len(
        archive.sent
    )


def test_archive_writes_at_most_one_file_per_task(archive, tmp_path, monkeypatch):
    def spy_on_put(fs, source, target):
        task_ids.append(Path(source).name.split("-")[1])
        original_put(fs, source, target)

    original_put = FileSystem.put
    monkeypatch.setattr(FileSystem, "put", spy_on_put)
    monkeypatch.setattr("sunledger.jobs.feed_archive._ROWS_PER_FILE", 25)
    for uv in (1.0, 2.0):
        task_ids = []
        archive.send(
            *(at(f"10:{m:02d}:00", uv, city) for m, city in product(range(58), CITIES))
        )
        assert (
            len(set(task_ids)) == len(task_ids) == len(read_csv_files(tmp_path)) == 12
        )
        assert [line.rpartition(",")[2] for line in read_csv_lines(tmp_path)] == [
            str(uv)
        ] * 290


def test_interrupted_correction_keeps_all_readings_visible(
    spark, archive, tmp_path, monkeypatch
):
    def put_then_fail(*args):
        original_put(*args)
        raise OSError("stopped midway")

    def read_uv_values() -> list[str]:
        return sorted(line.rpartition(",")[2] for line in read_csv_lines(tmp_path))

    original_put = FileSystem.put
    archive.send(at("10:00:00", 1), at("11:00:00", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "put", put_then_fail)
        archive.send(at("10:00:00", 5), at("11:00:00", 5))
    assert read_uv_values() == ["1.0", "5.0"]

    archive.table = make_archive(spark, tmp_path)
    archive.send_again()
    assert read_uv_values() == ["5.0", "5.0"]
    assert collect_rows(archive.table.read(), "n_messages") == [(2,), (2,)]
    assert len(list(tmp_path.glob("_job/superseded/[0-9]*"))) == 2


def test_background_write_failure_propagates_to_batch(spark):
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        pass
