"""Test that file-based topics never lose messages: writes are either visible to readers or rejected."""

import os

import pytest

from sunledger.jobs import publishing
from sunledger.plans.outputs import published
from sunledger.sources import topics
from sunledger.sources.files import FileSystem
from sunledger.sources.schemas import RESPONSES_SCHEMA
from sunledger.streaming import sinks
from sunledger.workspace import create_small_df
from tests.support import collect_sorted_rows, parse_utc, write_parquet


@pytest.fixture
def address(tmp_path) -> str:
    return str(tmp_path / "topics")


@pytest.fixture
def stream(spark, tmp_path, address):
    """Return a function that writes one response and runs the named producer to completion."""

    def write_and_publish(producer: str, uv: int, mtime_s: int | None = None) -> None:
        path = tmp_path / producer / "responses" / f"{uv}.parquet"
        body = f'{{"result": {{"uv": {uv}}}}}'
        write_parquet(
            path,
            [(uv, "Alpha", parse_utc("2024-06-01T10:00"), 200, body)],
            RESPONSES_SCHEMA,
        )
        if mtime_s:
            os.utime(path, (mtime_s, mtime_s))
        job_dir = str(tmp_path / producer / "job")
        sinks.await_queries(
            *publishing.start_publishing(spark, str(path.parent), address, job_dir)
        )

    return write_and_publish


@pytest.fixture
def table(spark):
    return create_small_df(
        spark, [("key", "9 None None Beta")], "msg_key string, msg_value string"
    )


def values(spark, address: str) -> list[str]:
    return [
        value
        for (value,) in collect_sorted_rows(published(spark, address), "msg_value")
    ]


def test_file_with_old_modification_time_is_published(spark, address, stream):
    stream("first", 1)
    stream("first", 2, mtime_s=1_000_000_000)
    assert values(spark, address) == ["1.0 None None Alpha", "2.0 None None Alpha"]


def test_streaming_and_batch_writes_append_to_same_topic(spark, address, stream, table):
    topics.publish(table, address)
    stream("first", 1)
    stream("second", 2)
    topics.publish(table, address)
    stream("first", 3)
    streamed_values = [f"{uv}.0 None None Alpha" for uv in (1, 2, 3)]
    assert values(spark, address) == streamed_values + ["9 None None Beta"] * 2


def test_publish_once_is_idempotent_after_partial_failure(
    spark, tmp_path, address, table, monkeypatch
):
    original_move = FileSystem.move_into
    outbox = str(tmp_path / "outbox")

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "move_into", move_then_fail)
        topics.publish_once(table.union(table), outbox, address)
    for _ in range(2):
        topics.publish_once(table.union(table), outbox, address)
    assert values(spark, address) == ["9 None None Beta"] * 2


def test_publish_rejects_directory_with_file_sink_metadata(tmp_path, address, table):
    (tmp_path / "topics" / "uv_index" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        topics.publish(table, address)
