"""Tests that replay produces deterministic micro-batches. The malformed messages are synthetic."""

import random
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from sunledger.plans.live.queries import timed_advice_job
from sunledger.plans.steps import queries as steps
from sunledger.sources.files import FileSystem
from sunledger.sources.schemas import MESSAGES_SCHEMA
from sunledger.sources.topics import subscribe
from sunledger.streaming import replay, sinks
from sunledger.workspace import create_small_df
from tests.support import (
    data_dir,
    collect_rows,
    setting,
    collect_sorted_rows,
    parse_utc,
    write_parquet,
)

BAD_VALUES = (None, b"", b"too short", b"\xff 1 2 Alpha")


def records(values: list[bytes | None]) -> list[tuple]:
    """Build records in arrival order, with three partitions sharing each arrival time."""
    start = parse_utc("2024-06-01T10:00")
    return [
        (i % 3, i // 3, start + timedelta(seconds=i // 3), b"key", value)
        for i, value in enumerate(values)
    ]


def make_mixed_values(n_good: int, n_bad: int) -> list[bytes | None]:
    rng = random.Random(n_good)
    values = [b"%d None 9 City%d" % (rng.randrange(9), i % 4) for i in range(n_good)]
    values += rng.choices(BAD_VALUES, k=n_bad)
    return rng.sample(values, len(values))


def reference_batch_ids(rows: list[tuple], batches: int) -> list[int]:
    """Compute each record's expected batch ID from the number of preceding decodable records."""
    is_valid = [value not in BAD_VALUES for *_, value in rows]
    total = max(sum(is_valid), 1)
    return [
        min(sum(is_valid[:i]), total - 1) * min(batches, total) // total
        for i in range(len(rows))
    ]


@pytest.mark.parametrize(
    "n_good, n_bad, batches, partitions",
    [(200, 90, 3, 1), (200, 90, 3, 11), (7, 300, 3, 20), (2, 5, 6, 8), (0, 9, 6, 8)],
)
def test_assigns_records_to_batches_by_rank(
    spark, tmp_path, n_good, n_bad, batches, partitions
):
    rows = records(make_mixed_values(n_good, n_bad))
    work_dir = str(tmp_path / "work")
    messages_df = create_small_df(spark, rows, MESSAGES_SCHEMA).repartition(partitions)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        files_per_batch = replay.write_replay_topic(
            messages_df, str(tmp_path), batches=batches
        )
    stream = subscribe(spark, str(tmp_path), max_per_batch=files_per_batch)
    sinks.await_queries(
        sinks.write_each_batch(stream, lambda batch_df: batch_df, work_dir)
    )
    expected = [
        (*row, batch_id)
        for row, batch_id in zip(rows, reference_batch_ids(rows, batches))
    ]
    assert collect_sorted_rows(sinks.read_appended(spark, work_dir)) == sorted(expected)


def test_malformed_message_burst_does_not_skew_batch_sizes(spark, tmp_path):
    rows = records([b"too short"] * 720 + make_mixed_values(477, 3))
    write_parquet(tmp_path / "uv_messages.parquet", rows[::-1], MESSAGES_SCHEMA)
    observations = [
        (batch_id, *value.decode().split())
        for (*_, value), batch_id in zip(rows, reference_batch_ids(rows, 6))
        if value not in BAD_VALUES
    ]

    batch_sizes = Counter(
        collect_rows(timed_advice_job(spark, str(tmp_path)), "batch_id")
    )
    assert sorted(batch_sizes.values()) == [79] * 3 + [80] * 3

    counts_df = steps.stream_micro_batches(spark, str(tmp_path))
    expected_counts = Counter((batch_id, city) for batch_id, *_, city in observations)
    assert {
        (batch_id, city): n for city, n, batch_id in collect_rows(counts_df)
    } == expected_counts

    means = collect_sorted_rows(
        steps.stream_batch_advice(spark, str(tmp_path)), "batch_id", "avg_uv"
    )
    assert means == [
        (i, fmean(float(uv) for batch_id, uv, *_ in observations if batch_id == i))
        for i in range(6)
    ]


def test_batch_advice_is_deterministic(spark):
    first_run = collect_sorted_rows(
        steps.stream_batch_advice(spark, data_dir("sf0.01"))
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        assert (
            collect_sorted_rows(steps.stream_batch_advice(spark, data_dir("sf0.01")))
            == first_run
        )


def test_malformed_message_burst_is_split_across_batch_files(spark, tmp_path):
    messages_df = create_small_df(
        spark, records([None] * 4000 + make_mixed_values(40, 0)), MESSAGES_SCHEMA
    )
    assert (
        replay.write_replay_topic(messages_df.repartition(7), str(tmp_path), batches=2)
        == 4
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("uv_index/*.parquet")
    ]
    assert len(row_counts) == 8 and max(row_counts) < 1200


def test_topic_write_is_atomic(spark, tmp_path, monkeypatch):
    def raise_os_error(*_):
        raise OSError("stopped midway")

    messages_df = create_small_df(
        spark, records(make_mixed_values(20, 0)), MESSAGES_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "set_modified", raise_os_error)
        replay.write_replay_topic(messages_df, str(tmp_path))
    replay.write_replay_topic(messages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        replay.write_replay_topic(messages_df, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "uv_index")).count() == 20
