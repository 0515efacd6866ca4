"""Test that Kafka retries are deduplicated, using synthetic responses and records."""

import pytest
from pyspark.errors import PySparkException

from sunledger.jobs import live_advice, publishing
from sunledger.sources import topics
from sunledger.sources.schemas import RESPONSES_SCHEMA
from sunledger.streaming import intake, sinks
from sunledger.workspace import create_small_df
from tests import fake_kafka
from tests.feeds import delete_last_commits
from tests.support import (
    collect_rows,
    setting,
    collect_sorted_rows,
    parse_utc,
    write_parquet,
)


@pytest.fixture(scope="module", autouse=True)
def connector(spark):
    spark.dataSource.register(fake_kafka.FakeKafka)
    with setting(
        spark, "spark.sql.shuffle.partitions", 2
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(topics, "KAFKA_CONNECTOR", fake_kafka.FakeKafka.name())
        yield


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "broker").mkdir()
    return tmp_path / "broker" / topics.DEFAULT_TOPIC


@pytest.fixture
def address(topic) -> str:
    return f"kafka://{topic.parent}"


def test_retried_batch_is_counted_once(spark, tmp_path, topic, address):
    def run_producer() -> None:
        sinks.await_queries(
            *publishing.start_publishing(spark, source_dir, address, producer_dir)
        )

    def run_consumer() -> list[tuple]:
        options = {"interval": None, "clock": "observed_at"}
        sinks.await_queries(
            *live_advice.start_live_advice(spark, address, consumer_dir, **options)
        )
        return collect_rows(
            live_advice.read_advice(spark, consumer_dir), "n_messages", "avg_uv"
        )

    source_dir, producer_dir, consumer_dir = (
        str(tmp_path / name) for name in ("in", "producer", "consumer")
    )
    # The two uv=1 responses are separate source records, not retries, so both count.
    bodies = enumerate(f'{{"result": {{"uv": {uv}}}}}' for uv in (1, 1, 7))
    responses = [
        (i, "Alpha", parse_utc("2024-06-01T10:00"), 200, body) for i, body in bodies
    ]
    write_parquet(tmp_path / "in" / "0.parquet", responses, RESPONSES_SCHEMA)

    topic.with_name("fail").touch()
    with pytest.raises(PySparkException, match="the broker went away"):
        run_producer()
    assert run_consumer() == [(1, 1.0)]

    topic.with_name("fail").unlink()
    run_producer()
    delete_last_commits(tmp_path)
    run_producer()
    record_ids = [
        dict(headers)["record_id"] for *_, headers in fake_kafka.read_topic_log(topic)
    ]
    assert len(record_ids) == 4 and len(set(record_ids)) == 3
    # The fake source yields one micro-batch per run, starting with the one the crash left uncommitted.
    assert (run_consumer(), run_consumer()) == ([(1, 1.0)], [(3, 3.0)])


def test_deduplication_keeps_late_records_and_records_without_id(
    spark, tmp_path, topic, address
):
    def consume_values(job_name: str, **options) -> list[bytes]:
        stream_df = topics.subscribe(spark, address, **options)
        sinks.await_queries(sinks.append_to_table(stream_df, str(tmp_path / job_name)))
        output_df = sinks.read_appended(spark, str(tmp_path / job_name))
        return [value for (value,) in collect_sorted_rows(output_df, "msg_value")]

    messages_df = create_small_df(
        spark, [("key", "ours")], "msg_key string, msg_value string"
    )
    for _ in range(2):
        topics.publish(messages_df, address)
        fake_kafka.append(topic, b"key", b"foreign", at=parse_utc("2100-01-01"))
    assert consume_values("job") == [b"foreign", b"foreign", b"ours", b"ours"]

    for _ in range(2):
        headers = [("trace", b"other"), ("record_id", b"1")]
        fake_kafka.append(topic, b"key", b"stale", headers, at=parse_utc("2000-01-01"))
    assert consume_values("job")[4:] == [b"stale"]
    assert consume_values("plain", repeats_within=None)[4:] == [b"stale", b"stale"]


def test_streaming_aggregation_runs_after_deduplication(
    spark, tmp_path, topic, address
):
    for _ in range(2):
        record = (
            b"2024-06-01T10:00Z",
            b"value",
            [("record_id", b"1")],
            parse_utc("2024-06-01T10:00:05"),
        )
        fake_kafka.append(topic, *record)
    sinks.await_queries(
        intake.monitor_delays(topics.subscribe(spark, address), str(tmp_path / "job"))
    )
    delays_df = sinks.read_upserted(spark, str(tmp_path / "job"))
    assert collect_rows(delays_df, "n_messages", "max_s") == [(1, 5.0)]
