"""A file-backed fake of Spark's Kafka connector, so that tests need no broker.

A directory path replaces the bootstrap servers address. As in Kafka, records already sent by a
failed task are retained. While the directory contains a file named ``fail``, each producer task
fails after sending one record.
"""

import pickle
import sys
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
HEADERS_SCHEMA_SUFFIX = ", headers array<struct<key: string, value: binary>>"


def append(
    topic: Path, key: bytes, value: bytes, headers=None, at: datetime | None = None
) -> None:
    topic.mkdir(parents=True, exist_ok=True)
    record = pickle.dumps((key, value, at or datetime.now(UTC), headers))
    (topic / f"{time.time_ns()}-{uuid.uuid4().hex}").write_bytes(record)


def read_topic_log(topic: Path) -> list[tuple]:
    """Return ``(key, value, timestamp, headers)`` for every record, in offset order."""
    return [pickle.loads(path.read_bytes()) for path in sorted(topic.glob("*"))]


class FakeKafka(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fake_kafka"

    def schema(self) -> str:
        return RECORD_SCHEMA + HEADERS_SCHEMA_SUFFIX * (
            self.options.get("includeHeaders") == "true"
        )

    def writer(self, schema, overwrite):
        return _Producer(
            Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        )

    def streamReader(self, schema):
        return _Consumer(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class _Producer(DataSourceWriter):
    def __init__(self, topic: Path):
        self.topic = topic

    def write(self, iterator):
        for row in iterator:
            append(
                self.topic,
                row.key,
                row.value,
                [tuple(header) for header in row.headers],
            )
            if self.topic.with_name("fail").exists():
                raise ConnectionError("the broker went away")
        return WriterCommitMessage()


class _Consumer(DataSourceStreamReader):
    def __init__(self, topic: Path):
        self.topic = topic

    def initialOffset(self) -> dict:
        return {"offset": 0}

    def latestOffset(self) -> dict:
        return {"offset": len(read_topic_log(self.topic))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(range(start["offset"], end["offset"]))]

    def read(self, partition):
        log = read_topic_log(self.topic)
        for offset in partition.value:
            key, value, timestamp, headers = log[offset]
            yield key, value, 0, offset, timestamp, headers
