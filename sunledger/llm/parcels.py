"""Shuffle many small records as a few compressed blocks, one per task buffer and bucket.

Spark adds tens of bytes of overhead to each shuffled row, which exceeds the size of such a record.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sunledger.llm.arrays import iter_run_bounds, is_run_start

Batches = Iterator[pa.RecordBatch]

_PARCEL_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "records": pa.binary(), "payload": pa.binary()}
)
_BUCKETS_PER_TASK = 8


def _get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_bucket_count(
    frame: DataFrame, total_bytes: float, bucket_bytes: int
) -> int:
    """Estimate the buckets needed to keep each within ``bucket_bytes`` and use all partitions."""
    return max(int(total_bytes // bucket_bytes) + 1, 2 * _get_shuffle_partitions(frame))


def pack(
    buckets: np.ndarray, records: np.ndarray, payloads: Sequence[bytes] = ()
) -> pa.RecordBatch:
    """Compress structured ``records`` and their optional payloads into one block per bucket."""
    compress = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(buckets, kind="stable")
    buckets, bounds = buckets[order], list(iter_run_bounds(buckets[order]))
    payloads = [payloads[i] for i in order.tolist()] if payloads else ()
    # Group each block's bytes by their position in the record, which compresses far better.
    byte_planes = records[order].view(np.uint8).reshape(len(order), records.itemsize).T
    columns = [
        buckets[is_run_start(buckets)].astype(np.int64),
        [compress(byte_planes[:, start:stop].tobytes()) for start, stop in bounds],
        [compress(b"".join(payloads[start:stop])) for start, stop in bounds],
    ]
    return pa.record_batch(columns, schema=_PARCEL_SCHEMA)


def exchange(
    frame: DataFrame,
    send: Callable[[Batches], Batches],
    dtype: np.dtype,
    receive: Callable[[np.ndarray, bytes], pa.Table],
    schema: str,
    buckets: int,
) -> DataFrame:
    """Shuffle the blocks from ``send`` and call ``receive`` on each bucket's records and payloads.

    Payloads arrive concatenated. If the session has too few shuffle partitions, the task count
    scales with ``buckets``. After an executor is lost, buckets may get the output of different
    attempts of the same task. If a record's bucket depends on the preceding rows, sort ``frame``
    within partitions to keep retries deterministic.
    """

    def unpack(blocks: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(records), np.uint8).reshape(dtype.itemsize, -1)
            for records in blocks["records"].to_pylist()
        ]
        records = np.frombuffer(np.concatenate(byte_planes, axis=1).T.tobytes(), dtype)
        return receive(
            records, b"".join(map(decompress, blocks["payload"].to_pylist()))
        )

    blocks = frame.mapInArrow(send, "bucket long, records binary, payload binary")
    if buckets > _BUCKETS_PER_TASK * _get_shuffle_partitions(frame):
        blocks = blocks.repartition(buckets // _BUCKETS_PER_TASK, "bucket")
    return blocks.groupBy("bucket").applyInArrow(unpack, schema)


def make_structured_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from per-field arrays. Omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
