"""Reduce narrow rows by key, shuffling compressed Arrow batches instead of individual rows.

In Spark's row-based shuffle, a reading takes several times the space it does in a Parquet file.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.pandas.types import to_arrow_schema

from sunledger import distribution

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODEC = "zstd"
_POSITION_COLUMN = "_position"
_SAMPLES_PER_TASK = 1_000


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample enough rows to estimate balanced range partition bounds."""
    return df.sample(
        fraction=min(1.0, _SAMPLES_PER_TASK / distribution.ROWS_PER_TASK), seed=0
    )


def compute_range_bounds(
    sample_df: DataFrame, range_key: Column, num_partitions: int
) -> list[int]:
    """Estimate the ``range_key`` bounds for at most ``num_partitions`` evenly sized partitions."""
    probabilities = [i / num_partitions for i in range(1, num_partitions + 1)]
    quantiles = percentile_approx(range_key, probabilities, 100 * num_partitions)
    return sorted(set((sample_df.select(quantiles).first()[0] or [])[:-1]))


def reduce_in_ranges(
    df: DataFrame,
    range_key: Column,
    bounds: Sequence[int],
    reduce_fn: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Reduce to one row per key, range-partitioned by ``range_key`` at the given ``bounds``.

    Columns must be numeric, temporal or boolean. ``range_key`` must be an integer derived only
    from the key. ``reduce_fn`` must return one row per key, preserve all input columns, and give
    the same result on partially reduced input. It runs both before and after the shuffle, so a
    hot key's duplicates never all land in one task.
    """
    buffer_rows = distribution.ROWS_PER_TASK
    schema = to_arrow_schema(df.schema)

    def combine_and_compress(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for reduced_table in map(reduce_fn, _buffer_batches(batches, buffer_rows)):
            yield _compress_by_range(reduced_table, bounds)

    def decompress_and_reduce(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompressed = (
            batch
            for compressed in batches
            for batch in _decompress_batches(compressed, schema)
        )
        table = pa.Table.from_batches(decompressed, schema).combine_chunks()
        if len(table):
            yield from reduce_fn(table).to_batches(max_chunksize=2**16)

    return (
        df.withColumn(_POSITION_COLUMN, range_key)
        .mapInArrow(combine_and_compress, "range int, size bigint, pack binary")
        .repartitionById(len(bounds) + 1, "range")
        .mapInArrow(decompress_and_reduce, df.schema)
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], buffer_rows: int
) -> Iterator[pa.Table]:
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= buffer_rows:
            table = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            row_count = 0
            yield table
    if row_count:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _compress_by_range(table: pa.Table, bounds: Sequence[int]) -> pa.RecordBatch:
    """Build one compressed payload per non-empty range, with timestamps delta-encoded."""
    range_ids = np.searchsorted(bounds, table[_POSITION_COLUMN].to_numpy()).astype(
        np.int32
    )
    sort_indices = np.argsort(range_ids, kind="stable")
    unique_ids, offsets, counts = np.unique(
        range_ids[sort_indices], return_index=True, return_counts=True
    )
    (sorted_batch,) = (
        table.drop_columns(_POSITION_COLUMN)
        .take(sort_indices)
        .combine_chunks()
        .to_batches()
    )
    sizes, payloads = [], []
    for offset, count in zip(offsets, counts):
        encoded = _transform_time_columns(
            sorted_batch.slice(offset, count), lambda ts: np.diff(ts, prepend=0)
        )
        serialized = encoded.serialize()
        sizes.append(serialized.size)
        payloads.append(pa.compress(serialized, _CODEC, asbytes=True))
    return pa.record_batch([unique_ids, sizes, payloads], ["range", "size", "pack"])


def _decompress_batches(
    compressed: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for size, payload in zip(compressed["size"].to_pylist(), compressed["pack"]):
        serialized = pa.decompress(payload.as_buffer(), size, _CODEC)
        yield _transform_time_columns(
            pa.ipc.read_record_batch(serialized, schema), np.cumsum
        )


def _transform_time_columns(
    batch: pa.RecordBatch, transform: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    """Apply ``transform`` to each timestamp column that contains no nulls."""
    columns = [
        (
            pa.array(transform(column.cast(pa.int64()).to_numpy()), column.type)
            if pa.types.is_timestamp(column.type) and not column.null_count
            else column
        )
        for column in batch.columns
    ]
    return pa.record_batch(columns, schema=batch.schema)
