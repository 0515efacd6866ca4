"""Helpers for starting streaming queries, and stateless sinks.

With an ``interval`` such as ``"21 seconds"``, a query runs until it is stopped. Without one, it
processes all available data and terminates. In both cases, restarting it with the same folder
resumes from its checkpoint.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sunledger.operators.reports import PREVIEW_ROWS
from sunledger.sources.files import FileSystem, write_once
from sunledger.sources.stored_table import StoredTable


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def start(
    writer: DataStreamWriter, folder: str, interval: str | None = None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", _checkpoint_path(folder))
        .trigger(**trigger)
        .start()
    )


def has_checkpoint(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a checkpoint to resume from."""
    return FileSystem(spark, folder).exists(_checkpoint_path(folder))


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def table_path(folder: str) -> str:
    return f"{folder}/table"


def require_checkpoint(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains a table but no checkpoint.

    Batch IDs would restart at 0, so new batches would be mistaken for ones already written.
    """
    if not has_checkpoint(spark, folder) and FileSystem(spark, folder).exists(
        table_path(folder)
    ):
        raise FileNotFoundError(
            f"The table in {folder} has no checkpoint to resume from"
        )


def append_to_table(
    stream: DataFrame,
    folder: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log excludes failed attempts."""
    require_checkpoint(stream.sparkSession, folder)
    writer = stream.writeStream.format("parquet").option("path", table_path(folder))
    return start(writer.partitionBy(*partition_by), folder, interval)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`append_to_table` or :func:`write_each_batch`."""
    return spark.read.parquet(table_path(folder))


def store_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to its ``batch_id`` partition. Replaying a batch is a no-op."""
    write_once(rows, f"{table_path(folder)}/batch_id={batch_id}")


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to a handler that maintains a table in ``folder``."""
    require_checkpoint(stream.sparkSession, folder)
    may_replay = FileSystem(stream.sparkSession, folder).exists(
        f"{_checkpoint_path(folder)}/state"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_replay
        if may_replay:
            # The handler may skip a replayed batch, but Spark only commits state if it is consumed.
            batch_df.write.format("noop").mode("append").save()
            may_replay = False
        batch_handler(batch_df, batch_id)

    return start(stream.writeStream.foreachBatch(process_batch), folder, interval)


def write_each_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Transform each micro-batch independently and write the result partitioned by ``batch_id``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_batch(transform(batch_df), folder, batch_id)

    return for_each_batch(stream, write_batch, folder, interval)


def upsert_to_table(
    aggregate_df: DataFrame,
    keys: Collection[str],
    folder: str,
    slice_by: Column | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table with one row per key.

    Spark emits the full current row for each changed key, so replaying a batch is idempotent.
    """
    table = StoredTable(aggregate_df.sparkSession, table_path(folder), slice_by)
    writer = aggregate_df.writeStream.outputMode("update")
    return start(
        writer.foreachBatch(lambda rows, _: table.upsert(rows, keys)), folder, interval
    )


def read_upserted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`upsert_to_table`."""
    return StoredTable(spark, table_path(folder)).read()


def show(title: str, rows: DataFrame, limit: int = PREVIEW_ROWS) -> None:
    """Print a title and the first ``limit`` rows without truncating values.

    Spark's console sink collects the whole batch before printing; this fetches only the rows shown.
    """
    print(title)
    rows.show(limit, truncate=False)
