"""Streaming aggregates that stay exact with arbitrarily late or out-of-order input.

Spark's streaming aggregations must either drop late rows or keep state for every key indefinitely.
Here the stored table is the only state: each micro-batch is aggregated independently, then either
merged into or appended to only the hourly or daily partitions (slices) that it affects.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, interval_index
from sunledger.sources.files import FileSystem
from sunledger.sources.stored_table import StoredTable
from sunledger.streaming import sinks


class LiveTable(ABC):
    """A table stored in ``folder`` and updated incrementally from a stream.

    ``slice_s`` is the duration in seconds of a slice, a time partition that is stored and rewritten
    as a unit. Short slices keep each micro-batch cheap; long ones produce fewer files in a
    backfill. A resumed table keeps the slice duration it was created with.
    """

    time_column: ClassVar[str | None] = None
    usual_slice_s: ClassVar[int] = SECONDS_PER_DAY

    def __init__(self, spark: SparkSession, folder: str, slice_s: int | None = None):
        self.folder = folder
        self._files = FileSystem(spark, folder)
        self._slicing = f"{folder}/slice_seconds"
        if slice_s is None and self._files.exists(self._slicing):
            slice_s = int(self._files.read_text(self._slicing))
        self.slice_s = slice_s or self.usual_slice_s
        self.table = StoredTable(spark, sinks.table_path(folder), self.slice_by())

    def slice_by(self) -> Column | None:
        return (
            interval_index(self.time_column, self.slice_s) if self.time_column else None
        )

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table. Replaying a batch must be a no-op."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        sinks.require_checkpoint(stream.sparkSession, self.folder)
        if not self._files.exists(self._slicing):
            self._files.create_text(self._slicing, str(self.slice_s))
        return sinks.for_each_batch(stream, self.update, self.folder, interval)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        sinks.await_queries(self.start(stream))
        return self.read()

    def read(self) -> DataFrame:
        return self.present(self.table.read())

    def present(self, stored_df: DataFrame) -> DataFrame:
        """Convert stored rows to the output format returned to readers."""
        return stored_df


class StreamingSummary(LiveTable):
    """A streaming table of mergeable partial aggregates."""

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a single batch into rows with the stored table's schema."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge several partial aggregates into one."""

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge(self.summarise(batch_df), batch_id)

    def merge(self, updates_df: DataFrame, batch_id: int) -> list[int]:
        """Merge a batch's aggregates and return the affected slices (empty if already applied)."""

        def union_and_combine(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return self.combine(stored_df.unionByName(new_df))

        return self.table.merge(updates_df, union_and_combine, batch_id)


class AppendOnlySummary(StreamingSummary):
    """A merge-on-read summary, for tables with too many rows per hour to rewrite every micro-batch.

    Each batch appends its partial aggregates as a fragment without reading stored data;
    :meth:`read` merges the fragments. Once the stream has moved past an hour, its fragments are
    compacted into one. Each row is therefore written about twice, and a late message adds one
    small fragment instead of rewriting its hour.
    """

    usual_slice_s = SECONDS_PER_HOUR
    # Compaction threshold, in fragments, for slices that the current batch does not write to.
    fold_from = 8
    # Compaction threshold for active slices, set above the number of batches in an hour.
    max_pieces = 256

    def merge(self, updates_df: DataFrame, batch_id: int) -> list[int]:
        if self.table.has_batch(batch_id):
            return []
        active_slices = self.table.write(updates_df, batch_id=batch_id)
        idle_slices = set(self.table.fragmented(self.fold_from)).difference(
            active_slices
        )
        if to_compact := idle_slices.union(self.table.fragmented(self.max_pieces)):
            self.table.write(
                self.table.read(to_compact, self.combine), replacing=to_compact
            )
        return active_slices

    def read(self) -> DataFrame:
        return self.present(self.table.read(combine=self.combine))
