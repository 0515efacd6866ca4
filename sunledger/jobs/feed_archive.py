"""Archiving job: store the topic's messages as CSV readings that the batch job can read.

A stored table holds one reading per city and second, along with the name of its CSV file. Each
micro-batch writes its new readings to new files. When a late message raises an existing reading,
only that reading's file is rewritten and swapped in with a single rename. The cost of a batch is
therefore proportional to its input, and a report started at any time sees each reading exactly once.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    nvl,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sunledger.distribution import broadcast_if_small
from sunledger.functions.clock import SECONDS_PER_MINUTE, interval_start
from sunledger.operators import messages
from sunledger.sources.csv_files import DIALECT
from sunledger.sources.files import FileSystem
from sunledger.sources.topics import DEFAULT_TOPIC, subscribe
from sunledger.streaming import sinks
from sunledger.streaming.summary import AppendOnlySummary
from sunledger.workspace import cached, meanwhile, create_small_df

# Maximum amount by which a message's event time may be ahead of its arrival time.
MAX_CLOCK_SKEW_S = 60
# A long trigger interval limits small files: every batch writes one, and reports tolerate the delay.
ARCHIVE_INTERVAL = "5 minutes"

_ROWS_PER_FILE = 2_000_000
_READING_COLUMNS = ("city", "second", "lat", "lon", "utc_offset_min")
_LOCAL_TIME_SQL = f"""string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 SECOND
                         * (unix_seconds(second) + utc_offset_min * {SECONDS_PER_MINUTE}L)) AS ts"""


class FeedArchive(AppendOnlySummary):
    """Maintains CSV readings in the ``archive`` directory, with job state under its ``_job``.

    ``cities`` provides each city's ``lat``, ``lon`` and ``utc_offset_min``. A file from an earlier
    run is backed up to ``_job/superseded`` before a correction overwrites it.
    """

    time_column = "second"

    def __init__(
        self,
        spark: SparkSession,
        archive: str,
        cities: DataFrame,
        slice_s: int | None = None,
    ):
        self.archive = archive.rstrip("/")
        super().__init__(spark, f"{self.archive}/_job", slice_s)
        self._spark = spark
        self._archive_files = FileSystem(spark, archive)
        settings = cities.groupBy("city").agg(
            F.min(struct(*_READING_COLUMNS[2:])).alias("settings")
        )
        self._cities = broadcast_if_small(settings.select("city", "settings.*"))
        self._written: set[str] = set()

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate validated messages into readings, without assigning output files yet."""
        second = interval_start("observed_at", 1)
        readings = (
            batch.filter("reason IS NULL")
            .withColumn("second", second)
            .groupBy(*_READING_COLUMNS)
        )
        return readings.agg(F.max("uv_index").alias("uv_index"), count("*").alias("n"))

    def combine(self, df: DataFrame) -> DataFrame:
        aggs = F.sum("n").alias("n"), F.max("changed_in").alias("changed_in")
        return df.groupBy(*_READING_COLUMNS, "file").agg(
            F.max("uv_index").alias("uv_index"), *aggs
        )

    def present(self, stored: DataFrame) -> DataFrame:
        return stored.selectExpr(
            "city", _LOCAL_TIME_SQL, "lat", "lon", "uv_index", "n AS n_messages"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._judge(batch)) as validated, cached(
            self.summarise(validated)
        ) as changes:
            rejected = validated.filter("reason IS NOT NULL").select(
                *batch.columns, "reason"
            )
            rejected_path = f"{self.folder}/set_aside"
            with meanwhile(
                batch.sparkSession, sinks.store_batch, rejected, rejected_path, batch_id
            ):
                slice_counts = dict(changes.groupBy(self.slice_by()).count().collect())
                self.merge(self._filed(changes, slice_counts, batch_id), batch_id)
        if slice_counts:
            self._export(slice_counts, batch_id)

    def read_set_aside(self) -> DataFrame:
        """Return the rejected messages, unmodified, each with its rejection ``reason``."""
        return sinks.read_appended(self._spark, f"{self.folder}/set_aside").drop(
            "batch_id"
        )

    def _judge(self, batch: DataFrame) -> DataFrame:
        reason_sql = f"""CASE WHEN reason IS NOT NULL THEN reason
                          WHEN observed_at IS NULL THEN 'bad_key'
                          WHEN unix_micros(observed_at) - unix_micros(arrived_at)
                               > {MAX_CLOCK_SKEW_S * 10**6} THEN 'clock_ahead'
                          WHEN listed IS NULL THEN 'unknown_city' END"""
        cities = self._cities.withColumn("listed", lit(True))
        enriched = (
            messages.parse_messages(batch)
            .drop("uv_max", "uv_max_at")
            .join(cities, "city", "left")
        )
        return messages.keep_payload_if_rejected(
            enriched.withColumn("reason", expr(reason_sql))
        )

    def _filed(
        self, changes: DataFrame, slice_counts: dict[int, int], batch_id: int
    ) -> DataFrame:
        """Assign each reading a ``file``, and set ``changed_in`` to this batch if it is new or higher.

        ``slice_counts`` maps each time slice to the number of readings the batch has in it.
        """
        key = struct(*_READING_COLUMNS).alias("key")
        if self.table.exists():
            existing = self.table.read(slice_counts).select(key, "file", "uv_index")
            existing = existing.join(changes.select(key), "key", "semi").groupBy(
                "key", "file"
            )
            existing = existing.agg(F.max("uv_index").alias("before"))
            changes = changes.select("*", key).join(existing, "key", "left")
        else:
            changes = changes.selectExpr(
                "*", "string(NULL) AS file", "double(NULL) AS before"
            )
        map_args = ", ".join(
            f"{slice_id}L, {n // _ROWS_PER_FILE + 1}"
            for slice_id, n in slice_counts.items()
        )
        bucket = pmod(
            xxhash64(*_READING_COLUMNS),
            expr(f"map({map_args or '0L, 1'})")[self.slice_by()],
        )
        new_file = concat(self.slice_by(), lit(f"-{batch_id}-"), bucket, lit(".csv"))
        is_changed = expr("file IS NULL OR NOT greatest(uv_index, before) <=> before")
        flagged = changes.withColumn(
            "changed_in", when(is_changed, batch_id).cast("long")
        )
        return flagged.withColumn("file", nvl("file", new_file)).drop("key", "before")

    def _file_by_file(
        self, slices: Collection[int], file_names: list[str]
    ) -> DataFrame:
        """Return the readings of the given files, with one Spark partition per file.

        Partial aggregates are combined first, so each task holds only the rows of its output file.
        """
        task_ids = create_small_df(
            self._spark, list(enumerate(file_names)), "task int, file string"
        )
        readings = self.table.read(slices, self.combine).filter(
            col("file").isin(file_names)
        )
        return readings.join(broadcast(task_ids), "file").repartitionById(
            len(file_names), "task"
        )

    def _export(self, slices: Collection[int], batch_id: int) -> None:
        """Write the files that a batch changed. Retrying the batch completes an interrupted export."""
        changed = self.table.read(slices).filter(col("changed_in") == batch_id)
        file_names = [row.file for row in changed.select("file").distinct().collect()]
        if not file_names:
            return
        fs = self._archive_files
        staging_dir = f"{self.folder}/draft-{uuid.uuid4().hex}"
        readings = self._file_by_file(slices, file_names)
        writer = readings.selectExpr(
            _LOCAL_TIME_SQL, "lat", "lon", "uv_index", "file"
        ).write
        writer.partitionBy("file").options(**DIALECT, maxRecordsPerFile=0).csv(
            staging_dir, header=True
        )

        for entry in fs.names_in(staging_dir):
            if name := entry.partition("file=")[2]:
                (part_file,), target = (
                    fs.names_in(f"{staging_dir}/{entry}"),
                    f"{self.archive}/{name}",
                )
                if name not in self._written and fs.exists(target):
                    fs.copy(
                        target, f"{self.folder}/superseded/{name}.{uuid.uuid4().hex}"
                    )
                fs.put(f"{staging_dir}/{entry}/{part_file}", target)
                self._written.add(name)
        fs.remove(staging_dir)


def start_archiving(
    spark: SparkSession,
    address: str,
    archive: str,
    cities: DataFrame,
    topic: str = DEFAULT_TOPIC,
    interval: str | None = ARCHIVE_INTERVAL,
    max_per_batch: int | None = None,
    slice_s: int | None = None,
) -> StreamingQuery:
    """Archive a topic. Restarting with the same ``archive`` resumes without double counting."""
    stream = subscribe(spark, address, topic, max_per_batch)
    return FeedArchive(spark, archive, cities, slice_s).start(stream, interval)
