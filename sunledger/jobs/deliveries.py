"""Jobs that load, validate and upsert the stored readings and statistics."""

import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, month, year

from sunledger.distribution import repartition_by_key_range, estimate_num_partitions
from sunledger.functions.clock import utc_day
from sunledger.operators import readings
from sunledger.operators.outcomes import parse_statistics
from sunledger.packed_ranges import compute_range_bounds, reduce_in_ranges, sample_rows
from sunledger.sources.line_tables import records, split_fields, drop_headers
from sunledger.sources.partitioned import PartitionedTable
from sunledger.sources.schemas import READING_FIELDS, STATISTIC_FIELDS
from sunledger.sources.stored_table import StoredTable
from sunledger.workspace import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READING_KEY = [*readings.STATION_KEY, "read_at"]
_VALIDATED_COLUMNS = (
    "file_id",
    "line_no",
    *READING_FIELDS,
    "day",
    "status AS reason",
    "if(status = 'accepted', NULL, raw_line) AS raw_line",
)


def write_enriched_readings(
    raw_df: DataFrame, path: str, sites_df: DataFrame | None = None
) -> DataFrame:
    """Write the enriched readings as plain Parquet, partitioned by year.

    A rerun overwrites the table, but rewrites only the partitions that changed. It first completes
    any interrupted overwrite. Replaced partitions are moved to ``<path>.superseded``.
    """
    # Each task sorts its whole partition by year before writing.
    enriched_df = readings.enrich(
        repartition_by_key_range(raw_df, READING_FIELDS), sites_df
    )
    table = PartitionedTable(raw_df.sparkSession, path, enriched_df.schema, "year")
    table.replace(enriched_df)
    return table.read()


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each delivered line into typed fields and add a ``status`` column.

    The status is the first of ``blank``, ``malformed``, ``undated`` or ``accepted`` that applies.
    """
    status_sql = r"""CASE WHEN well_formed AND day IS NOT NULL THEN 'accepted'
                      WHEN well_formed THEN 'undated'
                      WHEN raw_line RLIKE r'^\s*\z' THEN 'blank'
                      ELSE 'malformed' END"""
    return readings.parse_readings(split_fields(lines_df, READING_FIELDS)).withColumn(
        "status", expr(status_sql)
    )


def _read_back_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def validate_deliveries(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Validate delivered lines and reconcile row counts to prevent silent data loss.

    Writes the ``accepted`` and ``quarantine`` tables under the new directory ``output_dir`` and
    returns per-file counts. These come from the written tables, so they reflect what was stored.
    """
    with cached(
        classify_lines(drop_headers(lines_df)).selectExpr(*_VALIDATED_COLUMNS)
    ) as classified_df:
        accepted_df = _read_back_parquet(
            classified_df.filter("reason = 'accepted'").drop("reason", "raw_line"),
            f"{output_dir}/accepted",
        )
        quarantined_df = _read_back_parquet(
            classified_df.filter("reason IN ('malformed', 'undated')").drop(
                *READING_FIELDS, "day"
            ),
            f"{output_dir}/quarantine",
        )
    accepted_counts_df = accepted_df.groupBy("file_id").agg(
        expr("count(*) AS n_accepted"),
        expr("count_if(uv_index IS NULL) AS n_no_uv"),
        expr("count_if(lat IS NULL OR lon IS NULL) AS n_no_position"),
        expr("min(day) AS first_day"),
        expr("max(day) AS last_day"),
    )
    quarantined_counts_df = quarantined_df.groupBy("file_id").agg(
        expr("count_if(reason = 'malformed') AS n_malformed"),
        expr("count_if(reason = 'undated') AS n_undated"),
    )
    count_cols = ("n_malformed", "n_undated", "n_accepted", "n_no_uv", "n_no_position")
    return (
        lines_df.groupBy("file_id")
        .agg(expr("count(*) - 1 AS n_lines"))
        .join(accepted_counts_df, "file_id", "left")
        .join(quarantined_counts_df, "file_id", "left")
        .fillna(0, count_cols)
        .withColumn("n_blank", expr("n_lines - n_malformed - n_undated - n_accepted"))
        .select("file_id", "n_lines", "n_blank", *count_cols, "first_day", "last_day")
    )


def _get_latest_per_key(rows: pa.Table) -> pa.Table:
    """Return the latest row per key, in key order, with ``archived`` set if any duplicate has it."""
    # Rows without a source line sort last. Ties between archive rows go to the highest UV index.
    precedence = [
        "delivered",
        "line.delivered_at",
        "line.file_id",
        "line.line_no",
        "uv_index",
    ]
    sort_indices = pc.sort_indices(
        rows.flatten().append_column("delivered", rows["line"].is_valid()),
        [(name, "ascending") for name in _READING_KEY]
        + [(name, "descending") for name in precedence],
    ).to_numpy()
    sorted_keys = (rows[name].to_numpy()[sort_indices] for name in _READING_KEY)
    key_changed = np.any([values[1:] != values[:-1] for values in sorted_keys], axis=0)
    group_starts = np.flatnonzero(np.append(True, key_changed))
    any_archived = np.logical_or.reduceat(
        rows["archived"].to_numpy()[sort_indices], group_starts
    )
    latest_rows = rows.take(sort_indices[group_starts])
    return latest_rows.set_column(
        rows.column_names.index("archived"), "archived", [any_archived]
    )


class ReadingStore:
    """A table of readings keyed by station and local timestamp, upserted from delivered files.

    Each row records its source line, and only a later line overwrites it, so merges are idempotent
    and order-independent. A merge rewrites only the affected month partitions.
    """

    # Range-partitioning on this co-locates each key's rows in one shuffle, with few months per task.
    # The hash acts as a salt, spreading a second in which many stations report across tasks.
    _BY_TIME = "unix_seconds(read_at) * 4096 + pmod(xxhash64(lat, lon), 4096)"

    def __init__(self, spark: SparkSession, path: str):
        day = utc_day("read_at")
        year_month = year(day) * 100 + month(day)
        self.table = StoredTable(
            spark, path, year_month, order_by=_READING_KEY, compression="zstd"
        )

    def load_archive(self, raw_df: DataFrame) -> None:
        """Load the archived readings, keeping the maximum UV index for each key."""
        null_line_sql = "cast(NULL AS struct<delivered_at: timestamp, file_id: bigint, line_no: bigint>)"
        archive_df = readings.timed(raw_df).selectExpr(
            "*", f"{null_line_sql} AS line", "true AS archived"
        )
        # Sample before parsing to avoid parsing the full input twice.
        self._merge(
            self._reduced(
                archive_df,
                readings.timed(sample_rows(raw_df)),
                estimate_num_partitions(raw_df),
            )
        )

    def merge_deliveries(self, lines_df: DataFrame) -> list[int]:
        """Upsert delivered lines and return the affected months as ``yyyymm``.

        The latest line for each key takes precedence, even if its UV index is null.
        """
        parsed_df = readings.parse_readings(records(lines_df, READING_FIELDS)).dropna(
            subset=_READING_KEY
        )
        line_sql = "struct(delivered_at, file_id, line_no) AS line"
        updates_df = parsed_df.selectExpr(
            *_READING_KEY, "uv_index", line_sql, "false AS archived"
        )
        return (
            self._merge(updates_df)
            if self.table.exists()
            else self.table.write(self._winners(updates_df))
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        return self.table.read(months).selectExpr(
            *_READING_KEY,
            "uv_index",
            """CASE WHEN line IS NULL THEN 'archive'
                    WHEN archived THEN 'replaced'
                    ELSE 'inserted' END AS origin""",
            "line.file_id",
        )

    def _merge(self, rows: DataFrame) -> list[int]:
        return self.table.merge(
            rows,
            lambda existing_df, updates_df: self._winners(
                existing_df.unionByName(updates_df)
            ),
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return self._reduced(rows, sample_rows(rows), estimate_num_partitions(rows))

    def _reduced(
        self, rows: DataFrame, sample_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, which is the same coordinate.
        rows = rows.withColumns(
            {name: col(name) + 0.0 for name in readings.STATION_KEY}
        )
        range_key = expr(self._BY_TIME)
        return reduce_in_ranges(
            rows,
            range_key,
            compute_range_bounds(sample_df, range_key, num_partitions),
            _get_latest_per_key,
        )


class StatisticsStore:
    """A table with one case count per key and its change type from the latest release."""

    _KEY = ["data_type", "cancer_group", "year", "sex", "territory"]

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the table with the given statistics, keeping the maximum count for each key."""
        counts_df = (
            parse_statistics(raw_df)
            .dropna(subset=self._KEY)
            .groupBy(*self._KEY)
            .agg(F.max("case_count").alias("case_count"))
        )
        self.table.replace(
            counts_df.selectExpr(
                "*", "case_count AS previous_count", "'kept' AS change"
            )
        )

    def merge_release(self, lines_df: DataFrame) -> None:
        """Upsert a release. The last line for each key takes precedence, even with a null count."""
        release_df = (
            parse_statistics(records(lines_df, STATISTIC_FIELDS))
            .dropna(subset=self._KEY)
            .groupBy(*self._KEY)
            .agg(
                max_by("case_count", "line_no").alias("released"),
                lit(True).alias("in_release"),
            )
        )
        existing_df = self.read().selectExpr(
            *self._KEY, "case_count AS previous_count", "true AS in_store"
        )
        self.table.replace(
            existing_df.join(release_df, self._KEY, "full").selectExpr(
                *self._KEY,
                "if(in_release, released, previous_count) AS case_count",
                "previous_count",
                """CASE WHEN in_release IS NULL THEN 'kept'
                        WHEN in_store IS NULL THEN 'inserted'
                        WHEN released <=> previous_count THEN 'unchanged'
                        ELSE 'revised' END AS change""",
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()
