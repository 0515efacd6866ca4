"""A plain Parquet table, partitioned by one column, with crash-safe overwrites.

The new version is staged in ``<path>.next`` with a manifest of the remaining work, then swapped in
by renames. The next writer completes an interrupted swap. Readers of ``path`` see the complete old
version, the complete new version or, between two renames, no table, but never a mix of versions.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64
from pyspark.sql.types import StructType

from sunledger.sources.files import FileSystem, make_staging_path, write_once

_SWAP_MARKER = "_swap"


class PartitionedTable:
    """A single-writer table at ``path``, partitioned by a low-cardinality integer column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._schema, self._column = schema, partition_col
        self._path = path.rstrip("/")
        self._next, self._superseded = f"{self._path}.next", f"{self._path}.superseded"

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(self._schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, writing only the partitions that changed.

        Replaced or dropped partitions are moved to ``<path>.superseded``, never deleted.
        """
        self.finish_swap()
        if not self._files.exists(self._path):
            write_once(df, self._path, self._column)
            return
        allowed_prefixes = (f"{self._column}=", "_", ".")
        if not all(
            name.startswith(allowed_prefixes)
            for name in self._files.names_in(self._path)
        ):
            raise FileExistsError(
                f"{self._path} holds something other than rows by {self._column}"
            )
        old_fingerprints = self._fingerprints(self.read())
        new_fingerprints = self._fingerprints(df)
        if old_fingerprints == new_fingerprints:
            return

        unchanged_partitions = [
            value for value, *_ in old_fingerprints & new_fingerprints
        ]
        staging_path = make_staging_path(self._path)
        changed_df = df.filter(~col(self._column).isin(unchanged_partitions))
        changed_df.write.partitionBy(self._column).parquet(staging_path)
        manifest = {
            "retire_as": uuid.uuid4().hex,
            "take_over": sorted(unchanged_partitions),
        }
        self._files.create_text(f"{staging_path}/{_SWAP_MARKER}", json.dumps(manifest))
        self._files.rename(staging_path, self._next)
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete any renames still pending from :meth:`replace`, without writing data."""
        fs = self._files
        if not fs.exists(f"{self._next}/{_SWAP_MARKER}"):
            return
        manifest = json.loads(fs.read_text(f"{self._next}/{_SWAP_MARKER}"))
        if fs.exists(self._path):
            fs.move_into(self._path, self._superseded, manifest["retire_as"])
        for partition_dir in (
            f"{self._column}={value}" for value in manifest["take_over"]
        ):
            if not fs.exists(f"{self._next}/{partition_dir}"):
                fs.move_into(
                    f"{self._superseded}/{manifest['retire_as']}/{partition_dir}",
                    self._next,
                    partition_dir,
                )
        fs.rename(self._next, self._path)

    def _fingerprints(self, df: DataFrame) -> set[tuple]:
        """Return each partition's value, row count and order-independent checksum."""
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast(
            "decimal(20, 0)"
        )
        checksums_df = df.groupBy(self._column).agg(count("*"), F.sum(row_hash))
        return set(map(tuple, checksums_df.collect()))
