"""Parquet tables with atomic, failure-safe updates.

Plain Parquet has no upsert, and overwriting a job's own input files loses data if the job fails
midway. Instead, an update writes the changed slices (time partitions, such as a day or a month) to
a new directory, then lists the current directories in a small commit file. Changes become visible
only once that file exists.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sunledger.sources.files import FileSystem
from sunledger.workspace import cached

_SLICE_COLUMN = "slice"


@dataclass(frozen=True)
class _Commit:
    version: int
    batch_id: int | None
    schema: dict
    slicing: str
    folders: dict[str, list[str]]


def _commit_file(version: int) -> str:
    return f"commits/{version:012d}.json"


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Collection[str]
) -> DataFrame:
    """Return rows of ``left_df`` with no key match in ``right_df``, treating nulls as equal."""
    return left_df.join(
        right_df, [left_df[key].eqNullSafe(right_df[key]) for key in keys], "left_anti"
    )


class StoredTable:
    """A versioned table at ``path`` that supports a single writer and concurrent readers.

    ``slice_by`` is an integer partition expression that must depend only on the row's key. An
    update reads and writes only the affected slices. Each task writes one file per slice in its
    data, sorted by ``order_by``, because clustering similar rows improves compression.
    ``compression`` overrides the session's codec.

    Files from the last ``keep`` versions are retained for in-flight readers. Older files are
    deleted only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_by: Column | None = None,
        order_by: Sequence[str] = (),
        keep: int = 20,
        compression: str | None = None,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._slice_by = lit(0) if slice_by is None else slice_by
        self._order_by = order_by
        self._compression = compression
        self._files = FileSystem(spark, path)
        self._recent: deque[set[str]] = deque(maxlen=keep)
        self._written: set[str] = set()
        self._own: _Commit | None = None

    def exists(self) -> bool:
        return self._latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when replayed after a restart."""
        latest = self._latest()
        return (
            latest is not None
            and latest.batch_id is not None
            and latest.batch_id >= batch_id
        )

    def slices(self) -> list[int]:
        """Return the IDs of all non-empty slices."""
        latest = self._latest()
        return [int(slice_id) for slice_id in latest.folders] if latest else []

    def slices_of(self, df: DataFrame) -> list[int]:
        """Return the distinct slice IDs in ``df``. Slices are time ranges, so the result is small."""
        return [row[0] for row in df.select(self._slice_by).distinct().collect()]

    def fragmented(self, min_writes: int = 2) -> list[int]:
        """Return the IDs of slices that contain data from at least ``min_writes`` writes."""
        latest = self._latest()
        folders = latest.folders if latest else {}
        return [
            int(slice_id)
            for slice_id, data_dirs in folders.items()
            if len(data_dirs) >= min_writes
        ]

    def read(
        self,
        slices: Collection[int] | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given slices (default: all), applying ``combine``, if set, to fragmented ones."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"No table has been stored at {self._path}")
        direct_paths, fragmented_paths = [], []
        for slice_id in latest.folders if slices is None else map(str, slices):
            folders = latest.folders.get(slice_id, [])
            paths = [
                f"{self._path}/{folder}/{_SLICE_COLUMN}={slice_id}"
                for folder in folders
            ]
            (fragmented_paths if combine and len(paths) > 1 else direct_paths).extend(
                paths
            )
        scan = self._spark.read.schema(StructType.fromJson(latest.schema)).parquet
        return (
            scan(*direct_paths).unionByName(combine(scan(*fragmented_paths)))
            if fragmented_paths
            else scan(*direct_paths)
        )

    def write(
        self,
        df: DataFrame,
        replacing: Collection[int] = (),
        batch_id: int | None = None,
    ) -> list[int]:
        """Append ``df`` and drop the existing rows of the ``replacing`` slices in a single commit.

        Returns the slice IDs of the new rows.
        """
        latest = self._latest()
        if latest and latest.slicing != str(self._slice_by):
            raise ValueError(
                f"{self._path} is sliced by {latest.slicing}, not {self._slice_by}"
            )
        folder = f"data/{uuid.uuid4().hex}"
        sliced_df = df.withColumn(_SLICE_COLUMN, self._slice_by)
        if self._order_by:
            sliced_df = sliced_df.sortWithinPartitions(_SLICE_COLUMN, *self._order_by)
        writer = sliced_df.write.mode("errorifexists").partitionBy(_SLICE_COLUMN)
        writer.parquet(f"{self._path}/{folder}", compression=self._compression)

        replaced_slices = set(map(str, replacing))
        previous_folders = latest.folders if latest else {}
        folders = {
            slice_id: list(data_dirs)
            for slice_id, data_dirs in previous_folders.items()
            if slice_id not in replaced_slices
        }
        entries = self._files.names_in(f"{self._path}/{folder}")
        written_slices = [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(f"{_SLICE_COLUMN}=")
        ]
        for slice_id in written_slices:
            folders.setdefault(slice_id, []).append(folder)

        commit = _Commit(
            version=latest.version + 1 if latest else 0,
            batch_id=latest.batch_id if latest and batch_id is None else batch_id,
            schema=df.schema.jsonValue(),
            slicing=str(self._slice_by),
            folders=folders,
        )
        commit_file = _commit_file(commit.version)
        self._files.create_text(
            f"{self._path}/{commit_file}", json.dumps(asdict(commit))
        )
        # Never delete a commit that follows another writer's: it tells that writer that its
        # cached commit is stale.
        self._written |= {folder, commit_file} if latest is self._own else {folder}
        self._own = commit
        self._recent.append({commit_file}.union(*folders.values()))
        self._remove_own_superseded_files()
        return list(map(int, written_slices))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        self.write(df, replacing=self.slices())

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> list[int]:
        """Overwrite the slices affected by ``changes_df`` with ``combine(existing rows, changes)``.

        If the table does not exist, the changes are written as is. Passing ``batch_id`` makes the
        merge idempotent. Returns the IDs of the slices written.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return []
        if not self.exists():
            return self.write(changes_df, batch_id=batch_id)
        with cached(changes_df):
            affected_slices = self.slices_of(changes_df)
            if affected_slices:
                self.write(
                    combine(self.read(affected_slices), changes_df),
                    affected_slices,
                    batch_id,
                )
        return affected_slices

    def upsert(self, df: DataFrame, keys: Collection[str]) -> list[int]:
        """Upsert ``df`` on ``keys`` and return the IDs of the affected slices."""
        return self.merge(
            df,
            lambda existing_df, new_df: null_safe_anti_join(
                existing_df, new_df, keys
            ).unionByName(new_df),
        )

    def _latest(self) -> _Commit | None:
        own_commit = self._own
        commits_dir = f"{self._path}/commits"
        if own_commit and not self._files.exists(
            f"{self._path}/{_commit_file(own_commit.version + 1)}"
        ):
            return own_commit
        commit_files = [
            name for name in self._files.names_in(commits_dir) if name.endswith(".json")
        ]
        if not commit_files:
            return None
        return _Commit(
            **json.loads(self._files.read_text(f"{commits_dir}/{max(commit_files)}"))
        )

    def _remove_own_superseded_files(self) -> None:
        for relative_path in self._written.difference(*self._recent):
            self._files.remove(f"{self._path}/{relative_path}")
            self._written.remove(relative_path)
