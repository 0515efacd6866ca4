"""Helpers for intermediate results, checkpointed to shared storage to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="sunledger-")
    if current_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so reuse does not reread the input."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_report(frame: DataFrame) -> DataFrame:
    """Materialize a small result whose size is bounded by the number of dates and territories.

    The result is coalesced to one partition, so sorting and reshaping it needs no shuffle.
    """
    return materialize(frame).coalesce(1)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, action: Callable, *arguments) -> Iterator[None]:
    """Run a Spark action in a background thread while the ``with`` block executes.

    The block exits only when both have finished, and raises if either fails. The action inherits
    the job group, so stopping a stream also cancels an action started by its micro-batch.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action), *arguments)
        yield
        future.result()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )
