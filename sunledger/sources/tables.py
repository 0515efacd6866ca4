"""Readers for the input tables, stored as ``<table>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sunledger.sources.files import ANY_FILE_AGE_OPTIONS, FileSystem
from sunledger.sources.schemas import TABLE_SCHEMAS

_ROWS_PER_BLOCK = 256


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, repartition: bool = False
) -> DataFrame:
    """Read an input table. Set ``repartition`` before expensive per-row processing.

    A file of a few megabytes is read by a single task, even if it holds a million rows.
    ``repartition`` distributes such a table across all cores by each row's index in its file, which
    avoids skew from duplicate rows and is deterministic across task retries. The shuffle is skipped
    if the table already has at least half as many partitions as there are cores.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    if not repartition or 2 * df.rdd.getNumPartitions() >= num_cores:
        return df
    block_index = expr(f"_metadata.row_index DIV {_ROWS_PER_BLOCK}")
    return (
        df.withColumn("_block", block_index)
        .repartition(num_cores, "_block")
        .drop("_block")
    )


def stream_parquet(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Stream a single Parquet file or a directory of them, regardless of file age."""
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**ANY_FILE_AGE_OPTIONS | options)
        .parquet(path)
    )
