"""Read CSV inputs with fixed all-string schemas, and read and write delimited reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from sunledger.sources.files import ANY_FILE_AGE_OPTIONS
from sunledger.sources.schemas import READINGS_SCHEMA, STATISTICS_SCHEMA

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
DIALECT = {"quote": '"', "escape": '"'}

REPORT_SEPARATOR = "|"


def _read_options(mode: str) -> dict[str, str]:
    # With column pruning enabled, Spark validates only the columns a query reads, so two
    # reports over the same file could see different rows.
    return {**DIALECT, "header": "true", "mode": mode, "columnPruning": "false"}


def read_csv(
    spark: SparkSession, path: str, schema: str, mode: str = "DROPMALFORMED"
) -> DataFrame:
    """Read a CSV file or directory, mapping fields by position and skipping headers unvalidated.

    By default, rows with too few or too many fields are dropped.
    """
    return spark.read.schema(schema).options(**_read_options(mode)).csv(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read sensor readings as four string columns."""
    return read_csv(spark, path, READINGS_SCHEMA)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read cancer statistics as eight string columns."""
    return read_csv(spark, path, STATISTICS_SCHEMA)


def stream_readings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream readings from CSV files as they arrive in ``folder``, regardless of file age."""
    reader_options = _read_options("DROPMALFORMED") | ANY_FILE_AGE_OPTIONS | options
    return (
        spark.readStream.schema(READINGS_SCHEMA).options(**reader_options).csv(folder)
    )


def write_report(
    report_df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    sep: str = REPORT_SEPARATOR,
    header: bool = False,
    num_files: int = 1,
) -> None:
    """Write a report as delimited text, by default a single pipe-delimited file with no header.

    Fails if ``path`` exists. Increase ``num_files`` for a report that is too large for one task.
    With ``order_by``, the output is range-partitioned so that file names follow the sort order.
    """
    if order_by and num_files > 1:
        partitioned_df = report_df.repartitionByRange(num_files, *order_by)
    else:
        partitioned_df = report_df.repartition(num_files)
    if order_by:
        partitioned_df = partitioned_df.sortWithinPartitions(*order_by)
    partitioned_df.write.mode("errorifexists").options(**DIALECT).csv(
        path,
        sep=sep,
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = REPORT_SEPARATOR,
    header: bool = False,
) -> DataFrame:
    """Read a report written by :func:`write_report`, preserving row order within each file."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # multiLine makes files unsplittable, so enable it only for strings, which may contain newlines.
    has_string_columns = any(
        isinstance(field.dataType, StringType) for field in struct_type
    )
    reader = spark.read.schema(struct_type).options(
        **DIALECT, multiLine=has_string_columns
    )
    return reader.csv(path, sep=sep, header=header, mode="FAILFAST")
