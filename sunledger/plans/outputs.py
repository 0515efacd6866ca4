"""Helpers that read back a query's output, so its result matches what file consumers see."""

from pyspark.sql import Column, DataFrame, SparkSession

from sunledger.sources.csv_files import read_report, write_report
from sunledger.sources.topics import topic_folder
from sunledger.workspace import new_temp_path


def delivered(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Write a report as one pipe-delimited file in a temporary directory and read it back."""
    path = new_temp_path(report_df.sparkSession, "report")
    write_report(report_df, path, order_by)
    return read_report(report_df.sparkSession, path, report_df.schema)


def published(spark: SparkSession, address: str) -> DataFrame:
    """Read the file-based topic at ``address``, casting message keys and values to strings."""
    records_df = spark.read.parquet(topic_folder(address)).drop("arrived_at")
    string_columns = {
        name: records_df[name].cast("string") for name in ("msg_key", "msg_value")
    }
    return records_df.withColumns(string_columns)
