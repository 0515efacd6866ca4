"""Deliveries that were landed as tables, with one row per line of a CSV file.

Such a table has ``line_no`` and ``raw_line``, and ``file_id`` if it holds several files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_csv,
    monotonically_increasing_id,
    when,
)

from sunledger.distribution import broadcast_if_small
from sunledger.functions.parsing import once
from sunledger.sources.csv_files import DIALECT
from sunledger.sources.schemas import build_string_schema


def _files(lines: DataFrame) -> list[str]:
    return ["file_id"] if "file_id" in lines.columns else []


def find_header_lines(lines: DataFrame) -> DataFrame:
    """The number of each file's first line."""
    return lines.groupBy(*_files(lines)).agg(F.min("line_no").alias("line_no"))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line, whatever it holds. No file has to pass through one task."""
    headers = find_header_lines(lines)
    if _files(lines):
        headers = broadcast_if_small(headers)
    return lines.join(headers, headers.columns, "left_anti")


def split_fields(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add the fields of each line as text, and ``well_formed``: whether it has exactly those.

    The result equals that of the CSV file reader, which only lines with quotes need.
    """
    parsed = from_csv(
        "raw_line",
        f"{build_string_schema(fields)}, _malformed string",
        {**DIALECT, "columnNameOfCorruptRecord": "_malformed"},
    )
    parts = ", ".join(f"_parsed.{name}" for name in fields)
    split = f"""CASE WHEN _parsed IS NULL THEN split(raw_line, ',')
                     WHEN _parsed._malformed IS NULL THEN array({parts}) END"""
    return (
        lines.withColumn("_parsed", once(when(col("raw_line").contains('"'), parsed)))
        .withColumn("_fields", once(expr(split)))
        .selectExpr(
            *lines.columns,
            f"array_size(_fields) <=> {len(fields)} AS well_formed",
            *(
                f"if(get(_fields, {i}) != '', get(_fields, {i}), NULL) AS {name}"
                for i, name in enumerate(fields)
            ),
        )
    )


def records(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """The well-formed lines below the headers, with their fields."""
    split = split_fields(drop_headers(lines), fields)
    return split.filter("well_formed").drop("well_formed", "raw_line")


def export_csv(lines: DataFrame, fields: tuple[str, ...], folder: str) -> None:
    """Write landed lines to a new folder of CSV files, faulty lines included.

    Each task writes one file under a header of its own, so one huge delivery becomes several
    files and many small ones become few.
    """
    # The lower 33 bits of this number count the rows of a task.
    opens_file = monotonically_increasing_id() % 2**33 == 0
    header = when(opens_file, ",".join(fields) + "\n").otherwise("")
    text = drop_headers(lines).select(concat(header, "raw_line"))
    text.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(folder)
