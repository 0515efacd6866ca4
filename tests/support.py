"""Helpers for building small test inputs and comparing results."""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.plans.expected_sql import with_prepared_inputs
from sunledger.sources.schemas import READINGS_SCHEMA
from sunledger.workspace import create_small_df


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def make_raw_readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Raw readings from ``(ts, lat, lon, uv_index)``, with every field turned into text."""
    string_rows = [
        tuple(None if field is None else str(field) for field in row) for row in rows
    ]
    return create_small_df(spark, string_rows, READINGS_SCHEMA)


def write_parquet(path: Path, rows: Sequence[tuple], schema: str) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, with timestamps in UTC regardless of the local time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the result of ``collect_rows``, sorted with nulls last."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is None, v) for v in row]
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}.get(
            dtype, dtype
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    # Floats can differ in their last bits, so round them for sorting and use them as the last keys.
    pdf = table.to_pandas(integer_object_nulls=False)
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = pdf.round({name: 6 for name in float_columns})
    sorted_index = sort_keys.sort_values(
        [name for name in pdf if name not in float_columns] + float_columns
    ).index
    return pdf.loc[sorted_index].reset_index(drop=True)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        _normalize_types(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        assert (
            actual[name].null_count == expected[name].null_count
        ), f"nulls differ in {name}"
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def assert_quantiles(values: Sequence[float], estimates: dict[float, float]) -> None:
    """Assert that each quantile estimate is in the data range with a rank error of at most 0.005."""
    values = np.array(values)
    for probability, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).mean() <= probability + 0.005
        assert (values <= estimate).mean() >= probability - 0.005


def query_prepared_inputs(folder: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the prepared inputs for ``folder``."""
    return connect_duckdb(folder).sql(with_prepared_inputs(query)).df()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas, with dates and UTC timestamps as timezone-naive ``datetime64``."""
    return _normalize_types(df.toArrow()).to_pandas(date_as_object=False)


def great_circle_km(lat, lon, other_lat, other_lon):
    """Return the haversine distance in km between coordinates in degrees (scalars or NumPy arrays)."""
    lat, lon, other_lat, other_lon = map(np.radians, (lat, lon, other_lat, other_lon))
    lon_term = np.cos(lat) * np.cos(other_lat) * np.sin((other_lon - lon) / 2) ** 2
    haversine = np.sin((other_lat - lat) / 2) ** 2 + lon_term
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
