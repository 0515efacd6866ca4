"""Tests for ReadingStore shuffle volume and output size. The readings are synthetic."""

import random
from collections.abc import Callable
from itertools import product

import pyarrow.parquet as pq

from sunledger import distribution
from sunledger.jobs.deliveries import ReadingStore
from sunledger.sources.schemas import TABLE_SCHEMAS
from sunledger.workspace import create_small_df
from tests.support import make_raw_readings, setting, collect_sorted_rows, parse_utc

N_READINGS = 400_000


def archive(spark, seconds_expr: str, station_expr: str):
    return spark.range(0, N_READINGS, 1, 4).selectExpr(
        f"string(timestampadd(SECOND, {seconds_expr}, timestamp_ntz'2014-01-01 00:00:00')) AS ts",
        f"string({station_expr}) AS lat",
        "'2' AS lon",
        "string(pmod(hash(id), 150) / 10) AS uv_index",
    )


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    jvm_context = spark.sparkContext._jsc.sc()
    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def test_shuffle_and_file_bytes_per_reading_are_bounded(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    raw_df = archive(spark, "id % 8000 * 61", "id DIV 8000")
    lines = enumerate(["head", "2014-01-01 00:00:00,0,2,99"])
    lines = [(1, line_no, parse_utc("2018-01-01"), line) for line_no, line in lines]
    delivery_df = create_small_df(spark, lines, TABLE_SCHEMAS["reading_lines"])
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: store.load_archive(raw_df))
        < 3 * N_READINGS
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: store.merge_deliveries(delivery_df))
        < 3 * N_READINGS
    )
    for version_dir in (tmp_path / "data").iterdir():
        assert (
            sum(path.stat().st_size for path in version_dir.rglob("*.parquet"))
            < 2 * N_READINGS
        )
    assert collect_sorted_rows(store.read().groupBy("origin").count()) == [
        ("archive", N_READINGS - 1),
        ("replaced", 1),
    ]


def test_deduplicates_readings_before_shuffle(spark, tmp_path):
    store = ReadingStore(spark, str(tmp_path))
    raw_df = archive(spark, "0", "1")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: store.load_archive(raw_df))
        < N_READINGS / 10
    )
    assert collect_sorted_rows(store.read(), "lat", "uv_index") == [(1.0, 14.9)]


def test_skewed_timestamp_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", N_READINGS // 10)
    ReadingStore(spark, str(tmp_path)).load_archive(archive(spark, "0", "id"))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == N_READINGS and max(row_counts) <= N_READINGS / 5


def test_merge_across_arrow_batches_matches_reference(spark, tmp_path, monkeypatch):
    def make_random_reading() -> tuple:
        return *choice(keys), choice([None, -999.0, 0.0, 0.1, 7.25])

    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 50)
    choice = random.Random(1).choice
    timestamps = [
        f"{year}-12-31 23:59:{s:02d}"
        for year, s in product((1969, 2014), range(0, 60, 2))
    ]
    keys = list(product(timestamps, ("0", "-0.0", "-1.5"), ("2", "2.0", "3")))
    archived = [make_random_reading() for _ in range(300)]
    delivered = {
        (2020 - file_id % 3, file_id, line_no): make_random_reading()
        for file_id in range(6)
        for line_no in range(1, 50)
    }

    uvs_by_key: dict[tuple, list] = {}
    for ts, lat, lon, uv in archived:
        uvs_by_key.setdefault((float(lat), float(lon), parse_utc(ts)), []).extend(
            [] if uv is None else [uv]
        )
    expected = {
        key: (max(uvs, default=None), "archive", None)
        for key, uvs in uvs_by_key.items()
    }
    for (_, file_id, _), (ts, lat, lon, uv) in sorted(delivered.items()):
        key = float(lat), float(lon), parse_utc(ts)
        expected[key] = uv, "replaced" if key in uvs_by_key else "inserted", file_id

    lines = [(file_id, 0, parse_utc("2018-01-01"), "head") for file_id in range(6)] + [
        (file_id, line_no, parse_utc(f"{year}-01-01"), ",".join(map(str, fields)))
        for (year, file_id, line_no), fields in delivered.items()
    ]
    store = ReadingStore(spark, str(tmp_path))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 20):
        store.load_archive(make_raw_readings(spark, archived).coalesce(2))
        store.merge_deliveries(
            create_small_df(spark, lines, TABLE_SCHEMAS["reading_lines"]).coalesce(2)
        )
    assert collect_sorted_rows(store.read()) == sorted(
        key + row for key, row in expected.items()
    )
