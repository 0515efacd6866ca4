"""Test that streaming results are independent of message order, batching and crash recovery."""

import os
import re
import shutil
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from sunledger.jobs import feed_archive, live_advice
from sunledger.operators.messages import OBSERVATION_FIELDS, timed_observations
from sunledger.operators.readings import parse_readings
from sunledger.operators.reports import yearly_max_avg
from sunledger.plans.expected_sql import load_expected_sql
from sunledger.plans.live import queries
from sunledger.plans.steps import queries as steps
from sunledger.sources.csv_files import read_readings, stream_readings
from sunledger.sources.schemas import READING_FIELDS, TABLE_SCHEMAS
from sunledger.sources.stored_table import StoredTable
from sunledger.sources.tables import read_table
from sunledger.sources.topics import subscribe
from sunledger.streaming import advice, cities, intake, sinks
from sunledger.streaming.archive import MonthlySummary
from sunledger.workspace import create_small_df
from tests.feeds import delete_last_commits, run_with_crash_recovery, make_message, send
from tests.support import (
    assert_quantiles,
    assert_same_rows,
    connect_duckdb,
    query_prepared_inputs,
    collect_rows,
    collect_sorted_rows,
    to_pandas,
    parse_utc,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": 1}


@pytest.fixture(scope="module")
def expected(odd):
    connection = connect_duckdb(odd)
    return lambda query: connection.sql(load_expected_sql(query)).to_arrow_table()


@pytest.fixture
def feed(spark, odd, tmp_path):
    """Run a job on the shuffled edge-case messages in three batches, with a simulated crash."""

    def run_job(start_queries) -> None:
        def run() -> None:
            sinks.await_queries(
                *start_queries(subscribe(spark, str(tmp_path), **ONE_FILE_PER_TRIGGER))
            )

        messages = pq.read_table(f"{odd}/uv_messages.parquet")
        run_with_crash_recovery(messages, tmp_path / "uv_index", tmp_path, run)

    return run_job


@pytest.fixture
def topic(spark, tmp_path):
    """Publish a batch of messages and return a stream of all messages published so far."""

    def send_batch(*messages):
        send(tmp_path / "uv_index", messages)
        return subscribe(spark, str(tmp_path), **ONE_FILE_PER_TRIGGER)

    return send_batch


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.mark.parametrize(
    "table, query",
    [
        (advice.CityAdvice, queries.stream_window_advice),
        (advice.SlidingUv, queries.stream_sliding_uv),
        (advice.AdviceChanges, queries.stream_advice_changes),
        (cities.CurrentUv, queries.stream_current_uv),
        (cities.DailyMaxUv, queries.stream_daily_max_uv),
        (cities.TopCities, queries.stream_top_cities),
        (cities.FeedSessions, queries.stream_feed_sessions),
    ],
    ids=lambda value: value.__name__,
)
def test_live_tables(spark, feed, work, expected, table, query):
    feed(lambda stream: [table(spark, work, slice_s=4 * 3600).start(stream)])
    assert_same_rows(table(spark, work, slice_s=4 * 3600).read(), expected(query))


def test_daily_dose(spark, odd, feed, work, expected):
    def make_table():
        return cities.DailyDose(
            spark, work, read_table(spark, odd, "cities"), slice_s=4 * 3600
        )

    feed(lambda stream: [make_table().start(stream)])
    assert_same_rows(make_table().read(), expected(queries.stream_daily_dose))


def test_accepted_and_rejected_messages_are_written_exactly_once(
    spark, odd, feed, work, expected
):
    feed(lambda stream: [intake.write_with_quarantine(stream, work)])
    assert_same_rows(
        intake.read_accepted(spark, work), expected(queries.stream_observations)
    )
    rejected_df = intake.read_quarantine(spark, work)
    assert_same_rows(
        rejected_df.drop("msg_key", "msg_value"),
        expected(queries.stream_reject_malformed),
    )
    source_df = spark.read.parquet(f"{odd}/uv_messages.parquet")
    assert rejected_df.select(source_df.columns).exceptAll(source_df).isEmpty()


def test_observations_are_deduplicated(spark, odd, feed, work, monkeypatch):
    monkeypatch.setattr(intake.DistinctObservations, "compact_every", 2)
    feed(lambda stream: [intake.DistinctObservations(spark, work).start(stream)])
    deduped_df = intake.DistinctObservations(spark, work).read()
    source_df = timed_observations(spark.read.parquet(f"{odd}/uv_messages.parquet"))
    assert_same_rows(
        deduped_df.select(*OBSERVATION_FIELDS),
        source_df.select(*OBSERVATION_FIELDS).distinct(),
    )
    assert deduped_df.exceptAll(source_df.select(deduped_df.columns)).isEmpty()


def test_hourly_delay_metrics(spark, odd, feed, work):
    feed(lambda stream: [intake.monitor_delays(stream, work)])
    delays_by_hour = {}
    for row in pq.read_table(f"{odd}/uv_messages.parquet").to_pylist():
        key = (row["msg_key"] or b"").decode(errors="replace")
        if key.endswith("Z") and "02-30" not in key:
            hour = row["arrived_at"].replace(minute=0, second=0, microsecond=0)
            delays_by_hour.setdefault(hour, []).append(
                (row["arrived_at"] - parse_utc(key[:-1])).total_seconds()
            )

    hourly_metrics = collect_rows(sinks.read_upserted(spark, work))
    assert sorted(row[0] for row in hourly_metrics) == sorted(delays_by_hour)
    for hour, n_messages, n_late, max_s, *quantiles in hourly_metrics:
        delays = delays_by_hour[hour]
        assert (n_messages, n_late, max_s) == (
            len(delays),
            sum(delay > 42 for delay in delays),
            max(delays),
        )
        assert_quantiles(delays, dict(zip((0.5, 0.95, 0.99), quantiles)))


def test_live_job(spark, tmp_path, feed, work, expected, capsys):
    feed(
        lambda _: live_advice.start_live_advice(
            spark, str(tmp_path), work, interval=None, **ONE_FILE_PER_TRIGGER
        )
    )
    assert_same_rows(
        live_advice.read_advice(spark, work), expected(queries.live_advice_job)
    )
    n_rejected = expected(queries.stream_reject_malformed).num_rows
    assert live_advice.read_rejected(spark, work).count() == n_rejected
    stdout = capsys.readouterr().out
    assert stdout.index("Observations") < stdout.index("Advice") and "..." not in stdout


def test_live_job_stays_active_with_processing_time_trigger(
    spark, tmp_path, topic, work
):
    topic(make_message("2024-06-01T10:00:00", 1))
    active_queries = live_advice.start_live_advice(
        spark, str(tmp_path), work, interval="1 second", show=False
    )
    try:
        active_queries[0].processAllAvailable()
        topic(make_message("2024-06-01T10:00:01", 5))
        active_queries[0].processAllAvailable()
        assert all(query.isActive for query in active_queries)
    finally:
        for query in active_queries:
            query.stop()
    assert collect_rows(
        live_advice.read_advice(spark, work), "n_messages", "avg_uv"
    ) == [(2, 3.0)]


def test_monthly_summary_reads_each_file_once(spark, tmp_path, work):
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    summary = MonthlySummary(spark, work)
    (input_dir / "a.csv").write_text(
        "header\n2014-01-01,-34.04,151.1,2\n2014-02-01,0,0,n/a\nbad\n"
    )
    summary.catch_up(stream_readings(spark, str(input_dir)))
    delete_last_commits(tmp_path)
    (input_dir / "b.csv").write_text("header\n2014-01-31,-34.04,151.10,5\n")
    # Simulate a copied file that retains its old modification time.
    os.utime(input_dir / "b.csv", (0, 1_000_000_000))
    assert collect_sorted_rows(
        summary.catch_up(stream_readings(spark, str(input_dir)))
    ) == [
        ("New South Wales", 2014, 1, 2, 2, 5.0, 3.5),
        ("Northern Territory", 2014, 2, 1, 0, None, None),
    ]
    assert collect_rows(yearly_max_avg(summary.table.read())) == [(2014, 5.0, 3.5)]


def test_late_message_corrects_advice_changes_on_later_day(spark, topic, work):
    changes = advice.AdviceChanges(spark, work)
    stream = topic(
        make_message("2024-06-01T10:00:00", 1), make_message("2024-06-05T10:00:00", 3)
    )
    assert collect_sorted_rows(changes.catch_up(stream), "band", "previous_band") == [
        (1, None),
        (2, 1),
    ]
    stream = topic(make_message("2024-06-01T10:00:00", 5))
    assert collect_sorted_rows(changes.catch_up(stream), "band", "previous_band") == [
        (2, None)
    ]


def test_late_message_merges_sessions_across_midnight(spark, topic, work):
    sessions = cities.FeedSessions(spark, work)
    stream = topic(
        make_message("2024-06-01T23:56:00", 1),
        make_message("2024-06-02T00:06:00", "None"),
    )
    assert sessions.catch_up(stream).count() == 2
    assert collect_rows(
        sessions.catch_up(topic(make_message("2024-06-02T00:01:00", 4)))
    ) == [
        ("Alpha", parse_utc("2024-06-01T23:56"), parse_utc("2024-06-02T00:06"), 3, 4.0)
    ]


def test_advice_is_computed_per_micro_batch(spark, tmp_path, topic, work):
    stream = topic(
        make_message("2024-06-01T10:00:00", 1), make_message("2024-06-01T10:00:05", 2)
    )
    sinks.await_queries(sinks.write_each_batch(stream, advice.batch_advice, work))
    delete_last_commits(tmp_path)
    stream = topic(make_message("2024-06-01T09:00:00", "None"))
    sinks.await_queries(sinks.write_each_batch(stream, advice.batch_advice, work))
    assert collect_sorted_rows(
        sinks.read_appended(spark, work), "batch_id", "avg_uv", "advice"
    ) == [
        (0, 1.5, "Wear sunglasses"),
        (1, None, "Unknown"),
    ]


def test_clock_skew_does_not_drop_messages_from_other_cities(spark, topic, work):
    topic(
        make_message(
            "2024-06-01T12:00:00", 1, "Ahead", arrived=parse_utc("2024-06-01T10:00:00")
        )
    )
    stream = topic(make_message("2024-06-01T10:00:30", 3))
    assert collect_sorted_rows(
        advice.CityAdvice(spark, work).catch_up(stream), "city", "avg_uv"
    ) == [
        ("Ahead", 1.0),
        ("Alpha", 3.0),
    ]


def test_backfilled_table_resumes_with_original_slice_duration(spark, topic, work):
    backfill = advice.CityAdvice(spark, work, slice_s=86_400)
    backfill.catch_up(topic(make_message("2024-06-01T10:00:00", 1)))
    resumed_df = advice.CityAdvice(spark, work).catch_up(
        topic(make_message("2024-06-01T10:00:01", 3))
    )
    assert collect_rows(resumed_df, "n_messages") == [(2,)]


def test_small_batch_write_amplification_does_not_grow_during_day(
    spark, tmp_path, topic, work
):
    def ingest_and_count_written_rows(*messages) -> int:
        existing_files = set((tmp_path / "work").rglob("*.parquet"))
        advice.AdviceChanges(spark, work).catch_up(topic(*messages))
        new_files = set((tmp_path / "work").rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    def make_messages_for_hours(*hours: int) -> list[tuple]:
        return [
            make_message(
                f"2024-06-01T{hour:02d}:{minute:02d}:00", 1 + 2 * (minute % 2), city
            )
            for hour, minute, city in product(hours, range(30), "AB")
        ]

    ingest_and_count_written_rows(*make_messages_for_hours(0))
    baseline_count = ingest_and_count_written_rows(
        make_message("2024-06-01T00:45:00", 5, "A")
    )
    ingest_and_count_written_rows(*make_messages_for_hours(*range(1, 24)))
    assert (
        ingest_and_count_written_rows(make_message("2024-06-01T23:45:00", 5, "A"))
        <= baseline_count
    )


def test_batch_prunes_hours_before_its_earliest_message(
    spark, topic, work, monkeypatch
):
    changes = advice.AdviceChanges(spark, work)
    hours_read = set()
    original_read = StoredTable.read
    hourly_messages = [
        make_message(f"2024-06-01T{hour:02d}:00:00", 1, "Busy") for hour in range(12)
    ]
    changes.catch_up(
        topic(make_message("2024-06-01T00:00:00", 3, "Silent"), *hourly_messages)
    )

    def spy_read(table, slices=None, combine=None):
        hours_read.update(table.slices() if slices is None else slices)
        return original_read(table, slices, combine)

    city_names = ("Busy", "Silent", "New")
    stream = topic(
        *(make_message("2024-06-01T10:30:00", 5, city) for city in city_names)
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "read", spy_read)
        sinks.await_queries(changes.start(stream))
    assert min(hours_read) == parse_utc("2024-06-01T10:00:00").timestamp() // 3600
    assert set(
        collect_rows(changes.read().select("city", "band", "previous_band"))
    ) == {
        *(
            ("Busy", band, previous_band)
            for band, previous_band in ((1, None), (3, 1), (1, 3))
        ),
        *(
            ("Silent", band, previous_band)
            for band, previous_band in ((2, None), (3, 2))
        ),
        ("New", 3, None),
    }


def test_compaction_includes_completed_hours(spark, topic, work, monkeypatch):
    monkeypatch.setattr(intake.DistinctObservations, "compact_every", 2)
    deduped_table = intake.DistinctObservations(spark, work)
    for time in ("10:00:00", "10:00:05", "11:00:00"):
        deduped_table.catch_up(topic(make_message(f"2024-06-01T{time}", 1)))
    assert (deduped_table.read().count(), len(deduped_table.read().inputFiles())) == (
        3,
        2,
    )


def test_timed_job_processes_messages_exactly_once_in_arrival_order(spark, folder):
    advice_pdf = to_pandas(queries.timed_advice_job(spark, folder))
    sql = "SELECT msg_partition, msg_offset, arrived_at, uv_index FROM observations"
    joined_pdf = query_prepared_inputs(folder, sql).merge(
        advice_pdf, "outer", ["msg_partition", "msg_offset"]
    )
    assert len(joined_pdf) == len(advice_pdf) and joined_pdf.uv_index_x.equals(
        joined_pdf.uv_index_y
    )
    assert joined_pdf.sort_values(
        ["arrived_at", "batch_id"]
    ).batch_id.is_monotonic_increasing
    assert joined_pdf.batch_id.value_counts().max() <= len(joined_pdf) / 3
    batch_means = joined_pdf.groupby("batch_id").uv_index_x.transform("mean")
    assert joined_pdf.avg_uv.to_numpy() == pytest.approx(
        batch_means.to_numpy(), nan_ok=True
    )


def test_step_queries_process_all_messages_in_multiple_batches(spark, odd):
    advice_pdf = to_pandas(queries.timed_advice_job(spark, odd))
    counts_pdf = to_pandas(steps.stream_micro_batches(spark, odd))
    expected_pdf = query_prepared_inputs(
        odd, "SELECT city, count(*) AS n FROM observations GROUP BY city"
    )
    assert counts_pdf.groupby("city")["count"].sum().to_dict() == dict(
        expected_pdf.to_numpy()
    )
    assert counts_pdf.batch_id.nunique() == advice_pdf.batch_id.nunique() > 3
    for query in (steps.stream_batch_advice, steps.stream_console_sink):
        batch_means = (
            to_pandas(query(spark, odd)).set_index("batch_id").avg_uv.to_dict()
        )
        assert batch_means == pytest.approx(
            advice_pdf.groupby("batch_id").avg_uv.first().to_dict()
        )


def test_timed_job_prints_each_batch_and_recovers_from_crash(
    spark, tmp_path, topic, work, capsys
):
    def run() -> None:
        sinks.await_queries(
            live_advice.start_timed_advice(spark, str(tmp_path), work, interval=None)
        )

    malformed_message = (parse_utc("2024-06-01T10:00:00"), None, b"too short")
    topic(
        malformed_message,
        *(make_message(f"2024-06-01T10:00:{second:02d}", 5) for second in range(25)),
    )
    run()
    lines = capsys.readouterr().out.splitlines()
    assert re.fullmatch(r"Batch 0 at [\d-]{10} [\d:]{8} UTC", lines[0])
    assert lines[3].replace(" ", "") == f"|{'|'.join(OBSERVATION_FIELDS)}|"
    assert sum("Alpha" in line for line in lines) == 20
    assert (
        "|5.0   |Cover head and body, use high SPF sunscreen, limit sun from 11am-5am|"
        in lines
    )

    delete_last_commits(tmp_path)
    topic(make_message("2024-06-01T09:00:00", 1))
    run()
    batch_counts_df = (
        live_advice.read_timed_advice(spark, work).groupBy("batch_id", "avg_uv").count()
    )
    assert collect_sorted_rows(batch_counts_df) == [(0, 5.0, 25), (1, 1.0, 1)]
    assert collect_rows(live_advice.read_rejected(spark, work), "msg_value") == [
        (b"too short",)
    ]


def test_console_sink_prints_timestamp_observations_and_advice(
    spark, topic, work, capsys
):
    topic(
        make_message(
            "2024-06-01T10:00:00", 1, "A_city_with_a_name_of_over_twenty_letters"
        )
    )
    stream = topic((parse_utc("2024-06-01T10:01"), None, b"bad"))
    read_count = spark.sparkContext.accumulator(0)

    @udf("binary")
    def count_reads(value):
        read_count.add(1)
        return value

    stream = stream.withColumn("msg_value", count_reads("msg_value"))
    sinks.await_queries(advice.print_batches(stream, work))
    format_header = r"Batch {} at [\d-]{{10}} [\d:]{{8}} UTC\nObservations".format
    first_pattern = (
        rf"{format_header(0)}.*twenty_letters.*Advice.*1.0 +\|Wear sunglasses"
    )
    second_pattern = rf"{format_header(1)}.*Advice.*NULL +\|Unknown"
    assert re.match(rf"(?s){first_pattern}.*{second_pattern}", capsys.readouterr().out)
    assert read_count.value == 2
    assert collect_sorted_rows(sinks.read_appended(spark, work), "avg_uv") == [
        (1.0,),
        (None,),
    ]


def test_archive_accounts_for_every_message_exactly_once(
    spark, odd, feed, work, expected
):
    def make_archive():
        return feed_archive.FeedArchive(
            spark, work, read_table(spark, odd, "cities"), 12 * 3600
        )

    feed(lambda stream: [make_archive().start(stream)])
    readings_df = make_archive().read()
    assert_same_rows(readings_df, expected(queries.archive_live_feed_job))
    parsed_df = parse_readings(read_readings(spark, work))
    assert_same_rows(
        parsed_df.select(*READING_FIELDS), readings_df.select(*READING_FIELDS)
    )

    rejected_df = make_archive().read_set_aside()
    n_archived = readings_df.groupBy().sum("n_messages").first()[0]
    source_df = spark.read.parquet(f"{odd}/uv_messages.parquet")
    assert n_archived + rejected_df.count() == source_df.count()
    assert rejected_df.select(source_df.columns).exceptAll(source_df).isEmpty()


def test_archive_validates_each_message_against_its_arrival_time(spark, topic, work):
    cities_df = create_small_df(
        spark, [("Alpha", 1.0, 2.0, -630)], TABLE_SCHEMAS["cities"]
    )
    archive = feed_archive.FeedArchive(spark, work, cities_df)
    arrived_at = parse_utc("2024-06-01T10:00:00")
    future_messages = [
        make_message(f"2024-06-01T10:01:00.00{ms}", 1, arrived=arrived_at)
        for ms in (0, 1)
    ]
    invalid_messages = make_message("2024-06-01T10:00:00", 1, "Other"), make_message(
        "x", 1, arrived=arrived_at
    )
    archive.catch_up(topic(*future_messages, *invalid_messages))
    archive.catch_up(
        topic(
            make_message("2024-06-01T10:01:00.900", 4, arrived=parse_utc("2024-07-01"))
        )
    )
    assert collect_rows(read_readings(spark, work)) == [
        ("2024-05-31 23:31:00", "1.0", "2.0", "4.0")
    ]
    reasons = collect_sorted_rows(archive.read_set_aside(), "reason")
    assert reasons == [("bad_key",), ("clock_ahead",), ("unknown_city",)]


@pytest.mark.parametrize(
    "start",
    [
        sinks.append_to_table,
        lambda stream, folder: sinks.write_each_batch(
            stream, advice.batch_advice, folder
        ),
        lambda stream, folder: cities.CurrentUv(stream.sparkSession, folder).start(
            stream
        ),
    ],
    ids=["appended", "per batch", "live"],
)
def test_table_copied_without_checkpoint_is_rejected(tmp_path, topic, work, start):
    sinks.await_queries(start(topic(make_message("2024-06-01T10:00:00", 1)), work))
    copy_dir = str(tmp_path / "copy")
    shutil.copytree(sinks.table_path(work), sinks.table_path(copy_dir))
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        start(topic(make_message("2024-06-01T10:00:05", 2)), copy_dir)


def test_query_failure_stops_other_queries(spark, topic, work):
    stream = topic(make_message("2024-06-01T10:00:00", 1))
    healthy_query = sinks.append_to_table(
        stream, f"{work}/healthy", interval="1 second"
    )
    failing_query = sinks.write_each_batch(
        stream, lambda batch_df: batch_df.select("absent"), f"{work}/failing"
    )
    with pytest.raises(StreamingQueryException):
        sinks.await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
