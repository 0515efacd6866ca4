"""Streaming jobs that run until all available data in a stored input is processed."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.clock import SECONDS_PER_DAY
from sunledger.jobs import feed_archive, feed_screening, live_advice, publishing
from sunledger.plans.inputs import STORED_TOPIC_FILE, Inputs
from sunledger.plans.outputs import published
from sunledger.sources.csv_files import stream_readings
from sunledger.sources.tables import table_path
from sunledger.streaming import advice, cities, intake, sinks
from sunledger.streaming.archive import MonthlySummary
from sunledger.streaming.summary import LiveTable
from sunledger.workspace import new_temp_path


def _backfill_table(
    table_cls: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Backfill a streaming table from the stored topic. One-day slices suit a backfill best."""
    output_dir = new_temp_path(spark, table_cls.__name__)
    return table_cls(spark, output_dir, slice_s=SECONDS_PER_DAY).catch_up(
        Inputs(spark, data_dir).topic()
    )


def live_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live advice job and return the advice per 21-second arrival-time window."""
    output_dir = new_temp_path(spark, "live")
    sinks.await_queries(
        *live_advice.start_live_advice(
            spark, str(data_dir), output_dir, STORED_TOPIC_FILE, interval=None
        )
    )
    return live_advice.read_advice(spark, output_dir)


def timed_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timed job on a backlog and return each message with its micro-batch's advice."""
    address, max_per_batch = Inputs(spark, data_dir).replayed_topic()
    output_dir = new_temp_path(spark, "timed")
    backlog_options = {"interval": None, "max_per_batch": max_per_batch}
    sinks.await_queries(
        live_advice.start_timed_advice(spark, address, output_dir, **backlog_options)
    )
    return live_advice.read_timed_advice(spark, output_dir).select(
        "msg_partition", "msg_offset", "uv_index", "batch_id", "avg_uv", "advice"
    )


def archive_live_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as CSV readings for the batch job, one row per city and second."""
    cities_df = Inputs(spark, data_dir).table("cities")
    archive_dir = new_temp_path(spark, "archive")
    sinks.await_queries(
        feed_archive.start_archiving(
            spark,
            str(data_dir),
            archive_dir,
            cities_df,
            STORED_TOPIC_FILE,
            interval=None,
            slice_s=SECONDS_PER_DAY,
        )
    )
    return feed_archive.FeedArchive(spark, archive_dir, cities_df).read()


def screen_live_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a UV upper-bound model on the archive and check each live value for plausibility."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_temp_path(spark, "screening")
    model_path = f"{output_dir}/model"
    cities_df = inputs.table("cities")
    feed_screening.train_model_if_missing(inputs.raw(spread=True), model_path)
    sinks.await_queries(
        feed_screening.start_screening(
            spark,
            str(data_dir),
            output_dir,
            model_path,
            cities_df,
            STORED_TOPIC_FILE,
            interval=None,
        )
    )
    return feed_screening.read_screened(spark, output_dir)


def publish_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer job and return the published messages."""
    output_dir = new_temp_path(spark, "producer")
    source_path = table_path(data_dir, "api_responses")
    address = f"{output_dir}/topics"
    sinks.await_queries(
        *publishing.start_publishing(spark, source_path, address, output_dir)
    )
    return published(spark, address)


def responses_to_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and live job end to end and return the advice per 21-second window."""
    output_dir = new_temp_path(spark, "relay")
    source_path = table_path(data_dir, "api_responses")
    address = f"{output_dir}/topics"
    publishing.run_responses_to_advice(spark, source_path, address, output_dir)
    return live_advice.read_advice(spark, output_dir)


def stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic and write the typed observations to a table."""
    output_dir = new_temp_path(spark, "observations")
    sinks.await_queries(
        intake.write_observations(Inputs(spark, data_dir).topic(), output_dir)
    )
    return sinks.read_appended(spark, output_dir)


def stream_reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store decoded messages, quarantine malformed ones, and return the rejects with reasons."""
    output_dir = new_temp_path(spark, "intake")
    sinks.await_queries(
        intake.write_with_quarantine(Inputs(spark, data_dir).topic(), output_dir)
    )
    return intake.read_quarantine(spark, output_dir).drop("msg_key", "msg_value")


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations so that resent messages are not double-counted in averages."""
    return _backfill_table(intake.DistinctObservations, spark, data_dir)


def approx_message_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message latency per hour, to help choose the watermark delay for advice."""
    output_dir = new_temp_path(spark, "delays")
    sinks.await_queries(
        intake.monitor_delays(Inputs(spark, data_dir).topic(), output_dir)
    )
    return sinks.read_upserted(spark, output_dir)


def stream_window_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean UV and advice per city and 21-second event-time window, dropping late data."""
    return _backfill_table(advice.CityAdvice, spark, data_dir)


def stream_sliding_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate UV per city over a 15-minute window that slides every 5 minutes."""
    return _backfill_table(advice.SlidingUv, spark, data_dir)


def stream_advice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each window in which a city's advice changes."""
    return _backfill_table(advice.AdviceChanges, spark, data_dir)


def stream_current_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest UV index per city, even if messages arrive out of order."""
    return _backfill_table(cities.CurrentUv, spark, data_dir)


def stream_daily_max_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily maximum UV, both as reported by the service and as observed."""
    return _backfill_table(cities.DailyMaxUv, spark, data_dir)


def stream_daily_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the UV dose per city and local day, and when all-day exposure burns fair skin."""
    inputs = Inputs(spark, data_dir)
    dose_table = cities.DailyDose(
        spark, new_temp_path(spark, "dose"), inputs.table("cities")
    )
    return dose_table.catch_up(inputs.topic())


def stream_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by UV for each hour."""
    return _backfill_table(cities.TopCities, spark, data_dir)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each city's messages. Gaps between sessions indicate poller downtime."""
    return _backfill_table(cities.FeedSessions, spark, data_dir)


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a summary per territory and month from a directory of CSV files."""
    inputs = Inputs(spark, data_dir)
    summary = MonthlySummary(spark, new_temp_path(spark, "monthly"), inputs.sites())
    return summary.catch_up(stream_readings(spark, inputs.reading_files()))
