"""Live advice job: compute protection advice from the topic's messages for every 21 seconds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.advice import ADVICE_INTERVAL_S
from sunledger.sources.topics import DEFAULT_TOPIC, subscribe
from sunledger.streaming import sinks
from sunledger.streaming.advice import IntervalAdvice, advise_on_batch

LIVE_INTERVAL = f"{ADVICE_INTERVAL_S} seconds"


def start_live_advice(
    spark: SparkSession,
    address: str,
    folder: str,
    topic: str = DEFAULT_TOPIC,
    interval: str | None = LIVE_INTERVAL,
    clock: str = "arrived_at",
    show: bool = True,
    max_per_batch: int | None = None,
    **source_options,
) -> list[StreamingQuery]:
    """Print and store advice, writing messages that cannot be decoded to a dead-letter table.

    Restarting with the same ``folder`` resumes without losing or double counting messages. With
    ``interval=None`` the job stops once it has processed all available messages.
    """
    messages = subscribe(spark, address, topic, max_per_batch, **source_options)
    advice = IntervalAdvice(spark, f"{folder}/advice", clock=clock, show=show)
    return [advice.start(messages, interval)]


def read_advice(spark: SparkSession, folder: str) -> DataFrame:
    return IntervalAdvice(spark, f"{folder}/advice").read()


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages rejected by either advice job in ``folder``."""
    return sinks.read_appended(spark, f"{folder}/advice/rejected").drop("batch_id")


def start_timed_advice(
    spark: SparkSession,
    address: str,
    folder: str,
    topic: str = DEFAULT_TOPIC,
    interval: str | None = LIVE_INTERVAL,
    max_per_batch: int | None = None,
) -> StreamingQuery:
    """Every ``interval``, show the new messages with advice computed from that micro-batch alone.

    Restarts and ``interval=None`` behave as in :func:`start_live_advice`.
    """
    advice_dir = f"{folder}/advice"
    messages = subscribe(spark, address, topic, max_per_batch)
    return sinks.for_each_batch(
        messages, partial(advise_on_batch, folder=advice_dir), advice_dir, interval
    )


def read_timed_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Return every observation with its ``batch_id`` and that batch's mean and advice."""
    advice = sinks.read_appended(spark, f"{folder}/advice")
    return advice.withColumn("batch_id", advice["batch_id"].cast("long"))
