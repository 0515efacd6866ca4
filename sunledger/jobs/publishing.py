"""Producer job: publish messages to the topic, standalone or together with the live advice job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunledger.jobs.live_advice import start_live_advice
from sunledger.operators import messages, readings, responses
from sunledger.sources import topics
from sunledger.sources.schemas import RESPONSES_SCHEMA
from sunledger.sources.tables import stream_parquet
from sunledger.streaming import sinks
from sunledger.workspace import cached, meanwhile


def start_publishing(
    spark: SparkSession,
    source: str,
    destination: str,
    folder: str,
    topic: str = topics.DEFAULT_TOPIC,
    interval: str | None = None,
    **source_options,
) -> list[StreamingQuery]:
    """Publish a message for each service response stored in ``source``.

    Responses without a result go to a dead-letter table in ``folder``, which also holds the
    checkpoint. Each response body is parsed once for both outputs.
    """
    rejected_dir = f"{folder}/unusable"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(responses.parse_responses(batch)) as parsed:
            valid = parsed.filter("usable").select(*responses.MESSAGE_COLUMNS)
            rejected = parsed.filter("NOT usable").select(*batch.columns, "outcome")
            with meanwhile(
                batch.sparkSession, sinks.store_batch, rejected, rejected_dir, batch_id
            ):
                topics.publish_once(
                    valid, f"{folder}/outbox/{batch_id}", destination, topic
                )

    stream = stream_parquet(spark, source, RESPONSES_SCHEMA, **source_options)
    return [sinks.for_each_batch(stream, publish_batch, rejected_dir, interval)]


def read_rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_appended(spark, f"{folder}/unusable").drop("batch_id")


def run_responses_to_advice(
    spark: SparkSession,
    source: str,
    destination: str,
    folder: str,
    topic: str = topics.DEFAULT_TOPIC,
    interval: str | None = None,
    show: bool = False,
    max_per_batch: int | None = None,
) -> None:
    """Run the producer and the live advice job, which communicate only through the topic.

    Advice uses the request time as event time, so stored responses can be replayed at any speed.
    Without an ``interval``, the producer and then the consumer each process all available data.
    """
    topics.create(spark, destination, topic)
    producer = start_publishing(spark, source, destination, folder, topic, interval)
    if interval is None:
        sinks.await_queries(*producer)
    consumer = start_live_advice(
        spark, destination, folder, topic, interval, "observed_at", show, max_per_batch
    )
    sinks.await_queries(*producer, *consumer)


def replay_archive(
    raw_readings: DataFrame,
    destination: str,
    topic: str = topics.DEFAULT_TOPIC,
    sites: DataFrame | None = None,
) -> None:
    """Publish the sensor archive in the live message format, using each territory as the city."""
    enriched = readings.with_territory(readings.points(raw_readings), sites)
    topics.publish(messages.replay(enriched), destination, topic)
