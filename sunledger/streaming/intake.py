"""Message ingestion: decoding, quarantine, deduplication and latency monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    interval_index,
    interval_start,
)
from sunledger.functions.parsing import feed_time, once
from sunledger.operators.exposure import QUANTILE_ACCURACY
from sunledger.operators.messages import (
    OBSERVATION_FIELDS,
    decode,
    keep_payload_if_rejected,
    parse_messages,
    timed_observations,
)
from sunledger.sources.schemas import MESSAGES_SCHEMA
from sunledger.sources.stored_table import null_safe_anti_join
from sunledger.streaming import sinks
from sunledger.streaming.advice import GRACE_PERIOD_S
from sunledger.streaming.summary import LiveTable
from sunledger.workspace import cached, create_small_df


def write_observations(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append every decodable message to a table exactly once."""
    observations = decode(messages).select(
        "msg_partition", "msg_offset", *OBSERVATION_FIELDS
    )
    return sinks.append_to_table(observations, folder, interval)


def write_with_quarantine(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append every message exactly once, either decoded or with its raw payload and reject reason.

    Accepted and rejected messages are partitions of one table, so the topic is read and parsed
    only once.
    """
    classified_df = parse_messages(messages).withColumn(
        "accepted", expr("int(reason IS NULL)")
    )
    return sinks.append_to_table(
        keep_payload_if_rejected(classified_df), folder, interval, ["accepted"]
    )


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted observations written by :func:`write_with_quarantine`."""
    accepted_df = _read_classified_messages(spark, folder).filter("accepted = 1")
    return accepted_df.select("msg_partition", "msg_offset", *OBSERVATION_FIELDS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected messages written by :func:`write_with_quarantine`."""
    return (
        _read_classified_messages(spark, folder)
        .filter("accepted = 0")
        .drop("accepted", *OBSERVATION_FIELDS)
    )


def _read_classified_messages(spark: SparkSession, folder: str) -> DataFrame:
    # An empty table has no files to infer the schema from.
    schema = (
        parse_messages(create_small_df(spark, [], MESSAGES_SCHEMA))
        .withColumn("accepted", lit(0))
        .schema
    )
    return spark.read.schema(schema).parquet(sinks.table_path(folder))


class DistinctObservations(LiveTable):
    """Distinct observations, each with the partition and offset of one source message.

    Duplicates are removed however far apart they arrive. Those within a batch are partially
    aggregated before the shuffle. The result is anti-joined against the stored rows for the same
    hours, so only new rows are written.
    """

    time_column = "observed_at"
    usual_slice_s = SECONDS_PER_HOUR
    # Number of batches between small-file compactions of all fragmented hourly slices.
    compact_every = 50

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        deduplicated_df = (
            timed_observations(batch)
            .groupBy("city", "observed_at", "uv_index", "uv_max_at", "uv_max")
            .agg(
                expr("min_by(msg_partition, msg_offset) AS msg_partition"),
                expr("min(msg_offset) AS msg_offset"),
            )
        )
        if not self.table.exists():
            self.table.write(deduplicated_df, batch_id=batch_id)
            return
        with cached(deduplicated_df):
            stored_df = self.table.read(self.table.slices_of(deduplicated_df))
            self.table.write(
                null_safe_anti_join(deduplicated_df, stored_df, OBSERVATION_FIELDS),
                batch_id=batch_id,
            )
        if batch_id % self.compact_every == 0 and (
            fragmented_slices := self.table.fragmented()
        ):
            fragmented_df = self.table.read(fragmented_slices).withColumn(
                "hour", self.slice_by()
            )
            self.table.write(
                fragmented_df.hint("rebalance", "hour").drop("hour"), fragmented_slices
            )


def compute_hourly_delays(messages: DataFrame) -> DataFrame:
    """Compute message delay statistics per arrival hour, in seconds, with approximate quantiles.

    When streaming, the state is one small aggregate per hour, so no watermark is needed.
    """
    delay_sql = "(unix_micros(arrived_at) - unix_micros(sent_at)) / 1e6 AS delay_s"
    quantiles_sql = (
        f"percentile_approx(delay_s, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        messages.withColumn("sent_at", once(feed_time("string(msg_key)")))
        .filter("sent_at IS NOT NULL")
        .selectExpr("arrived_at", delay_sql)
        .groupBy(interval_start("arrived_at", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS n_messages"),
            expr(f"count_if(delay_s > {GRACE_PERIOD_S}) AS n_over_{GRACE_PERIOD_S}s"),
            expr("max(delay_s) AS max_s"),
            *(
                expr(f"{quantiles_sql}[{i}] AS p{p}_s")
                for i, p in enumerate((50, 95, 99))
            ),
        )
    )


def monitor_delays(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Continuously upsert the results of :func:`compute_hourly_delays` into a stored table."""
    day_index = interval_index("hour_start", SECONDS_PER_DAY)
    return sinks.upsert_to_table(
        compute_hourly_delays(messages), ["hour_start"], folder, day_index, interval
    )
