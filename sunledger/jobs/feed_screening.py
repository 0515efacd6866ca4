"""Screening job: learn UV ceilings from the archive and flag live values that exceed them.

Messages are classified independently, so order and batching do not matter. Each one is appended
exactly once to a table with three partitions: ``plausible``, ``quarantine`` and ``set_aside``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from sunledger.distribution import broadcast_if_small
from sunledger.jobs.live_advice import LIVE_INTERVAL
from sunledger.models import ceiling
from sunledger.operators import messages
from sunledger.sources.files import FileSystem, write_once
from sunledger.sources.schemas import MESSAGES_SCHEMA
from sunledger.sources.topics import DEFAULT_TOPIC, subscribe
from sunledger.streaming import sinks

_SCREENED_COLUMNS = ("city", "observed_at", "uv_index", "ceiling_uv")
_OUTPUT_SCHEMA = (
    f"{MESSAGES_SCHEMA}, city string, observed_at timestamp, uv_index double, ceiling_uv double,"
    " reason string, verdict string"
)
_REASON_SQL = """CASE WHEN reason IS NOT NULL THEN reason
                  WHEN observed_at IS NULL THEN 'bad_key'
                  WHEN uv_index IS NULL THEN 'no_value'
                  WHEN listed IS NULL THEN 'unknown_city' END"""
_VERDICT_SQL = """CASE WHEN reason IS NOT NULL THEN 'set_aside'
                   WHEN uv_index BETWEEN 0 AND ceiling_uv THEN 'plausible'
                   ELSE 'quarantine' END"""


def train_model_if_missing(raw_readings: DataFrame, model_path: str) -> None:
    """Fit the ceiling model on raw readings and save it, unless ``model_path`` already exists."""
    if not FileSystem(raw_readings.sparkSession, model_path).exists(model_path):
        write_once(ceiling.learn_curve(raw_readings).coalesce(1), model_path)


def screen(records: DataFrame, curve: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each record, along with its ceiling or a rejection ``reason``.

    The raw payload is dropped only for plausible records. ``cities`` is deduplicated by city.
    """
    locations = cities.groupBy("city").agg(
        F.min(struct("lat", "lon")).alias("position")
    )
    locations = broadcast_if_small(
        locations.selectExpr("city", "position.*", "true AS listed")
    )
    enriched = messages.parse_messages(records).join(locations, "city", "left")
    scored = ceiling.with_ceiling(
        enriched.withColumn("reason", expr(_REASON_SQL)), curve
    )
    keep_payload = col("verdict") != "plausible"
    return (
        scored.withColumn("verdict", expr(_VERDICT_SQL))
        .withColumns(
            {name: when(keep_payload, col(name)) for name in ("msg_key", "msg_value")}
        )
        .select(*records.columns, *_SCREENED_COLUMNS, "reason", "verdict")
    )


def start_screening(
    spark: SparkSession,
    address: str,
    folder: str,
    model_path: str,
    cities: DataFrame,
    topic: str = DEFAULT_TOPIC,
    interval: str | None = LIVE_INTERVAL,
    max_per_batch: int | None = None,
) -> StreamingQuery:
    """Screen a topic with the model at ``model_path``. Restarting with the same ``folder`` resumes."""
    curve = spark.read.schema(ceiling.CURVE_SCHEMA).parquet(model_path)
    screened = screen(subscribe(spark, address, topic, max_per_batch), curve, cities)
    return sinks.append_to_table(screened, folder, interval, ["verdict"])


def read_screened(spark: SparkSession, folder: str) -> DataFrame:
    """Return every message that could be screened, with its ceiling and a ``plausible`` flag."""
    screened = _read_screening_output(spark, folder).filter("verdict <> 'set_aside'")
    plausible_sql = "verdict = 'plausible' AS plausible"
    return screened.selectExpr(
        "msg_partition", "msg_offset", *_SCREENED_COLUMNS, plausible_sql
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the original messages whose value is negative or above its ceiling, with that ceiling."""
    return (
        _read_screening_output(spark, folder)
        .filter("verdict = 'quarantine'")
        .drop("verdict", "reason")
    )


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that could not be screened, unmodified, each with its ``reason``."""
    return (
        _read_screening_output(spark, folder)
        .filter("verdict = 'set_aside'")
        .drop("verdict", *_SCREENED_COLUMNS)
    )


def _read_screening_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_OUTPUT_SCHEMA).parquet(sinks.table_path(folder))
