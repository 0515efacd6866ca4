"""Per-city streaming aggregates: latest UV, daily maximum and dose, hourly ranking and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
    unix_date,
    unix_millis,
    when,
)

from sunledger.functions.advice import FAIR_SKIN_TYPE, burning_dose
from sunledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    interval_index,
    interval_start,
    local_day,
    utc_day,
)
from sunledger.operators.messages import timed_observations
from sunledger.operators.readings import summarise, totals
from sunledger.streaming.summary import AppendOnlySummary, StreamingSummary


class CurrentUv(StreamingSummary):
    """Latest observation per city by event time, with ties broken by the highest UV index."""

    def summarise(self, batch: DataFrame) -> DataFrame:
        return self.combine(timed_observations(batch))

    def combine(self, df: DataFrame) -> DataFrame:
        latest = expr("max(struct(observed_at, uv_index)) AS latest")
        return df.groupBy("city").agg(latest).select("city", "latest.*")


class DailyMaxUv(StreamingSummary):
    """Maximum UV per city and UTC day, both as reported by the service and as observed."""

    def slice_by(self) -> Column:
        return unix_date("day")

    def summarise(self, batch: DataFrame) -> DataFrame:
        return self.combine(
            timed_observations(batch).select(
                "city",
                utc_day("observed_at").alias("day"),
                col("uv_max").alias("reported_max_uv"),
                col("uv_index").alias("observed_max_uv"),
            )
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("city", "day").agg(
            expr("max(reported_max_uv) AS reported_max_uv"),
            expr("max(observed_max_uv) AS observed_max_uv"),
        )


class DailyDose(AppendOnlySummary):
    """Cumulative UV dose per city and local day, and when it first reached the sunburn threshold.

    Each ten-minute slot with data contributes its mean, so the dose is independent of the polling
    frequency and the number of pollers. Cities missing from ``cities`` default to UTC.
    """

    time_column = "slot_start"
    slot_s = 10 * SECONDS_PER_MINUTE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cities: DataFrame,
        skin_type: int = FAIR_SKIN_TYPE,
        slice_s: int | None = None,
    ):
        super().__init__(spark, folder, slice_s)
        self.offsets = cities.select("city", "utc_offset_min")
        self.burning_dose = burning_dose(skin_type)

    def summarise(self, batch: DataFrame) -> DataFrame:
        slot_start = interval_start("observed_at", self.slot_s).alias("slot_start")
        valid_df = timed_observations(batch).filter("uv_index >= 0")
        return valid_df.groupBy("city", slot_start).agg(*totals())

    def combine(self, df: DataFrame) -> DataFrame:
        return summarise(df, "city", "slot_start")

    def present(self, stored_df: DataFrame) -> DataFrame:
        cumulative_window = Window.partitionBy("city", "local_day").orderBy(
            "slot_start"
        )
        slot_end = expr(f"timestamp_seconds(unix_seconds(slot_start) + {self.slot_s})")
        reached_threshold = F.round("dose", 9) >= round(self.burning_dose, 9)
        return (
            stored_df.join(self.offsets, "city", "left")
            .withColumn(
                "local_day", local_day("slot_start", "coalesce(utc_offset_min, 0)")
            )
            .withColumn(
                "dose",
                F.sum("avg_uv").over(cumulative_window)
                * self.slot_s
                / SECONDS_PER_HOUR,
            )
            .groupBy("city", "local_day")
            .agg(
                (count("*") * self.slot_s).alias("covered_s"),
                F.max("dose").alias("dose"),
                F.min(when(reached_threshold, slot_end)).alias("burnt_by"),
            )
        )


class TopCities(StreamingSummary):
    """Top five cities by maximum UV for each hour.

    Only the top rows need to be stored: a maximum never decreases, so a city can re-enter the
    ranking only with a new value, which is then its maximum.
    """

    time_column = "hour_start"
    length = 5

    def summarise(self, batch: DataFrame) -> DataFrame:
        hour_start = interval_start("observed_at", SECONDS_PER_HOUR).alias("hour_start")
        non_null_df = timed_observations(batch).filter("uv_index IS NOT NULL")
        return self.combine(
            non_null_df.select(hour_start, "city", col("uv_index").alias("max_uv"))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("hour_start").orderBy(desc("max_uv"), "city")
        return (
            df.groupBy("hour_start", "city")
            .agg(F.max("max_uv").alias("max_uv"))
            .select(
                "hour_start",
                row_number().over(rank_window).alias("position"),
                "city",
                "max_uv",
            )
            .filter(col("position") <= self.length)
        )


class FeedSessions(StreamingSummary):
    """Message sessions per city, separated by inactivity gaps of more than five minutes.

    Late messages can extend or merge sessions. Sessions are stored split at slice boundaries
    and merged on read.
    """

    time_column = "session_start"
    max_silence_s = 5 * SECONDS_PER_MINUTE

    def summarise(self, batch: DataFrame) -> DataFrame:
        # Messages in the same gap-sized interval always share a session. Pre-aggregating them
        # leaves a few hundred rows per day, even for the busiest city.
        partial_sessions_df = timed_observations(batch).selectExpr(
            "city",
            "observed_at AS session_start",
            "observed_at AS session_end",
            "1L AS n_messages",
            "uv_index AS max_uv",
        )
        interval = interval_index("session_start", self.max_silence_s)
        return self.combine(self._fold(partial_sessions_df, self.slice_by(), interval))

    def combine(self, df: DataFrame) -> DataFrame:
        return self._unite(df, self.slice_by())

    def present(self, stored_df: DataFrame) -> DataFrame:
        return self._unite(stored_df)

    @staticmethod
    def _fold(partial_sessions_df: DataFrame, *keys: Column) -> DataFrame:
        agg_exprs = [
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(n_messages) AS n_messages"),
            expr("max(max_uv) AS max_uv"),
        ]
        aggregated_df = partial_sessions_df.groupBy("city", *keys).agg(*agg_exprs)
        return aggregated_df.select(
            "city", "session_start", "session_end", "n_messages", "max_uv"
        )

    def _unite(
        self, partial_sessions_df: DataFrame, *partition_keys: Column
    ) -> DataFrame:
        window_spec = Window.partitionBy("city", *partition_keys).orderBy(
            "session_start"
        )
        previous_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_ms = unix_millis("session_start") - unix_millis(previous_end)
        sessionised_df = partial_sessions_df.withColumn(
            "opens", gap_ms > self.max_silence_s * 1_000
        ).withColumn("session", count_if("opens").over(window_spec))
        return self._fold(sessionised_df, *partition_keys, col("session"))
