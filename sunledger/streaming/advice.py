"""Streaming queries that derive sun protection advice from UV messages."""

from collections.abc import Collection
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lit, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.advice import ADVICE_INTERVAL_S, advice_band
from sunledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    interval_start,
)
from sunledger.operators.feed import compute_overall_average, with_advice
from sunledger.operators.messages import (
    OBSERVATION_FIELDS,
    decode,
    keep_payload_if_rejected,
    parse_messages,
    timed_observations,
)
from sunledger.operators.readings import summarise, totals
from sunledger.sources.stored_table import StoredTable, null_safe_anti_join
from sunledger.streaming import sinks
from sunledger.streaming.summary import AppendOnlySummary, StreamingSummary, LiveTable
from sunledger.workspace import cached, meanwhile, create_small_df

# Allowed lateness after the end of a message's window.
GRACE_PERIOD_S = 2 * ADVICE_INTERVAL_S

_N_MESSAGES_SQL = "n_readings AS n_messages"


def batch_advice(messages: DataFrame) -> DataFrame:
    """Return exactly one row with the mean UV across all cities and the corresponding advice."""
    return with_advice(compute_overall_average(decode(messages)))


def show_batch(observations: DataFrame, batch_id: int) -> DataFrame:
    """Print a micro-batch's timestamp, first observations and advice, and return the advice."""
    print(f"Batch {batch_id} at {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC")
    sinks.show("Observations", observations.select(*OBSERVATION_FIELDS))
    advice = with_advice(compute_overall_average(observations)).collect()
    advice = create_small_df(
        observations.sparkSession, advice, "avg_uv double, advice string"
    )
    sinks.show("Advice", advice)
    return advice


def print_batches(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Decode each micro-batch once, call :func:`show_batch` and write its advice to ``folder``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(decode(batch.select("msg_key", "msg_value"))) as observations:
            sinks.store_batch(show_batch(observations, batch_id), folder, batch_id)

    return sinks.for_each_batch(messages, process_batch, folder, interval)


def _quarantine_in_background(
    messages: DataFrame, folder: str, batch_id: int
) -> AbstractContextManager:
    rejected_df = messages.filter("reason IS NOT NULL").drop(*OBSERVATION_FIELDS)
    return meanwhile(
        messages.sparkSession, sinks.store_batch, rejected_df, folder, batch_id
    )


def advise_on_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Print a micro-batch with :func:`show_batch` and write it out.

    Each observation is written to the table in ``folder`` with the batch's advice. Messages that
    cannot be decoded are quarantined in its ``rejected`` subdirectory.
    """
    with (
        cached(keep_payload_if_rejected(parse_messages(batch))) as messages,
        _quarantine_in_background(messages, f"{folder}/rejected", batch_id),
    ):
        observations = messages.filter("reason IS NULL")
        avg_uv, advice = show_batch(observations, batch_id).first()
        enriched_df = observations.select(
            "msg_partition",
            "msg_offset",
            *OBSERVATION_FIELDS,
            lit(avg_uv).cast("double").alias("avg_uv"),
            lit(advice).alias("advice"),
        )
        sinks.store_batch(enriched_df, folder, batch_id)


class IntervalAdvice(StreamingSummary):
    """Advice per 21-second tumbling window, aggregated across all cities.

    ``clock`` is the timestamp column: ``arrived_at`` for the live feed, or ``observed_at`` to replay
    history. If ``show`` is set, each micro-batch prints its observations and the updated advice.
    Messages that cannot be decoded are quarantined in the ``rejected`` table.
    """

    time_column = "interval_start"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slice_s: int | None = None,
        clock: str = "arrived_at",
        show: bool = False,
    ):
        super().__init__(spark, folder, slice_s)
        self.clock = clock
        self.show = show
        self.rejected = f"{folder}/rejected"

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Aggregate the valid messages of an already parsed batch by interval."""
        interval = interval_start(self.clock, ADVICE_INTERVAL_S).alias(self.time_column)
        valid_df = batch.filter(f"reason IS NULL AND {self.clock} IS NOT NULL")
        return with_advice(valid_df.groupBy(interval).agg(*totals()))

    def combine(self, df: DataFrame) -> DataFrame:
        return with_advice(summarise(df, self.time_column))

    def present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(
            self.time_column, _N_MESSAGES_SQL, "avg_uv", "advice"
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        unused_columns = set(OBSERVATION_FIELDS) - {self.clock, "uv_index"}
        if self.show:
            sinks.show("Observations", decode(batch.select("msg_key", "msg_value")))
        with (
            cached(
                keep_payload_if_rejected(parse_messages(batch)).drop(*unused_columns)
            ) as messages,
            _quarantine_in_background(messages, self.rejected, batch_id),
        ):
            if self.show:
                self._merge_and_show(messages, batch_id)
            else:
                super().update(messages, batch_id)

    def _merge_and_show(self, messages: DataFrame, batch_id: int) -> None:
        with cached(self.summarise(messages)) as changes_df:
            affected_slices = self.merge(changes_df, batch_id) or self.table.slices_of(
                changes_df
            )
            updated_df = self.table.read(affected_slices).join(
                changes_df, self.time_column, "left_semi"
            )
            sinks.show(
                "Advice", self.present(updated_df).orderBy(desc(self.time_column))
            )


def _to_windowed_observations(messages: DataFrame) -> DataFrame:
    window_start = interval_start("observed_at", ADVICE_INTERVAL_S)
    return timed_observations(messages).withColumn("window_start", window_start)


class CityAdvice(AppendOnlySummary):
    """Advice per city and 21-second event-time window, excluding late messages.

    Lateness is based on each message's arrival time rather than a watermark. The result is thus
    independent of ordering and batching, and a poller whose clock runs ahead cannot cause other
    pollers' messages to be dropped.
    """

    time_column = "window_start"

    def summarise(self, batch: DataFrame) -> DataFrame:
        deadline = f"timestamp_seconds(unix_seconds(window_start) + {ADVICE_INTERVAL_S + GRACE_PERIOD_S})"
        on_time_df = _to_windowed_observations(batch).filter(
            f"arrived_at <= {deadline}"
        )
        return with_advice(on_time_df.groupBy("city", "window_start").agg(*totals()))

    def combine(self, df: DataFrame) -> DataFrame:
        return with_advice(summarise(df, "city", "window_start"))

    def present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(
            "city", "window_start", _N_MESSAGES_SQL, "avg_uv", "advice"
        )


class SlidingUv(AppendOnlySummary):
    """UV per city over 15-minute windows that slide every 5 minutes, to smooth the advice."""

    time_column = "window_start"
    step_s = 5 * SECONDS_PER_MINUTE
    steps_per_window = 3

    def summarise(self, batch: DataFrame) -> DataFrame:
        # Pre-aggregate by step, so that step totals rather than messages are exploded into windows.
        step_start = interval_start("observed_at", self.step_s).alias("step_start")
        step_totals_df = (
            timed_observations(batch).groupBy("city", step_start).agg(*totals())
        )
        exploded_df = step_totals_df.selectExpr(
            "*", f"explode(sequence(0, {self.steps_per_window - 1})) AS age"
        )
        window_start = expr(
            f"timestamp_seconds(unix_seconds(step_start) - age * {self.step_s})"
        )
        return self.combine(exploded_df.withColumn("window_start", window_start))

    def combine(self, df: DataFrame) -> DataFrame:
        return summarise(df, "city", "window_start").withColumn(
            "band", advice_band("avg_uv")
        )

    def present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(
            "city", "window_start", _N_MESSAGES_SQL, "avg_uv", "max_uv", "band"
        )


class _CityBands(AppendOnlySummary):
    """Advice band per city and window, from non-null UV values, including late messages."""

    time_column = "window_start"

    def summarise(self, batch: DataFrame) -> DataFrame:
        non_null_df = _to_windowed_observations(batch).filter("uv_index IS NOT NULL")
        windows_df = non_null_df.groupBy("city", "window_start").agg(*totals())
        return windows_df.withColumn("band", advice_band("avg_uv"))

    def combine(self, df: DataFrame) -> DataFrame:
        return summarise(df, "city", "window_start").withColumn(
            "band", advice_band("avg_uv")
        )


class AdviceChanges(LiveTable):
    """A warning for each window in which a city's advice band differs from its previous window.

    A late message can change the warnings in its own hour and the first warning in the city's next
    hour with data. A small link table stores, per city and hour, the final band and the band that
    preceded the hour. A batch therefore reads no hour before its earliest message and rewrites
    only the hours it can affect.
    """

    time_column = "window_start"
    usual_slice_s = SECONDS_PER_HOUR
    # Far-future sentinel period. Its link row holds each city's latest band, regardless of age.
    _TO_COME = 2**62

    def __init__(self, spark: SparkSession, folder: str, slice_s: int | None = None):
        super().__init__(spark, folder, slice_s)
        self._windows = _CityBands(spark, f"{folder}/windows", self.slice_s)
        self._links = StoredTable(spark, f"{folder}/links", col("period"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        with cached(self._windows.summarise(batch)) as changes_df:
            batch_periods = self.table.slices_of(changes_df)
            self._windows.merge(changes_df, batch_id)
            with cached(
                self._relinked(changes_df.select("city").distinct(), batch_periods)
            ) as links_df:
                affected_periods = self._links.upsert(links_df, ["city", "period"])
                warnings_df = self._warnings(
                    self._read_windows(affected_periods), links_df.drop("band")
                )
                if self.table.exists():
                    stored_df = self.table.read(affected_periods).withColumn(
                        "period", self.slice_by()
                    )
                    unchanged_df = null_safe_anti_join(
                        stored_df, links_df, ["city", "period"]
                    ).drop("period")
                    warnings_df = warnings_df.unionByName(unchanged_df)
                self.table.write(warnings_df, affected_periods, batch_id)

    def _relinked(self, cities: DataFrame, batch_periods: Collection[int]) -> DataFrame:
        """Recompute ``city, period, band, band_before`` for each batch period and its successor."""
        is_batch_period = col("period").isin(*batch_periods)
        final_bands_df = (
            self._read_windows(batch_periods)
            .join(cities, "city", "left_semi")
            .groupBy("city", "period")
            .agg(max_by("band", "window_start").alias("band"))
            .union(cities.select("city", lit(self._TO_COME), lit(None)))
        )
        if batch_periods and self._links.exists():
            min_period = min(batch_periods)
            recent_periods = [
                period for period in self._links.slices() if period >= min_period
            ]
            stored_links_df = self._links.read(recent_periods).join(
                cities, "city", "left_semi"
            )
            prior_bands_df = stored_links_df.groupBy("city").agg(
                lit(min_period - 1), min_by("band_before", "period")
            )
            other_periods_df = stored_links_df.filter(
                ~is_batch_period & (col("period") < self._TO_COME)
            )
            final_bands_df = final_bands_df.union(prior_bands_df).union(
                other_periods_df.select(final_bands_df.columns)
            )
        window_spec = Window.partitionBy("city").orderBy("period")
        return (
            final_bands_df.withColumn("band_before", lag("band").over(window_spec))
            .withColumn(
                "affected", is_batch_period | lag(is_batch_period).over(window_spec)
            )
            .filter("affected")
            .drop("affected")
        )

    def _read_windows(self, periods: Collection[int]) -> DataFrame:
        windows_df = self._windows.table.read(periods, self._windows.combine)
        return windows_df.withColumn("period", self.slice_by())

    @staticmethod
    def _warnings(windows_df: DataFrame, links_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("city", "period").orderBy("window_start")
        return (
            windows_df.join(links_df, ["city", "period"])
            .withColumn(
                "previous_band", coalesce(lag("band").over(window_spec), "band_before")
            )
            .filter("NOT band <=> previous_band")
            .select("city", "window_start", "avg_uv", "band", "previous_band")
        )
