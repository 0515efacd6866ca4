"""Correct sensor faults in the archive and measure their effect on the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from sunledger.distribution import broadcast_if_small
from sunledger.functions.clock import seconds_between
from sunledger.operators.quality import with_faults
from sunledger.operators.readings import STATION_KEY

FAULT_TYPES = ("spike", "stuck", "drift")


def clean(points: DataFrame, drifts: DataFrame) -> DataFrame:
    """Return each point's original ``logged_uv``, corrected ``uv_index`` and ``fault``, if any.

    Spikes are linearly interpolated from their neighbours, and stuck values are set to null.
    ``drifts`` is the output of :func:`sunledger.models.drift.detect_drift`. From the shift date
    onwards, all of a drifted station's values are multiplied by its correction factor.
    """
    corrections = (
        drifts.filter("drifted")
        .select(*STATION_KEY, "shifted_on", "correction_factor")
        .distinct()
    )
    fraction = seconds_between("before_at", "read_at") / seconds_between(
        "before_at", "after_at"
    )
    interpolated_uv = col("before_uv") + (col("after_uv") - col("before_uv")) * fraction
    fault = col("fault")
    repaired_uv = when(fault.isNull(), col("uv_index")).when(
        fault == "spike", interpolated_uv
    )
    is_shifted = col("day") >= col("shifted_on")
    return (
        with_faults(points)
        .join(broadcast_if_small(corrections), list(STATION_KEY), "left")
        .select(
            *STATION_KEY,
            "read_at",
            col("uv_index").alias("logged_uv"),
            (
                repaired_uv * when(is_shifted, col("correction_factor")).otherwise(1)
            ).alias("uv_index"),
            coalesce(fault, when(is_shifted, "drift")).alias("fault"),
        )
    )


def summarise_cleaning_effect(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Count points by fault type and compute the maximum and mean UV before and after cleaning."""
    return cleaned.groupBy(*keys).agg(
        expr("count(*) AS n_points"),
        *(expr(f"count_if(fault = '{fault}') AS n_{fault}") for fault in FAULT_TYPES),
        expr("max(logged_uv) AS logged_max_uv"),
        expr("max(uv_index) AS max_uv"),
        expr("avg(logged_uv) AS logged_avg_uv"),
        expr("avg(uv_index) AS avg_uv"),
    )
