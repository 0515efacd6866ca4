"""Model the maximum plausible UV index as a function of sun height.

Sun height captures position, hemisphere, season and time of day, so a curve fitted to stations on
one continent generalizes to cities on any other.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    percentile_approx,
    unix_seconds,
    when,
)

from sunledger.functions import solar
from sunledger.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from sunledger.operators.exposure import QUANTILE_ACCURACY
from sunledger.operators.readings import STATION_KEY, timed
from sunledger.workspace import create_small_df

CURVE_SCHEMA = "sun_height double, n_stations long, ceiling_uv double"
NUM_BANDS = 40
# Tolerance above the archive's levels: a multiplicative margin and an allowance for sensor noise.
HEADROOM, NOISE_UV = 1.1, 0.15

# Readings above 3 * clear-sky UV + 2 are treated as sensor faults, however often they occur.
_FAULT_FACTOR, _FAULT_UV = 3, 2
# Quantiles across a station's days, then across stations. Up to 20% of stations may read too high.
_CLEAR_DAY, _BRIGHT_STATION = 0.95, 0.8
_SMOOTHING_WINDOW_BANDS = 5


def _sun_height_and_strength(lat: str, seconds: str) -> tuple[Column, Column]:
    """Return sun height and relative irradiance at a local time given in epoch seconds."""
    day_of_year = (
        f"dayofyear(date_from_unix_date(int(floor(({seconds}) / {SECONDS_PER_DAY}))))"
    )
    hour = f"pmod({seconds}, {SECONDS_PER_DAY}) / {SECONDS_PER_HOUR}"
    return solar.sun_height(lat, day_of_year, hour), solar.relative_irradiance(
        day_of_year
    )


def compute_band_levels(raw_df: DataFrame) -> DataFrame:
    """Return ``band, n_stations, level``: an upper-quantile UV level for each sun height band.

    Each day counts once per station and each station once per band, so spikes or a single stuck or
    miscalibrated sensor cannot inflate a level, regardless of row count. Readings are pre-aggregated
    by day and band before the shuffle, and the quantiles come from mergeable sketches.
    """
    height, irradiance = _sun_height_and_strength("lat", "unix_seconds(read_at)")
    fault_threshold = _FAULT_FACTOR * solar.uv_at_sun_height(col("height")) + _FAULT_UV
    readings = timed(raw_df).filter("abs(lat) <= 90").withColumn("height", height)
    daily_levels = (
        readings.filter(col("uv_index").between(0, fault_threshold))
        .groupBy(
            *STATION_KEY,
            F.round(col("height") * NUM_BANDS).cast("int").alias("band"),
            floor(unix_seconds("read_at") / SECONDS_PER_DAY),
        )
        .agg(avg(col("uv_index") / irradiance).alias("level"))
    )
    station_levels = daily_levels.groupBy(*STATION_KEY, "band").agg(
        _level_percentile(_CLEAR_DAY)
    )
    return station_levels.groupBy("band").agg(
        count("*").alias("n_stations"), _level_percentile(_BRIGHT_STATION)
    )


def _level_percentile(quantile: float) -> Column:
    return percentile_approx("level", quantile, QUANTILE_ACCURACY).alias("level")


def learn_curve(raw_df: DataFrame, headroom: float = HEADROOM) -> DataFrame:
    """Fit a non-decreasing UV ceiling at evenly spaced sun heights, from horizon to zenith.

    The curve follows the archive's band levels, smoothed with a rolling median. Bands without data
    are filled from the nearest levels, following the shape of the clear-sky curve. The result has
    the schema ``CURVE_SCHEMA``.
    """
    heights = np.linspace(0, 1, NUM_BANDS + 1)
    n_stations = np.zeros(NUM_BANDS + 1, int)
    reference_uv = solar.uv_at_sun_height(heights) + NOISE_UV
    ratios = 1.0
    if rows := sorted(compute_band_levels(raw_df).collect()):
        bands, counts, levels = map(np.array, zip(*rows))
        n_stations[bands] = counts
        padded = np.pad(
            levels / reference_uv[bands], _SMOOTHING_WINDOW_BANDS // 2, mode="reflect"
        )
        smoothed = np.median(
            sliding_window_view(padded, _SMOOTHING_WINDOW_BANDS), axis=1
        )
        ratios = np.interp(heights, heights[bands], smoothed)
    ceilings = headroom * np.maximum.accumulate(ratios * reference_uv) + NOISE_UV
    return create_small_df(
        raw_df.sparkSession, list(zip(heights, n_stations, ceilings)), CURVE_SCHEMA
    )


def with_ceiling(
    df: DataFrame, curve: DataFrame, time_col: str = "observed_at"
) -> DataFrame:
    """Add ``ceiling_uv`` for each row's ``lat``, ``lon`` and UTC time, in batch or streaming.

    The curve is small, so it is inlined as an array literal to avoid a join. Rows with missing or
    invalid coordinates get the ceiling for the sun at zenith.
    """
    ceilings = [row.ceiling_uv for row in sorted(curve.collect())]
    points = lit([*ceilings, ceilings[-1]])
    max_index = len(ceilings) - 1
    has_valid_coords = expr("abs(lat) <= 90 AND abs(lon) <= 360")
    height, irradiance = _sun_height_and_strength(
        "lat", f"unix_seconds({time_col}) + lon * {SECONDS_PER_DAY // 360}"
    )
    fractional_index = when(has_valid_coords, height * max_index).otherwise(max_index)
    lower_index = floor("_place").cast("int")
    interpolated = points[lower_index] + (col("_place") - lower_index) * (
        points[lower_index + 1] - points[lower_index]
    )
    ceiling = interpolated * when(has_valid_coords, irradiance).otherwise(1)
    return (
        df.withColumn("_place", fractional_index)
        .withColumn("ceiling_uv", ceiling)
        .drop("_place")
    )
