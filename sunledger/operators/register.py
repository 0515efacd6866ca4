"""Join readings to the station register for territory, district and neighbour analyses.

Readings are aggregated per station before any join, so high-volume stations do not become hot keys.
The register grows over time, so Spark decides from its size whether to broadcast it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, month, year

from sunledger.functions.geo import EARTH_RADIUS_KM, distance_km
from sunledger.functions.parsing import number, once
from sunledger.operators.networks import LINK_KM
from sunledger.operators.proximity import (
    SITES_PER_BOX,
    find_nearest_site,
    neighbour_median,
)
from sunledger.operators.readings import (
    HAS_POSITION_SQL,
    STATION_KEY,
    STATION_DAY_KEY,
    merge_totals_aggs,
    summarise,
    with_territory,
)
from sunledger.workspace import materialize

# A sensor is flagged as suspect if its median ratio to its neighbours is outside this range.
TRUSTED_RATIO_RANGE = (0.8, 1.25)
# Maximum distance between a reported position and the registered station it is matched to.
MATCH_RADIUS_KM = 2.0


def deduplicate_by_position(stations: DataFrame) -> DataFrame:
    """Keep the register entry with the smallest ID per position, so joins cannot fan out."""
    return (
        stations.groupBy(*STATION_KEY)
        .agg(expr("min(struct(station_id, territory, district)) AS entry"))
        .select(*STATION_KEY, "entry.*")
    )


def with_district(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``district``, dropping rows whose station is unregistered or has no district."""
    districts = (
        deduplicate_by_position(stations)
        .filter("district IS NOT NULL")
        .select(*STATION_KEY, "district")
    )
    return df.join(districts, list(STATION_KEY))


def district_exposure(peaks: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the count, mean and maximum of daily peaks per district and year."""
    return (
        with_district(peaks, stations)
        .groupBy("district", year("day").alias("year"))
        .agg(
            expr("count(*) AS n_station_days"),
            expr("avg(peak) AS avg_peak"),
            expr("max(peak) AS max_uv"),
        )
    )


def compute_district_max(daily_totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the maximum UV per district and year with readings, or null if all values are null."""
    station_year_totals = summarise(daily_totals, *STATION_KEY, "year")
    district_totals = summarise(
        with_district(station_year_totals, stations), "district", "year"
    )
    return district_totals.select("district", "year", "max_uv")


def aggregate_by_registered_territory(
    daily_totals: DataFrame, stations: DataFrame, sites: DataFrame | None = None
) -> DataFrame:
    """Compute yearly totals by registered territory, counting readings where the lookup differs."""
    station_year_totals = with_territory(
        summarise(daily_totals, *STATION_KEY, "year"), sites
    )
    return (
        station_year_totals.withColumnRenamed("territory", "looked_up")
        .join(deduplicate_by_position(stations), list(STATION_KEY), "left")
        .groupBy("territory", "year")
        .agg(
            *merge_totals_aggs(),
            expr("count(station_id) AS n_stations"),
            expr("sum(if(territory = looked_up, 0, n_readings)) AS n_differing"),
        )
        .select(
            "territory",
            "year",
            "n_readings",
            "n_stations",
            "max_uv",
            "avg_uv",
            "n_differing",
        )
    )


def count_readings_by_position(raw_df: DataFrame) -> DataFrame:
    """Count readings per numeric coordinate pair, including out-of-range coordinates."""
    return (
        raw_df.groupBy(*STATION_KEY)
        .count()
        .withColumns({axis: once(number(axis)) for axis in STATION_KEY})
        .filter(HAS_POSITION_SQL)
        .groupBy(*STATION_KEY)
        .agg(F.sum("count").alias("n_readings"))
    )


def match_unregistered_positions(
    positions: DataFrame, stations: DataFrame, radius_km: float = MATCH_RADIUS_KM
) -> DataFrame:
    """Return each valid unregistered position with its nearest station in range, if any."""
    valid_positions = positions.filter("abs(lat) <= 90 AND abs(lon) <= 180")
    unregistered = materialize(
        valid_positions.join(stations, list(STATION_KEY), "left_anti")
    )
    matches = find_nearest_site(
        unregistered, deduplicate_by_position(stations), radius_km
    ).join(stations.select("station_id", "territory"), "station_id")
    return unregistered.join(matches, list(STATION_KEY), "left").select(
        *STATION_KEY, "n_readings", "station_id", "territory", "distance_km"
    )


def get_registered_peaks(peaks: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the daily peaks at registered positions, with the station count at each position."""
    station_counts = stations.groupBy(*STATION_KEY).agg(count("*").alias("n_stations"))
    return materialize(peaks.join(station_counts, list(STATION_KEY)))


def with_neighbour_stats(
    registered_peaks: DataFrame,
    radius_km: float = LINK_KM,
    per_box: int = SITES_PER_BOX,
) -> DataFrame:
    """Add the count and median of neighbouring same-day peaks to each registered peak."""
    medians = neighbour_median(registered_peaks, "peak", radius_km, ["day"], per_box)
    return medians.select(*STATION_DAY_KEY, "peak", "n_neighbours", "neighbour_median")


def compute_neighbour_disagreement(
    peaks: DataFrame,
    stations: DataFrame,
    radius_km: float = LINK_KM,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compute each station's median peak ratio to its neighbours, to detect miscalibration."""
    ratios = (
        with_neighbour_stats(get_registered_peaks(peaks, stations), radius_km)
        .filter(f"n_neighbours >= {min_neighbours} AND neighbour_median > 0")
        .groupBy(*STATION_KEY)
        .agg(
            count("*").alias("n_days"),
            expr("median(peak / neighbour_median) AS median_ratio"),
        )
    )
    is_suspect = ~F.round("median_ratio", 6).between(*TRUSTED_RATIO_RANGE)
    return ratios.join(stations, list(STATION_KEY)).select(
        "station_id", "n_days", "median_ratio", is_suspect.alias("suspect")
    )


def _explode_grid_points(df: DataFrame, step_deg: float, radius_km: float) -> DataFrame:
    """Explode each row into one row per grid point within the radius, adding ``distance_km``."""
    arc = f"{radius_km / EARTH_RADIUS_KM!r}D"
    step = f"{step_deg!r}D"
    n_lon_steps = round(360 / step_deg)
    # The radius spans more longitudes away from the equator, and all of them if it covers a pole.
    sin_lon_delta = f"try_divide(sin({arc}), abs(cos(radians(lat))))"
    lon_delta = f"if({sin_lon_delta} < 1, degrees(asin({sin_lon_delta})), 180)"
    lat_delta = f"degrees({arc})"
    south = f"floor((lat - {lat_delta}) / {step})"
    north = f"ceil((lat + {lat_delta}) / {step})"
    west = f"floor((lon - {lon_delta}) / {step})"
    east = f"ceil((lon + {lon_delta}) / {step})"
    return (
        df.withColumn("row", expr(f"explode(sequence({south}, {north}))"))
        .withColumn(
            "col",
            expr(
                f"explode(sequence({west}, least({east}, {west} + {n_lon_steps - 1})))"
            ),
        )
        .selectExpr(
            *df.columns,
            f"row * {step} AS grid_lat",
            f"180 - pmod(180 - col * {step}, 360) AS grid_lon",
        )
        .withColumn("distance_km", distance_km("lat", "lon", "grid_lat", "grid_lon"))
        .filter(f"abs(grid_lat) <= 90 AND distance_km <= {radius_km}D")
    )


def interpolate_to_grid(
    peaks: DataFrame,
    stations: DataFrame,
    step_deg: float = 0.5,
    radius_km: float = 50.0,
) -> DataFrame:
    """Interpolate monthly UV onto a regular grid using inverse distance weighting (power 2).

    Each station is exploded to its nearby grid points, which avoids building or joining a grid.
    """
    monthly_means = (
        peaks.groupBy(
            *STATION_KEY, year("day").alias("year"), month("day").alias("month")
        )
        .agg(avg("peak").alias("level"))
        .join(stations, list(STATION_KEY), "left_semi")
    )
    return (
        _explode_grid_points(monthly_means, step_deg, radius_km)
        .withColumn("weight", expr("pow(greatest(distance_km, 1), -2)"))
        .groupBy("grid_lat", "grid_lon", "year", "month")
        .agg(
            expr("count(*) AS n_stations"),
            expr("sum(level * weight) / sum(weight) AS uv_level"),
        )
    )
