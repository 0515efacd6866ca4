"""Cluster station-days by their daily UV profile using k-means."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from sunledger.functions.clock import hour_of_day
from sunledger.operators.readings import STATION_DAY_KEY
from sunledger.workspace import materialize

# Start hours of the two-hour slots. A profile holds the mean UV of each slot.
SLOT_HOURS = (8, 10, 12, 14)
SLOT_COLUMNS = tuple(f"uv_{hour:02d}" for hour in SLOT_HOURS)

_MAX_ITERATIONS = 200


def build_day_profiles(points: DataFrame) -> DataFrame:
    """Return the UV profile of each station-day that has data in every slot."""
    slot_means = (
        expr(f"avg(uv_index) FILTER (WHERE hour IN ({hour}, {hour + 1})) AS {slot}")
        for hour, slot in zip(SLOT_HOURS, SLOT_COLUMNS)
    )
    return (
        points.withColumn("hour", hour_of_day("read_at"))
        .filter(col("hour").between(SLOT_HOURS[0], SLOT_HOURS[-1] + 1))
        .groupBy(*STATION_DAY_KEY)
        .agg(*slot_means)
        .filter(" AND ".join(f"{slot} IS NOT NULL" for slot in SLOT_COLUMNS))
    )


def _array_literal_sql(values) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def _nearest_cluster(centroids: np.ndarray) -> Column:
    def squared_distance_sql(centroid: np.ndarray) -> str:
        return " + ".join(
            f"pow({slot} - {float(value)!r}D, 2)"
            for slot, value in zip(SLOT_COLUMNS, centroid)
        )

    candidates = (
        f"named_struct('distance', {squared_distance_sql(centroid)}, 'cluster', {i})"
        for i, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)})).cluster")


def _compute_group_means(
    profiles: DataFrame, group_key: Column
) -> dict[int, list[float]]:
    means = expr(f"array({', '.join(f'avg({slot})' for slot in SLOT_COLUMNS)})")
    return dict(profiles.groupBy(group_key).agg(means).collect())


def _init_centroids(profiles: DataFrame, k: int) -> np.ndarray:
    """Initialize centroids as the means of ``k`` quantile buckets of total UV. Needs no random seed."""
    total_sql = " + ".join(SLOT_COLUMNS)
    quantiles_sql = _array_literal_sql(i / k for i in range(1, k))
    boundaries = profiles.selectExpr(
        f"percentile_approx({total_sql}, {quantiles_sql})"
    ).first()[0]
    if boundaries is None:
        return np.zeros((1, len(SLOT_COLUMNS)))
    means = _compute_group_means(
        profiles,
        expr(
            f"size(filter({_array_literal_sql(boundaries)}, cut -> {total_sql} > cut))"
        ),
    )
    return np.array([mean for _, mean in sorted(means.items())])


def cluster_profiles(
    profiles: DataFrame, k: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Add each profile's ``cluster`` and centroid (``centre``), numbered by increasing total UV.

    Runs Lloyd's algorithm, with one Spark aggregation per iteration, until every centroid is within
    ``tolerance`` of its cluster's mean in every slot.
    """
    profiles = materialize(profiles)
    centroids = _init_centroids(profiles, k)
    for _ in range(_MAX_ITERATIONS):
        means = _compute_group_means(profiles, _nearest_cluster(centroids))
        new_centroids = np.array(
            [means.get(i, centroid) for i, centroid in enumerate(centroids)]
        )
        if np.allclose(new_centroids, centroids, rtol=1e-12, atol=tolerance):
            break
        centroids = new_centroids
    else:
        raise RuntimeError(
            f"The clusters have not settled after {_MAX_ITERATIONS} steps"
        )
    centroids = centroids[np.argsort(centroids.sum(axis=1), kind="stable")]
    centroid = expr(f"array({', '.join(map(_array_literal_sql, centroids))})[cluster]")
    return profiles.withColumn("cluster", _nearest_cluster(centroids)).withColumn(
        "centre", centroid
    )
