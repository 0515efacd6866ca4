"""Local station networks: connected components of the graph that links nearby stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from sunledger.distribution import prepare_for_skew_join
from sunledger.operators.proximity import (
    SITES_PER_BOX,
    clique_id,
    with_cartesian_coords,
    count_neighbours_by_label,
)
from sunledger.operators.readings import STATION_KEY
from sunledger.workspace import materialize

LINK_KM = 10.0


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return edges.join(prepare_for_skew_join(min_neighbours), "node")


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges point from larger to smaller nodes."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    large_star = (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "least(node, smallest) AS other")
    )
    return (
        _with_min_neighbour(large_star)
        .selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its ``component``.

    The smallest nodes themselves are omitted. The number of iterations is only logarithmic in the
    path length (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    src, dst = edges.columns
    edges = materialize(
        edges.filter(f"{src} != {dst}")
        .selectExpr(f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges))
    return edges.withColumnRenamed("other", "component")


def find_station_networks(
    stations: DataFrame, link_km: float = LINK_KM, per_box: int = SITES_PER_BOX
) -> DataFrame:
    """Return each station's network ID (the smallest member ID), network size and link count.

    Graph nodes are grid cells small enough that their stations form a clique, so the graph's size
    depends on the area covered rather than on station density.
    """
    positions = stations.groupBy(*STATION_KEY).agg(count("*").alias("n_stations"))
    sites = with_cartesian_coords(positions).withColumn("node", clique_id(link_km))
    neighbour_counts = materialize(
        count_neighbours_by_label(sites, "node", link_km, per_box=per_box)
    )
    components = connected_components(neighbour_counts.select("node", "other_label"))

    link_counts = neighbour_counts.groupBy(*STATION_KEY, "node").agg(
        F.sum("n_others").alias("n_links")
    )
    members = (
        stations.join(link_counts, list(STATION_KEY))
        .join(components, "node", "left")
        .selectExpr("station_id", "n_links", "coalesce(component, node) AS component")
    )
    networks = members.groupBy("component").agg(
        F.min("station_id").alias("network_id"), count("*").alias("n_members")
    )
    return members.join(prepare_for_skew_join(networks), "component").select(
        "station_id", "network_id", "n_members", "n_links"
    )
