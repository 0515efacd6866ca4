"""Compare spatial searches with brute force in dense clusters, at the poles and on the antimeridian."""

from datetime import date

import numpy as np
import pytest

from sunledger.operators import networks, proximity, register
from sunledger.workspace import create_small_df
from tests.support import great_circle_km, collect_sorted_rows

STATIONS_SCHEMA = "station_id bigint, lat double, lon double"
PEAKS_SCHEMA = "lat double, lon double, day date, peak double"


def scatter(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal((-33.9, 151.2), 0.05, (90, 2)),
        rng.normal((-33.9, 151.2), 0.004, (60, 2)),
        rng.normal((-17.0, 180.0), 0.1, (40, 2)),
        rng.uniform((89.85, -180), (90, 180), (30, 2)),
        rng.uniform((-40, 115), (-12, 150), (10, 2)),
    ]
    positions = np.concatenate(clusters)
    positions[:, 1] = (positions[:, 1] + 180) % 360 - 180
    return positions


POSITIONS = np.concatenate([scatter(1), scatter(1)[100:105]])
STATION_IDS = np.random.default_rng(2).permutation(len(POSITIONS)) + 10


def pairwise_distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return great_circle_km(a[:, :1], a[:, 1:], b[:, 0], b[:, 1])


@pytest.fixture(scope="module")
def stations(spark):
    return create_small_df(
        spark,
        [(int(i), *p) for i, p in zip(STATION_IDS, POSITIONS.tolist())],
        STATIONS_SCHEMA,
    )


@pytest.fixture(params=[1000, 8], ids=["one by one", "by boxes"])
def per_box(request):
    return request.param


def test_nearest_site_matches_brute_force(spark, stations, per_box):
    query_points = scatter(3)
    expected = []
    for (lat, lon), distances in zip(
        query_points.tolist(), pairwise_distances_km(query_points, POSITIONS)
    ):
        distance_km, station_id = min(zip(distances.round(6), STATION_IDS))
        if distance_km <= 2:
            expected.append(
                (lat, lon, station_id, pytest.approx(distance_km, abs=1e-6))
            )
    positions_df = create_small_df(
        spark, query_points.tolist(), "lat double, lon double"
    )
    nearest_df = proximity.find_nearest_site(positions_df, stations, 2.0, per_box)
    assert collect_sorted_rows(nearest_df) == sorted(expected)


def test_station_networks_match_brute_force(stations, per_box):
    adjacency = pairwise_distances_km(POSITIONS, POSITIONS) <= 10
    network_ids = STATION_IDS.copy()
    for _ in STATION_IDS:
        network_ids = np.where(adjacency, network_ids, STATION_IDS.max()).min(axis=1)
    sizes = (network_ids[:, None] == network_ids).sum(axis=1)
    expected = sorted(zip(STATION_IDS, network_ids, sizes, adjacency.sum(axis=1) - 1))
    assert (
        collect_sorted_rows(networks.find_station_networks(stations, per_box=per_box))
        == expected
    )


def test_connected_components_handles_long_chains(spark):
    nodes = np.random.default_rng(4).permutation(300).tolist()
    chains = (nodes[:200], nodes[200:])
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(999, 999)]
    components_df = networks.connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_neighbour_medians_match_brute_force(spark, stations, per_box):
    rng = np.random.default_rng(5)
    unique_positions = np.unique(POSITIONS, axis=0)
    rows, expected = [], []
    for day in (date(2014, 1, 1), date(2014, 1, 2)):
        peak_by_position = {
            tuple(p): rng.integers(20) / 2
            for p in unique_positions.tolist()
            if rng.random() < 0.8
        }
        rows += [(*position, day, peak) for position, peak in peak_by_position.items()]
        active_positions = np.array(
            [p for p in POSITIONS.tolist() if tuple(p) in peak_by_position]
        )
        for position, peak in peak_by_position.items():
            neighbours = active_positions[
                pairwise_distances_km(np.array([position]), active_positions)[0] <= 10
            ]
            neighbour_peaks = [peak_by_position[tuple(p)] for p in neighbours.tolist()]
            neighbour_peaks.remove(peak)
            expected.append(
                (
                    *position,
                    day,
                    peak,
                    len(neighbour_peaks),
                    np.median(neighbour_peaks) if neighbour_peaks else None,
                )
            )
    peaks_df = register.get_registered_peaks(
        create_small_df(spark, rows, PEAKS_SCHEMA), stations
    )
    assert collect_sorted_rows(
        register.with_neighbour_stats(peaks_df, per_box=per_box)
    ) == sorted(expected)


def test_neighbour_median_scales_near_linearly_in_dense_cluster(spark, monkeypatch):
    def count_joined_rows(n_stations: int) -> int:
        rng = np.random.default_rng(n_stations)
        positions = rng.normal((-33.9, 151.2), 0.008, (n_stations, 2))
        peaks = rng.random(n_stations)
        rows = [
            (*p, date(2014, 1, 1), peak, 1)
            for p, peak in zip(positions.tolist(), peaks.tolist())
        ]
        peaks_df = create_small_df(spark, rows, f"{PEAKS_SCHEMA}, n_stations bigint")
        joined_dfs = []
        original_join = type(peaks_df).join
        with monkeypatch.context() as patch:
            patch.setattr(
                type(peaks_df),
                "join",
                lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
            )
            medians_df = register.with_neighbour_stats(peaks_df)
        expected = {peak: np.median(peaks[peaks != peak]) for peak in peaks}
        assert (
            dict(collect_sorted_rows(medians_df, "peak", "neighbour_median"))
            == expected
        )
        return sum(df.count() for df in joined_dfs)

    assert count_joined_rows(2000) < 2.6 * count_joined_rows(1000)


def test_grid_interpolation_handles_longitude_wraparound(spark, stations):
    unique_positions = np.unique(POSITIONS, axis=0)
    levels = np.arange(len(unique_positions)) % 7
    peaks = [
        (*p, date(2014, 1, 1), float(level))
        for p, level in zip(unique_positions.tolist(), levels)
    ]
    lats, lons = np.meshgrid(np.arange(-180, 181) / 2, np.arange(-359, 361) / 2)
    grid = np.column_stack([lats.ravel(), lons.ravel()])
    grid = grid[np.abs(grid[:, :1] - unique_positions[:, 0]).min(axis=1) < 0.5]
    distances_km = pairwise_distances_km(grid, unique_positions)
    weights = (distances_km <= 50) / np.maximum(distances_km, 1) ** 2
    expected = [
        (lat, lon, np.count_nonzero(row), pytest.approx(row @ levels / row.sum()))
        for (lat, lon), row in zip(grid.tolist(), weights)
        if row.any()
    ]
    grid_df = register.interpolate_to_grid(
        create_small_df(spark, peaks, PEAKS_SCHEMA), stations
    )
    assert collect_sorted_rows(
        grid_df, "grid_lat", "grid_lon", "n_stations", "uv_level"
    ) == sorted(expected)


def test_radius_too_small_for_grid_raises(stations):
    with pytest.raises(ValueError, match="radius"):
        networks.find_station_networks(stations, link_km=0.001)
