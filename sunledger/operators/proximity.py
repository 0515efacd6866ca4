"""Radius search over positions, using a spatial grid index to avoid a cross join.

Space is divided into cubic boxes with a side of twice the radius, so a search radius intersects at
most eight of them. Dense boxes are subdivided recursively, and whole boxes are accepted or pruned
by their bounds. Exact distances are computed only for the few remaining candidate sites.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sunledger.functions.geo import to_cartesian, arc_to_chord_km, distance_km
from sunledger.operators.ranks import compute_union_medians
from sunledger.operators.readings import STATION_KEY
from sunledger.workspace import materialize

SITES_PER_BOX = 64

_AXES = ("x", "y", "z")
# Number of subdivisions per axis when a box is split.
_SPLIT_FACTOR = 4
# Box IDs pack 21 bits per axis, enough to cover the Earth with boxes of this size.
_MIN_SIDE_KM = 0.01
# Tolerance for bounding box checks, so rounding errors never decide a borderline case.
_MARGIN_KM = 1e-5


def with_cartesian_coords(positions: DataFrame) -> DataFrame:
    return positions.withColumns(to_cartesian(*STATION_KEY))


def _box_id_sql(x: str, y: str, z: str) -> str:
    return f"{x} * {2**42}L + {y} * {2**21}L + {z}"


def _box_id(side_km: float) -> Column:
    return expr(_box_id_sql(*(f"floor({axis} / {side_km!r}D)" for axis in _AXES)))


def _max_side_km(radius_km: float) -> float:
    side = 2 * (arc_to_chord_km(radius_km) + _MARGIN_KM)
    if side / _SPLIT_FACTOR < _MIN_SIDE_KM:
        raise ValueError(f"The radius must be at least {2 * _MIN_SIDE_KM} km")
    return side


def clique_id(radius_km: float) -> Column:
    """Return a box ID for ``x, y, z``. Positions sharing an ID are all within range of each other."""
    return _box_id(_max_side_km(radius_km) / _SPLIT_FACTOR)


class _HierarchicalGrid:
    """Multi-level spatial index, subdivided until no box holds more than ``per_box`` sites.

    Subdivision also stops at the minimum box size. A *query* is a row with a position and the
    ``box`` to search. It only matches sites with the same values in ``group_cols``.
    """

    def __init__(
        self,
        sites: DataFrame,
        radius_km: float,
        group_cols: Sequence[str],
        per_box: int,
    ):
        self.sites = with_cartesian_coords(sites)
        self.radius_km = radius_km
        self.within = list(group_cols)
        self.crowded_sides: list[float] = []
        self.finest_side = _max_side_km(radius_km)
        while self.finest_side / _SPLIT_FACTOR >= _MIN_SIDE_KM:
            box_counts = self.sites.groupBy(
                *group_cols, _box_id(self.finest_side)
            ).count()
            if box_counts.filter(col("count") > per_box).isEmpty():
                break
            self.crowded_sides.append(self.finest_side)
            self.finest_side /= _SPLIT_FACTOR

    def start(self, positions: DataFrame) -> DataFrame:
        """Create a query for each of the eight top-level boxes a position's radius may intersect."""
        side = _max_side_km(self.radius_km)
        base_box_sql = _box_id_sql(
            *(f"floor({axis} / {side!r}D - 0.5D)" for axis in _AXES)
        )
        offsets_sql = ", ".join(
            _box_id_sql(x, y, z) for x in "01" for y in "01" for z in "01"
        )
        queries = with_cartesian_coords(positions).withColumn(
            "box", expr(f"explode(array({offsets_sql}))")
        )
        return queries.withColumn("box", expr(f"box + {base_box_sql}"))

    def look_inside(self, queries: DataFrame, side_km: float) -> DataFrame:
        """Expand each query to the child boxes that may contain a site within the radius.

        ``near`` and ``far`` are lower and upper bounds on the chord distance to a child's sites.
        """
        child_bounds = self.sites.groupBy(
            *self.within,
            _box_id(side_km).alias("box"),
            _box_id(side_km / _SPLIT_FACTOR).alias("part"),
        ).agg(
            *(
                expr(f"{bound}({a}) AS {bound}_{a}")
                for a in _AXES
                for bound in ("min", "max")
            )
        )
        min_dist_sq = " + ".join(
            f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
        )
        max_dist_sq = " + ".join(
            f"pow(greatest(max_{a} - {a}, {a} - min_{a}), 2)" for a in _AXES
        )
        passthrough_cols = [
            name for name in queries.columns if name not in ("box", "near", "far")
        ]
        return (
            queries.join(child_bounds, [*self.within, "box"])
            .selectExpr(
                *passthrough_cols,
                "part AS box",
                f"sqrt({min_dist_sq}) AS near",
                f"sqrt({max_dist_sq}) AS far",
            )
            .filter(col("near") <= arc_to_chord_km(self.radius_km) + _MARGIN_KM)
        )

    def descend(self, queries: DataFrame) -> tuple[dict[float, DataFrame], DataFrame]:
        """Split queries into boxes fully within the radius, keyed by size, and boundary boxes."""
        is_contained = col("far") <= arc_to_chord_km(self.radius_km) - _MARGIN_KM
        contained_by_side = {}
        for side in self.crowded_sides:
            child_queries = materialize(self.look_inside(queries, side))
            contained_by_side[side / _SPLIT_FACTOR] = child_queries.filter(is_contained)
            queries = child_queries.filter(~is_contained)
        return contained_by_side, queries

    def contents(self, side_km: float, *select_exprs: str) -> DataFrame:
        """Return each site's box ID at the given box size, along with the given SQL expressions."""
        return self.sites.select(
            *self.within, _box_id(side_km).alias("box"), *map(expr, select_exprs)
        )

    def compare(self, queries: DataFrame, *select_exprs: str) -> DataFrame:
        """Join each query to the sites in its leaf box and keep those within the radius."""
        candidates = self.contents(
            self.finest_side, "lat AS site_lat", "lon AS site_lon", *select_exprs
        )
        return (
            queries.join(candidates, [*self.within, "box"])
            .withColumn(
                "distance_km", distance_km("lat", "lon", "site_lat", "site_lon")
            )
            .filter(col("distance_km") <= self.radius_km)
        )


def find_nearest_site(
    positions: DataFrame,
    sites: DataFrame,
    radius_km: float,
    per_box: int = SITES_PER_BOX,
) -> DataFrame:
    """Return the nearest site's ID and distance for each distinct position with a site in range.

    ``sites`` must have ``lat``, ``lon`` and ``station_id``. Distances are compared to six decimal
    places, and ties are broken by the smallest ID.
    """
    grid = _HierarchicalGrid(sites, radius_km, (), per_box)
    queries = grid.start(positions.select(*STATION_KEY))
    for side in grid.crowded_sides:
        upper_bound = F.min("far").over(Window.partitionBy(*STATION_KEY)) + _MARGIN_KM
        child_queries = grid.look_inside(queries, side)
        queries = (
            child_queries.withColumn("best", upper_bound)
            .filter("near <= best")
            .drop("best")
        )
    return (
        grid.compare(queries, "station_id")
        .groupBy(*STATION_KEY)
        .agg(
            expr("min(struct(round(distance_km, 6), station_id, distance_km)) AS best")
        )
        .select(*STATION_KEY, "best.station_id", "best.distance_km")
    )


def count_neighbours_by_label(
    sites: DataFrame,
    label_col: str,
    radius_km: float,
    group_cols: Sequence[str] = (),
    per_box: int = SITES_PER_BOX,
) -> DataFrame:
    """Count the other stations within the radius (``n_others``) per site and ``other_label``.

    ``sites`` has one row per position and ``group_cols`` value, with ``label_col`` and the station
    count ``n_stations``. Boxes fully within the radius are pre-aggregated by label, so label
    cardinality should be low in dense areas. A site's own label always gets a row, even if its
    count is 0.
    """
    grid = _HierarchicalGrid(sites, radius_km, group_cols, per_box)
    site_cols = (*group_cols, *STATION_KEY, label_col)
    label_exprs = (f"{label_col} AS other_label", "n_stations")
    contained_by_side, boundary_queries = grid.descend(
        grid.start(sites.select(*site_cols))
    )
    match_dfs = [grid.compare(boundary_queries, *label_exprs)]
    for side, queries in contained_by_side.items():
        label_counts = (
            grid.contents(side, *label_exprs)
            .groupBy(*group_cols, "box", "other_label")
            .agg(F.sum("n_stations").alias("n_stations"))
        )
        match_dfs.append(queries.join(label_counts, [*group_cols, "box"]))

    return (
        reduce(
            DataFrame.union,
            (df.select(*site_cols, "other_label", "n_stations") for df in match_dfs),
        )
        .groupBy(*site_cols, "other_label")
        .agg(expr(f"sum(n_stations) - int(other_label = {label_col}) AS n_others"))
    )


def neighbour_median(
    sites: DataFrame,
    value_col: str,
    radius_km: float,
    group_cols: Sequence[str] = (),
    per_box: int = SITES_PER_BOX,
) -> DataFrame:
    """Compute the count and median value of the other stations within the radius of each site.

    See :func:`count_neighbours_by_label` for the schema of ``sites``. In dense areas, a site
    references each fully contained box with a single row, and its median is selected by rank. Only
    boundary boxes are expanded into individual sites.
    """
    grid = _HierarchicalGrid(sites, radius_km, group_cols, per_box)
    site_cols = (*group_cols, *STATION_KEY, value_col)
    contained_by_side, boundary_queries = grid.descend(
        grid.start(sites.select(*site_cols))
    )
    if not contained_by_side:
        return (
            grid.compare(boundary_queries, f"{value_col} AS other", "n_stations")
            .withColumn(
                "n", expr("n_stations - int(site_lat = lat AND site_lon = lon)")
            )
            .groupBy(*site_cols)
            .agg(
                expr("sum(n) AS n_neighbours"),
                expr("percentile(other, 0.5, n) AS neighbour_median"),
            )
        )

    # A part is a fully contained box, a single boundary site, or the site's own station, which
    # is subtracted using a count of -1.
    def build_part_key(
        kind: float, x: str = "lat", y: str = "lon", box: str = "0L"
    ) -> Column:
        return expr(
            f"struct({kind}D AS kind, {box} AS box, {x} AS x, {y} AS y) AS part"
        )

    value_and_count = (col(value_col).alias("value"), col("n_stations").alias("n"))
    part_refs = [
        grid.compare(boundary_queries).select(
            *site_cols, build_part_key(0, "site_lat", "site_lon")
        ),
        sites.select(*site_cols, build_part_key(-1)),
    ]
    part_values = [
        sites.select(*group_cols, build_part_key(0), *value_and_count),
        sites.select(*group_cols, build_part_key(-1), value_and_count[0], lit(-1)),
    ]
    for side, queries in contained_by_side.items():
        box_key = build_part_key(side, "0D", "0D", "box")
        part_refs.append(queries.select(*site_cols, box_key))
        part_values.append(
            grid.contents(side, value_col, "n_stations").select(
                *group_cols, box_key, *value_and_count
            )
        )
    part_refs, part_values = (
        reduce(DataFrame.union, dfs) for dfs in (part_refs, part_values)
    )
    medians = compute_union_medians(part_refs, part_values, group_cols)
    return medians.selectExpr(
        *site_cols, "n AS n_neighbours", "median AS neighbour_median"
    )
