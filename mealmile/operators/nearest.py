"""Exact geospatial nearest-neighbour search that stays efficient in dense areas.

Points and sites are co-partitioned by grid cell. A cell with too many sites is subdivided first,
and each subcell keeps only the sites that could be nearest to one of its points. A cell with too
many points is salted. Each point is therefore compared with a bounded number of candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.functions.geo import EARTH_RADIUS_KM, to_cartesian_km
from mealmile.operators.integrity import union_all
from mealmile.operators.joins import SALT, lookup_join, salt_hot_keys
from mealmile.operators.kernels import (
    POSITION_COLUMNS,
    TOLERANCE_KM2,
    find_closest_sites,
)
from mealmile.schemas import BIGINT, DOUBLE, column_types, schema_of
from mealmile.sources.storage import materialize

AXES = ("x", "y", "z")

# Maximum number of candidate sites per point; comparing this many takes a few microseconds.
MAX_CANDIDATES = 2_000

# Number of subdivisions per axis when a dense cell is split.
SPLIT_FACTOR = 4

# A cell this small holds a single position, so its remaining sites are exact ties.
MIN_CELL_KM = 1e-6

# Bits per axis in a cell id, enough for cells down to ten metres.
AXIS_BITS = 21


def with_cartesian(positions: DataFrame) -> DataFrame:
    """Cast `lat` and `lng` to double and add the Cartesian coordinates `x`, `y` and `z`."""
    lat = F.col("lat").cast("double")
    lng = F.col("lng").cast("double")
    return positions.withColumns({"lat": lat, "lng": lng, **to_cartesian_km(lat, lng)})


def pack_cell(x, y, z):
    """Pack three cell indexes, or three offsets between cells, into one integer."""
    return (x * 2**AXIS_BITS + y) * 2**AXIS_BITS + z


def grid_cell(cell_km: float) -> Column:
    """Return the id of the cubic grid cell, with edge `cell_km`, that contains a row's position."""
    return pack_cell(*(F.floor(F.col(axis) / cell_km) for axis in AXES))


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    reach_km: float,
    max_candidates: int | None = None,
) -> DataFrame:
    """Replace each point's `lat` and `lng` with the closest site's `site_id` and distance `km`.

    Ties go to the lowest id. Both columns are null if no site is within `reach_km`.
    """
    cell_km = 2 * reach_km
    indexed_sites = with_cartesian(
        sites.groupBy("lat", "lng").agg(F.min("site_id").alias("site_id"))
    )
    for axis in AXES:
        index_bounds = (
            F.floor((F.col(axis) + offset) / cell_km)
            for offset in (-reach_km, reach_km)
        )
        indexed_sites = indexed_sites.withColumn(
            f"{axis}_index", F.explode(F.sequence(*index_bounds))
        )
    indexed_sites = indexed_sites.withColumn(
        "cell", pack_cell(*(F.col(f"{axis}_index") for axis in AXES))
    )
    indexed_points = with_cartesian(points).withColumn("cell", grid_cell(cell_km))
    return nearest_in_cell(
        indexed_points, indexed_sites, cell_km, reach_km, max_candidates
    )


def nearest_in_cell(
    points: DataFrame,
    sites: DataFrame,
    cell_km: float,
    reach_km: float,
    max_candidates: int | None = None,
) -> DataFrame:
    """Like `nearest_site`, but for `with_cartesian` rows and limited to sites in a point's `cell`.

    Points in the same cell should be within about `cell_km` of each other. Only cells with more
    than `max_candidates` sites are split; the rest are left unchanged.
    """
    max_candidates = max_candidates or MAX_CANDIDATES
    sites, sparse_inputs = (
        materialize(sites.select("cell", "site_id", *POSITION_COLUMNS)),
        [],
    )
    while cell_km > MIN_CELL_KM:
        dense_cells = (
            sites.groupBy("cell").count().filter(F.col("count") > max_candidates)
        )
        if dense_cells.isEmpty():
            break
        dense_cells, cell_km = materialize(dense_cells), cell_km / SPLIT_FACTOR
        sparse_inputs.append(
            [
                lookup_join(df, dense_cells, ["cell"], "left_anti")
                for df in (points, sites)
            ]
        )
        dense_inputs = (
            lookup_join(df, dense_cells, ["cell"], "left_semi")
            for df in (points, sites)
        )
        points, sites = _split_cells(*dense_inputs, cell_km, reach_km)
    return _match_closest_sites(
        *map(union_all, zip((points, sites), *sparse_inputs)), reach_km
    )


def _split_cells(
    points: DataFrame, sites: DataFrame, cell_km: float, reach_km: float
) -> tuple[DataFrame, DataFrame]:
    """Reassign points to subcells and return them with each subcell's candidate sites."""
    subcell = F.xxhash64("cell", *(F.floor(F.col(axis) / cell_km) for axis in AXES))
    subcell_points = materialize(
        points.withColumns({"parent": F.col("cell"), "cell": subcell})
    )
    extent = [
        *(((F.max(axis) + F.min(axis)) / 2).alias(f"mid_{axis}") for axis in AXES),
        *(((F.max(axis) - F.min(axis)) / 2).alias(f"half_{axis}") for axis in AXES),
    ]
    bounding_boxes = materialize(subcell_points.groupBy("parent", "cell").agg(*extent))
    candidates = _prune_candidate_sites(
        sites.withColumnRenamed("cell", "parent"), bounding_boxes, reach_km
    )
    return subcell_points.drop("parent"), materialize(candidates)


def _prune_candidate_sites(
    sites: DataFrame, bounding_boxes: DataFrame, reach_km: float
) -> DataFrame:
    """For each bounding box, keep the parent cell's sites that could be nearest to a point in it.

    The anchor is the site closest to the box's centre. Any other site is kept only if the box
    reaches that site's side of the perpendicular bisector plane between it and the anchor.
    """
    site, mid, half_extent, anchor = (
        [F.col(prefix + axis) for axis in AXES]
        for prefix in ("", "mid_", "half_", "anchor_")
    )
    gaps = [
        F.greatest(F.abs(s - m) - h, F.lit(0.0))
        for s, m, h in zip(site, mid, half_extent)
    ]
    in_range = sum(gap * gap for gap in gaps) <= reach_km**2 + TOLERANCE_KM2
    anchored_boxes = (
        lookup_join(sites, bounding_boxes, ["parent"], "inner")
        .groupBy(*bounding_boxes.columns)
        .agg(
            *(
                F.min_by(axis, _squared_distance_km2(site, mid)).alias(f"anchor_{axis}")
                for axis in AXES
            )
        )
    )
    margin = 2 * sum(h * F.abs(s - a) for h, s, a in zip(half_extent, site, anchor))
    can_be_nearest = (
        _squared_distance_km2(site, mid) - _squared_distance_km2(anchor, mid)
        <= margin + TOLERANCE_KM2
    )
    candidates = lookup_join(sites, materialize(anchored_boxes), ["parent"], "inner")
    return candidates.filter(in_range & can_be_nearest).select(
        "cell", "site_id", *POSITION_COLUMNS
    )


def _match_closest_sites(
    points: DataFrame, sites: DataFrame, reach_km: float
) -> DataFrame:
    """Match points to their closest site in one pass, sorting each cell's sites before its points."""
    passthrough_schema = points.drop("cell", *POSITION_COLUMNS).schema
    salted_points, replicated_sites = salt_hot_keys(points, sites, ["cell"])
    group = F.xxhash64("cell", SALT).alias("group")
    closest = (
        salted_points.unionByName(replicated_sites, allowMissingColumns=True)
        .select(group, *POSITION_COLUMNS, *passthrough_schema.names, "site_id")
        .repartition("group")
        .sortWithinPartitions("group", F.asc_nulls_last("site_id"))
        .mapInArrow(
            find_closest_sites,
            schema_of(**column_types(passthrough_schema), site_id=BIGINT, angle=DOUBLE),
        )
    )
    distance_km = F.col("angle") * EARTH_RADIUS_KM
    return closest.select(
        *passthrough_schema.names,
        F.when(distance_km <= reach_km, F.col("site_id")).alias("site_id"),
        F.when(distance_km <= reach_km, distance_km).alias("km"),
    )


def _squared_distance_km2(point: Sequence[Column], other: Sequence[Column]) -> Column:
    return sum((a - b) * (a - b) for a, b in zip(point, other))
