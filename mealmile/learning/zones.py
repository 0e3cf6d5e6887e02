"""Delivery zones: k-means clustering of drop-off points, treating lat/lng as planar coordinates."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.functions.geo import grid_index
from mealmile.functions.nulls import all_not_null
from mealmile.operators.stages import add_optimizer_barrier
from mealmile.schemas import DOUBLE, INT, schema_of
from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import materialize
from mealmile.sources.tables import write_table

ZONE_CENTERS_SCHEMA = schema_of(zone_no=INT, center_lat=DOUBLE, center_lng=DOUBLE)

# Convergence tolerance: maximum distance in degrees between a centre and its cluster's mean.
TOLERANCE = 0.005

SEED_CELLS_PER_DEGREE = 50
MAX_ITERATIONS = 500

Point = tuple[float, float]


def assign_delivery_zones(
    fact_orders: DataFrame, output_dir: str, zone_count: int = 20
) -> DataFrame:
    """Return the zone and its centre for each order with coordinates, and write `zone_centers`."""
    # Nulls are already filtered out. `zeroifnull` makes the columns non-nullable, which removes
    # null checks from the generated distance code.
    points = fact_orders.filter(all_not_null("delivery_lat", "delivery_lng")).select(
        "order_id",
        F.zeroifnull(F.col("delivery_lat").cast("double")).alias("lat"),
        F.zeroifnull(F.col("delivery_lng").cast("double")).alias("lng"),
    )
    centers = fit_centers(points, zone_count)
    zone_rows = [(index + 1, *center) for index, center in enumerate(centers)]
    zones = literal_frame(points.sparkSession, zone_rows, ZONE_CENTERS_SCHEMA)
    write_table(zones, output_dir, "zone_centers")
    assignments = add_optimizer_barrier(
        points.withColumn("zone_no", _nearest_center(centers)), "assigned"
    )
    return assignments.join(F.broadcast(zones), "zone_no").select(
        "order_id", *ZONE_CENTERS_SCHEMA.names
    )


def fit_centers(points: DataFrame, zone_count: int, seed: int = 0) -> list[Point]:
    """Return sorted centres of `zone_count` non-empty zones, or one per distinct point if fewer.

    Most k-means iterations run on weighted grid cells. Individual orders are scanned only to
    verify or refine the result, and to reseed an empty cluster at the farthest point.
    """
    centers = _cluster_cells(points, zone_count, seed)
    for _ in range(MAX_ITERATIONS):
        zones = points.groupBy(_nearest_center(centers)).agg(F.avg("lat"), F.avg("lng"))
        cluster_means = {
            centers[zone_no - 1]: (lat, lng) for zone_no, lat, lng in zones.collect()
        }
        new_seeds = (
            _find_farthest_point(points, list(cluster_means.values()))
            if len(cluster_means) < zone_count
            else []
        )
        if not new_seeds and all(
            math.dist(*center_and_mean) <= TOLERANCE
            for center_and_mean in cluster_means.items()
        ):
            return sorted(cluster_means)
        centers = sorted([*cluster_means.values(), *new_seeds])
    raise ArithmeticError(f"Zones did not settle within {MAX_ITERATIONS} passes")


def _cluster_cells(points: DataFrame, zone_count: int, seed: int) -> list[Point]:
    grid_keys = [
        grid_index(F.col(axis), SEED_CELLS_PER_DEGREE) for axis in ("lat", "lng")
    ]
    centroid = F.array(F.avg("lat"), F.avg("lng")).alias("position")
    cells = points.groupBy(*grid_keys).agg(centroid, F.count("*").alias("orders"))
    cells = materialize(
        cells.select(array_to_vector("position").alias("features"), "orders")
    )
    centers = [cell.features for cell in cells.take(zone_count)]
    if len(centers) == zone_count > 1:
        kmeans = KMeans(
            k=zone_count, weightCol="orders", tol=TOLERANCE / 2, maxIter=100, seed=seed
        )
        centers = kmeans.fit(cells).clusterCenters()
    return sorted((float(lat), float(lng)) for lat, lng in centers)


def _find_farthest_point(points: DataFrame, centers: Sequence[Point]) -> list[Point]:
    """Return the point farthest from its nearest centre in a list, empty if all are centres."""
    distances_df = points.withColumn("gap", F.array_min(_squared_distances(centers)))
    candidates = distances_df.filter(F.col("gap") > 1e-16).orderBy(
        F.desc("gap"), "lat", "lng"
    )
    return [(point.lat, point.lng) for point in candidates.take(1)]


def _squared_distances(centers: Sequence[Point]) -> Column:
    distance_exprs = (
        f"(lat - {lat!r}D) * (lat - {lat!r}D) + (lng - {lng!r}D) * (lng - {lng!r}D)"
        for lat, lng in centers
    )
    return F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_center(centers: Sequence[Point]) -> Column:
    distances = _squared_distances(centers)
    return F.array_position(distances, F.array_min(distances)).cast("int")
