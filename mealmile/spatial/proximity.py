"""Nearest-restaurant search and distance-based clustering of restaurants."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.geo import is_valid_coordinate
from mealmile.functions.nulls import all_not_null
from mealmile.operators import nearest
from mealmile.operators.graph import with_component_aggregates
from mealmile.operators.joins import lookup_join
from mealmile.sources.storage import materialize


def _select_valid_positions(df: DataFrame, prefix: str, *columns) -> DataFrame:
    """Select `columns`, `lat` and `lng` from rows with valid coordinates."""
    lat = F.col(f"{prefix}_lat")
    lng = F.col(f"{prefix}_lng")
    return df.filter(is_valid_coordinate(lat, lng)).select(
        *columns, lat.alias("lat"), lng.alias("lng")
    )


def nearest_restaurant(
    fact_orders: DataFrame, dim_restaurant: DataFrame, range_km: float = 5.0
) -> DataFrame:
    """Find each drop-off's nearest restaurant under `range_km` and flag if it served the order."""
    dropoffs_df = _select_valid_positions(
        fact_orders, "delivery", "order_id", "restaurant_id"
    )
    restaurants_df = _select_valid_positions(
        dim_restaurant, "restaurant", F.col("restaurant_id").alias("site_id")
    )
    is_in_range = F.col("km") < range_km
    nearest_id = F.when(is_in_range, F.col("site_id"))
    return nearest.nearest_site(dropoffs_df, restaurants_df, range_km).select(
        "order_id",
        nearest_id.alias("nearest_restaurant_id"),
        F.when(is_in_range, F.col("km")).alias("nearest_km"),
        F.coalesce(nearest_id == F.col("restaurant_id"), F.lit(False)).alias(
            "served_by_nearest"
        ),
    )


def restaurant_sites(
    dim_restaurant: DataFrame, fact_orders: DataFrame, link_km: float = 0.025
) -> DataFrame:
    """Group restaurants into physical sites by single-linkage clustering at `link_km` or less.

    Grid cells are small enough that all positions in a cell are linked without a distance check.
    Two cells are linked if a position in one has its nearest neighbour in the other within range,
    so dense areas need a search per position rather than pairwise comparisons.
    """
    cell_km = 0.999 * link_km / math.sqrt(3)
    positions_df = nearest.with_cartesian(
        _select_valid_positions(dim_restaurant, "restaurant", "restaurant_id")
    )
    positions_df = positions_df.withColumn("cell", nearest.grid_cell(cell_km))
    cells_df = materialize(
        positions_df.groupBy("cell").agg(F.min("restaurant_id").alias("leader"))
    )
    positions_df = materialize(lookup_join(positions_df, cells_df, ["cell"], "inner"))
    intra_cell_edges_df = positions_df.select("restaurant_id", "leader")

    distinct_positions_df = positions_df.drop("restaurant_id").distinct()
    offsets = [nearest.pack_cell(*offset) for offset in product(range(-2, 3), repeat=3)]
    exploded_df = distinct_positions_df.withColumn(
        "step", F.explode(F.lit([step for step in offsets if step > 0]))
    )
    probes_df = exploded_df.withColumn("cell", F.col("cell") + F.col("step")).drop(
        "step"
    )
    matches_df = nearest.nearest_in_cell(
        lookup_join(probes_df, cells_df, ["cell"], "left_semi"),
        distinct_positions_df.withColumnRenamed("leader", "site_id"),
        cell_km,
        link_km,
    )
    inter_cell_edges_df = matches_df.filter(all_not_null("site_id")).select(
        "leader", "site_id"
    )

    order_counts_df = fact_orders.groupBy("restaurant_id").count()
    sites_df = with_component_aggregates(
        materialize(
            dim_restaurant.select("restaurant_id").join(
                order_counts_df, "restaurant_id", "left"
            )
        ),
        "restaurant_id",
        intra_cell_edges_df.union(inter_cell_edges_df).toDF("src", "dst"),
        F.min("restaurant_id").alias("site_id"),
        F.count("*").alias("site_restaurants"),
        F.zeroifnull(F.sum("count")).alias("site_orders"),
    )
    return sites_df.drop("count")
