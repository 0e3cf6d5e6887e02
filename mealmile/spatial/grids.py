"""Grid-based drop-off analyses: smoothed demand and contiguous late-delivery hotspots."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.geo import grid_index
from mealmile.functions.measures import ADDITIVE_MEASURES, late_orders, mean_minutes
from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import exact_product, percent
from mealmile.operators.graph import with_component_aggregates
from mealmile.operators.star import aggregate_sla_totals
from mealmile.sources.storage import materialize

# Multiplier that packs a cell's two indexes into one id, preserving (lat, lng) sort order.
_ROW_STRIDE = 2**32


def aggregate_dropoff_cells(fact_orders: DataFrame, cells_per_degree: int) -> DataFrame:
    """Aggregate SLA totals by `cell_lat` and `cell_lng` for orders with drop-off coordinates."""
    return aggregate_sla_totals(
        fact_orders.filter(all_not_null("delivery_lat", "delivery_lng")),
        grid_index(F.col("delivery_lat"), cells_per_degree).alias("cell_lat"),
        grid_index(F.col("delivery_lng"), cells_per_degree).alias("cell_lng"),
    )


def dropoff_heatmap(fact_orders: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute delivery metrics for each grid cell and its 3x3 neighbourhood.

    Each cell's totals are exploded to its neighbours and re-aggregated, avoiding a self-join.
    """
    offsets = [
        F.struct(F.lit(north).alias("north"), F.lit(east).alias("east"))
        for north, east in product((-1, 0, 1), repeat=2)
    ]
    is_centre_cell = (F.col("north") == 0) & (F.col("east") == 0)
    area_totals_df = (
        aggregate_dropoff_cells(fact_orders, cells_per_degree)
        .select("*", F.inline(F.array(*offsets)))
        .groupBy(
            (F.col("cell_lat") + F.col("north")).alias("cell_lat"),
            (F.col("cell_lng") + F.col("east")).alias("cell_lng"),
        )
        .agg(
            *(
                F.sum(F.when(is_centre_cell, F.col(name))).alias(name)
                for name in ADDITIVE_MEASURES
            ),
            F.sum("orders").alias("area_orders"),
            F.sum(late_orders()).alias("area_late"),
        )
    )
    return area_totals_df.filter(all_not_null("orders")).select(
        "cell_lat",
        "cell_lng",
        F.col("orders").alias("order_count"),
        late_orders().alias("late_orders"),
        mean_minutes().alias("avg_delivery_min"),
        "area_orders",
        percent(F.col("area_late"), F.col("area_orders")).alias("area_late_pct"),
    )


def late_hotspot_regions(
    fact_orders: DataFrame, cells_per_degree: int = 50, min_late_orders: int = 3
) -> DataFrame:
    """Find cells with an above-average late rate and group adjacent ones into regions.

    A region is identified by its southernmost cell, with ties going to the westernmost.
    """
    cells_df = materialize(aggregate_dropoff_cells(fact_orders, cells_per_degree))
    total_orders, total_late = map(
        F.lit, cells_df.agg(F.sum("orders"), F.sum(late_orders())).first()
    )
    late_count = late_orders()
    is_above_average = exact_product(late_count, total_orders) > exact_product(
        total_late, F.col("orders")
    )
    hotspots_df = cells_df.filter(
        (late_count >= min_late_orders) & is_above_average
    ).select(
        "cell_lat",
        "cell_lng",
        late_count.alias("late_orders"),
        (F.col("cell_lat") * _ROW_STRIDE + F.col("cell_lng")).alias("cell"),
    )
    forward_offsets = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
    neighbour_cell = F.explode(
        F.array(*(F.col("cell") + offset for offset in forward_offsets))
    )
    candidate_edges_df = hotspots_df.select(
        F.col("cell").alias("src"), neighbour_cell.alias("dst")
    )
    edges_df = candidate_edges_df.join(
        hotspots_df.select(F.col("cell").alias("dst")), "dst", "left_semi"
    )
    regions_df = with_component_aggregates(
        hotspots_df,
        "cell",
        edges_df,
        F.min_by("cell_lat", "cell").alias("region_lat"),
        F.min_by("cell_lng", "cell").alias("region_lng"),
        F.count("*").alias("region_cells"),
        F.sum("late_orders").alias("region_late_orders"),
    )
    return regions_df.drop("cell")
