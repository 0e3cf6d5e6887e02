"""Dashboard tables: denormalized orders and a precomputed SLA cube."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.measures import mean_minutes, rollup_aggregates
from mealmile.operators.features import add_distance_bucket, add_prep_seconds
from mealmile.operators.joins import lookup_join_all
from mealmile.operators.star import aggregate_by_location_and_conditions

CUBE_DIMENSIONS = ("city_type", "traffic", "is_festival", "is_peak_hour")

_DIMENSION_ATTRIBUTES = {
    "dim_courier": ("courier_age", "courier_rating"),
    "dim_restaurant": ("restaurant_key",),
    "dim_date": ("order_date", "is_weekend"),
    "dim_location": ("city_type",),
    "dim_conditions": ("weather", "traffic"),
}
_MEASURES = (
    "is_festival",
    "delivery_minutes",
    "is_on_time",
    "distance_bucket",
    "prep_seconds",
)


def flatten_orders(star: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the star schema to one row per order, with nulls for unmatched dimensions."""
    facts = add_prep_seconds(
        add_distance_bucket(star["fact_orders"]), wrap_midnight=True
    )
    lookups = [
        (star[dimension].select(key, *_DIMENSION_ATTRIBUTES[dimension]), [key])
        for key, dimension in schemas.FOREIGN_KEYS.items()
    ]
    orders = lookup_join_all(
        facts.select("order_id", *schemas.FOREIGN_KEYS, *_MEASURES), lookups
    )
    attributes = [name for names in _DIMENSION_ATTRIBUTES.values() for name in names]
    return orders.select("order_id", "courier_id", *attributes, *_MEASURES)


def sla_cube(
    fact_orders: DataFrame, dim_location: DataFrame, dim_conditions: DataFrame
) -> DataFrame:
    """Compute SLA metrics for every combination of `CUBE_DIMENSIONS`, including subtotals.

    `rolled_up` is the grouping ID: one bit per rolled-up dimension, with the first dimension as
    the most significant bit. Orders are pre-aggregated, so the cube's 16x row expansion applies
    only to the totals.
    """
    totals = aggregate_by_location_and_conditions(
        fact_orders, dim_location, dim_conditions, "is_festival", "is_peak_hour"
    )
    cube = totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *rollup_aggregates()
    )
    return cube.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        F.col("orders").alias("order_count"),
        F.col("on_time").alias("on_time_orders"),
        mean_minutes().alias("avg_delivery_min"),
    )
