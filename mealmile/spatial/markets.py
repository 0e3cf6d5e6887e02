"""Infer local markets as connected components of restaurants that share couriers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import percent
from mealmile.operators.graph import with_component_aggregates
from mealmile.operators.joins import lookup_join
from mealmile.operators.star import aggregate_sla_totals
from mealmile.sources.storage import materialize

PAIR_COLUMNS = ("courier_id", "restaurant_id")


def build_restaurant_edges(pairs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add `home` to distinct courier-restaurant pairs and return them with the graph's edges.

    `home` is the courier's lowest restaurant id. Linking the courier's other restaurants to it
    connects them with one edge each and avoids adding couriers as vertices.
    """
    pairs_df = materialize(pairs_df)
    homes_df = materialize(
        pairs_df.groupBy("courier_id").agg(F.min("restaurant_id").alias("home"))
    )
    joined_df = lookup_join(pairs_df, homes_df, ["courier_id"], "inner")
    return joined_df, joined_df.select(
        F.col("home").alias("src"), F.col("restaurant_id").alias("dst")
    )


def courier_markets(fact_orders: DataFrame) -> DataFrame:
    """Return each restaurant's market id (its lowest restaurant id), size and SLA percentage."""
    pairs_df, edges_df = build_restaurant_edges(
        aggregate_sla_totals(
            fact_orders.filter(all_not_null(*PAIR_COLUMNS)), *PAIR_COLUMNS
        )
    )
    restaurants_df = pairs_df.groupBy("restaurant_id").agg(
        F.count_if(F.col("home") == F.col("restaurant_id")).alias("couriers"),
        F.sum("orders").alias("orders"),
        F.sum("on_time").alias("on_time"),
    )
    markets_df = with_component_aggregates(
        materialize(restaurants_df),
        "restaurant_id",
        edges_df,
        F.min("restaurant_id").alias("market_id"),
        F.count("*").alias("market_restaurants"),
        F.sum("couriers").alias("market_couriers"),
        F.sum("orders").alias("market_orders"),
        percent(F.sum("on_time"), F.sum("orders")).alias("market_sla_pct"),
    )
    return markets_df.drop("couriers", "orders", "on_time")
