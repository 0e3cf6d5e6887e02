"""Spatial query entry points. Each takes `(spark, data_dir)` and reads a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from mealmile.sources.tables import read_table, read_tables
from mealmile.spatial import grids, markets, proximity


def dropoff_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map demand and lateness on a grid of drop-offs, smoothed over neighbouring cells."""
    return grids.dropoff_heatmap(read_table(spark, data_dir, "fact_orders"))


def late_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with above-average late-delivery rates into regions."""
    return grids.late_hotspot_regions(read_table(spark, data_dir, "fact_orders"))


def nearest_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest restaurant to each drop-off to identify long trips and unserved areas."""
    tables = read_tables(spark, data_dir, "fact_orders", "dim_restaurant")
    return proximity.nearest_restaurant(*tables)


def merge_restaurant_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby restaurant rows into sites, accounting for GPS drift and shared locations."""
    tables = read_tables(spark, data_dir, "dim_restaurant", "fact_orders")
    return proximity.restaurant_sites(*tables)


def courier_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer local markets from restaurants that share couriers and report each market's SLA."""
    return markets.courier_markets(read_table(spark, data_dir, "fact_orders"))
