"""Model queries. Each takes `(spark, data_dir)` and reads its input tables from `data_dir`.

Queries that write a model or report also take `output_dir`, which defaults to a new directory in
shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile.learning import demand, effects, explanations, sampling, traffic, zones
from mealmile.sources.storage import resolve_output_folder, scratch_scope
from mealmile.sources.tables import (
    read_star_schema,
    read_table,
    read_tables,
    write_table,
)


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small weighted sample of orders, stratified to cover rare locations and conditions."""
    strata = ["location_id", "condition_id"]
    output_cols = ["order_id", "is_on_time"]
    orders = read_table(spark, data_dir, "fact_orders").select(*strata, *output_cols)
    return sampling.stratified_sample(orders, strata, "order_id").select(
        *strata,
        "draw_no",
        *output_cols,
        F.col("stratum_rows").alias("stratum_orders"),
        "sample_weight"
    )


def delivery_time_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's effect on delivery time, holding the other factors constant."""
    tables = read_tables(
        spark, data_dir, "fact_orders", "dim_location", "dim_conditions"
    )
    return effects.estimate_factor_effects(*tables)


@scratch_scope()
def courier_restaurant_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Jointly estimate courier and restaurant effects on delivery time."""
    entity_effects = effects.estimate_entity_effects(
        read_table(spark, data_dir, "fact_orders")
    )
    return write_table(
        entity_effects,
        resolve_output_folder(spark, output_dir, "effects"),
        "member_effects",
    )


@scratch_scope()
def explain_late_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attribute each late order's delay to distance, traffic, weather, kitchen and courier."""
    tables = read_tables(
        spark, data_dir, "fact_orders", "dim_location", "dim_conditions"
    )
    output_path = resolve_output_folder(spark, output_dir, "explanations")
    return write_table(
        explanations.explain_late_orders(*tables), output_path, "late_order_causes"
    )


def delivery_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster drop-off locations into 20 compact operating zones."""
    fact_orders = read_table(spark, data_dir, "fact_orders")
    return zones.assign_delivery_zones(
        fact_orders, resolve_output_folder(spark, output_dir, "zones")
    )


def forecast_hourly_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast a week of hourly order volume per location, for courier staffing."""
    output_path = resolve_output_folder(spark, output_dir, "forecast")
    tables = read_tables(spark, data_dir, "fact_orders", "dim_date")
    forecast = write_table(
        demand.forecast_hourly_orders(*tables), output_path, "predictions"
    )
    write_table(demand.evaluate_forecast(forecast), output_path, "test_report")
    return forecast.drop("week_before")


def impute_traffic_learned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing traffic with a classifier and compare its accuracy with mode imputation."""
    raw = read_table(spark, data_dir, "deliveries_raw")
    return traffic.impute_traffic(
        raw, resolve_output_folder(spark, output_dir, "traffic-model")
    )
