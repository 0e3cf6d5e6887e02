"""Reports on the effect of festivals on delivery time and on festival-adjusted SLA targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmile.functions.delivery import SLA_MINUTES
from mealmile.functions.numbers import exact_product, percent
from mealmile.operators.features import add_distance_bucket


def _filter_comparable_orders(fact_orders: DataFrame) -> DataFrame:
    """Keep orders with a delivery time and a Yes/No festival flag, and add boolean `festive`."""
    is_comparable = (
        F.col("is_festival").isin("Yes", "No") & F.col("delivery_minutes").isNotNull()
    )
    return fact_orders.filter(is_comparable).withColumn(
        "festive", F.col("is_festival") == "Yes"
    )


def festival_sla_target(
    fact_orders: DataFrame, dim_location: DataFrame, sla_minutes: int = SLA_MINUTES
) -> DataFrame:
    """Find the lowest festival time limit that reaches the non-festival SLA rate, per city type."""
    minutes = F.col("delivery_minutes")
    counts = (
        _filter_comparable_orders(fact_orders)
        .groupBy("location_id", minutes)
        .agg(
            F.count_if(~F.col("festive")).alias("ordinary"),
            F.count_if("festive").alias("festival"),
        )
        .join(dim_location, "location_id")
    )

    def count_within_sla(count_col):
        return F.sum(F.when(minutes <= sla_minutes, F.col(count_col)).otherwise(0))

    # The windows run over counts per whole minute rather than individual orders.
    city_window = Window.partitionBy("city_type")
    meets_baseline_rate = exact_product(
        F.sum("festival").over(city_window.orderBy(minutes)),
        F.sum("ordinary").over(city_window),
    ) >= exact_product(
        count_within_sla("ordinary").over(city_window),
        F.sum("festival").over(city_window),
    )
    city_stats = (
        counts.withColumn(
            "is_fair_target", meets_baseline_rate & (F.col("festival") > 0)
        )
        .groupBy("city_type")
        .agg(
            F.sum("ordinary").alias("ordinary_orders"),
            F.sum("festival").alias("festival_orders"),
            percent(count_within_sla("ordinary"), F.sum("ordinary")).alias(
                "ordinary_sla_pct"
            ),
            percent(count_within_sla("festival"), F.sum("festival")).alias(
                "festival_sla_pct"
            ),
            F.min(F.when(F.col("is_fair_target"), minutes)).alias("target_minutes"),
        )
    )
    return city_stats.filter(
        (F.col("ordinary_orders") > 0) & (F.col("festival_orders") > 0)
    )


def festival_adjusted_effect(fact_orders: DataFrame) -> DataFrame:
    """Estimate festival delay per location, stratified by conditions, peak hour and distance."""
    is_festival = F.col("festive")
    minutes = F.col("delivery_minutes")
    strata = (
        add_distance_bucket(_filter_comparable_orders(fact_orders))
        .groupBy("location_id", "condition_id", "is_peak_hour", "distance_bucket")
        .agg(
            F.count_if(is_festival).alias("orders"),
            F.sum(F.when(is_festival, minutes)).alias("minutes"),
            F.avg(F.when(~is_festival, minutes)).alias("ordinary_mean"),
        )
        .filter(F.col("orders") > 0)
    )

    def sum_matched(value):
        return F.sum(F.when(F.col("ordinary_mean").isNotNull(), value))

    matched_orders = sum_matched(F.col("orders"))
    location_stats = strata.groupBy("location_id").agg(
        F.sum("orders").alias("festival_orders"),
        F.zeroifnull(matched_orders).alias("matched_orders"),
        (sum_matched(F.col("minutes")) / matched_orders).alias("festival_avg_min"),
        (sum_matched(F.col("orders") * F.col("ordinary_mean")) / matched_orders).alias(
            "expected_avg_min"
        ),
    )
    return location_stats.withColumn(
        "effect_min", F.col("festival_avg_min") - F.col("expected_avg_min")
    )
