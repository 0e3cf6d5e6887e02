"""Courier performance and retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmile.functions.measures import (
    ADDITIVE_MEASURES,
    mean_minutes,
    round_for_report,
    sla_pct,
)
from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import percent
from mealmile.functions.times import week_start
from mealmile.operators.features import add_distance_bucket
from mealmile.operators.joins import lookup_join
from mealmile.operators.star import orders_with_date, aggregate_sla_totals
from mealmile.sources.storage import materialize

# Stratification keys: orders with the same values are treated as equally difficult to deliver.
DIFFICULTY_COLUMNS = ("location_id", "condition_id", "is_festival", "distance_bucket")


def weekly_leaderboard(
    fact_orders: DataFrame, dim_date: DataFrame, min_orders: int = 5, top_n: int = 10
) -> DataFrame:
    """Return the top couriers per week and location by rounded SLA rate and speed, with ties."""
    keys = ["location_id", "courier_id"]
    valid_orders = fact_orders.filter(all_not_null(*keys))
    orders = orders_with_date(
        valid_orders, dim_date, *keys, "is_on_time", "delivery_minutes"
    )
    courier_stats = (
        aggregate_sla_totals(
            orders, week_start(F.col("order_date")).alias("week_start"), *keys
        )
        .filter(F.col("orders") >= min_orders)
        .select(
            "week_start",
            *keys,
            F.col("orders").alias("total_orders"),
            round_for_report(sla_pct()).alias("on_time_pct"),
            round_for_report(mean_minutes()).alias("avg_delivery_min"),
        )
    )
    # Spark pushes the rank limit into each task, so only top-N candidates are shuffled.
    rank_window = Window.partitionBy("week_start", "location_id").orderBy(
        F.desc("on_time_pct"), F.asc_nulls_last("avg_delivery_min")
    )
    ranked = courier_stats.withColumn("week_rank", F.rank().over(rank_window))
    return ranked.filter(F.col("week_rank") <= top_n)


def adjusted_scores(fact_orders: DataFrame, min_orders: int = 20) -> DataFrame:
    """Compare each courier's results with all other couriers' on orders of equal difficulty.

    The leave-one-out baseline is the stratum total minus the courier's own total, which avoids
    a self-join of orders.
    """
    orders = add_distance_bucket(
        fact_orders.filter(all_not_null("courier_id", "delivery_minutes"))
    )
    stratum_totals = aggregate_sla_totals(
        orders, *DIFFICULTY_COLUMNS
    ).withColumnsRenamed({name: f"all_{name}" for name in ADDITIVE_MEASURES})
    courier_totals = aggregate_sla_totals(orders, "courier_id", *DIFFICULTY_COLUMNS)
    joined = lookup_join(
        courier_totals,
        materialize(stratum_totals),
        DIFFICULTY_COLUMNS,
        "inner",
        match_nulls=True,
    )

    def expected_total(measure):
        peer_mean = (F.col(f"all_{measure}") - F.col(measure)) / (
            F.col("all_orders") - F.col("orders")
        )
        return F.sum(F.col("orders") * peer_mean)

    with_peers = joined.filter(F.col("all_orders") > F.col("orders"))
    scores = with_peers.groupBy("courier_id").agg(
        F.sum("orders").alias("scored_orders"),
        (F.sum("minutes") / F.sum("orders")).alias("actual_avg_min"),
        (expected_total("minutes") / F.sum("orders")).alias("expected_avg_min"),
        F.sum("on_time").alias("on_time_orders"),
        expected_total("on_time").alias("expected_on_time"),
    )
    return scores.filter(F.col("scored_orders") >= min_orders)


def cohort_retention(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute weekly courier retention, with cohorts defined by the week of the first order."""
    orders = orders_with_date(
        fact_orders.filter(all_not_null("courier_id")), dim_date, "courier_id"
    )
    active_weeks = orders.select(
        "courier_id", week_start(F.col("order_date")).alias("week")
    ).distinct()
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("courier_id"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active_couriers"))
    )
    cohort_size = F.max("active_couriers").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_couriers"),
        "active_couriers",
        percent(F.col("active_couriers"), cohort_size).alias("retention_pct"),
    )
