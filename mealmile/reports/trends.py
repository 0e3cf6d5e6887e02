"""Demand and SLA trends by week, hour and period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmile.functions.delivery import is_peak_hour
from mealmile.functions.measures import sla_pct, rollup_aggregates
from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import percent
from mealmile.functions.times import week_start
from mealmile.operators.star import orders_with_date, aggregate_sla_totals
from mealmile.quality.sketches import by_merge_group, distinct_sketch, hash_columns


def weekly_sla_change(
    fact_orders: DataFrame, dim_date: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Return the weekly SLA, week-over-week change and cumulative SLA for each city type."""
    weekly_totals = (
        aggregate_sla_totals(fact_orders, "date_id", "location_id")
        .join(dim_date.filter(all_not_null("order_date")), "date_id")
        .join(dim_location, "location_id")
        .groupBy("city_type", week_start(F.col("order_date")).alias("week_start"))
        .agg(*rollup_aggregates())
    )
    city_window = Window.partitionBy("city_type").orderBy(F.unix_date("week_start"))
    previous_sla = F.max(sla_pct()).over(city_window.rangeBetween(-7, -7))
    cumulative_sla = percent(
        F.sum("on_time").over(city_window), F.sum("orders").over(city_window)
    )
    return weekly_totals.select(
        "city_type",
        "week_start",
        F.col("orders").alias("total_orders"),
        sla_pct().alias("sla_pct"),
        previous_sla.alias("previous_sla_pct"),
        (sla_pct() - previous_sla).alias("sla_change"),
        cumulative_sla.alias("cumulative_sla_pct"),
    )


def sla_mix_and_performance(
    fact_orders: DataFrame, dim_date: DataFrame, dim_conditions: DataFrame
) -> DataFrame:
    """Decompose the week-over-week SLA change into mix and performance effects per segment.

    A segment is a combination of weather, traffic and festival flag. `mix_points` is the effect of
    the change in its order share, and `performance_points` the effect of the change in its own SLA.
    Both use the midpoint of the two weeks, so they sum exactly to the week's total change. A
    segment with no orders in one week is assumed to have the same SLA as in the other.
    """
    segment_keys = ["weather", "traffic", "is_festival"]
    week = week_start(F.col("order_date"))
    orders = F.col("orders")
    on_time = F.col("on_time")
    weeks_back = F.col("weeks_back")
    counts = {
        "order_count": orders * (1 - weeks_back),
        "previous_orders": orders * weeks_back,
        "on_time_now": on_time * (1 - weeks_back),
        "on_time_before": on_time * weeks_back,
    }
    # Explode each row into two: one for its own week and one as the next week's baseline.
    segment_totals = (
        aggregate_sla_totals(fact_orders, "date_id", "condition_id", "is_festival")
        .join(dim_date.filter(all_not_null("order_date")), "date_id")
        .join(dim_conditions, "condition_id", "left")
        .withColumn("weeks_back", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add(week, 7 * weeks_back).alias("week_start"), *segment_keys)
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )
    week_window = Window.partitionBy("week_start")
    with_week_totals = segment_totals.withColumns(
        {f"all_{name}": F.sum(name).over(week_window) for name in counts}
    )
    curr_orders, prev_orders, curr_on_time, prev_on_time = map(F.col, counts)
    curr_total, prev_total, curr_total_on_time, prev_total_on_time = (
        F.col(f"all_{n}") for n in counts
    )
    shares = curr_orders / curr_total, prev_orders / prev_total
    slas = percent(curr_on_time, curr_orders), percent(prev_on_time, prev_orders)
    curr_sla = F.coalesce(*slas)
    prev_sla = F.coalesce(*reversed(slas))
    overall_sla = (
        percent(curr_total_on_time, curr_total)
        + percent(prev_total_on_time, prev_total)
    ) / 2
    return with_week_totals.filter((curr_total > 0) & (prev_total > 0)).select(
        "week_start",
        *segment_keys,
        curr_orders,
        prev_orders,
        ((shares[0] - shares[1]) * ((curr_sla + prev_sla) / 2 - overall_sla)).alias(
            "mix_points"
        ),
        ((curr_sla - prev_sla) * (shares[0] + shares[1]) / 2).alias(
            "performance_points"
        ),
    )


def observed_peak_hours(
    fact_orders: DataFrame, dim_date: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """Rank hours by demand per city type and weekend flag, and flag the predefined peak hours."""
    orders_with_hour = fact_orders.filter(all_not_null("order_hour"))
    hourly_totals = (
        aggregate_sla_totals(orders_with_hour, "date_id", "location_id", "order_hour")
        .join(dim_date, "date_id")
        .join(dim_location, "location_id")
        .groupBy("city_type", "is_weekend", "order_hour")
        .agg(*rollup_aggregates())
    )
    day_type_window = Window.partitionBy("city_type", "is_weekend")
    return hourly_totals.select(
        "city_type",
        "is_weekend",
        "order_hour",
        F.col("orders").alias("order_count"),
        percent(F.col("orders"), F.sum("orders").over(day_type_window)).alias(
            "demand_pct"
        ),
        F.rank().over(day_type_window.orderBy(F.desc("orders"))).alias("demand_rank"),
        is_peak_hour(F.col("order_hour")).alias("listed_peak"),
        sla_pct().alias("sla_pct"),
    )


def daily_activity_sketches(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return daily order counts and HLL sketches of couriers and restaurants, up to 16 KB each."""
    id_columns = ["courier_id", "restaurant_id"]
    orders = hash_columns(
        orders_with_date(fact_orders, dim_date, *id_columns), id_columns
    )
    partial_sketches = by_merge_group(orders, "order_date").agg(
        F.count("*").alias("order_count"),
        distinct_sketch("courier_id").alias("couriers"),
        distinct_sketch("restaurant_id").alias("restaurants"),
    )
    return _merge_activity_sketches(partial_sketches, "order_date")


def activity_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate active couriers and restaurants per day, week and month from the daily sketches."""
    day = F.col("order_date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    keys = ("period_type", "period_start")
    period_sketches = daily_sketches.select("*", F.explode(periods).alias(*keys))
    return _merge_activity_sketches(period_sketches, *keys).select(
        *keys,
        "order_count",
        F.hll_sketch_estimate("couriers").alias("approx_couriers"),
        F.hll_sketch_estimate("restaurants").alias("approx_restaurants"),
    )


def _merge_activity_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("order_count").alias("order_count"),
        F.hll_union_agg("couriers").alias("couriers"),
        F.hll_union_agg("restaurants").alias("restaurants"),
    )
