"""Restaurant reports: rolling SLA, delivery time percentiles, backlog and share of late orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmile.functions.measures import (
    ADDITIVE_MEASURES,
    mean_minutes,
    sla_pct,
    is_on_time,
)
from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import percent
from mealmile.functions.times import (
    parse_seconds_of_day,
    to_local_epoch_seconds,
    to_timestamp_ntz,
)
from mealmile.operators.ordering import running_totals
from mealmile.operators.star import orders_with_date, aggregate_sla_totals
from mealmile.operators.statistics import exact_quantiles
from mealmile.sources.storage import materialize


def rolling_sla(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute KPIs per restaurant and order date over that day and the preceding six."""
    orders = orders_with_date(
        fact_orders.filter(all_not_null("restaurant_id")),
        dim_date,
        "restaurant_id",
        "is_on_time",
        "delivery_minutes",
    )
    date_window = Window.partitionBy("restaurant_id").orderBy(F.unix_date("order_date"))
    rolling_totals = aggregate_sla_totals(orders, "restaurant_id", "order_date").select(
        "restaurant_id",
        "order_date",
        F.col("orders").alias("day_orders"),
        *(
            F.sum(name).over(date_window.rangeBetween(-6, 0)).alias(name)
            for name in ADDITIVE_MEASURES
        ),
    )
    return rolling_totals.select(
        "restaurant_id",
        "order_date",
        "day_orders",
        F.col("orders").alias("orders_7d"),
        sla_pct().alias("sla_pct_7d"),
        mean_minutes().alias("avg_delivery_min_7d"),
    )


def time_percentiles(fact_orders: DataFrame) -> DataFrame:
    """Compute exact, interpolated p50, p90 and p99 delivery times per restaurant."""
    columns = ["restaurant_id", "delivery_minutes"]
    timed_orders = fact_orders.filter(all_not_null(*columns))
    counts = materialize(
        timed_orders.groupBy(*columns).agg(F.count("*").alias("row_count"))
    )
    probabilities = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    quantiles = exact_quantiles(
        counts, ["restaurant_id"], "delivery_minutes", probabilities
    )
    return quantiles.withColumnRenamed("value_count", "timed_orders")


def peak_backlog(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Find each restaurant's peak number of orders awaiting pickup and when it first occurred.

    Waits are assumed to be shorter than a day. An order still waiting at midnight is carried over
    to the next day at 00:00:00, so the running sum can be partitioned by day, with at most one row
    per second.
    """
    orders = orders_with_date(
        fact_orders.filter(all_not_null("restaurant_id")),
        dim_date,
        "restaurant_id",
        "time_ordered",
        "time_picked",
    ).withColumns(
        {
            "ordered": parse_seconds_of_day(F.col("time_ordered")),
            "picked": parse_seconds_of_day(F.col("time_picked")),
        }
    )

    def build_event(day_offset, second, delta, orders):
        return F.struct(
            F.date_add("order_date", day_offset).alias("day"),
            second.alias("second"),
            F.lit(delta).alias("change"),
            F.lit(orders).alias("orders"),
        )

    ordered_at = F.col("ordered")
    picked_at = F.col("picked")
    order_event = build_event(0, ordered_at, 1, orders=1)
    events = F.when(
        picked_at > ordered_at,
        F.array(order_event, build_event(0, picked_at, -1, orders=0)),
    ).when(
        picked_at < ordered_at,
        F.array(
            order_event,
            build_event(1, F.lit(0), 1, orders=0),
            build_event(1, picked_at, -1, orders=0),
        ),
    )
    deltas_by_second = (
        orders.select("restaurant_id", F.inline(events))
        .groupBy("restaurant_id", "day", "second")
        .agg(F.sum("change").alias("change"), F.sum("orders").alias("orders"))
    )
    backlog = F.sum("change").over(
        Window.partitionBy("restaurant_id", "day").orderBy("second")
    )
    event_time = to_local_epoch_seconds(F.col("day"), F.col("second"))
    return (
        deltas_by_second.withColumn("waiting", backlog)
        .groupBy("restaurant_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.max("waiting").alias("peak_waiting"),
            to_timestamp_ntz(
                F.max_by(event_time, F.struct("waiting", -event_time))
            ).alias("peak_at"),
        )
    )


def late_pareto(fact_orders: DataFrame) -> DataFrame:
    """Rank restaurants by late orders and flag those that account for the first 80%."""
    late_df = fact_orders.filter(F.col("restaurant_id").isNotNull() & ~is_on_time())
    ranked = running_totals(
        late_df.groupBy("restaurant_id").agg(F.count("*").alias("late_orders")),
        [F.desc("late_orders"), "restaurant_id"],
        {"late_rank": F.lit(1), "so_far": F.col("late_orders")},
    )
    total_late = ranked.agg(F.sum("late_orders")).scalar()
    return ranked.select(
        "restaurant_id",
        "late_orders",
        "late_rank",
        percent(F.col("so_far"), total_late).alias("cumulative_pct"),
        ((F.col("so_far") - F.col("late_orders")) * 5 < total_late * 4).alias(
            "in_top_80"
        ),
    )
