"""Courier timeline reports: shifts, overlapping orders and late streaks.

A shared account can heavily skew `courier_id`, so these reports avoid both self-joins and putting
all of a courier's orders into a single window partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from mealmile.functions.measures import is_on_time
from mealmile.functions.times import SECONDS_PER_DAY, to_timestamp_ntz
from mealmile.operators.ordering import running_totals
from mealmile.operators.star import orders_with_start_time


def _trip_intervals(
    fact_orders: DataFrame, dim_date: DataFrame, *columns: str
) -> DataFrame:
    """Return courier orders of at least a minute, with `start` and `end` in local epoch seconds."""
    valid_orders = fact_orders.filter(F.col("delivery_minutes") >= 1)
    orders = orders_with_start_time(
        valid_orders, dim_date, "courier_id", "delivery_minutes", *columns
    )
    return orders.withColumn(
        "end", F.col("start") + F.col("delivery_minutes").cast("long") * 60
    )


def _sessionize(intervals: DataFrame, keys: Sequence[str], max_gap: int) -> GroupedData:
    """Group intervals into sessions, starting a new one after a gap of over `max_gap` seconds."""
    start_window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn("breaks", F.col("start") > prev_max_end + max_gap)
    return flagged.withColumn("run", F.count_if("breaks").over(start_window)).groupBy(
        *keys, "run"
    )


def courier_shifts(
    fact_orders: DataFrame, dim_date: DataFrame, max_break_minutes: int = 60
) -> DataFrame:
    """Sessionize orders into courier shifts and compute the time with at least one open order.

    Intervals are merged in three steps so that partition size is bounded by the time range rather
    than order volume: by start second, then into contiguous intervals within each day, and finally
    across the courier's full history, where the busiest accounts have the fewest intervals left.
    """
    count_aggs = [F.sum(name).alias(name) for name in ("order_count", "on_time_orders")]
    bounds_aggs = [F.min("start").alias("start"), F.max("end").alias("end")]
    intervals_by_second = (
        _trip_intervals(fact_orders, dim_date, "is_on_time")
        .groupBy("courier_id", "start")
        .agg(
            F.max("end").alias("end"),
            F.count("*").alias("order_count"),
            F.count_if(is_on_time()).alias("on_time_orders"),
        )
        .withColumn("day", F.floor(F.col("start") / SECONDS_PER_DAY))
    )
    daily_intervals = _sessionize(intervals_by_second, ["courier_id", "day"], 0).agg(
        *bounds_aggs, *count_aggs
    )
    start_window = Window.partitionBy("courier_id").orderBy("start")
    prev_max_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_seconds = F.greatest(
        F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
    )
    busy_intervals = daily_intervals.withColumn("busy_seconds", non_overlapping_seconds)
    shifts = _sessionize(busy_intervals, ["courier_id"], max_break_minutes * 60).agg(
        to_timestamp_ntz(F.min("start")).alias("shift_start"),
        to_timestamp_ntz(F.max("end")).alias("shift_end"),
        *count_aggs,
        F.sum("busy_seconds").alias("busy_seconds"),
    )
    return shifts.drop("run")


def concurrent_orders(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count each order's overlaps with the same courier's other orders and flag under-declaration.

    The overlap count is the number of orders started before this one ends, minus those ended by
    its start, minus the order itself. Both counts come from one global running sum over start and
    end events (a sweep line); couriers earlier in the sort order add equally to both and cancel.
    """
    # End events sort before start events on ties, so back-to-back orders don't overlap.
    endpoints = F.posexplode(F.array("end", "start")).alias("is_start", "moment")
    events = _trip_intervals(fact_orders, dim_date, "multi_deliveries").select(
        "order_id", "courier_id", "multi_deliveries", endpoints
    )
    is_start = F.col("is_start")
    running_counts = running_totals(
        events,
        ["courier_id", "moment", "is_start", "order_id"],
        {"started": is_start, "ended": 1 - is_start},
    )
    signed_count = F.when(is_start == 1, -F.col("ended")).otherwise(F.col("started"))
    orders = running_counts.groupBy("order_id", "courier_id", "multi_deliveries").agg(
        (F.sum(signed_count) - 1).alias("overlapping_orders")
    )
    declared_count = F.zeroifnull("multi_deliveries")
    return orders.withColumn(
        "under_declared", F.col("overlapping_orders") > declared_count
    )


def late_streaks(
    fact_orders: DataFrame, dim_date: DataFrame, min_length: int = 3
) -> DataFrame:
    """Find streaks of consecutive late orders per courier; only an on-time order ends a streak.

    Uses gaps and islands: the running count of preceding on-time orders identifies each streak.
    """
    orders = orders_with_start_time(fact_orders, dim_date, "courier_id", "is_on_time")
    running_counts = running_totals(
        orders,
        ["courier_id", "start", "order_id"],
        {"on_time_before": is_on_time().cast("int")},
    )
    sort_key = F.struct("start", "order_id")
    streaks = (
        running_counts.filter(~is_on_time())
        .groupBy("courier_id", "on_time_before")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("late_orders"),
        )
    )
    return streaks.filter(F.col("late_orders") >= min_length).select(
        "courier_id",
        F.col("first.order_id").alias("first_order_id"),
        F.col("last.order_id").alias("last_order_id"),
        to_timestamp_ntz(F.col("first.start")).alias("started_at"),
        to_timestamp_ntz(F.col("last.start")).alias("ended_at"),
        "late_orders",
    )
