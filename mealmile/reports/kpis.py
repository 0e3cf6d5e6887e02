"""Management KPI reports on delivery time and the 30-minute SLA.

Each report scans the fact table once and aggregates it before any join. Partial aggregation
reduces a skewed courier or restaurant key to one row per task before the shuffle, and no dimension
has to be small enough to broadcast. Ranking and sorting use the rounded values shown in reports.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealmile.functions.measures import (
    mean_minutes,
    round_for_report,
    sla_pct,
    rollup_aggregates,
    base_aggregates,
)
from mealmile.functions.times import SECONDS_PER_DAY, week_start
from mealmile.operators.features import add_distance_bucket, add_prep_seconds
from mealmile.operators.stages import coalesce_if_small
from mealmile.operators.star import aggregate_sla_totals
from mealmile.sources.storage import materialize

MIN_COURIER_ORDERS, COURIERS_SHOWN = 20, 10
MIN_KITCHEN_ORDERS, KITCHENS_SHOWN = 30, 15

# Grouping keys for each published report.
_GROUPING_KEYS = {
    "days": ["date_id"],
    "factors": ["condition_id", "is_peak_hour", "vehicle_type"],
    "places": ["location_id", "distance_bucket"],
    "festivals": ["is_festival"],
    "couriers": ["courier_id"],
    "kitchens": ["restaurant_id"],
}


def _kpi_columns(
    orders: str = "order_count",
    minutes: str = "avg_delivery_min",
    on_time: str = "sla_pct",
) -> list[Column]:
    """Return the order count, mean delivery time and SLA rate columns with the given aliases."""
    return [
        F.col("orders").alias(orders),
        round_for_report(mean_minutes()).alias(minutes),
        round_for_report(sla_pct()).alias(on_time),
    ]


def weekly_sla_from_totals(weekly_totals: DataFrame) -> DataFrame:
    """Build the weekly SLA report from totals aggregated by `week_start`."""
    total_orders, *avg_columns = _kpi_columns(orders="total_orders")
    on_time_orders = F.col("on_time").alias("on_time_orders")
    report = weekly_totals.select(
        "week_start", total_orders, on_time_orders, *avg_columns
    )
    return report.orderBy(F.asc_nulls_last("week_start"))


def weekly_sla(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Report orders, delivery time and SLA rate per week starting Monday; null dates sort last."""
    return _weekly_sla(aggregate_sla_totals(fact_orders, "date_id"), dim_date)


def _weekly_sla(daily_totals: DataFrame, dim_date: DataFrame) -> DataFrame:
    daily_totals = daily_totals.join(dim_date, "date_id")
    by_week = daily_totals.groupBy(week_start(F.col("order_date")).alias("week_start"))
    return weekly_sla_from_totals(by_week.agg(*rollup_aggregates()))


def bottleneck_factors(fact_orders: DataFrame, dim_conditions: DataFrame) -> DataFrame:
    """Report KPIs by traffic, weather, peak hour and vehicle in one table, slowest first.

    Orders with no match in `dim_conditions` appear only in the peak hour and vehicle breakdowns.
    """
    return _bottleneck_factors(
        aggregate_sla_totals(fact_orders, *_GROUPING_KEYS["factors"]), dim_conditions
    )


def _bottleneck_factors(
    factor_totals: DataFrame, dim_conditions: DataFrame
) -> DataFrame:
    factor_totals = factor_totals.join(
        dim_conditions.withColumn("has_conditions", F.lit(True)), "condition_id", "left"
    )
    breakdowns = {
        "Traffic": (F.col("traffic"), F.col("has_conditions")),
        "Weather": (F.col("weather"), F.col("has_conditions")),
        "Peak Hour": (
            F.when(F.col("is_peak_hour"), "Yes").otherwise("No"),
            F.lit(True),
        ),
        "Vehicle": (F.col("vehicle_type"), F.lit(True)),
    }
    breakdown_structs = [
        F.struct(
            F.lit(title).alias("title"),
            value.alias("value"),
            is_included.alias("counts"),
        )
        for title, (value, is_included) in breakdowns.items()
    ]
    return (
        factor_totals.select("*", F.inline(F.array(*breakdown_structs)))
        .filter("counts")
        .groupBy("title", "value")
        .agg(*rollup_aggregates())
        .select(
            F.concat("title", F.lit(": "), "value").alias("factor"), *_kpi_columns()
        )
        .orderBy(F.desc_nulls_last("avg_delivery_min"), "factor")
    )


def courier_ranking(
    fact_orders: DataFrame,
    dim_courier: DataFrame,
    min_orders: int = MIN_COURIER_ORDERS,
    top_n: int = COURIERS_SHOWN,
) -> DataFrame:
    """Return the top and bottom couriers by SLA rate and then speed, including ties.

    One window ranks both groups by negating the sort keys for the bottom group. Spark pushes the
    rank limit into each task, so only top-N candidates are shuffled.
    """
    return _courier_ranking(
        aggregate_sla_totals(fact_orders, "courier_id"), dim_courier, min_orders, top_n
    )


def _courier_ranking(
    courier_stats: DataFrame, dim_courier: DataFrame, min_orders: int, top_n: int
) -> DataFrame:
    courier_stats = (
        courier_stats.filter(F.col("orders") >= min_orders)
        .join(dim_courier, "courier_id")
        .select(
            "courier_id",
            "courier_age",
            "courier_rating",
            *_kpi_columns(orders="total_orders", on_time="on_time_pct"),
            F.explode(F.lit(["TOP", "BOTTOM"])).alias("performance_group"),
        )
    )
    sign = F.when(F.col("performance_group") == "TOP", 1).otherwise(-1)
    rank_window = Window.partitionBy("performance_group").orderBy(
        (sign * F.col("on_time_pct")).desc(),
        (sign * F.col("avg_delivery_min")).asc_nulls_last(),
    )
    return (
        courier_stats.withColumn("rank", F.rank().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .drop("rank")
        .orderBy("performance_group", F.desc("on_time_pct"), "courier_id")
    )


def geo_hotspots(fact_orders: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Report delivery time and SLA rate per city type and distance bucket."""
    location_totals = aggregate_sla_totals(
        add_distance_bucket(fact_orders), *_GROUPING_KEYS["places"]
    )
    return _geo_hotspots(location_totals, dim_location)


def _geo_hotspots(location_totals: DataFrame, dim_location: DataFrame) -> DataFrame:
    return (
        location_totals.join(dim_location, "location_id")
        .groupBy("city_type", "distance_bucket")
        .agg(*rollup_aggregates())
        .select("city_type", "distance_bucket", *_kpi_columns())
        .orderBy(
            F.asc_nulls_last("city_type"),
            F.desc_nulls_last("avg_delivery_min"),
            "distance_bucket",
        )
    )


def restaurant_prep(
    fact_orders: DataFrame,
    dim_restaurant: DataFrame,
    min_orders: int = MIN_KITCHEN_ORDERS,
    top_n: int = KITCHENS_SHOWN,
    wrap_midnight: bool = False,
) -> DataFrame:
    """Return the restaurants with the longest mean prep time (pickup minus order time of day).

    Unless `wrap_midnight` is set, a pickup after midnight yields a large negative duration that
    understates the restaurant's mean; `restaurant_prep_overnight` reports both values.
    """
    restaurant_totals = _filter_restaurants_by_min_orders(
        _aggregate_by_restaurant(fact_orders), dim_restaurant, min_orders
    )
    return _build_restaurant_prep(restaurant_totals, top_n, wrap_midnight)


def _build_restaurant_prep(
    restaurant_totals: DataFrame, top_n: int, wrap_midnight: bool
) -> DataFrame:
    total_orders, *delivery_columns = _kpi_columns(
        orders="total_orders", minutes="avg_total_delivery_min"
    )
    report = restaurant_totals.select(
        "restaurant_id",
        "restaurant_lat",
        "restaurant_lng",
        total_orders,
        _mean_prep_minutes(wrap_midnight).alias("avg_prep_min"),
        *delivery_columns,
    )
    return _top_slowest_restaurants(report, top_n)


def restaurant_prep_overnight(
    fact_orders: DataFrame,
    dim_restaurant: DataFrame,
    min_orders: int = MIN_KITCHEN_ORDERS,
    top_n: int = KITCHENS_SHOWN,
) -> DataFrame:
    """Return the slowest restaurants by midnight-adjusted prep time, with the unadjusted mean."""
    report = _filter_restaurants_by_min_orders(
        _aggregate_by_restaurant(fact_orders), dim_restaurant, min_orders
    ).select(
        "restaurant_id",
        F.col("orders").alias("total_orders"),
        "overnight_orders",
        _mean_prep_minutes(wrap_midnight=True).alias("avg_prep_min"),
        _mean_prep_minutes(wrap_midnight=False).alias("avg_clock_diff_min"),
    )
    return _top_slowest_restaurants(report, top_n)


def _aggregate_by_restaurant(fact_orders: DataFrame) -> DataFrame:
    return (
        add_prep_seconds(fact_orders)
        .groupBy("restaurant_id")
        .agg(*base_aggregates(), *_prep_time_aggregates())
    )


def _prep_time_aggregates() -> list[Column]:
    return [
        F.count("prep_seconds").alias("clocked_orders"),
        F.sum("prep_seconds").alias("clock_seconds"),
        F.count_if(F.col("prep_seconds") < 0).alias("overnight_orders"),
    ]


def _filter_restaurants_by_min_orders(
    restaurant_totals: DataFrame, dim_restaurant: DataFrame, min_orders: int
) -> DataFrame:
    return restaurant_totals.filter(F.col("orders") >= min_orders).join(
        dim_restaurant, "restaurant_id"
    )


def _mean_prep_minutes(wrap_midnight: bool) -> Column:
    total_seconds = F.col("clock_seconds")
    if wrap_midnight:
        total_seconds += F.col("overnight_orders") * SECONDS_PER_DAY
    return round_for_report(F.try_divide(total_seconds, F.col("clocked_orders") * 60))


def _top_slowest_restaurants(report: DataFrame, top_n: int) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("avg_prep_min"), "restaurant_id").limit(
        top_n
    )


def festival_impact(fact_orders: DataFrame) -> DataFrame:
    """Report KPIs by festival flag, with the delivery time difference from the previous row."""
    return _festival_impact(
        fact_orders.groupBy("is_festival").agg(*base_aggregates(), _mean_distance())
    )


def _mean_distance() -> Column:
    # Sum integer hundredths of a km and divide once, so float error cannot affect rounding ties.
    hundredths = (F.col("distance_km") * 100).cast("long")
    mean_km = F.try_divide(F.sum(hundredths), F.count("distance_km") * 100)
    return round_for_report(mean_km).alias("avg_distance_km")


def _festival_impact(festival_stats: DataFrame) -> DataFrame:
    order_count, avg_minutes, on_time_pct = _kpi_columns()
    festival_stats = festival_stats.select(
        "is_festival", order_count, avg_minutes, "avg_distance_km", on_time_pct
    )
    # The unpartitioned window is safe: its input has one row per `is_festival` value.
    sort_order = F.asc_nulls_last("is_festival")
    minutes_diff = F.col("avg_delivery_min") - F.lag("avg_delivery_min").over(
        Window.orderBy(sort_order)
    )
    return festival_stats.withColumn(
        "delivery_min_diff_vs_no_festival", round_for_report(minutes_diff)
    ).orderBy(sort_order)


def slowest_conditions(
    fact_orders: DataFrame, dim_conditions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the weather and traffic combinations with the longest mean delivery time."""
    return (
        aggregate_sla_totals(fact_orders, "condition_id")
        .join(dim_conditions, "condition_id")
        .groupBy("weather", "traffic")
        .agg(*rollup_aggregates())
        .select("weather", "traffic", *_kpi_columns(on_time="on_time_pct"))
        .orderBy(
            F.desc_nulls_last("avg_delivery_min"),
            *map(F.asc_nulls_last, ("weather", "traffic")),
        )
        .limit(top_n)
    )


def management_reports(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the six published reports, keyed by name, from a single scan of the fact table."""
    facts = add_prep_seconds(add_distance_bucket(star["fact_orders"]))
    grouping_sets = list(_GROUPING_KEYS.values())
    grouping_name = F.coalesce(
        *(
            F.when(F.grouping(keys[0]) == 0, name)
            for name, keys in _GROUPING_KEYS.items()
        )
    )
    aggregates = (
        grouping_name.alias("kind"),
        *base_aggregates(),
        *_prep_time_aggregates(),
        _mean_distance(),
    )
    all_totals = coalesce_if_small(
        materialize(
            facts.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(*aggregates)
        )
    )
    totals = {name: all_totals.filter(F.col("kind") == name) for name in _GROUPING_KEYS}
    restaurant_totals = _filter_restaurants_by_min_orders(
        totals["kitchens"], star["dim_restaurant"], MIN_KITCHEN_ORDERS
    )
    return {
        "weekly_sla": _weekly_sla(totals["days"], star["dim_date"]),
        "bottleneck_factors": _bottleneck_factors(
            totals["factors"], star["dim_conditions"]
        ),
        "courier_ranking": _courier_ranking(
            totals["couriers"], star["dim_courier"], MIN_COURIER_ORDERS, COURIERS_SHOWN
        ),
        "geo_hotspots": _geo_hotspots(totals["places"], star["dim_location"]),
        "restaurant_prep": _build_restaurant_prep(
            restaurant_totals, KITCHENS_SHOWN, wrap_midnight=False
        ),
        "festival_impact": _festival_impact(totals["festivals"]),
    }
