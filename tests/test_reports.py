"""Edge-case tests for reports, with hand-calculated expected values."""

from mealmile.reports import kpis, queries
from tests.building import column, table, collect_sorted_tuples
from tests.comparing import assert_same_table, run_sql

DEFAULT_ORDER = {"is_on_time": 1, "is_peak_hour": False, "delivery_minutes": 20}


def test_courier_ranking_includes_all_ties_in_top_and_bottom_groups(spark):
    order_counts = dict.fromkeys("abcdefghijk", 20) | {"too few": 19}
    orders = [
        DEFAULT_ORDER | {"courier_id": name}
        for name, count in order_counts.items()
        for _ in range(count)
    ]
    couriers_df = table(
        spark, "dim_courier", [{"courier_id": name} for name in order_counts]
    )
    ranking_df = kpis.courier_ranking(table(spark, "fact_orders", orders), couriers_df)
    assert column(ranking_df, "courier_id") == list("abcdefghijk" * 2)
    assert column(ranking_df, "performance_group") == ["BOTTOM"] * 11 + ["TOP"] * 11


def test_restaurant_prep_breaks_ties_by_lowest_id_and_optionally_wraps_midnight(spark):
    overnight_order = DEFAULT_ORDER | {
        "time_ordered": "23:55:00",
        "time_picked": "00:05:00",
    }
    restaurants = [
        {"restaurant_id": restaurant_id} for restaurant_id in range(16, 0, -1)
    ]
    orders_df = table(
        spark,
        "fact_orders",
        [overnight_order | restaurant for restaurant in restaurants * 30],
    )
    restaurants_df = table(spark, "dim_restaurant", restaurants)
    unwrapped_df = kpis.restaurant_prep(orders_df, restaurants_df)
    assert column(unwrapped_df, "restaurant_id") == list(range(1, 16))
    assert set(column(unwrapped_df, "avg_prep_min")) == {-1430}
    wrapped_df = kpis.restaurant_prep(orders_df, restaurants_df, wrap_midnight=True)
    assert set(column(wrapped_df, "avg_prep_min")) == {10}


def test_order_without_conditions_counts_only_toward_peak_hour_and_vehicle_factors(
    spark,
):
    orders_df = table(spark, "fact_orders", [DEFAULT_ORDER | {"vehicle_type": "bike"}])
    factors_df = kpis.bottleneck_factors(orders_df, table(spark, "dim_conditions", []))
    assert column(factors_df, "factor") == ["Peak Hour: No", "Vehicle: bike"]


def test_festival_impact_computes_difference_from_rounded_means(spark):
    minutes_by_festival = {"No": [25] * 24 + [26], "Yes": [45] * 47 + [46] * 3}
    orders = [
        DEFAULT_ORDER | {"is_festival": is_festival, "delivery_minutes": value}
        for is_festival, values in minutes_by_festival.items()
        for value in values
    ]
    impact_df = kpis.festival_impact(table(spark, "fact_orders", orders))
    actual = collect_sorted_tuples(
        impact_df, "avg_delivery_min", "delivery_min_diff_vs_no_festival"
    )
    assert actual == [(25.0, None), (45.1, 20.1)]


def test_adhoc_query_matches_reference_engine(spark, awkward_dir):
    actual = queries.adhoc_warehouse_sql(spark, awkward_dir).toArrow()
    assert_same_table(actual, run_sql(queries.TABLE_USAGE_SQL, awkward_dir))
