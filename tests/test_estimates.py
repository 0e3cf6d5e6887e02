"""Validate sketch-based estimates and stratified samples against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from mealmile import plain_sql
from mealmile.catalog import QUERIES
from mealmile.learning.sampling import stratified_sample
from mealmile.quality import sketches
from mealmile.sources.tables import read_table
from tests.building import collect_sorted_tuples
from tests.comparing import run_sql


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def load_normalized_records(folder):
    records = run_sql(plain_sql.statement("stripped_records"), folder).to_pandas()
    return records.mask(records == "NaN")


def test_column_cardinality_is_within_tolerance(spark, folder):
    records = load_normalized_records(folder)
    estimates = QUERIES["approx_column_cardinality"](spark, folder).collect()
    assert len(estimates) == 20
    for name, value_count, approx_distinct in estimates:
        assert value_count == records[name].count()
        assert approx_distinct == approx_count(records[name].nunique())


def test_column_cardinality_when_input_exceeds_sketch_size(spark):
    df = spark.range(300_000).selectExpr("id", "string(id % 50000) AS text")
    estimates = collect_sorted_tuples(
        sketches.column_cardinality(df), "column_name", "approx_distinct"
    )
    assert estimates == [("id", approx_count(300_000)), ("text", approx_count(50_000))]


def test_frequent_couriers_are_within_error_bounds(spark, folder):
    records = load_normalized_records(folder)
    counts = Counter(records.delivery_person_id.dropna())
    total = counts.total()
    estimates = QUERIES["approx_frequent_couriers"](spark, folder).collect()
    required_ids = {
        courier_id for courier_id, count in counts.items() if count >= total / 100
    }
    assert {row.courier_id for row in estimates} >= required_ids
    for courier_id, approx_rows, total_rows in estimates:
        assert total_rows == total and counts[courier_id] >= total / 200
        assert abs(approx_rows - counts[courier_id]) <= total / 400


def test_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(400_000).selectExpr(
        "string(CASE WHEN id % 100 = 1 THEN -1 WHEN id % 250 = 2 THEN -2 ELSE id END) AS value"
    )
    estimates = collect_sorted_tuples(sketches.frequent_values(df, "value"))
    assert estimates == [("-1", pytest.approx(4_000, abs=1_000), 400_000)]


def test_percentiles_are_observed_values_within_rank_error(spark, folder):
    orders = read_table(spark, folder, "orders_cleaned").toPandas()
    estimates = QUERIES["approx_measure_percentiles"](spark, folder).collect()
    assert len(estimates) == orders.city_type.nunique() * 2 * 3
    for city_type, measure, percentile, count, estimate in estimates:
        values = orders[measure][
            (orders.city_type == city_type) & np.isfinite(orders[measure])
        ]
        assert count == len(values) and estimate in set(values)
        assert (values < estimate).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.002) * count - 1


def test_percentiles_when_input_exceeds_sketch_size(spark):
    count = 1_000_003
    columns = ("'Urban' AS city_type", f"double(id * 7919 % {count}) AS rank")
    shuffled_df = spark.range(count).selectExpr(*columns)
    estimates = sketches.measure_percentiles(shuffled_df, ["rank"]).collect()
    assert [row.value_count for row in estimates] == [count] * 3
    for row in estimates:
        assert row.approx_value / count == pytest.approx(row.pct_level / 100, abs=0.001)


def test_active_couriers_and_restaurants_are_counted_once_per_period(spark, folder):
    exact_counts = run_sql(
        """SELECT period, date_trunc(period, order_date)::DATE AS start, count(*) AS orders,
                  count(DISTINCT courier_id) AS couriers, count(DISTINCT restaurant_id) AS kitchens
           FROM fact_orders JOIN dim_date USING (date_id),
                unnest(['day', 'week', 'month']) p(period)
           WHERE order_date IS NOT NULL GROUP BY ALL""",
        folder,
    )
    expected = {
        (period, start): (orders, approx_count(couriers), approx_count(restaurants))
        for period, start, orders, couriers, restaurants in map(
            dict.values, exact_counts.to_pylist()
        )
    }
    estimates = QUERIES["approx_active_couriers"](spark, folder).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_sample_covers_all_strata_and_weights_sum_to_population_size(spark, folder):
    orders = read_table(spark, folder, "fact_orders").collect()
    stratum_sizes = Counter((order.location_id, order.condition_id) for order in orders)
    sample = QUERIES["stratified_order_sample"](spark, folder).collect()
    expected_draws = {
        (*stratum, n + 1)
        for stratum, size in stratum_sizes.items()
        for n in range(min(size, 50))
    }
    assert {row[:3] for row in sample} == expected_draws
    assert len({row.order_id for row in sample}) == len(sample) == len(expected_draws)
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(orders))
    estimated_on_time = sum(row.sample_weight for row in sample if row.is_on_time == 1)
    error_margin = 2 * math.hypot(*(row.sample_weight for row in sample))
    assert (
        abs(estimated_on_time - sum(order.is_on_time == 1 for order in orders))
        <= error_margin
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def draw_sample(num_partitions, seed):
        df = (
            spark.range(1_000)
            .selectExpr("id", "id % 3 AS stratum")
            .repartition(num_partitions)
        )
        return collect_sorted_tuples(
            stratified_sample(df, ["stratum"], "id", size=5, seed=seed)
        )

    assert draw_sample(1, seed=0) == draw_sample(7, seed=0) != draw_sample(7, seed=1)
