"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mealmile import plain_sql
from mealmile.catalog import QUERIES
from mealmile.operators import graph, nearest
from tests.comparing import assert_matches_sql

SORTED_RESULTS = {
    "weekly_sla",
    "bottleneck_factors",
    "courier_ranking",
    "geo_hotspots",
    "restaurant_prep",
    "restaurant_prep_overnight",
    "festival_impact",
    "slowest_conditions",
    "category_value_counts",
    "drop_funnel",
    "preview_raw_rows",
    "rebuild_warehouse_from_raw",
    "stream_weekly_sla",
}

# Names of the SparkSession and data directory fixtures for each scenario.
SCENARIO_FIXTURES = {
    "typical": ("spark", "data_dir"),
    "awkward": ("spark", "awkward_dir"),
    "strained": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=SCENARIO_FIXTURES)
def comparisons(request):
    """Yield futures for a scenario's selected comparisons, run concurrently as each mostly waits."""
    spark, input_dir = map(request.getfixturevalue, SCENARIO_FIXTURES[request.param])
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, input_dir), name, input_dir, name in SORTED_RESULTS
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql.has_statement(name)]
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ["nearest_restaurant", "courier_markets"])
def test_query_matches_reference_sql_with_low_per_task_limits(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(nearest, "MAX_CANDIDATES", 6)
    monkeypatch.setattr(graph, "MAX_EDGES_PER_TASK", 20)
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.offset(1),
        lambda df: df.orderBy(df.week_start.desc()),
        lambda df: df.withColumn("sla_pct", df.sla_pct + 1e-6),
        lambda df: df.withColumn("total_orders", df.total_orders.cast("int")),
    ],
)
def test_comparison_detects_incorrect_result(spark, data_dir, damage):
    corrupted_df = damage(QUERIES["weekly_sla"](spark, data_dir))
    with pytest.raises(AssertionError):
        assert_matches_sql(corrupted_df, "weekly_sla", data_dir, ordered=True)
