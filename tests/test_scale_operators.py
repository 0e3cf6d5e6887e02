"""Test the distributed operators against brute-force results, with large-data paths enabled."""

import math
import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealmile.operators import graph, joins, linear, nearest, ordering, stages
from mealmile.sources.storage import materialize
from tests.building import column, create_df, collect_sorted_tuples


@pytest.fixture
def skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, None, "a", "b", "c"]
    return [
        (position, rng.choice(keys), rng.choice([None] * 30 + [1, 5]))
        for position in range(900)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_join_matches_unsalted_join(
    strained_spark, skewed_rows, how, match_nulls
):
    df = create_df(strained_spark, "place int, key string, value int", *skewed_rows)
    lookup_rows = [("hot", 1), ("a", 2), (None, 3), ("z", 4)]
    lookup_df = create_df(strained_spark, "key string, label int", *lookup_rows)
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    actual_df = joins.lookup_join(df, lookup_df, ["key"], how, match_nulls)
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_salting_splits_hot_key_and_replicates_only_its_lookup_row(strained_spark):
    df = strained_spark.range(6_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    salted_df, replicated_df = joins.salt_hot_keys(
        df, strained_spark.range(6_000).toDF("key"), ["key"]
    )
    assert max(column(salted_df.groupBy("key", joins.SALT).count(), "count")) < 600
    assert collect_sorted_tuples(
        replicated_df.groupBy("key").count().filter("count > 1"), "key"
    ) == [(0,)]


def test_precomputed_key_shares_spread_hot_key_across_partitions(strained_spark):
    df = strained_spark.range(600).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    key_shares_df = df.groupBy("key").agg((F.count("*") / 600).alias(joins.KEY_SHARE))
    lookup_df = strained_spark.range(600).selectExpr("id AS key", "-id AS label")
    actual_df = joins.lookup_join_all(
        df, [(lookup_df, ["key"])], key_shares=[key_shares_df]
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df.join(lookup_df, "key")
    )
    partition_counts_df = (
        actual_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert collect_sorted_tuples(partition_counts_df.filter("count > 1"), "key") == [
        (0,)
    ]


def test_is_small_respects_broadcast_threshold(spark, strained_spark):
    assert stages.is_small(spark.range(10))
    assert not stages.is_small(spark.range(10**9))
    assert not stages.is_small(strained_spark.range(10))


def test_row_numbers_and_running_totals_span_partitions(strained_spark, skewed_rows):
    df = create_df(
        strained_spark, "place int, key string, value int", *skewed_rows
    ).repartition(5)
    numbered_df = ordering.number_rows(df, [F.desc("place")], "number", after=100)
    assert column(numbered_df.orderBy("place"), "number") == list(range(1000, 100, -1))
    totals_df = ordering.running_totals(df, ["place"], {"total": F.col("value")})
    expected = accumulate(value or 0 for _, _, value in skewed_rows)
    assert column(totals_df.orderBy("place"), "total") == list(expected)


def test_forward_fill_spans_partitions_within_each_key(strained_spark, skewed_rows):
    sparse_rows = [
        (position, key, value if position < 200 else None)
        for position, key, value in skewed_rows
    ]
    df = create_df(strained_spark, "place int, key string, value int", *sparse_rows)
    last_value_by_key, expected = {}, []
    for _, key, value in sparse_rows:
        if key is not None and value is not None:
            last_value_by_key[key] = value
        expected.append(last_value_by_key.get(key))
    filled_df = ordering.fill_forward(df, "key", ["place"], {"filled": "value"})
    assert column(filled_df.orderBy("place"), "filled") == expected


@pytest.mark.parametrize("max_edges_per_task", [20, 10_000])
def test_connected_components_handles_long_chain_star_and_pairs(
    strained_spark, max_edges_per_task
):
    nodes = random.Random(5).sample(range(-(2**61), 2**61), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    pair_nodes = nodes[600:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    components_df = graph.connected_components(
        create_df(strained_spark, "src long, dst long", *edges), max_edges_per_task
    )
    actual = column(
        components_df.groupBy("component").agg(F.collect_list("node").alias("nodes")),
        "nodes",
    )
    assert sorted(map(sorted, actual)) == sorted(map(sorted, [chain, star, *pairs]))


@pytest.mark.parametrize("max_entries_per_task", [4, 1_000])
def test_solve_symmetric_matches_numpy_in_single_task_and_distributed_modes(
    spark, max_entries_per_task
):
    rng = np.random.default_rng(6)
    rows = []
    expected = {}
    for block, size in enumerate([1, 2, 5]):
        design = rng.normal(size=(9, size))
        matrix, target = design.T @ design + np.eye(size), rng.normal(size=size)
        names = [f"{block}-{index}" for index in range(size)]
        expected |= zip(names, np.linalg.solve(matrix, target))
        rows += [
            (block, names[i], names[j], matrix[i, j], target[i])
            for i, j in zip(*np.triu_indices(size))
        ]
    schema = "block int, row string, col string, value double, target double"
    equations_df = create_df(spark, schema, *rows)
    solution_df = linear.solve_symmetric(
        equations_df, max_entries_per_task=max_entries_per_task
    )
    assert dict(solution_df.collect()) == pytest.approx(expected, abs=1e-7)


def great_circle_km(origin, destination):
    sin_half_dlat, sin_half_dlng = (
        math.sin(math.radians(a - b) / 2) for a, b in zip(origin, destination)
    )
    cos_lat_product = math.cos(math.radians(origin[0])) * math.cos(
        math.radians(destination[0])
    )
    return (
        2
        * 6371
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlng**2))
    )


@pytest.mark.parametrize("max_candidates", [25, 10_000])
def test_nearest_site_handles_dense_clusters_poles_and_antimeridian(
    spark, max_candidates
):
    rng = random.Random(7)

    def sample_point_near(lat, lng, max_offset_microdeg):
        dlat, dlng = (
            Decimal(rng.randint(-max_offset_microdeg, max_offset_microdeg)) / 10**6
            for _ in range(2)
        )
        return Decimal(lat) + dlat, (Decimal(lng) + dlng + 540) % 360 - 180

    centers = [("12.3", "76.6"), ("-40", "180"), ("89.9", "0")]
    sites = [
        sample_point_near(*rng.choice(centers), rng.choice([300, 40_000]))
        for _ in range(400)
    ]
    points = [
        sample_point_near(*rng.choice(centers), rng.choice([300, 90_000]))
        for _ in range(500)
    ]
    points += sites[:5]
    equidistant_sites = [(Decimal(50), Decimal("8.01")), (Decimal(50), Decimal("7.99"))]
    sites += equidistant_sites + sites[:5]
    points += [(Decimal(50), Decimal(8))] * 300
    ddl = "{} long, lat decimal(10,6), lng decimal(10,6)"
    actual = nearest.nearest_site(
        create_df(
            spark, ddl.format("point"), *((n, *point) for n, point in enumerate(points))
        ),
        create_df(
            spark, ddl.format("site_id"), *((n, *site) for n, site in enumerate(sites))
        ),
        reach_km=5,
        max_candidates=max_candidates,
    ).collect()
    assert sorted(row.point for row in actual) == list(range(len(points)))
    for row in actual:
        point = points[row.point]
        km, site_id = min(
            (great_circle_km(point, site), n) for n, site in enumerate(sites)
        )
        expected = (site_id, pytest.approx(km, abs=1e-9)) if km <= 5 else (None, None)
        assert (row.site_id, row.km) == expected


def test_nearest_site_does_not_treat_nanometre_difference_as_tie(spark):
    ddl = "{} long, lat decimal(10,6), lng decimal(10,6)"
    offset = Decimal("0.0001")
    lat, lng = Decimal("0.001"), Decimal(0)
    sites_df = create_df(
        spark, ddl.format("site_id"), (1, lat + offset, lng), (2, lat, lng + offset)
    )
    points_df = create_df(spark, ddl.format("point"), (0, lat, lng))
    assert column(nearest.nearest_site(points_df, sites_df, reach_km=5), "site_id") == [
        2
    ]
