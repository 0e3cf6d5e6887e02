"""Validate models using dense reference solutions, invariants and holdout accuracy."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mealmile import plain_sql
from mealmile.learning import (
    demand,
    effects,
    explanations,
    queries,
    traffic,
    zones,
)
from mealmile.operators import linear
from mealmile.sources.tables import read_star_schema, read_table
from tests.building import column, read_stored_table, table
from tests.comparing import run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def described_orders(folder):
    orders = run_sql(plain_sql.statement("described_orders"), folder)
    return orders.to_pandas(integer_object_nulls=True, date_as_object=False)


def split_by_date(folder):
    orders = described_orders(folder).dropna(subset="order_date")
    is_test = orders.order_date > orders.order_date.max() - pd.Timedelta(days=14)
    return orders[~is_test], orders[is_test]


def fit_reference_ridge(terms_per_order, targets, penalty):
    """Return each term's ridge coefficient and order count, using OLS on the augmented design matrix."""
    terms = list(
        dict.fromkeys(term for order_terms in terms_per_order for term in order_terms)
    )
    design = np.array(
        [
            [term in order_terms for term in terms]
            for order_terms in map(set, terms_per_order)
        ],
        float,
    )
    penalty_matrix = np.diag(
        [0 if feature == "intercept" else penalty**0.5 for feature, _ in terms]
    )
    augmented_system = np.vstack([design, penalty_matrix]), np.append(
        targets, np.zeros(len(terms))
    )
    return dict(zip(terms, np.linalg.lstsq(*augmented_system)[0])), dict(
        zip(terms, design.sum(axis=0))
    )


def build_feature_terms(orders):
    orders["distance_band"] = orders.band.map(
        {1: "short", 2: "medium", 3: "long", 4: "very long"}
    )
    orders["multi_deliveries"] = [
        None if n is None else str(n) for n in orders.multi_deliveries
    ]
    rows = orders[list(effects.FACTORS)].to_dict("records")
    return [[("intercept", None), *row.items()] for row in rows]


def test_feature_effects_match_dense_solution(spark, folder):
    orders = described_orders(folder).dropna(subset="delivery_minutes")
    terms = build_feature_terms(orders)
    expected, counts = fit_reference_ridge(
        terms, orders.delivery_minutes.astype(float), penalty=1
    )
    actual = queries.delivery_time_drivers(spark, folder).collect()
    assert {row[:2]: row.effect_min for row in actual} == pytest.approx(
        expected, abs=1e-6
    )
    assert {row[:2]: row.order_count for row in actual} == counts


def test_courier_and_restaurant_effects_match_dense_solution(strained_spark, folder):
    required_columns = ["courier_id", "restaurant_id", "delivery_minutes"]
    orders = described_orders(folder).dropna(subset=required_columns)
    minutes = orders.delivery_minutes.astype(float)
    terms = [
        [("courier", courier), ("restaurant", str(restaurant))]
        for courier, restaurant in zip(orders.courier_id, orders.restaurant_id)
    ]
    expected, counts = fit_reference_ridge(terms, minutes - minutes.mean(), penalty=10)
    actual = queries.courier_restaurant_effects(strained_spark, folder).collect()
    actual_effects = {row[:2]: row.adjusted_avg_min - minutes.mean() for row in actual}
    assert actual_effects == pytest.approx(expected, abs=1e-7)
    assert {row[:2]: row.order_count for row in actual} == counts


def test_effects_are_unchanged_when_market_exceeds_task_size_limit(
    spark, awkward_dir, monkeypatch
):
    def fit_effects():
        rows = queries.courier_restaurant_effects(spark, awkward_dir).collect()
        return {row[:3]: row.adjusted_avg_min for row in rows}

    expected = fit_effects()
    monkeypatch.setattr(linear, "MAX_ENTRIES_PER_TASK", 10)
    assert fit_effects() == pytest.approx(expected, abs=1e-7)


def test_explanation_contributions_match_dense_solution(spark, awkward_dir):
    orders = (
        described_orders(awkward_dir)
        .dropna(subset="delivery_minutes")
        .set_index("order_id")
    )
    terms = build_feature_terms(orders)
    minutes = orders.delivery_minutes.astype(float)
    coefficients, _ = fit_reference_ridge(terms, minutes, penalty=1)
    term_effects = pd.DataFrame(
        [
            {term[0]: coefficients[term] for term in order_terms}
            for order_terms in terms
        ],
        orders.index,
    )
    has_both_ids = orders.courier_id.notna() & orders.restaurant_id.notna()
    residuals = (minutes - term_effects.sum(axis=1))[has_both_ids]
    entity_ids = orders.loc[residuals.index, ["courier_id", "restaurant_id"]].to_dict(
        "records"
    )
    entity_effects, _ = fit_reference_ridge(
        [row.items() for row in entity_ids], residuals - residuals.mean(), 10
    )
    assert len(residuals) < len(orders)

    contributions = (term_effects - term_effects.mean()).rename(
        columns={"distance_band": "distance"}
    )
    named_contributions = contributions[["distance", "traffic", "weather"]]
    expected = named_contributions.assign(
        baseline=minutes.mean(),
        kitchen=[
            entity_effects.get(("restaurant_id", key), 0)
            for key in orders.restaurant_id
        ],
        courier=[
            entity_effects.get(("courier_id", key), 0) for key in orders.courier_id
        ],
        other=contributions.sum(axis=1)
        - named_contributions.sum(axis=1)
        + residuals.mean() * has_both_ids,
    ).add_suffix("_min")
    actual = (
        queries.explain_late_orders(spark, awkward_dir).toPandas().set_index("order_id")
    )
    actual = actual.dropna(subset="actual_min")
    assert np.allclose(actual[expected.columns], expected.loc[actual.index], atol=1e-6)


def test_mean_residual_of_known_couriers_is_not_double_counted(spark):
    templates = [
        {"delivery_minutes": 20, "is_on_time": 1},
        {"delivery_minutes": 40, "courier_id": "c"},
    ]
    orders_df = table(
        spark,
        "fact_orders",
        [template | {"restaurant_id": 1} for template in templates * 200],
    )
    dimensions = (table(spark, name, []) for name in ("dim_location", "dim_conditions"))
    late_order = explanations.explain_late_orders(orders_df, *dimensions).first()
    assert (
        late_order.predicted_min,
        late_order.kitchen_min,
        late_order.courier_min,
    ) == pytest.approx((40, 0, 0))


def test_contributions_sum_to_prediction_and_outperform_mean_baseline(spark, data_dir):
    orders = described_orders(data_dir)
    explained = queries.explain_late_orders(spark, data_dir).toPandas()
    assert sorted(explained.order_id) == sorted(orders.order_id[orders.hit == 0])
    contributions = explained.loc[:, "baseline_min":"other_min"]
    assert contributions.sum(axis=1, skipna=False).to_numpy() == pytest.approx(
        explained.predicted_min
    )
    assert explained.baseline_min[0] == pytest.approx(
        orders.delivery_minutes.dropna().mean()
    )
    errors = (
        explained[["predicted_min", "baseline_min"]]
        .sub(explained.actual_min, axis=0)
        .abs()
    )
    assert errors.predicted_min.mean() < 0.7 * errors.baseline_min.mean()


def test_explanations_identify_injected_cause(spark):
    causes = {
        "courier": {"courier_id": "slow"},
        "kitchen": {"restaurant_id": 99},
        "traffic": {"condition_id": 2},
        "weather": {"condition_id": 3},
        "distance": {"distance_km": Decimal(15)},
    }
    orders = [
        {"order_id": f"{cause}-{n}", "courier_id": f"c{n % 7}", "restaurant_id": n % 5}
        | {
            "condition_id": 1,
            "distance_km": Decimal(1),
            "delivery_minutes": 20,
            "is_on_time": 1,
        }
        | (
            causes[cause] | {"delivery_minutes": 45, "is_on_time": 0}
            if cause in causes
            else {}
        )
        for cause in [*causes, "fine", "good", "quick"]
        for n in range(70)
    ]
    conditions = [
        {"condition_id": 1, "weather": "Sunny", "traffic": "Low"},
        {"condition_id": 2, "weather": "Sunny", "traffic": "Jam"},
        {"condition_id": 3, "weather": "Fog", "traffic": "Low"},
    ]
    explained = explanations.explain_late_orders(
        table(spark, "fact_orders", orders),
        table(spark, "dim_location", []),
        table(spark, "dim_conditions", conditions),
    ).collect()
    assert len(explained) == 350
    assert all(order.order_id.startswith(order.main_cause) for order in explained)


def test_zone_clusters_are_compact_and_converged(spark, folder, output_dir):
    orders = described_orders(folder).dropna(subset=["delivery_lat", "delivery_lng"])
    assignments = (
        queries.delivery_zones(spark, folder, output_dir).toPandas().merge(orders)
    )
    assert len(assignments) == len(orders)
    points = assignments[["delivery_lat", "delivery_lng"]].astype(float)
    assigned_centers = assignments[["center_lat", "center_lng"]].to_numpy()
    stored_centers = (
        read_stored_table(spark, output_dir, "zone_centers")
        .orderBy("center_lat", "center_lng")
        .toPandas()
    )
    assert (
        list(stored_centers.zone_no)
        == sorted(set(assignments.zone_no))
        == list(range(1, 21))
    )
    centers = stored_centers[["center_lat", "center_lng"]].to_numpy()
    assert (centers[assignments.zone_no - 1] == assigned_centers).all()
    distances = np.linalg.norm(points - assigned_centers, axis=1)
    distance_matrix = np.linalg.norm(points.to_numpy()[:, None] - centers, axis=2)
    assert (distances <= distance_matrix.min(axis=1) + 1e-9).all()
    assert (
        np.linalg.norm(
            points.groupby(assignments.zone_no).mean() - centers, axis=1
        ).max()
        <= 0.01
    )
    assert (distances**2).sum() <= ((points - points.mean()) ** 2).to_numpy().sum() / 4


@pytest.mark.parametrize("positions, expected_zones", [(1, 1), (3, 3), (40, 6)])
def test_zone_count_for_closely_spaced_points(
    spark, output_dir, positions, expected_zones
):
    latitudes = [Decimal(n % positions) / 10**6 for n in range(120)]
    orders = [
        {"delivery_lat": lat, "delivery_lng": Decimal("77.1")} for lat in latitudes
    ]
    assignments_df = zones.assign_delivery_zones(
        table(spark, "fact_orders", orders), output_dir, zone_count=6
    )
    assert set(column(assignments_df, "zone_no")) == set(range(1, expected_zones + 1))


def test_traffic_imputation_outperforms_majority_class_baseline(
    spark, data_dir, output_dir
):
    holdout = (
        queries.impute_traffic_learned(spark, data_dir, output_dir).toPandas().dropna()
    )
    accuracy = (holdout.observed_traffic == holdout.predicted_traffic).mean()
    assert accuracy >= holdout.observed_traffic.value_counts(normalize=True).max() + 0.2
    assert read_stored_table(
        spark, output_dir, "test_report"
    ).first().accuracy == pytest.approx(accuracy)


def test_traffic_imputation_covers_missing_values_and_holdout_week_without_leakage(
    spark, data_dir, output_dir
):
    statement = f"""
        SELECT src_seq, received_at::DATE > max(received_at::DATE) OVER () - 7 AS is_recent,
               coalesce(road_traffic_density IN {tuple(traffic.TRAFFIC_LEVELS)}, false) AS seen
        FROM ({plain_sql.statement("stripped_records")})
    """
    rows = run_sql(statement, data_dir).to_pandas()
    raw_df = read_table(spark, data_dir, "deliveries_raw")
    is_recent = F.col("src_seq").isin(rows.src_seq[rows.is_recent].tolist())
    perturbed_traffic = F.when(is_recent, "Jam").otherwise(
        F.col("road_traffic_density")
    )
    original_predictions, perturbed_predictions = (
        dict(
            traffic.impute_traffic(input_df, output_dir)
            .drop("observed_traffic")
            .collect()
        )
        for input_df in (
            raw_df,
            raw_df.withColumn("road_traffic_density", perturbed_traffic),
        )
    )
    assert perturbed_predictions == original_predictions
    assert sorted(original_predictions) == sorted(
        rows.src_seq[rows.is_recent | ~rows.seen]
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, data_dir):
    group_columns = ["location_id", "order_date", "order_hour"]
    counts = described_orders(data_dir).groupby(group_columns).size()
    forecast = queries.forecast_hourly_orders(spark, data_dir).toPandas()
    assert len(forecast.drop_duplicates(group_columns)) == len(forecast) == 3 * 7 * 24

    def get_counts(lag_days):
        dates = pd.to_datetime(forecast.order_date) - pd.Timedelta(days=lag_days)
        keys = zip(forecast.location_id, dates, forecast.order_hour)
        return np.array([counts.get(key, 0) for key in keys])

    assert (forecast.actual_orders == get_counts(0)).all()
    assert (
        abs(forecast.forecast_orders - get_counts(0)).mean()
        <= abs(get_counts(7) - get_counts(0)).mean()
    )


def test_forecast_has_no_leakage_from_holdout_week(spark, data_dir):
    facts_df, dates_df = (
        read_table(spark, data_dir, name) for name in ("fact_orders", "dim_date")
    )
    last_week_df = dates_df.orderBy(F.desc("order_date")).limit(7)
    perturbed_df = facts_df.unionByName(
        facts_df.join(last_week_df, "date_id", "left_semi")
    )
    original_forecast, perturbed_forecast = (
        sorted(
            column(demand.forecast_hourly_orders(input_df, dates_df), "forecast_orders")
        )
        for input_df in (facts_df, perturbed_df)
    )
    assert perturbed_forecast == pytest.approx(original_forecast)


@pytest.mark.parametrize(
    "query, is_valid",
    [
        (queries.forecast_hourly_orders, "forecast_orders BETWEEN 0 AND 1e9"),
        (
            queries.impute_traffic_learned,
            f"predicted_traffic IN {tuple(traffic.TRAFFIC_LEVELS)}",
        ),
    ],
)
def test_predictions_are_valid_for_edge_case_data(
    spark, awkward_dir, empty_dir, query, is_valid
):
    assert set(
        column(query(spark, awkward_dir).selectExpr(f"{is_valid} AS ok"), "ok")
    ) == {True}
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("level", ["Low", "High"])
def test_traffic_imputation_with_single_class_predicts_that_class(
    spark, output_dir, level
):
    labeled_row = {
        "src_seq": 1,
        "received_at": datetime(2025, 1, 1),
        "road_traffic_density": level,
    }
    unlabeled_row = {"src_seq": 2, "received_at": datetime(2025, 2, 1)}
    imputed_df = traffic.impute_traffic(
        table(spark, "deliveries_raw", [labeled_row, unlabeled_row]), output_dir
    )
    assert column(imputed_df, "predicted_traffic") == [level]


@pytest.mark.parametrize(
    "query",
    [
        queries.delivery_time_drivers,
        queries.courier_restaurant_effects,
        queries.explain_late_orders,
        queries.delivery_zones,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
