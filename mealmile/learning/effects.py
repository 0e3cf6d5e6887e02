"""Additive models of delivery time: factor effects, and restaurant and courier effects.

Both are ridge regressions on indicator variables. Their normal equations consist of counts and
sums, so a single aggregation computes them exactly and the solver never reads order-level data.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.functions.delivery import DISTANCE_NAMES, distance_band
from mealmile.functions.nulls import all_not_null
from mealmile.learning.models import indicator
from mealmile.operators.graph import with_component
from mealmile.operators.joins import lookup_join
from mealmile.operators.linear import solve_symmetric
from mealmile.operators.star import aggregate_by_location_and_conditions
from mealmile.sources.storage import materialize
from mealmile.spatial.markets import PAIR_COLUMNS, build_restaurant_edges

FACT_FACTORS = ("vehicle_type", "is_festival", "multi_deliveries", "distance_band")
FACTORS = ("weather", "traffic", "city_type", *FACT_FACTORS)


def _split_indicator(feature_alias: str, value_alias: str) -> tuple[Column, Column]:
    parts = F.split("row", "=", 2)
    return F.get(parts, 0).alias(feature_alias), F.get(parts, 1).alias(value_alias)


def _fit_ridge(
    group_stats: DataFrame, terms: list[Column], penalty: float
) -> DataFrame:
    """Fit a ridge regression and return each indicator's `order_count` and `solution`.

    Each input row aggregates the orders that share all `terms` and a `block`: `orders` is their
    count and `total` is the sum of their targets. The `intercept` indicator is not penalised.
    """
    term_pairs = [
        F.struct(row.alias("row"), col.alias("col"))
        for row, col in combinations_with_replacement(terms, 2)
    ]
    on_diagonal = F.col("row") == F.col("col")
    ridge_term = F.when(
        on_diagonal & (F.col("row") != "intercept"), float(penalty)
    ).otherwise(0.0)
    normal_equations = materialize(
        group_stats.select("block", "orders", "total", F.inline(F.array(*term_pairs)))
        .groupBy("block", "row", "col")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("total").cast("double").alias("target"),
        )
        .withColumn("value", F.col("order_count") + ridge_term)
    )
    counts = normal_equations.filter(on_diagonal).select("row", "order_count")
    return solve_symmetric(normal_equations).join(counts, "row")


def with_fact_factors(fact_orders: DataFrame) -> DataFrame:
    """Return the orders with every `FACT_FACTORS` column present as a string."""
    return fact_orders.withColumns(
        {
            "distance_band": distance_band(F.col("distance_km"), DISTANCE_NAMES),
            "multi_deliveries": F.col("multi_deliveries").cast("string"),
        }
    )


def estimate_factor_effects(
    fact_orders: DataFrame,
    dim_location: DataFrame,
    dim_conditions: DataFrame,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate the minutes each level of `FACTORS` adds to the intercept, all else being equal."""
    timed_orders = with_fact_factors(
        fact_orders.filter(all_not_null("delivery_minutes"))
    )
    group_stats = aggregate_by_location_and_conditions(
        timed_orders, dim_location, dim_conditions, *FACT_FACTORS
    ).withColumns({"block": F.lit(0), "total": F.col("minutes")})
    terms = [
        indicator("intercept"),
        *(indicator(name, F.col(name)) for name in FACTORS),
    ]
    coefficients = materialize(
        _fit_ridge(group_stats, terms, penalty).select(
            *_split_indicator("factor", "factor_value"), "order_count", "solution"
        )
    )
    # At the optimum, each factor's effects have zero mean. Only the penalty enforces this, and it
    # is negligible next to a large table's counts, so move any rounding drift into the intercept.
    is_intercept = F.col("factor") == "intercept"
    drifts = (
        coefficients.filter(~is_intercept)
        .groupBy("factor")
        .agg(F.avg("solution").alias("drift"))
    )
    total_drift = drifts.agg(F.sum("drift")).scalar()
    effect = F.col("solution") + F.when(is_intercept, total_drift).otherwise(
        -F.col("drift")
    )
    return lookup_join(coefficients, drifts, ["factor"]).select(
        "factor", "factor_value", "order_count", effect.alias("effect_min")
    )


def estimate_entity_effects(orders: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate mean delivery minutes per courier and restaurant, each adjusted for the other."""
    mean, deviations = estimate_entity_deviations(orders, "delivery_minutes", penalty)
    return deviations.withColumn("adjusted_avg_min", F.col("deviation") + mean).drop(
        "deviation"
    )


def estimate_entity_deviations(
    orders: DataFrame, target_col: str, penalty: float = 10.0
) -> tuple[float, DataFrame]:
    """Return the mean of `target_col` and each courier's and restaurant's `deviation` from it.

    Only orders with both a courier and a restaurant are used. The penalty shrinks entities with
    few orders towards the mean. Markets (connected components) share no equations, so each is
    solved independently.
    """
    valid_orders = orders.filter(all_not_null(*PAIR_COLUMNS, target_col))
    pairs, edges = build_restaurant_edges(
        valid_orders.groupBy(*PAIR_COLUMNS).agg(
            F.count("*").alias("orders"), F.sum(target_col).alias("total")
        )
    )
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("orders"))).first()[0] or 0.0
    group_stats = with_component(pairs, "restaurant_id", edges).withColumns(
        {"block": F.col("component"), "total": F.col("total") - F.col("orders") * mean}
    )
    terms = [
        indicator(entity, F.col(f"{entity}_id")) for entity in ("courier", "restaurant")
    ]
    return mean, _fit_ridge(group_stats, terms, penalty).select(
        *_split_indicator("member_type", "member_id"),
        "order_count",
        F.col("solution").alias("deviation"),
    )
