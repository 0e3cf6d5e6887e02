"""Delay attribution: decompose each late order's predicted delivery time by cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.measures import is_on_time
from mealmile.functions.nulls import all_not_null
from mealmile.learning.effects import (
    FACTORS,
    estimate_factor_effects,
    estimate_entity_deviations,
    with_fact_factors,
)
from mealmile.operators.joins import lookup_join_all
from mealmile.sources.storage import materialize

# Causes that a delay can be attributed to.
CAUSES = ("distance", "traffic", "weather", "kitchen", "courier")

# Factors with their own contribution column; the rest are summed into `other_min`.
_CONTRIBUTION_COLUMNS = {
    "distance_band": "distance_min",
    "traffic": "traffic_min",
    "weather": "weather_min",
}


def explain_late_orders(
    fact_orders: DataFrame, dim_location: DataFrame, dim_conditions: DataFrame
) -> DataFrame:
    """Decompose each late order's predicted minutes into a baseline and per-cause contributions.

    Factor effects are fitted first, then restaurant and courier effects on the residuals. The model
    is additive, so the baseline (an average order), the five `CAUSES` and `other_min` sum exactly
    to the prediction. `main_cause` is the largest of the five, or `none` if none is positive.
    The mean residual of orders with a known restaurant and courier is assigned to `other_min`.
    """
    orders = materialize(
        _compute_factor_contributions(fact_orders, dim_location, dim_conditions)
    )
    mean_residual, entity_effects = estimate_entity_deviations(orders, "residual")
    shared_offset = F.when(
        all_not_null("restaurant_id", "courier_id"), mean_residual
    ).otherwise(0.0)
    late_orders = orders.filter(~is_on_time()).withColumn(
        "other_min", F.col("other_min") + shared_offset
    )
    late_orders = _with_entity_contributions(late_orders, materialize(entity_effects))
    contribution_cols = [
        "baseline_min",
        *(f"{cause}_min" for cause in CAUSES),
        "other_min",
    ]
    max_contribution = F.greatest(*(f"{cause}_min" for cause in CAUSES))
    cause_candidates = [
        F.when(F.col(f"{cause}_min") == max_contribution, cause) for cause in CAUSES
    ]
    return late_orders.select(
        "order_id",
        F.col("delivery_minutes").alias("actual_min"),
        sum(map(F.col, contribution_cols)).alias("predicted_min"),
        *contribution_cols,
        F.coalesce(F.when(max_contribution <= 0, "none"), *cause_candidates).alias(
            "main_cause"
        ),
    )


def _compute_factor_contributions(
    fact_orders: DataFrame, dim_location: DataFrame, dim_conditions: DataFrame
) -> DataFrame:
    """Return each order with its mean-centred factor contributions and its `residual`."""
    effects = materialize(
        estimate_factor_effects(fact_orders, dim_location, dim_conditions)
    )
    weighted_mean = F.sum(F.col("effect_min") * F.col("order_count")) / F.sum(
        "order_count"
    )
    mean_effects = dict(effects.groupBy("factor").agg(weighted_mean).collect())

    def build_factor_lookup(factor):
        centered_effect = (F.col("effect_min") - mean_effects.get(factor, 0.0)).alias(
            f"{factor}_adds"
        )
        factor_levels = effects.filter(F.col("factor") == factor)
        return factor_levels.select(
            F.col("factor_value").alias(factor), centered_effect
        ), [factor]

    centered_effects = {factor: F.zeroifnull(f"{factor}_adds") for factor in FACTORS}
    contributions = {
        "baseline_min": F.lit(float(sum(mean_effects.values()))),
        **{
            output_col: centered_effects[factor]
            for factor, output_col in _CONTRIBUTION_COLUMNS.items()
        },
        "other_min": sum(
            centered_effects[factor]
            for factor in FACTORS
            if factor not in _CONTRIBUTION_COLUMNS
        ),
    }
    dimensions = [(dim_location, ["location_id"]), (dim_conditions, ["condition_id"])]
    enriched_orders = lookup_join_all(with_fact_factors(fact_orders), dimensions)
    passthrough_cols = (
        "order_id",
        "courier_id",
        "restaurant_id",
        "delivery_minutes",
        "is_on_time",
    )
    return (
        lookup_join_all(
            enriched_orders,
            [build_factor_lookup(factor) for factor in FACTORS],
            match_nulls=True,
        )
        .withColumns(contributions)
        .select(*passthrough_cols, *contributions)
        .withColumn(
            "residual", F.col("delivery_minutes") - sum(map(F.col, contributions))
        )
    )


def _with_entity_contributions(orders: DataFrame, effects: DataFrame) -> DataFrame:
    """Add `kitchen_min` and `courier_min`, defaulting to zero when there is no matching entity."""

    def build_entity_lookup(entity_type, output_col):
        join_key = f"{entity_type}_id"
        entity_id = (
            F.col("member_id")
            .try_cast(orders.schema[join_key].dataType)
            .alias(join_key)
        )
        entity_effects = effects.filter(F.col("member_type") == entity_type)
        return entity_effects.select(entity_id, F.col("deviation").alias(output_col)), [
            join_key
        ]

    lookups = [
        build_entity_lookup("restaurant", "kitchen_min"),
        build_entity_lookup("courier", "courier_min"),
    ]
    return lookup_join_all(orders, lookups).fillna(0.0, ["kitchen_min", "courier_min"])
