"""Root cause analysis of late orders: contributing factors, segments and delay attribution."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.measures import (
    late_orders,
    mean_minutes,
    rollup_aggregates,
    is_on_time,
)
from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import exact_product
from mealmile.operators.features import add_distance_bucket, add_prep_seconds
from mealmile.operators.stages import add_optimizer_barrier
from mealmile.operators.star import aggregate_by_location_and_conditions
from mealmile.operators.statistics import exact_quantiles
from mealmile.quality.profiling import aggregate_per_column
from mealmile.sources.storage import materialize

SEGMENT_FACTORS = (
    "city_type",
    "weather",
    "traffic",
    "vehicle_type",
    "is_festival",
    "multi_deliveries",
)
VARIANCE_FACTORS = (*SEGMENT_FACTORS, "is_peak_hour")


def factor_variance_explained(
    fact_orders: DataFrame, dim_location: DataFrame, dim_conditions: DataFrame
) -> DataFrame:
    """Compute the share of delivery time variance explained by each factor's group means."""
    timed_orders = fact_orders.filter(all_not_null("delivery_minutes"))
    keys = [
        "delivery_minutes",
        *(name for name in VARIANCE_FACTORS if name in fact_orders.columns),
    ]
    totals = materialize(
        aggregate_by_location_and_conditions(
            timed_orders, dim_location, dim_conditions, *keys
        )
    )
    overall_mean = totals.agg(*rollup_aggregates()).select(mean_minutes()).first()[0]
    squared_deviations = (
        F.col("timed") * (F.col("delivery_minutes") - F.lit(overall_mean)) ** 2
    )
    variance = totals.agg(F.sum(squared_deviations) / F.sum("timed")).first()[0]
    group_stats = (
        totals.withColumns(
            {name: F.col(name).cast("string") for name in VARIANCE_FACTORS}
        )
        .unpivot(["timed", "minutes"], list(VARIANCE_FACTORS), "factor", "value")
        .groupBy("factor", "value")
        .agg(F.sum("timed").alias("timed"), F.sum("minutes").alias("minutes"))
        .withColumn("mean", mean_minutes())
        .withColumn(
            "squares", F.col("timed") * (F.col("mean") - F.lit(overall_mean)) ** 2
        )
    )

    def build_aggregates(factor):
        def factor_col(column):
            return F.when(F.col("factor") == factor, F.col(column))

        total_sum_of_squares = F.sum(factor_col("timed")) * F.lit(variance).cast(
            "double"
        )
        return {
            "group_count": F.count(factor_col("mean")),
            "variance_share": F.try_divide(
                F.sum(factor_col("squares")), total_sum_of_squares
            ),
            "fastest_avg_min": F.min(factor_col("mean")),
            "slowest_avg_min": F.max(factor_col("mean")),
        }

    return aggregate_per_column(
        group_stats, VARIANCE_FACTORS, build_aggregates
    ).withColumnRenamed("column_name", "factor")


def late_segments(
    fact_orders: DataFrame,
    dim_location: DataFrame,
    dim_conditions: DataFrame,
    max_factors: int = 3,
    min_orders: int = 20,
    min_share_per_mille: int = 5,
    min_lift_pct: int = 150,
) -> DataFrame:
    """Find factor combinations that meet the minimum order volume and late-rate lift.

    A null factor in the output matches any value. All combinations are computed with grouping
    sets over pre-aggregated totals, and ratios are compared as exact fractions.
    """
    fact_factors = [name for name in SEGMENT_FACTORS if name in fact_orders.columns]
    totals = materialize(
        aggregate_by_location_and_conditions(
            fact_orders, dim_location, dim_conditions, *fact_factors
        )
    )
    grouping_sets = [
        factors
        for size in range(1, max_factors + 1)
        for factors in combinations(SEGMENT_FACTORS, size)
    ]
    has_null_key = F.greatest(
        *((F.grouping(name) == 0) & F.isnull(name) for name in SEGMENT_FACTORS)
    )
    segments = totals.groupingSets(grouping_sets, *SEGMENT_FACTORS).agg(
        has_null_key.alias("fixes_a_null"), *rollup_aggregates()
    )
    total_orders, total_late = (
        F.lit(total).cast("long")
        for total in totals.agg(F.sum("orders"), F.sum(late_orders())).first()
    )
    order_count = F.col("orders")
    late_count = late_orders()
    meets_thresholds = (
        (order_count >= min_orders)
        & (order_count * 1000 >= total_orders * min_share_per_mille)
        & (late_count > 0)
        & (
            exact_product(late_count * 100, total_orders)
            >= exact_product(total_late * min_lift_pct, order_count)
        )
    )
    return segments.filter(~F.col("fixes_a_null") & meets_thresholds).select(
        *SEGMENT_FACTORS,
        order_count.alias("order_count"),
        late_count.alias("late_orders"),
        F.try_divide(
            late_count / order_count, F.try_divide(total_late, total_orders)
        ).alias("lift"),
    )


def attribute_late_orders(fact_orders: DataFrame) -> DataFrame:
    """Attribute each late order to prep or ride time, whichever exceeds its median by more.

    The prep median is computed over all orders and the ride median per distance bucket.
    """
    leg_durations = F.create_map(
        F.lit("prep"), "prep_seconds", "distance_bucket", "ride_seconds"
    )
    counts = (
        _with_prep_and_ride_seconds(fact_orders)
        .select(F.explode(leg_durations).alias("leg", "seconds"))
        .groupBy("leg", "seconds")
        .agg(F.count("*").alias("row_count"))
    )
    medians = exact_quantiles(materialize(counts), ["leg"], "seconds", {"median": 0.5})
    median_by_leg = dict(medians.select("leg", "median").collect())
    ride_median = F.coalesce(
        *(
            F.when(F.col("distance_bucket") == leg, median)
            for leg, median in median_by_leg.items()
        ),
        F.lit(None).cast("double"),
    )
    prep_excess = F.col("prep_excess")
    ride_excess = F.col("ride_excess")
    attribution = (
        F.when(F.greatest(prep_excess, ride_excess) <= 0, "neither")
        .when(prep_excess > ride_excess, "restaurant")
        .otherwise("courier")
    )
    late_df = _with_prep_and_ride_seconds(fact_orders.filter(~is_on_time())).select(
        "order_id",
        "prep_seconds",
        "ride_seconds",
        (F.col("prep_seconds") - F.lit(median_by_leg.get("prep")).cast("double")).alias(
            "prep_excess"
        ),
        (F.col("ride_seconds") - ride_median).alias("ride_excess"),
    )
    return late_df.withColumn("blame", attribution)


def _with_prep_and_ride_seconds(fact_orders: DataFrame) -> DataFrame:
    """Add `prep_seconds` and `ride_seconds`, dropping orders where either is null."""
    prep_seconds = F.col("prep_seconds").cast("long")
    orders = add_prep_seconds(
        add_distance_bucket(fact_orders), wrap_midnight=True
    ).withColumns(
        {
            "prep_seconds": prep_seconds,
            "ride_seconds": F.col("delivery_minutes").cast("long") * 60 - prep_seconds,
        }
    )
    return add_optimizer_barrier(orders, "timed").filter(all_not_null("ride_seconds"))
