"""Approximate statistics from fixed-size sketches, for exports too large to count or sort exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import is_finite

# 2^14 registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION = 14

# Per-partition sketches are first merged into this many groups, so no single task reads them all.
MERGE_GROUPS = 256

# Counters per frequent-items sketch; the count error is well under 0.1% of the total row count.
MAX_TRACKED_ITEMS = 4_000

# KLL quantile sketch size; gives a maximum rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8_000


def by_merge_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and partition ID modulo `MERGE_GROUPS`, for a two-stage aggregation."""
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group", *keys
    )


def hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the non-null values of `columns` with 64-bit hashes, regardless of data type."""
    return df.withColumns(
        {name: F.when(all_not_null(name), F.xxhash64(name)) for name in columns}
    )


def distinct_sketch(column: str) -> Column:
    """Build an HLL sketch aggregate over the non-null values of a column from `hash_columns`."""
    return F.hll_sketch_agg(column, HLL_PRECISION)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact `value_count` and approximate distinct count."""

    def build_sketch_struct(name):
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            distinct_sketch(name).alias("sketch"),
        )

    groups = by_merge_group(hash_columns(df, df.columns))
    partial_sketches = groups.agg(
        F.array(*map(build_sketch_struct, df.columns)).alias("columns")
    )
    merged = (
        partial_sketches.select(F.inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    column_names_df = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return column_names_df.join(merged, "column_name", "left").fillna(0)


def frequent_values(df: DataFrame, column: str, min_share: float = 0.0075) -> DataFrame:
    """Return the values estimated to account for at least `min_share` of the non-null rows.

    Only sketches are shuffled: each task keeps `MAX_TRACKED_ITEMS` counters regardless of
    cardinality.
    """
    non_null = df.filter(all_not_null(column))
    max_items = F.lit(MAX_TRACKED_ITEMS)
    partial_sketches = by_merge_group(non_null).agg(
        F.call_function("approx_top_k_accumulate", F.col(column), max_items).alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Grouping by a constant yields no row for an empty table, where there is nothing to combine.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    items = merged.select(F.inline(top_k), "total_rows").toDF(
        column, "approx_rows", "total_rows"
    )
    return items.filter(F.col("approx_rows") >= min_share * F.col("total_rows"))


def measure_percentiles(
    cleaned: DataFrame,
    measures: Sequence[str] = ("delivery_minutes", "distance_km"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of each measure's finite values per city type."""
    keys = ("city_type", "measure_name")
    unpivoted = cleaned.unpivot("city_type", list(measures), "measure_name", "value")
    partial_sketches = by_merge_group(
        unpivoted.filter(is_finite(F.col("value"))), *keys
    ).agg(F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
    merged = partial_sketches.groupBy(*keys).agg(
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )

    def estimate_percentile(percentile):
        return F.struct(
            F.lit(percentile).alias("pct_level"),
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
                "approx_value"
            ),
        )

    return merged.select(
        *keys, F.inline(F.array(*map(estimate_percentile, percentiles)))
    )
