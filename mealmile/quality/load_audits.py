"""Pre-load audits of incoming rows: key violations, changes, attribute conflicts and drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import all_not_null
from mealmile.functions.times import normalize_time
from mealmile.operators.conform import convert_type
from mealmile.operators.dedupe import last_per_key
from mealmile.operators.integrity import primary_key_violations, union_all
from mealmile.operators.joins import lookup_join, bloom_might_contain
from mealmile.operators.modeling import COURIER_PROFILE_COLUMNS
from mealmile.operators.star import aggregate_by_location_and_conditions
from mealmile.sources.storage import materialize

DRIFT_FACTORS = ("weather", "traffic", "city_type", "vehicle_type", "is_festival")


def find_append_key_violations(
    staged: DataFrame, star: Mapping[str, DataFrame]
) -> DataFrame:
    """Find primary keys that would be null or duplicated if staged rows were appended as is."""

    def find_violations(table, key):
        keys = star[table].select(key, F.lit(False).alias("is_staged"))
        if table == "fact_orders":
            keys = keys.union(staged.select(key, F.lit(True)))
        violations = primary_key_violations(
            keys, key, F.count_if("is_staged").alias("staged_rows")
        )
        return violations.select(F.lit(table).alias("table_name"), "*")

    return union_all(
        find_violations(table, key) for table, key in schemas.PRIMARY_KEYS.items()
    )


def diff_staged_orders(staged: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Classify each order's latest staged row as new, same or changed, and list changed columns.

    A Bloom filter prunes most unmatched stored orders during the scan, so they are not shuffled.
    """
    compared_columns = schemas.FACT_ORDERS.names[1:]
    staged_with_id = staged.filter(all_not_null("order_id"))
    latest = last_per_key(staged_with_id, ["order_id"])
    candidates = fact_orders.filter(
        bloom_might_contain(F.col("order_id"), staged_with_id.select("order_id"))
    )
    stored = candidates.select("order_id", F.struct(*compared_columns).alias("stored"))
    joined = latest.join(stored, "order_id", "left")

    def name_if_changed(name):
        new, old = F.col(name), F.col(f"stored.{name}")
        if name in schemas.TIME_OF_DAY_COLUMNS:
            is_equal = normalize_time(new) == normalize_time(old)
        else:
            types = latest.schema[name].dataType, fact_orders.schema[name].dataType
            is_equal = convert_type(new, *types) == old
        return F.when(~F.coalesce(is_equal, new.isNull() & old.isNull()), name)

    is_new = F.col("stored").isNull()
    changed_columns = F.concat_ws(",", *map(name_if_changed, compared_columns))
    status = (
        F.when(is_new, "new")
        .when(F.col("changed_columns") == "", "same")
        .otherwise("changed")
    )
    return joined.withColumn(
        "changed_columns", F.when(is_new, "").otherwise(changed_columns)
    ).select("order_id", "src_seq", status.alias("diff_status"), "changed_columns")


def courier_conflicts(cleaned: DataFrame) -> DataFrame:
    """Find couriers whose age, rating or vehicle condition changes after their first order."""
    profiles = (
        cleaned.filter(all_not_null("courier_id"))
        .groupBy("courier_id", *COURIER_PROFILE_COLUMNS)
        .agg(F.count("*").alias("orders"), F.min("src_seq").alias("first_seq"))
    )
    couriers = profiles.groupBy("courier_id").agg(
        F.sum("orders").alias("order_count"),
        F.count("*").alias("profiles"),
        F.min("courier_age").alias("min_age"),
        F.max("courier_age").alias("max_age"),
        (F.sum("orders") - F.min_by("orders", "first_seq")).alias("conflicting_rows"),
    )
    return couriers.filter(F.col("profiles") > 1)


def input_drift(
    cleaned: DataFrame,
    fact_orders: DataFrame,
    dim_location: DataFrame,
    dim_conditions: DataFrame,
) -> DataFrame:
    """Count stored and new orders per factor value, with each factor's total variation distance."""
    stored_counts = aggregate_by_location_and_conditions(
        fact_orders, dim_location, dim_conditions, "vehicle_type", "is_festival"
    ).select(*DRIFT_FACTORS, F.col("orders").alias("stored"), F.lit(0).alias("new"))
    new_counts = cleaned.groupBy(*DRIFT_FACTORS).agg(
        F.lit(0).alias("stored"), F.count("*").alias("new")
    )
    value_counts = materialize(
        stored_counts.unionByName(new_counts)
        .unpivot(["stored", "new"], list(DRIFT_FACTORS), "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(F.sum("stored").alias("stored_orders"), F.sum("new").alias("new_orders"))
    )
    first_factor_counts = value_counts.filter(F.col("factor") == DRIFT_FACTORS[0])
    stored_share, new_share = (
        F.try_divide(
            count_column, first_factor_counts.agg(F.sum(count_column)).scalar()
        )
        for count_column in ("stored_orders", "new_orders")
    )
    share_diffs = value_counts.select(
        "factor", F.abs(stored_share - new_share).alias("gap")
    )
    distances = share_diffs.groupBy("factor").agg(
        (F.sum("gap") / 2).alias("factor_distance")
    )
    return lookup_join(value_counts, distances, ["factor"]).select(
        *value_counts.columns, "factor_distance"
    )
