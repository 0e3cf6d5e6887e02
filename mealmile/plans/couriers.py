"""Slowly changing courier attributes: latest-value upserts, SCD Type 2 history and imputation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import all_not_null
from mealmile.operators.conform import conform_to_schema
from mealmile.operators.dedupe import last_per_key
from mealmile.operators.integrity import IntegrityError, primary_key_violations
from mealmile.operators.modeling import COURIER_PROFILE_COLUMNS
from mealmile.operators.ordering import fill_forward
from mealmile.operators.statistics import summarize, value_histogram
from mealmile.session import run_concurrently
from mealmile.sources.storage import materialize
from mealmile.sources.stored_table import StoredTable

# Maps each attribute that can be filled from history to the column recording its value's source.
FILL_SOURCE_COLUMNS = {"courier_age": "age_source", "courier_rating": "rating_source"}


def merge_latest_profiles(cleaned: DataFrame, dim_courier: StoredTable) -> DataFrame:
    """Upsert each courier's latest non-null attributes; return all couriers with `change_type`."""
    profiles = cleaned.select("src_seq", "courier_id", *COURIER_PROFILE_COLUMNS)
    latest_orders = last_per_key(
        profiles.filter(all_not_null("courier_id")), ["courier_id"]
    )
    latest_profiles = conform_to_schema(latest_orders, schemas.DIM_COURIER)
    profile = F.struct(*COURIER_PROFILE_COLUMNS)
    profile_pairs = dim_courier.read().select("courier_id", profile.alias("stored"))
    profile_pairs = profile_pairs.join(
        latest_profiles.select("courier_id", profile.alias("latest")),
        "courier_id",
        "full",
    )
    merged_columns = {
        name: F.coalesce(f"latest.{name}", f"stored.{name}")
        for name in COURIER_PROFILE_COLUMNS
    }
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(profile == F.col("stored"), "kept")
        .otherwise("updated")
    )
    merged = materialize(
        profile_pairs.withColumns(merged_columns).select(
            "courier_id", *merged_columns, change_type.alias("change_type")
        )
    )
    if not primary_key_violations(merged, "courier_id").isEmpty():
        raise IntegrityError("dim_courier would have a null or repeated courier_id")
    dim_courier.replace(merged)
    return merged


def build_profile_history(cleaned: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of courier profiles, each version valid until the next starts.

    Only the last order of each day is used, so the window runs over one row per courier and day.
    """
    keys = ["courier_id", "order_date"]
    orders = cleaned.filter(all_not_null(*keys)).select(
        *keys, *COURIER_PROFILE_COLUMNS, "src_seq"
    )
    courier_window = Window.partitionBy("courier_id").orderBy("order_date")
    profile = F.struct(*COURIER_PROFILE_COLUMNS)
    daily_profiles = last_per_key(orders, keys).withColumn(
        "previous", F.lag(profile).over(courier_window)
    )
    valid_to = F.lead("order_date").over(courier_window)
    return daily_profiles.filter(~profile.eqNullSafe(F.col("previous"))).select(
        "courier_id",
        F.row_number().over(courier_window).alias("version_no"),
        *COURIER_PROFILE_COLUMNS,
        F.col("order_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def fill_from_history(orders: DataFrame) -> DataFrame:
    """Forward-fill null ages and ratings in parsed orders by courier, defaulting to the median."""
    attributes = materialize(
        orders.select("src_seq", "courier_id", *FILL_SOURCE_COLUMNS)
    )
    last_known_columns = {f"last_{name}": name for name in FILL_SOURCE_COLUMNS}
    filled, summaries = run_concurrently(
        orders.sparkSession,
        lambda: fill_forward(attributes, "courier_id", ["src_seq"], last_known_columns),
        lambda: summarize(
            value_histogram(attributes, numbers=list(FILL_SOURCE_COLUMNS))
        ),
    )
    columns = []
    for name, source_column in FILL_SOURCE_COLUMNS.items():
        original = F.col(name)
        last_known = F.col(f"last_{name}")
        median = F.lit(summaries[name]["median"] if summaries else None)
        source = F.when(original.isNotNull(), "own").when(
            last_known.isNotNull(), "courier"
        )
        columns.append(F.coalesce(original, last_known, median).alias(name))
        columns.append(source.otherwise("median").alias(source_column))
    return filled.select("src_seq", "courier_id", *columns)
