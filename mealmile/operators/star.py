"""Fact table views shared by several reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.functions.measures import base_aggregates
from mealmile.functions.nulls import all_not_null
from mealmile.functions.times import parse_seconds_of_day, to_local_epoch_seconds
from mealmile.operators.joins import lookup_join
from mealmile.operators.stages import add_optimizer_barrier


def aggregate_sla_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the additive SLA measures of orders by `keys`."""
    return facts.groupBy(*keys).agg(*base_aggregates())


def aggregate_by_location_and_conditions(
    facts: DataFrame,
    dim_location: DataFrame,
    dim_conditions: DataFrame,
    *keys: Column | str
) -> DataFrame:
    """Aggregate SLA totals by location, conditions and `keys`.

    Adds `city_type`, `weather` and `traffic`, which are null when unmatched. Dimensions are joined
    after aggregation, so the fact table is grouped on its narrow ids and never joined row by row.
    """
    return (
        aggregate_sla_totals(facts, "location_id", "condition_id", *keys)
        .join(dim_location, "location_id", "left")
        .join(dim_conditions, "condition_id", "left")
    )


def orders_with_date(facts: DataFrame, dim_date: DataFrame, *columns: str) -> DataFrame:
    """Return `order_id`, `order_date` and `columns` for orders with a non-null date."""
    dates = dim_date.filter(all_not_null("order_date")).select("date_id", "order_date")
    orders = facts.select("order_id", "date_id", *columns)
    return lookup_join(orders, dates, ["date_id"], "inner").drop("date_id")


def orders_with_start_time(
    facts: DataFrame, dim_date: DataFrame, key_column: str, *columns: str
) -> DataFrame:
    """Return orders with a non-null `key_column` and a valid `start`, in local epoch seconds."""
    keyed_facts = facts.filter(all_not_null(key_column))
    orders = orders_with_date(
        keyed_facts, dim_date, key_column, "time_ordered", *columns
    )
    start = to_local_epoch_seconds(
        F.col("order_date"), parse_seconds_of_day(F.col("time_ordered"))
    )
    timestamped = orders.select("order_id", key_column, start.alias("start"), *columns)
    return add_optimizer_barrier(timestamped, "timed").filter(all_not_null("start"))
