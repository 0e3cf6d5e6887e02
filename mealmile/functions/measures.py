"""Service-level metrics derived from four additive measures.

`orders`, `on_time`, `timed` (orders with a non-null delivery time) and `minutes` (total delivery
time) are integers that can be rolled up to any grain. Reports therefore pre-aggregate the fact
table before joining dimensions, and results do not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmile.functions.numbers import percent

ADDITIVE_MEASURES = ("orders", "on_time", "timed", "minutes")


def is_on_time() -> Column:
    """Return whether a fact row met the SLA."""
    return F.col("is_on_time").eqNullSafe(1)


def base_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the additive measures from fact rows."""
    return [
        F.count("*").alias("orders"),
        F.count_if(is_on_time()).alias("on_time"),
        F.count("delivery_minutes").alias("timed"),
        F.sum("delivery_minutes").alias("minutes"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll the additive measures up to a coarser grain."""
    return [F.sum(name).alias(name) for name in ADDITIVE_MEASURES]


def late_orders() -> Column:
    """Return the number of orders in an aggregated row that missed the SLA."""
    return F.col("orders") - F.col("on_time")


def mean_minutes() -> Column:
    """Return the mean delivery time of an aggregated row, or null if no order has one."""
    return F.try_divide("minutes", "timed")


def sla_pct() -> Column:
    """Return the percentage of orders in an aggregated row that met the SLA."""
    return percent(F.col("on_time"), F.col("orders"))


def round_for_report(measure: Column) -> Column:
    """Round a measure to one decimal place for reporting, with ties rounded away from zero."""
    return F.round(measure, 1)
