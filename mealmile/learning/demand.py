"""One-week forecast of hourly order volume per location, for courier staffing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.nulls import all_not_null
from mealmile.sources.storage import materialize

HORIZON_DAYS = 7

# Daily weights decay exponentially with this half-life and are floored at MIN_WEIGHT.
HALF_LIFE_DAYS = 14
MIN_WEIGHT = 1e-12

# Order count above which a slot's own history outweighs the baseline forecast.
FULL_CREDIBILITY_ORDERS = 200

_SLOT_KEYS = ["location_id", "order_hour"]


def forecast_hourly_orders(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return forecast, actual and `week_before` orders per location and hour for the last 7 days.

    The model is trained on earlier days only. The fact table is scanned once, for hourly counts.
    """
    counts = materialize(_hourly_counts(fact_orders, dim_date))
    last_day = counts.agg(F.max("day")).first()[0] or 0
    first_day = last_day - HORIZON_DAYS + 1
    history = counts.filter(F.col("day") < first_day)
    grid = (
        history.select("location_id")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
        .withColumn("order_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    lagged_counts = counts.withColumn("day", F.col("day") + 7).withColumnRenamed(
        "orders", "before"
    )
    return (
        _with_forecast(grid, history, first_day)
        .join(counts, ["day", *_SLOT_KEYS], "left")
        .join(lagged_counts, ["day", *_SLOT_KEYS], "left")
        .select(
            "location_id",
            F.date_from_unix_date("day").alias("order_date"),
            "order_hour",
            F.zeroifnull("orders").alias("actual_orders"),
            "forecast_orders",
            F.zeroifnull("before").alias("week_before"),
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of a weekly seasonal naive baseline."""
    actual = F.col("actual_orders")
    return forecast.agg(
        F.avg(F.abs(actual - F.col("forecast_orders"))).alias("mean_absolute_error"),
        F.avg(F.abs(actual - F.col("week_before"))).alias("baseline_error"),
    )


def _hourly_counts(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count `orders` per location, hour and `day` (days since 1970-01-01)."""
    return (
        fact_orders.filter(
            F.isnotnull("location_id") & F.col("order_hour").between(0, 23)
        )
        .groupBy("date_id", *_SLOT_KEYS)
        .count()
        .join(dim_date.filter(all_not_null("order_date")), "date_id")
        .groupBy(F.unix_date("order_date").alias("day"), *_SLOT_KEYS)
        .agg(F.sum("count").alias("orders"))
    )


def _with_forecast(grid: DataFrame, history: DataFrame, first_day: int) -> DataFrame:
    """Add `forecast_orders` for each day and slot, where a slot is a (location, hour) pair.

    The baseline is the weekday's weighted mean volume times the slot's share of total volume. It
    is then adjusted towards the slot's own history for that weekday using credibility weighting.
    Days with no orders are treated as outages and ignored.
    """
    weekday = F.pmod("day", F.lit(7))
    weight = F.greatest(
        F.pow(0.5, (first_day - F.col("day")) / HALF_LIFE_DAYS), F.lit(MIN_WEIGHT)
    )
    history = history.withColumns({"weekday": weekday, "weight": weight})
    weighted_volume = F.sum(F.col("weight") * F.col("orders"))

    daily_totals = history.groupBy("day", "weekday", "weight").agg(
        F.sum("orders").alias("orders")
    )
    total_volume, total_weight = map(
        F.lit, daily_totals.agg(weighted_volume, F.sum("weight")).first()
    )
    weekday_stats = daily_totals.groupBy("weekday").agg(
        (weighted_volume / F.sum("weight")).alias("day_volume"),
        F.sum("weight").alias("weekday_weight"),
    )
    slot_shares = history.groupBy(*_SLOT_KEYS).agg(
        (weighted_volume / total_volume).alias("share")
    )
    observed_volumes = history.groupBy(*_SLOT_KEYS, "weekday").agg(
        weighted_volume.alias("recorded")
    )

    baseline = F.coalesce("day_volume", total_volume / total_weight) * F.zeroifnull(
        "share"
    )
    expected = baseline * F.zeroifnull("weekday_weight")
    correction = (F.zeroifnull("recorded") + FULL_CREDIBILITY_ORDERS) / (
        expected + FULL_CREDIBILITY_ORDERS
    )
    return (
        grid.withColumn("weekday", weekday)
        .join(weekday_stats, "weekday", "left")
        .join(slot_shares, _SLOT_KEYS, "left")
        .join(observed_volumes, [*_SLOT_KEYS, "weekday"], "left")
        .withColumn("forecast_orders", baseline * correction)
    )
