"""Derive distance, calendar, peak-hour and SLA features from cleaned orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions import delivery, geo, times
from mealmile.functions.numbers import round_half_even

CALENDAR_PARTS = {
    "day_of_week": times.day_name,
    "is_weekend": times.is_weekend,
    "month": times.month_name,
    "year": F.year,
}


def add_distance(
    df: DataFrame,
    origin: tuple[str, str] = ("restaurant_lat", "restaurant_lng"),
    destination: tuple[str, str] = ("delivery_lat", "delivery_lng"),
) -> DataFrame:
    """Add `distance_km`, the haversine distance between two points, rounded to two decimals."""
    distance_km = geo.haversine_km(*map(F.col, (*origin, *destination)))
    return df.withColumn("distance_km", round_half_even(distance_km, 2))


def add_order_hour(df: DataFrame) -> DataFrame:
    """Add `order_hour`, which is null if `time_ordered` cannot be parsed."""
    return df.withColumn("order_hour", times.parse_hour(F.col("time_ordered")))


def add_calendar(
    df: DataFrame,
    column: str = "order_date",
    parts: Sequence[str] = tuple(CALENDAR_PARTS),
) -> DataFrame:
    """Add the selected `CALENDAR_PARTS` of a date column."""
    return df.withColumns({part: CALENDAR_PARTS[part](F.col(column)) for part in parts})


def flag_peak_hour(
    df: DataFrame, hours: Sequence[int] = delivery.PEAK_HOURS
) -> DataFrame:
    """Add a non-null `is_peak_hour` flag."""
    return df.withColumn(
        "is_peak_hour", delivery.is_peak_hour(F.col("order_hour"), hours)
    )


def flag_on_time(df: DataFrame, sla_minutes: float = delivery.SLA_MINUTES) -> DataFrame:
    """Add `is_on_time`: 1 if the SLA is met, 0 if it is missed or `delivery_minutes` is null."""
    on_time = delivery.meets_sla(F.col("delivery_minutes"), sla_minutes)
    return df.withColumn("is_on_time", on_time.cast("int"))


def add_location_key(df: DataFrame, decimals: int = geo.POSITION_DECIMALS) -> DataFrame:
    """Add `restaurant_key`, derived from coordinates because the export has no restaurant id."""
    key = geo.position_key(F.col("restaurant_lat"), F.col("restaurant_lng"), decimals)
    return df.withColumn("restaurant_key", key)


def add_distance_bucket(df: DataFrame) -> DataFrame:
    """Add `distance_bucket`, the `distance_km` range label used in reports."""
    return df.withColumn(
        "distance_bucket", delivery.distance_band(F.col("distance_km"))
    )


def add_prep_seconds(df: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    """Add `prep_seconds`, the elapsed time from `time_ordered` to `time_picked`."""
    seconds = delivery.prep_seconds(
        F.col("time_ordered"), F.col("time_picked"), wrap_midnight
    )
    return df.withColumn("prep_seconds", seconds)


def enrich_orders(df: DataFrame) -> DataFrame:
    """Add the six derived feature columns to cleaned orders."""
    return (
        df.transform(add_distance)
        .transform(add_order_hour)
        .transform(add_calendar, parts=("day_of_week", "is_weekend"))
        .transform(flag_peak_hour)
        .transform(flag_on_time)
    )
