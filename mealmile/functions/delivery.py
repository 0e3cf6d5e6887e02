"""Delivery business rules: SLA, peak hours, distance bands and preparation time."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmile.functions.times import SECONDS_PER_DAY, parse_seconds_of_day

# An order is on time if it is delivered within this many minutes.
SLA_MINUTES = 30

# Lunch and dinner peak hours.
PEAK_HOURS = (12, 13, 19, 20, 21)

# Exclusive upper bounds of the distance bands in km, with their report labels and short names.
DISTANCE_LIMITS_KM = (5, 10, 20)
DISTANCE_LABELS = (
    "0-5 km (short)",
    "5-10 km (medium)",
    "10-20 km (long)",
    "20+ km (very long)",
)
DISTANCE_NAMES = ("short", "medium", "long", "very long")


def meets_sla(minutes: Column, sla_minutes: float = SLA_MINUTES) -> Column:
    """Return true if the delivery time is within the SLA; false otherwise, including for null."""
    return F.coalesce(minutes <= sla_minutes, F.lit(False))


def is_peak_hour(hour: Column, peak_hours: Sequence[int] = PEAK_HOURS) -> Column:
    """Return true if the hour is a peak hour; false otherwise, including for null."""
    return F.coalesce(hour.isin(*peak_hours), F.lit(False))


def distance_band(km: Column, labels: Sequence[str] = DISTANCE_LABELS) -> Column:
    """Bucket a distance into a labelled band. Null distances fall into the last band."""
    bands = [
        F.when(km < limit, label) for limit, label in zip(DISTANCE_LIMITS_KM, labels)
    ]
    return F.coalesce(*bands, F.lit(labels[-1]))


def prep_seconds(
    order_time: Column, pickup_time: Column, wrap_midnight: bool = False
) -> Column:
    """Return the seconds from order time to pickup time, or null if either cannot be parsed.

    For example, 23:55:00 to 00:05:00 returns -85,800 by default and 600 with `wrap_midnight`.
    """
    difference = parse_seconds_of_day(pickup_time) - parse_seconds_of_day(order_time)
    return F.pmod(difference, F.lit(SECONDS_PER_DAY)) if wrap_midnight else difference
