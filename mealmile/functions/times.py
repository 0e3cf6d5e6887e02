"""Date, time and calendar helpers. All use local time with no daylight saving adjustment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
TIME_OF_DAY_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def _split_three_fields(text: Column, separator: str) -> tuple[Column, Column, Column]:
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    return (
        F.substring_index(text, separator, 1),
        middle,
        F.substring_index(text, separator, -1),
    )


def parse_date(text: Column) -> Column:
    """Parse a day-month-year date such as 07-03-2025 or 7-3-2025; null if invalid."""
    day, month, year = _split_three_fields(text, "-")
    iso_date = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(DAY_MONTH_YEAR_PATTERN), iso_date.try_cast("date"))


def is_valid_time(text: Column) -> Column:
    """Return whether the text is a valid time from 0:0:0 to 23:59:59."""
    return text.rlike(TIME_OF_DAY_PATTERN)


def parse_hour(text: Column) -> Column:
    """Extract the hour from a time string; null if invalid."""
    return F.when(is_valid_time(text), F.substring_index(text, ":", 1).try_cast("int"))


def parse_seconds_of_day(text: Column) -> Column:
    """Parse a time string into seconds since midnight; null if invalid."""
    hour, minute, second = (
        field.try_cast("int") for field in _split_three_fields(text, ":")
    )
    return F.when(is_valid_time(text), hour * 3600 + minute * 60 + second)


def normalize_time(text: Column) -> Column:
    """Normalize a time string to HH:mm:ss; null if invalid."""
    padded = F.concat_ws(
        ":", *(F.lpad(field, 2, "0") for field in _split_three_fields(text, ":"))
    )
    return F.when(
        is_valid_time(text), F.when(F.octet_length(text) == 8, text).otherwise(padded)
    )


def to_local_epoch_seconds(date: Column, seconds_of_day: Column) -> Column:
    """Convert a date and time of day to seconds since 1970-01-01 00:00:00 local time."""
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY + seconds_of_day


def to_timestamp_ntz(epoch_seconds: Column) -> Column:
    """Convert the output of `to_local_epoch_seconds` to a timestamp without time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + epoch_seconds.cast("interval second")


def week_start(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def day_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(DAY_NAMES), F.weekday(date))


def month_name(date: Column) -> Column:
    """Return the full English name of the month."""
    return F.get(F.lit(MONTH_NAMES), F.month(date) - 1)


def is_weekend(date: Column) -> Column:
    """Return true for Saturday and Sunday; false otherwise, including for null."""
    return F.coalesce(F.weekday(date) >= 5, F.lit(False))
