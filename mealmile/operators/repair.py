"""Cleaning rules for the delivery export: text repair, row filtering, imputation and capping.

Apart from `CleaningProfile`, everything here works row by row, so batch jobs, audits and streams
share one definition of a clean order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.operators import cleaning
from mealmile.operators.features import enrich_orders
from mealmile.operators.stages import add_optimizer_barrier
from mealmile.operators.statistics import summarize, value_histogram

# Header text that the exporter leaks into cells, and its one consistent misspelling.
LEAKED_PREFIXES = {"weatherconditions": "conditions ", "time_taken_min": "(min) "}
SPELLING_CORRECTIONS = {"city_type": {"Metropolitian": "Metropolitan"}}

# Reasons for dropping a row, in evaluation order.
DROP_RULES = ("missing_order_time", "missing_city", "zero_latitude", "latitude_below_6")

# Imputation strategies for missing values in retained rows.
MEDIAN_IMPUTED_COLUMNS = ("courier_age", "courier_rating")
MODE_IMPUTED_COLUMNS = ("weather", "traffic")
CONSTANT_FILLS = {"multi_deliveries": 0.0, "is_festival": "No"}
IMPUTED_COLUMNS = (*MEDIAN_IMPUTED_COLUMNS, *MODE_IMPUTED_COLUMNS, *CONSTANT_FILLS)

NUMERIC_TEXT_COLUMNS = (
    "courier_age",
    "courier_rating",
    "multi_deliveries",
    "delivery_minutes",
)
COORDINATE_COLUMNS = (
    "restaurant_lat",
    "restaurant_lng",
    "delivery_lat",
    "delivery_lng",
)


def normalize_text(raw: DataFrame) -> DataFrame:
    """Trim strings and replace the missing-value sentinel with null."""
    normalized = raw.transform(cleaning.trim_strings).transform(
        cleaning.sentinel_to_null
    )
    return add_optimizer_barrier(normalized, "tidied")


def repair_text(raw: DataFrame) -> DataFrame:
    """Like `tidy_text`, but leaked prefixes go first, so that `conditions NaN` is missing too."""
    return (
        raw.transform(cleaning.trim_strings)
        .transform(cleaning.remove_literals, LEAKED_PREFIXES)
        .transform(cleaning.sentinel_to_null)
        .transform(add_optimizer_barrier, "repaired")
    )


def parse_orders(raw: DataFrame) -> DataFrame:
    """Convert all raw rows to the cleaned column names and types; unparsable values become null."""
    return (
        repair_text(raw)
        .withColumnsRenamed(schemas.CLEANED_NAMES)
        .transform(cleaning.recode_values, SPELLING_CORRECTIONS)
        .transform(cleaning.coerce_numeric, NUMERIC_TEXT_COLUMNS + COORDINATE_COLUMNS)
        .transform(cleaning.parse_dates, ["order_date"])
        .transform(add_optimizer_barrier, "parsed")
    )


def parse_keeping_original(raw: DataFrame) -> DataFrame:
    """Like `parse_orders`, but keep each raw row in the `original` struct for quarantining."""
    return parse_orders(raw.withColumn("original", F.struct("*")))


def drop_rule() -> Column:
    """Return the first of the `DROP_RULES` that a parsed order fails, or null if it passes all."""
    latitude = F.col("restaurant_lat")
    failures = (
        F.col("time_ordered").isNull(),
        F.col("city_type").isNull(),
        latitude == 0,
        latitude.isNull() | (latitude < cleaning.MIN_LATITUDE),
    )
    return F.coalesce(
        *(F.when(failed, rule) for rule, failed in zip(DROP_RULES, failures))
    )


def filter_usable_orders(orders: DataFrame) -> DataFrame:
    """Keep the parsed orders that pass all drop rules. Times and locations cannot be imputed."""
    return cleaning.drop_missing(orders, ["time_ordered", "city_type"]).transform(
        cleaning.filter_coordinates
    )


@dataclass(frozen=True)
class CleaningStatistics:
    """The five statistics fitted for cleaning. None disables the corresponding imputation or cap."""

    courier_age: float | None = None
    courier_rating: float | None = None
    weather: str | None = None
    traffic: str | None = None
    minutes_cap: float | None = None

    @property
    def fills(self) -> dict[str, float | str | None]:
        """The fill value for each of the `IMPUTED_COLUMNS`."""
        return {
            name: getattr(self, name)
            for name in MEDIAN_IMPUTED_COLUMNS + MODE_IMPUTED_COLUMNS
        } | CONSTANT_FILLS


def fit_statistics(
    histogram: DataFrame, cap_level: float = cleaning.CAP_QUANTILE
) -> CleaningStatistics:
    """Compute the medians, modes and delivery time cap from a `value_histogram` of orders."""
    summaries = summarize(histogram, {"median": 0.5, "cap": cap_level})

    def get_statistic(column, statistic):
        return summaries[column][statistic] if column in summaries else None

    return CleaningStatistics(
        **{name: get_statistic(name, "median") for name in MEDIAN_IMPUTED_COLUMNS},
        **{name: get_statistic(name, "mode") for name in MODE_IMPUTED_COLUMNS},
        minutes_cap=get_statistic("delivery_minutes", "cap"),
    )


def impute_and_enrich_orders(
    usable_orders: DataFrame, statistics: CleaningStatistics
) -> DataFrame:
    """Impute, enrich and cap orders. Capping runs last so it never marks a late order as on time."""
    return (
        usable_orders.select("src_seq", *schemas.CLEANED_NAMES.values())
        .transform(cleaning.impute_constant, statistics.fills)
        .transform(cleaning.truncate_to_int, ["courier_age", "multi_deliveries"])
        .transform(enrich_orders)
        .transform(cleaning.cap_at, "delivery_minutes", statistics.minutes_cap)
    )


@dataclass(frozen=True)
class CleaningProfile:
    """Value counts of an export by drop rule, computed in one scan for statistics and all reports."""

    histogram: DataFrame

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        columns: tuple[str, ...] = (*IMPUTED_COLUMNS, "delivery_minutes"),
    ) -> "CleaningProfile":
        """Profile the given `columns` of parsed orders."""
        numeric_columns = [name for name in columns if name in NUMERIC_TEXT_COLUMNS]
        text_columns = [name for name in columns if name not in NUMERIC_TEXT_COLUMNS]
        labeled = orders.withColumn("drop_rule", drop_rule())
        return cls(
            value_histogram(labeled, numeric_columns, text_columns, by=["drop_rule"])
        )

    @property
    def kept_values(self) -> DataFrame:
        """Value counts of the rows that pass all drop rules."""
        return self.histogram.filter(F.col("drop_rule").isNull())

    @property
    def rows_by_rule(self) -> DataFrame:
        """`drop_rule` and `row_count` pairs whose counts sum to the total number of rows."""
        single_column_counts = self.histogram.filter(
            F.col("column_name") == "delivery_minutes"
        )
        return single_column_counts.select("drop_rule", "row_count")
