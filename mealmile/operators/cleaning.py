"""Composable data cleaning transformations that modify columns or filter rows of any DataFrame."""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import null_if_not_finite, is_finite, parse_number
from mealmile.functions.text import MISSING_MARKER, null_if_marker, strip
from mealmile.functions.times import parse_date
from mealmile.operators.statistics import summarize, value_histogram

# All restaurants are at or north of this latitude; lower values are GPS errors.
MIN_LATITUDE = 6

# Delivery times are capped at this quantile.
CAP_QUANTILE = 0.99


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def map_columns(
    df: DataFrame,
    columns: Iterable[str],
    change: Callable[..., Column],
    *arguments: Hashable
) -> DataFrame:
    """Apply `change`, with any extra `arguments`, to each of `columns` in a single projection."""
    return df.withColumns(
        {name: _cached_expression(change, name, *arguments) for name in columns}
    )


@lru_cache(maxsize=1024)
def _cached_expression(
    change: Callable[..., Column], name: str, *arguments: Hashable
) -> Column:
    """Build and cache an expression; each takes dozens of JVM calls and is reused by every job."""
    return change(F.col(name), *arguments)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every string column."""
    return map_columns(df, text_columns(df), strip)


def sentinel_to_null(df: DataFrame, marker: str = MISSING_MARKER) -> DataFrame:
    """Replace strings that exactly match the missing-value marker with null."""
    return map_columns(df, text_columns(df), null_if_marker, marker)


def remove_literals(df: DataFrame, literals: Mapping[str, str]) -> DataFrame:
    """Remove all occurrences of a literal substring per column, skipping missing columns."""
    applicable = {name: text for name, text in literals.items() if name in df.columns}
    return df.withColumns(
        {name: F.replace(name, F.lit(text)) for name, text in applicable.items()}
    )


def recode_values(
    df: DataFrame, spellings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace exact-match values using a per-column mapping, skipping missing columns."""
    for name, mapping in spellings.items():
        if name in df.columns:
            df = df.replace(dict(mapping), subset=[name])
    return df


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return df.filter(all_not_null(*columns))


def filter_coordinates(
    df: DataFrame, column: str = "restaurant_lat", min_latitude: float = MIN_LATITUDE
) -> DataFrame:
    """Keep rows with a valid GPS fix: a finite, non-zero latitude of at least `min_latitude`."""
    latitude = F.col(column)
    return df.filter((latitude != 0) & (latitude >= min_latitude) & is_finite(latitude))


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string or numeric columns to double; invalid values, NaN and infinities become null."""
    string_cols = text_columns(df)
    parsers = {
        name: parse_number if name in string_cols else _to_finite_double
        for name in columns
    }
    return df.withColumns(
        {name: _cached_expression(parse, name) for name, parse in parsers.items()}
    )


def _to_finite_double(number: Column) -> Column:
    return null_if_not_finite(number.cast("double"))


def truncate_to_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Truncate numeric columns to integers; values that overflow 32 bits become null."""
    return df.withColumns({name: F.col(name).try_cast("int") for name in columns})


def parse_dates(
    df: DataFrame, columns: Iterable[str], pattern: str | None = None
) -> DataFrame:
    """Parse dates as day-month-year or by a Spark datetime `pattern`; invalid dates become null."""
    if pattern:
        return map_columns(df, columns, F.try_to_date, pattern)
    return map_columns(df, columns, parse_date)


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a per-column constant; a value of None leaves the column unchanged."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in numeric columns with the column's exact, interpolated median."""
    summaries = summarize(value_histogram(df, numbers=columns))
    return impute_constant(
        df, {name: summary["median"] for name, summary in summaries.items()}
    )


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in string columns with the column's mode, using the smallest value on a tie."""
    summaries = summarize(value_histogram(df, texts=columns))
    return impute_constant(
        df, {name: summary["mode"] for name, summary in summaries.items()}
    )


def cap_at(df: DataFrame, column: str, cap: float | None) -> DataFrame:
    """Clip values above `cap`. Nulls are preserved, and a cap of None disables clipping."""
    value = F.col(column)
    upper_bound = F.lit(cap).cast("double")
    return df.withColumn(
        column, F.when(value > upper_bound, upper_bound).otherwise(value)
    )


def cap_percentile(
    df: DataFrame, column: str, level: float = CAP_QUANTILE
) -> DataFrame:
    """Clip values above the column's exact, interpolated quantile without dropping any rows."""
    summaries = summarize(value_histogram(df, numbers=[column]), {"cap": level})
    return cap_at(df, column, summaries[column]["cap"] if summaries else None)
