"""Table profiling: shape, null counts, previews and value counts, covering many columns per scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import null_if_nan, percent
from mealmile.functions.text import MISSING_MARKER, is_missing_marker
from mealmile.operators.cleaning import text_columns
from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import materialize

# The categorical columns of the raw export.
CATEGORY_COLUMNS = (
    "weatherconditions",
    "road_traffic_density",
    "type_of_order",
    "type_of_vehicle",
    "festival",
    "city",
)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with `column_name` and its metrics, using a single aggregation."""
    return df.agg(column_stats_array(columns, build_metrics)).select(F.inline("rows"))


def column_stats_array(
    columns: Sequence[str], build_metrics: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Build the aggregate for `aggregate_per_column`: a `rows` array with one struct per column."""

    def build_struct(name):
        metrics = (metric.alias(label) for label, metric in build_metrics(name).items())
        return F.struct(F.lit(name).alias("column_name"), *metrics)

    return F.array(*map(build_struct, columns)).alias("rows")


def profile_columns(
    df: DataFrame, columns: Sequence[str] | None = None, marker: str = MISSING_MARKER
) -> DataFrame:
    """Return each column's position, type and counts of rows, nulls or NaNs, and missing markers."""
    return df.agg(_profile_stats_array(df, list(columns or df.columns), marker)).select(
        F.inline("rows")
    )


def profile_with_audit(
    raw: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute `profile_columns` and `coordinate_audit` in a single scan."""
    audit = F.struct(*_coordinate_aggregates()).alias("audit")
    stats = materialize(
        raw.agg(_profile_stats_array(raw, list(columns), MISSING_MARKER), audit)
    )
    return stats.select(F.inline("rows")), stats.select("audit.*")


def _profile_stats_array(df: DataFrame, columns: list[str], marker: str) -> Column:
    dtypes, row_count = dict(df.dtypes), F.count("*")

    def build_metrics(name):
        is_marker = (
            is_missing_marker(F.col(name), marker)
            if dtypes[name] == "string"
            else F.lit(False)
        )
        return {
            "column_position": F.lit(columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "row_count": row_count,
            "null_count": F.count_if(_is_null_or_nan(name, dtypes[name])),
            "hidden_null_count": F.count_if(is_marker),
            "hidden_null_pct": percent(F.count_if(is_marker), row_count),
        }

    return column_stats_array(columns, build_metrics)


def null_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    only_nonzero: bool = False,
    observed: Observation | None = None,
) -> DataFrame:
    """Return `column_name`, `null_count` (including NaN) and the table's `row_count` per column.

    If `observed` holds `null_counts_array` from a completed action on `df`, it is used instead
    of scanning `df` again.
    """
    counts = df.agg(null_counts_array(df, columns)).select(F.inline("rows"))
    if observed:
        counts = literal_frame(df.sparkSession, observed.get["rows"], counts.schema)
    return counts.filter(F.col("null_count") > 0) if only_nonzero else counts


def null_counts_array(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Build the aggregate for `null_counts`, which can also be observed while `df` is written."""
    dtypes = dict(df.dtypes)

    def build_metrics(name):
        return {
            "null_count": F.count_if(_is_null_or_nan(name, dtypes[name])),
            "row_count": F.count("*"),
        }

    return column_stats_array(columns or df.columns, build_metrics)


def hidden_null_counts(df: DataFrame, marker: str = MISSING_MARKER) -> DataFrame:
    """List the string columns containing the missing-value marker, with its count and percentage."""
    profile = profile_columns(df, text_columns(df), marker)
    affected_columns = profile.filter(F.col("hidden_null_count") > 0)
    return affected_columns.select(
        "column_name", "hidden_null_count", "hidden_null_pct"
    )


def preview_rows(df: DataFrame, count: int = 3) -> DataFrame:
    """Return the first `count` rows in source order."""
    return _truncate_after_matches(df, df, count).orderBy("src_seq").limit(count)


def preview_values(df: DataFrame, columns: Sequence[str], count: int = 10) -> DataFrame:
    """Return the first `count` non-missing raw values of each string column, in source order.

    Rows after the first `count` fully populated ones cannot appear in the result, so they are
    filtered out early to avoid sorting every value in the table.
    """
    has_marker = F.greatest(
        F.lit(False), *(is_missing_marker(F.col(name)) for name in columns)
    )
    candidates = _truncate_after_matches(
        df, df.filter(all_not_null(*columns) & ~has_marker), count
    )
    unpivoted = candidates.unpivot("src_seq", list(columns), "column_name", "raw_value")
    non_missing = unpivoted.filter(
        all_not_null("raw_value") & ~is_missing_marker(F.col("raw_value"))
    )
    sample_no = F.row_number().over(
        Window.partitionBy("column_name").orderBy("src_seq")
    )
    numbered = non_missing.select(
        "column_name", sample_no.alias("sample_no"), "src_seq", "raw_value"
    )
    return numbered.filter(F.col("sample_no") <= count)


def _truncate_after_matches(df: DataFrame, matches: DataFrame, count: int) -> DataFrame:
    """Return `df` up to the `count`-th row of `matches`, or all of `df` if there are fewer matches.

    The `src_seq` filter is pushed down, so the scan can skip whole files instead of decoding
    every column.
    """
    earliest = matches.select("src_seq").orderBy("src_seq").take(count)
    return (
        df.filter(F.col("src_seq") <= earliest[-1].src_seq)
        if len(earliest) == count
        else df
    )


def value_counts(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Count rows per column and value, including nulls, with the most frequent values first."""
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .orderBy("column_name", F.desc("row_count"), "raw_value")
    )


def coordinate_audit(raw: DataFrame) -> DataFrame:
    """Summarize failed GPS readings and restaurant coordinate ranges in one row, ignoring NaN."""
    return raw.agg(*_coordinate_aggregates())


def _coordinate_aggregates() -> tuple[Column, ...]:
    lat = null_if_nan(F.col("restaurant_latitude"))
    lng = null_if_nan(F.col("restaurant_longitude"))
    return (
        F.count_if(lat == 0).alias("zero_restaurant_lat"),
        F.count_if(F.col("delivery_location_latitude") == 0).alias("zero_delivery_lat"),
        F.count_if(lat < 0).alias("negative_restaurant_lat"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lng).alias("min_lng"),
        F.max(lng).alias("max_lng"),
    )


def _is_null_or_nan(name: str, dtype: str) -> Column:
    return (
        F.isnull(name) | F.isnan(name)
        if dtype in ("double", "float")
        else F.isnull(name)
    )
