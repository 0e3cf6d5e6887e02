"""Data quality queries that take `(spark, data_dir)` and read the tables stored in that folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.text import clean_text
from mealmile.operators import integrity
from mealmile.operators.repair import (
    IMPUTED_COLUMNS,
    CleaningProfile,
    fit_statistics,
    parse_orders,
)
from mealmile.quality import (
    cleaning_reports,
    load_audits,
    profiling,
    raw_audits,
    sketches,
    spelling,
)
from mealmile.sources.tables import (
    read_dimensions,
    read_star_schema,
    read_table,
    read_tables,
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries_raw")


def preview_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first three raw records in source order."""
    return profiling.preview_rows(_raw(spark, data_dir))


def preview_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each string column's first ten non-missing values, to reveal padding and prefixes."""
    return profiling.preview_values(_raw(spark, data_dir), schemas.SOURCE_TEXT_COLUMNS)


def hidden_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw columns that encode missing values as strings, which a null count misses."""
    return profiling.hidden_null_counts(_raw(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every raw value of the categorical columns, exposing typos and padding."""
    return profiling.value_counts(_raw(spark, data_dir))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed GPS readings and show the range of restaurant coordinates."""
    return profiling.coordinate_audit(_raw(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each raw string column from all of its values."""
    return raw_audits.infer_column_types(_raw(spark, data_dir))


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparseable values that type conversion would silently turn into null."""
    return raw_audits.find_unparseable_values(_raw(spark, data_dir))


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs and distinguish exact duplicates from conflicting versions."""
    return raw_audits.find_duplicate_orders(_raw(spark, data_dir))


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city, traffic and weather values missing from the dimensions and suggest corrections."""
    tables = read_tables(
        spark, data_dir, "deliveries_raw", "dim_location", "dim_conditions"
    )
    return spelling.spelling_audit(*tables)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving records per order date, to decide when a date can be considered final."""
    return raw_audits.late_arrivals(parse_orders(_raw(spark, data_dir)))


def drop_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows removed by each of the four drop rules, in the order they apply."""
    orders = parse_orders(_raw(spark, data_dir))
    return cleaning_reports.drop_funnel(cleaning_reports.rows_by_rule(orders))


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fill value and number of affected rows for each of the six imputed columns."""
    value_counts = CleaningProfile.of(
        parse_orders(_raw(spark, data_dir)), IMPUTED_COLUMNS
    ).kept_values
    return cleaning_reports.imputation_report(
        value_counts, fit_statistics(value_counts)
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact 99th percentile of delivery time and the effect of capping at it."""
    orders = parse_orders(_raw(spark, data_dir))
    value_counts = CleaningProfile.of(orders, ("delivery_minutes",)).kept_values
    return cleaning_reports.outlier_report(value_counts, fit_statistics(value_counts))


def cleaning_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropped, imputed and complete rows by share, delivery time and SLA compliance."""
    return cleaning_reports.cleaning_outcomes(parse_orders(_raw(spark, data_dir)))


def cleaned_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the cleaned orders that still contain nulls."""
    return profiling.null_counts(
        read_table(spark, data_dir, "orders_cleaned"), only_nonzero=True
    )


def courier_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the assumption that a courier's age, rating and vehicle condition never change."""
    return load_audits.courier_conflicts(read_table(spark, data_dir, "orders_cleaned"))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in categorical distributions between a new export and the warehouse."""
    table_names = ("orders_cleaned", "fact_orders", "dim_location", "dim_conditions")
    return load_audits.input_drift(*read_tables(spark, data_dir, *table_names))


def foreign_key_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored orders with a null foreign key, which reports that join on it would exclude."""
    facts = read_table(spark, data_dir, "fact_orders")
    counts = profiling.null_counts(facts, list(schemas.FOREIGN_KEYS))
    return counts.withColumn("passed", F.col("null_count") == 0)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would be null or duplicated if the staged rows were appended as is."""
    staged = read_table(spark, data_dir, "staged_orders")
    return load_audits.find_append_key_violations(
        staged, read_star_schema(spark, data_dir)
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows whose foreign keys have no matching dimension row."""
    violations = integrity.foreign_key_violations(
        read_table(spark, data_dir, "staged_orders"),
        read_dimensions(spark, data_dir),
        keep=["src_seq", "batch_id", "order_id"],
    )
    return violations.select(
        "src_seq", "column_name", "batch_id", "order_id", "key_value"
    )


def reconcile_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show a column-level diff of the staged rows against the stored fact table."""
    tables = read_tables(spark, data_dir, "staged_orders", "fact_orders")
    return load_audits.diff_staged_orders(*tables)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to distinguish keys from categorical columns."""
    records = raw_audits.normalize_records(_raw(spark, data_dir))
    return sketches.column_cardinality(records.drop("src_seq"))


def approx_frequent_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courier accounts with about 1% or more of all records, which suggests shared logins."""
    couriers = _raw(spark, data_dir).select(
        clean_text(F.col("delivery_person_id")).alias("courier_id")
    )
    return sketches.frequent_values(couriers, "courier_id")


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and outlier caps of delivery time and distance per city type."""
    return sketches.measure_percentiles(read_table(spark, data_dir, "orders_cleaned"))
