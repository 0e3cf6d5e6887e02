"""Batch job entry points that take `(spark, data_dir)` and query a folder of stored tables.

Each job writes its tables to `output_dir`, or to a new shared folder if none is given, and returns
its main result. Jobs that modify warehouse tables operate on those in `output_dir`, seeding them
from `data_dir` on the first run. Pass the same folder for both to update a warehouse in place.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from mealmile.operators.modeling import build_dimension
from mealmile.operators.repair import parse_orders
from mealmile.plans import (
    append,
    batches,
    couriers,
    extend,
    ingest,
    merge,
    prepare,
    publish,
)
from mealmile.plans.rebuild import Rebuild
from mealmile.sources.csv_files import read_csv, write_csv
from mealmile.sources.storage import materialize, resolve_output_folder, scratch_scope
from mealmile.sources.tables import (
    read_with_inferred_schema,
    read_dimensions,
    read_star_schema,
    read_table,
    table_path,
    write_table,
)
from mealmile.sources.warehouse import Warehouse


def ingest_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse exported CSV lines into a raw table, quarantining invalid files and lines."""
    lines = read_table(spark, data_dir, "delivery_csv_lines")
    return ingest.ingest_lines(
        lines, resolve_output_folder(spark, output_dir, "ingest")
    )


def refused_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exported CSV lines and return the rejected ones, with reasons, for the sender."""
    folder = resolve_output_folder(spark, output_dir, "ingest")
    ingest_raw_csv(spark, data_dir, folder)
    return ingest.read_rejected_lines(spark, folder)


def profile_raw_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw export's shape, types, nulls and null placeholder strings."""
    raw = read_with_inferred_schema(spark, data_dir, "deliveries_raw")
    return prepare.profile_export(
        raw, resolve_output_folder(spark, output_dir, "profile")
    )


def clean_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize text, drop unusable rows, impute nulls, add features, cap outliers and save."""
    raw = read_with_inferred_schema(spark, data_dir, "deliveries_raw")
    return prepare.clean_export(raw, resolve_output_folder(spark, output_dir, "clean"))


def fill_from_courier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a missing age or rating from the courier's earlier records, or else with the median."""
    return couriers.fill_from_history(
        parse_orders(read_table(spark, data_dir, "deliveries_raw"))
    )


def export_cleaned_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cleaned orders to a CSV folder and read them back, numbered in source order."""
    cleaned = read_table(spark, data_dir, "orders_cleaned")
    path = posixpath.join(
        resolve_output_folder(spark, output_dir, "export"), "orders_cleaned.csv"
    )
    write_csv(cleaned, path, order_by="src_seq")
    return read_csv(
        spark, path, cleaned.drop("src_seq").schema, row_number="row_no", own_files=True
    )


def build_dim_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the courier dimension from each courier's first cleaned order."""
    return build_dimension(read_table(spark, data_dir, "orders_cleaned"), "dim_courier")


def build_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive restaurants from coordinates rounded to four decimals, with ids in first-seen order."""
    return build_dimension(
        read_table(spark, data_dir, "orders_cleaned"), "dim_restaurant"
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the observed order dates, with calendar attributes."""
    return build_dimension(read_table(spark, data_dir, "orders_cleaned"), "dim_date")


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with one row per city type."""
    return build_dimension(
        read_table(spark, data_dir, "orders_cleaned"), "dim_location"
    )


def build_dim_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conditions dimension from the observed weather and traffic combinations."""
    return build_dimension(
        read_table(spark, data_dir, "orders_cleaned"), "dim_conditions"
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model cleaned orders as five dimensions and a fact table, staged as CSV for the load."""
    cleaned = read_table(spark, data_dir, "orders_cleaned")
    return prepare.model_orders(
        cleaned, resolve_output_folder(spark, output_dir, "model")
    )["fact_orders"]


@scratch_scope()
def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the star schema as CSV, load it with key constraints enforced and reconcile counts."""
    folder = resolve_output_folder(spark, output_dir, "warehouse")
    staging_dir = posixpath.join(folder, "staging")
    prepare.stage_star(spark, read_star_schema(spark, data_dir), staging_dir)
    return Warehouse(spark, folder).load(
        prepare.read_staged_star(spark, staging_dir, own_files=True)
    )


def staged_batch_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every violation that would cause a staged batch to be rejected, without loading it."""
    staged = read_table(spark, data_dir, "staged_orders")
    return batches.find_batch_violations(staged, read_dimensions(spark, data_dir))


def load_staged_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load fact batches, rejecting a whole batch on any invalid key or value."""
    staged = read_table(spark, data_dir, "staged_orders")
    folder = resolve_output_folder(spark, output_dir, "batches")
    return batches.load_batches(staged, read_dimensions(spark, data_dir), folder)


def publish_kpi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the six management reports on the warehouse and publish them atomically."""
    folder = resolve_output_folder(spark, output_dir, "reports")
    return publish.build_overview(
        publish.publish_reports(read_star_schema(spark, data_dir), folder)
    )


def rebuild_warehouse_from_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile, clean, model, load and report in one restartable run; return the weekly report."""
    folder = resolve_output_folder(spark, output_dir, "rebuild")
    return Rebuild(spark, table_path(data_dir, "deliveries_raw"), folder).run()


@scratch_scope()
def append_cleaned_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a cleaned export to the warehouse, extending dimensions and preserving their ids."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    existing_couriers = materialize(
        read_table(spark, data_dir, "dim_courier").select("courier_id")
    )
    warehouse.seed_from(data_dir)
    cleaned = read_table(spark, data_dir, "orders_cleaned")
    new_orders = append.select_new_orders(cleaned, warehouse, warehouse.folder)
    added_orders = append.flag_new_couriers(
        append.add_orders(new_orders, warehouse), existing_couriers
    )
    return write_table(added_orders, warehouse.folder, "added_orders")


@scratch_scope()
def extend_warehouse_from_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new export files, republish the reports and return weekly order growth."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    baseline_counts = extend.orders_by_day(read_table(spark, data_dir, "fact_orders"))
    warehouse.seed_from(data_dir)
    extend.extend_from_lines(
        warehouse, read_table(spark, data_dir, "delivery_csv_lines")
    )
    return write_table(
        extend.weekly_growth(warehouse, baseline_counts),
        warehouse.folder,
        "weekly_growth",
    )


def upsert_fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving orders and corrections into the fact table; quarantine invalid rows."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    warehouse.seed_from(data_dir, ["fact_orders"])
    facts = warehouse.open_for_upserts("fact_orders")
    staged = read_table(spark, data_dir, "staged_orders")
    return merge.merge_staged(
        staged, read_star_schema(spark, data_dir), facts, warehouse.folder
    )


def refresh_daily_sla(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored daily SLA summary, rewriting only the affected date partitions."""
    staged = read_table(spark, data_dir, "staged_orders")
    folder = resolve_output_folder(spark, output_dir, "daily-sla")
    return merge.refresh_daily_summary(
        staged, read_star_schema(spark, data_dir), folder
    )


def upsert_dim_courier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each courier's latest attributes into the courier dimension."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    warehouse.seed_from(data_dir, ["dim_courier"])
    cleaned = read_table(spark, data_dir, "orders_cleaned")
    return couriers.merge_latest_profiles(
        cleaned, warehouse.open_for_upserts("dim_courier")
    )


def courier_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each courier's age, rating and vehicle condition."""
    versions = couriers.build_profile_history(
        read_table(spark, data_dir, "orders_cleaned")
    )
    return write_table(
        versions, resolve_output_folder(spark, output_dir, "history"), "courier_history"
    )
