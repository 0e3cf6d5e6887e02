"""Streaming query entry points taking `(spark, data_dir)`.

Each query processes all available files and returns the result. Tables and checkpoints are stored
in `output_dir`, or in a new shared directory if none is given. Rerunning a query with the same
directory processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from mealmile.sources.storage import resolve_output_folder
from mealmile.sources.tables import APPLIED_SEQ, read_table
from mealmile.sources.warehouse import Warehouse
from mealmile.streaming import intake, monitors, service_level
from mealmile.streaming.runtime import read_table_stream


def _read_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "deliveries_raw")


def stream_clean_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming records using fixed imputation values and a cap from an earlier export."""
    folder = resolve_output_folder(spark, output_dir, "stream-clean")
    statistics = intake.freeze_statistics(
        read_table(spark, data_dir, "orders_cleaned"), folder
    )
    return intake.clean_arrivals(
        _read_raw_stream(spark, data_dir), statistics, folder
    ).catch_up()


def stream_distinct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream by order id so that the primary key stays unique."""
    folder = resolve_output_folder(spark, output_dir, "stream-distinct")
    return intake.deduplicate_orders(
        _read_raw_stream(spark, data_dir), folder
    ).catch_up()


def stream_upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged batches into the fact table, tolerating replays and out-of-order arrival."""
    folder = resolve_output_folder(spark, output_dir, "stream-upsert")
    Warehouse(spark, folder).seed_from(data_dir, ["fact_orders"])
    job = intake.upsert_orders(
        read_table_stream(spark, data_dir, "staged_orders"), data_dir, folder
    )
    return job.catch_up().select(
        "order_id",
        "courier_id",
        "date_id",
        "delivery_minutes",
        "is_on_time",
        APPLIED_SEQ,
    )


def stream_city_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor order volume and lateness per city type in one-hour sliding windows of order time."""
    folder = resolve_output_folder(spark, output_dir, "stream-city-load")
    return monitors.monitor_city_load(
        _read_raw_stream(spark, data_dir), folder
    ).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count dropped rows per rule and arrival hour, and flag hours with degraded data quality."""
    folder = resolve_output_folder(spark, output_dir, "stream-quality")
    return monitors.monitor_quality(
        _read_raw_stream(spark, data_dir), folder
    ).catch_up()


def stream_unknown_couriers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect couriers missing from the dimension before their orders violate a foreign key."""
    folder = resolve_output_folder(spark, output_dir, "stream-unknown-couriers")
    return monitors.monitor_unknown_couriers(
        _read_raw_stream(spark, data_dir), data_dir, folder
    ).catch_up()


def stream_weekly_sla(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly SLA metrics, updating them for late-arriving records and corrections."""
    folder = resolve_output_folder(spark, output_dir, "stream-weekly-sla")
    return service_level.weekly_sla(
        _read_raw_stream(spark, data_dir), folder
    ).catch_up()


def stream_courier_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each courier's rolling SLA over their latest 20 records."""
    folder = resolve_output_folder(spark, output_dir, "stream-courier-form")
    return service_level.track_courier_form(
        _read_raw_stream(spark, data_dir), folder
    ).catch_up()
