"""Streaming monitors for order volume per city type, hourly data quality and unknown couriers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.delivery import meets_sla
from mealmile.functions.nulls import all_not_null
from mealmile.functions.times import (
    parse_seconds_of_day,
    to_local_epoch_seconds,
    to_timestamp_ntz,
)
from mealmile.operators import repair
from mealmile.operators.stages import add_optimizer_barrier
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import read_table, table_path
from mealmile.streaming.runtime import (
    ROCKSDB_STATE_CONF,
    StreamJob,
    build_append_writer,
    mirror_aggregate,
    build_update_writer,
)


def monitor_city_load(
    raw_df: DataFrame, output_dir: str, max_delay_hours: int = 24
) -> StreamJob:
    """Maintain `city_load`: total and late orders per city type over a one-hour sliding window.

    Windows are based on order time. Records received more than `max_delay_hours` after the order
    was placed go to `overdue_records`.
    """
    epoch_seconds = to_local_epoch_seconds(
        F.col("order_date"), parse_seconds_of_day(F.col("time_ordered"))
    )
    orders_df = (
        repair.parse_keeping_original(raw_df)
        .withColumn("ordered_at", to_timestamp_ntz(epoch_seconds))
        .transform(add_optimizer_barrier, "timed")
        .filter(all_not_null("city_type"))
    )
    arrival_cutoff = F.col("ordered_at") + F.make_dt_interval(
        hours=F.lit(max_delay_hours)
    )
    is_late = ~meets_sla(F.col("delivery_minutes"))
    sliding_window = F.window("ordered_at", "60 minutes", "15 minutes")
    window_counts_df = (
        orders_df.filter(F.col("received_at") <= arrival_cutoff)
        .groupBy(sliding_window.alias("period_start"), "city_type")
        .agg(
            F.count("*").alias("order_count"), F.count_if(is_late).alias("late_orders")
        )
        .withColumn("period_start", F.col("period_start.start"))
    )
    writer, table = mirror_aggregate(
        window_counts_df, output_dir, "city_load", ["period_start", "city_type"]
    )
    overdue_df = orders_df.filter(F.col("received_at") > arrival_cutoff).select(
        "original.*"
    )
    writers = {
        "periods": writer,
        "overdue": build_append_writer(overdue_df, output_dir, "overdue_records"),
    }
    return StreamJob(output_dir, writers, table.read)


def monitor_quality(
    raw_df: DataFrame, output_dir: str, min_rows: int = 20, min_kept_pct: int = 80
) -> StreamJob:
    """Maintain `hourly_quality`: dropped rows per rule and arrival hour, with a `degraded` flag."""
    drop_rule = F.col("drop_rule")
    hourly_counts_df = (
        repair.parse_orders(raw_df)
        .withColumn("drop_rule", repair.drop_rule())
        .groupBy(F.window("received_at", "1 hour").alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(drop_rule == name).alias(name) for name in repair.DROP_RULES),
            F.count_if(drop_rule.isNull()).alias("kept_rows"),
        )
    )
    row_count = F.col("row_count")
    is_degraded = (row_count >= min_rows) & (
        F.col("kept_rows") * 100 < row_count * min_kept_pct
    )
    flagged_df = hourly_counts_df.withColumns(
        {"hour_start": F.col("hour_start.start"), "degraded": is_degraded}
    )
    writer, table = mirror_aggregate(
        flagged_df, output_dir, "hourly_quality", ["hour_start"]
    )
    return StreamJob(output_dir, {"hours": writer}, table.read)


def monitor_unknown_couriers(
    raw_df: DataFrame, dimensions_dir: str, output_dir: str
) -> StreamJob:
    """Maintain `unknown_couriers`: courier ids in the stream that are missing from `dim_courier`.

    Records are aggregated before the anti join, so even a heavily shared account is a single row
    in the join.
    """
    couriers_df = (
        repair.parse_orders(raw_df)
        .filter(all_not_null("courier_id"))
        .groupBy("courier_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("src_seq").alias("first_seq"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    path = table_path(output_dir, "unknown_couriers")
    table = StoredTable(raw_df.sparkSession, path, couriers_df.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dim_courier = read_table(table.spark, dimensions_dir, "dim_courier")
        table.upsert(
            batch_df.join(dim_courier, "courier_id", "left_anti"), ["courier_id"]
        )

    writers = {
        "couriers": build_update_writer(couriers_df, ROCKSDB_STATE_CONF, upsert_batch)
    }
    return StreamJob(output_dir, writers, table.read)
