"""Streaming ingestion jobs: cleaning, deduplication and upserts of staged corrections."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import all_not_null
from mealmile.functions.text import is_missing_marker
from mealmile.operators import repair
from mealmile.operators.cleaning import coerce_numeric
from mealmile.operators.dedupe import last_per_key
from mealmile.operators.statistics import value_histogram
from mealmile.plans.merge import validate_and_deduplicate_staged
from mealmile.schemas import DOUBLE, STRING, column_types, schema_of
from mealmile.session import run_concurrently
from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import scratch_scope
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import (
    APPLIED_SEQ,
    open_for_upserts,
    read_dimensions,
    table_path,
)
from mealmile.streaming.runtime import (
    ROCKSDB_STATE_CONF,
    StreamJob,
    build_append_writer,
    build_update_writer,
)

FROZEN_STATISTICS_SCHEMA = schema_of(
    courier_age=DOUBLE,
    courier_rating=DOUBLE,
    weather=STRING,
    traffic=STRING,
    minutes_cap=DOUBLE,
)
REJECTED_ORDERS_SCHEMA = schema_of(**column_types(schemas.STAGED_ORDERS), reason=STRING)


def freeze_statistics(
    history_df: DataFrame, output_dir: str
) -> repair.CleaningStatistics:
    """Load cleaning statistics from `output_dir`, fitting and saving them on the first run.

    `history_df` holds cleaned orders that are already capped, so its maximum delivery time is
    used as the cap.
    """
    spark = history_df.sparkSession
    stats_table = StoredTable(
        spark, table_path(output_dir, "frozen_statistics"), FROZEN_STATISTICS_SCHEMA
    )
    if not stats_table.exists():
        numeric_columns = [*repair.MEDIAN_IMPUTED_COLUMNS, "delivery_minutes"]
        histogram = value_histogram(
            coerce_numeric(history_df, numeric_columns),
            numeric_columns,
            repair.MODE_IMPUTED_COLUMNS,
        )
        statistics = repair.fit_statistics(histogram, cap_level=1.0)
        stats_table.replace(
            literal_frame(spark, [astuple(statistics)], FROZEN_STATISTICS_SCHEMA)
        )
    return repair.CleaningStatistics(**stats_table.read().first().asDict())


def clean_arrivals(
    raw_df: DataFrame, statistics: repair.CleaningStatistics, output_dir: str
) -> StreamJob:
    """Append cleaned records to `orders_cleaned` and invalid ones to `dropped_records`.

    Dropped records keep their raw values, with the first rule they failed in `drop_rule`.
    """
    cleaned_df = repair.impute_and_enrich_orders(
        repair.filter_usable_orders(repair.parse_orders(raw_df)), statistics
    )
    drop_rule = repair.drop_rule().alias("drop_rule")
    flagged_df = repair.parse_keeping_original(raw_df).select("original.*", drop_rule)
    writers = {
        "cleaned": build_append_writer(cleaned_df, output_dir, "orders_cleaned"),
        "dropped": build_append_writer(
            flagged_df.filter(all_not_null("drop_rule")), output_dir, "dropped_records"
        ),
    }
    spark = raw_df.sparkSession
    path = table_path(output_dir, "orders_cleaned")
    read_result = partial(spark.read.schema(cleaned_df.schema).parquet, path)
    return StreamJob(output_dir, writers, read_result)


def deduplicate_orders(raw_df: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate orders into `distinct_orders`, keeping the lowest `src_seq` and counting copies.

    Records without an id go to `unidentified_records`. Duplicates can arrive at any time, so one
    state row per order is retained indefinitely. State is kept in RocksDB, and each micro-batch
    accesses only its own keys. The table is append-only: an order's current row is the one with
    the highest `copies`.
    """
    record_columns = ("src_seq", "received_at", "courier_id", "delivery_minutes")
    deduplicated_df = (
        repair.parse_orders(raw_df)
        .filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            F.min(F.struct(*record_columns)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("order_id", "first.*", "copies")
    )
    changelog = StoredTable(
        deduplicated_df.sparkSession,
        table_path(output_dir, "distinct_orders"),
        deduplicated_df.schema,
    )
    writer = build_update_writer(
        deduplicated_df,
        ROCKSDB_STATE_CONF,
        lambda batch_df, _: batch_df.write.parquet(changelog.path, "append"),
    )
    missing_id_df = raw_df.filter(F.col("id").isNull() | is_missing_marker(F.col("id")))
    writers = {
        "distinct": writer,
        "unidentified": build_append_writer(
            missing_id_df, output_dir, "unidentified_records"
        ),
    }
    return StreamJob(
        output_dir,
        writers,
        lambda: last_per_key(changelog.read(), ["order_id"], "copies"),
    )


def rejected_orders(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the quarantine table for `upsert_orders`, keyed by `src_seq` to avoid duplicates."""
    path = table_path(output_dir, "rejected_arrivals")
    return StoredTable(spark, path, REJECTED_ORDERS_SCHEMA, "batch_id")


def upsert_orders(
    staged_df: DataFrame, dimensions_dir: str, output_dir: str
) -> StreamJob:
    """Upsert staged rows into the fact table in `output_dir` and quarantine invalid rows.

    Each fact row stores the `src_seq` that last updated it and is only replaced by a higher one,
    so replayed or out-of-order batches cannot overwrite newer data. Only the affected date
    partitions are rewritten. Dimensions are reloaded for each micro-batch to pick up new members.
    """
    spark = staged_df.sparkSession
    fact_table = open_for_upserts(spark, output_dir, "fact_orders")
    quarantine_table = rejected_orders(spark, output_dir)

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df, rejected_df = validate_and_deduplicate_staged(
            batch_df, read_dimensions(spark, dimensions_dir)
        )
        stored_seq_df = fact_table.read().selectExpr(
            "order_id AS stored_id", f"{APPLIED_SEQ} AS stored_seq"
        )
        is_stale = F.expr(f"order_id = stored_id AND {APPLIED_SEQ} <= stored_seq")
        run_concurrently(
            batch_df.sparkSession,
            partial(
                fact_table.upsert,
                updates_df.join(stored_seq_df, is_stale, "left_anti"),
                ["order_id"],
            ),
            partial(
                quarantine_table.upsert,
                rejected_df.dropDuplicates(["src_seq"]),
                ["src_seq"],
            ),
        )

    writers = {"upserts": staged_df.writeStream.foreachBatch(upsert_batch)}
    return StreamJob(output_dir, writers, fact_table.read)
