"""Streaming jobs that keep SLA metrics up to date as late records and corrections arrive."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType

from mealmile.functions.delivery import meets_sla
from mealmile.functions.nulls import all_not_null
from mealmile.functions.numbers import percent
from mealmile.functions.times import (
    parse_seconds_of_day,
    to_local_epoch_seconds,
    to_timestamp_ntz,
    week_start,
)
from mealmile.operators import repair
from mealmile.reports.kpis import weekly_sla_from_totals
from mealmile.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP_NTZ,
    STRING,
    schema_of,
)
from mealmile.sources.storage import materialize, scratch_scope
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import table_path
from mealmile.streaming.runtime import (
    ROCKSDB_STATE_CONF,
    StreamJob,
    build_update_writer,
)

# Minutes are summed as decimals so that retracting an order leaves no rounding error. Rare values
# that overflow the decimal type are summed separately, so they cannot cost the others precision.
WEEKLY_TALLIES_SCHEMA = schema_of(
    week_start=DATE,
    orders=BIGINT,
    on_time=BIGINT,
    timed=BIGINT,
    minutes=DecimalType(38, 12),
    oversized_minutes=DOUBLE,
    batch_id=BIGINT,
)

COURIER_FORM_SCHEMA = schema_of(
    courier_id=STRING,
    total_orders=BIGINT,
    last_order_at=TIMESTAMP_NTZ,
    recent_orders=INT,
    recent_sla_pct=DOUBLE,
    recent=ArrayType(schema_of(ordered_at=BIGINT, src_seq=BIGINT, on_time=BOOLEAN)),
    batch_id=BIGINT,
)


def weekly_sla(raw_stream: DataFrame, output_dir: str) -> StreamJob:
    """Maintain `weekly_tallies`, using each order's usable record with the highest `src_seq`.

    Spark's state store tracks each order's contribution, and a micro-batch emits only additions
    and retractions, so its cost does not depend on other orders. Weekly rows store the ID of the
    batch that wrote them, which makes replays after a restart idempotent.
    """
    path = table_path(output_dir, "weekly_tallies")
    weekly_table = StoredTable(raw_stream.sparkSession, path, WEEKLY_TALLIES_SCHEMA)
    week = F.unix_date(week_start(F.col("order_date"))).alias("week")
    revisions = _build_order_revisions(
        repair.filter_usable_orders(repair.parse_orders(raw_stream))
        .filter(all_not_null("order_id"))
        .select("order_id", "src_seq", week, F.col("delivery_minutes").alias("minutes"))
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.sum(name).alias(name) for name in WEEKLY_TALLIES_SCHEMA.names[1:-1]
        ]
        deltas = materialize(
            _compute_weekly_deltas(batch_df).groupBy("week_start").agg(*sum_exprs)
        )
        existing = weekly_table.read()
        if existing.filter(F.col("batch_id") >= batch_id).isEmpty():
            totals = (
                existing.drop("batch_id")
                .unionByName(deltas)
                .groupBy("week_start")
                .agg(*sum_exprs)
            )
            non_empty_weeks = totals.filter(F.col("orders") > 0)
            weekly_table.replace(
                non_empty_weeks.withColumn("batch_id", F.lit(batch_id).cast(BIGINT))
            )

    def read_result() -> DataFrame:
        minutes = F.zeroifnull("minutes").cast("double") + F.zeroifnull(
            "oversized_minutes"
        )
        return weekly_sla_from_totals(
            weekly_table.read().withColumn("minutes", minutes)
        )

    return StreamJob(
        output_dir,
        {"weeks": build_update_writer(revisions, ROCKSDB_STATE_CONF, process_batch)},
        read_result,
    )


def _build_order_revisions(orders: DataFrame) -> DataFrame:
    """Return the new (`added`) and previous (`withdrawn`) version of each order a batch changes.

    A streaming aggregate cannot access its previous value, so it collects the order's versions,
    each tagged with the batch timestamp, which Spark fixes once per micro-batch. Ties on `src_seq`
    resolve to the version from the earlier batch.
    """
    negated_batch_time = -F.unix_micros(F.current_timestamp())
    version = F.struct(
        "src_seq", negated_batch_time.alias("earliness"), "week", "minutes"
    )
    previous_versions = F.filter(
        "versions", lambda v: v["earliness"] != negated_batch_time
    )
    return (
        _deduplicate_within_batches(orders)
        .select("order_id", version.alias("version"))
        .groupBy("order_id")
        .agg(F.collect_list("version").alias("versions"))
        .select(F.array_max("versions"), F.array_max(previous_versions))
        .toDF("added", "withdrawn")
        .filter(~F.col("added").eqNullSafe(F.col("withdrawn")))
    )


def _deduplicate_within_batches(orders: DataFrame) -> DataFrame:
    """Keep each order's latest record per Arrow batch, so bursts of duplicates do not bloat state.

    The UDF is nested so that it is serialized with the tasks and executors do not need this
    package installed.
    """
    sort_keys = [(name, "descending") for name in ("src_seq", "week", "minutes")]

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(sort_keys)
            order_ids = sorted_batch["order_id"]
            yield sorted_batch.take(
                pc.index_in(order_ids.unique(), value_set=order_ids)
            )

    return orders.mapInArrow(keep_latest, orders.schema)


def _compute_weekly_deltas(revisions: DataFrame) -> DataFrame:
    """Return signed deltas to the weekly totals: plus for added versions, minus for retracted ones."""
    signed_versions = revisions.selectExpr(
        "stack(2, 1, added, -1, withdrawn) AS (sign, figures)"
    ).dropna()
    sign = F.col("sign")
    minutes = F.col("figures.minutes")
    decimal_minutes = (minutes * sign).try_cast("decimal(24,12)")
    return signed_versions.select(
        F.date_from_unix_date("figures.week").alias("week_start"),
        sign.alias("orders"),
        (meets_sla(minutes).cast("int") * sign).alias("on_time"),
        (minutes.isNotNull().cast("int") * sign).alias("timed"),
        decimal_minutes.alias("minutes"),
        F.when(decimal_minutes.isNull(), minutes * sign).alias("oversized_minutes"),
    )


def track_courier_form(
    raw_stream: DataFrame, output_dir: str, window_size: int = 20
) -> StreamJob:
    """Maintain `courier_form`: each courier's SLA rate over their latest records by order time.

    Every task keeps only the latest `window_size` records per courier before the shuffle, and the
    result is merged with the stored records. State and task size therefore stay bounded regardless
    of a courier's order volume.
    """
    path = table_path(output_dir, "courier_form")
    courier_table = StoredTable(raw_stream.sparkSession, path, COURIER_FORM_SCHEMA)
    ordered_at = to_local_epoch_seconds(
        F.col("order_date"), parse_seconds_of_day(F.col("time_ordered"))
    )
    orders = repair.parse_orders(raw_stream).select(
        "courier_id",
        ordered_at.alias("ordered_at"),
        "src_seq",
        meets_sla(F.col("delivery_minutes")).alias("on_time"),
    )
    recency_window = Window.partitionBy("courier_id").orderBy(
        F.desc("ordered_at"), F.desc("src_seq")
    )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not courier_table.read().filter(F.col("batch_id") >= batch_id).isEmpty():
            return
        valid_orders = materialize(
            batch_df.filter(all_not_null("courier_id", "ordered_at"))
        )
        latest_orders = (
            valid_orders.withColumn("place", F.row_number().over(recency_window))
            .filter(F.col("place") <= window_size)
            .groupBy("courier_id")
            .agg(
                F.collect_list(F.struct("ordered_at", "src_seq", "on_time")).alias(
                    "newest"
                )
            )
        )
        existing = courier_table.read().select("courier_id", "total_orders", "recent")
        updates = latest_orders.join(
            valid_orders.groupBy("courier_id").count(), "courier_id"
        )
        combined_orders = F.coalesce(F.concat("recent", "newest"), "newest")
        merged = updates.join(existing, "courier_id", "left").select(
            "courier_id",
            (F.zeroifnull("total_orders") + F.col("count")).alias("total_orders"),
            F.slice(F.sort_array(combined_orders, asc=False), 1, window_size).alias(
                "recent"
            ),
        )
        derived_columns = _recent_performance_columns(F.col("recent")) | {
            "batch_id": F.lit(batch_id).cast(BIGINT)
        }
        courier_table.upsert(merged.withColumns(derived_columns), ["courier_id"])

    writers = {"form": orders.writeStream.foreachBatch(process_batch)}
    return StreamJob(
        output_dir, writers, lambda: courier_table.read().drop("recent", "batch_id")
    )


def _recent_performance_columns(recent_orders: Column) -> dict[str, Column]:
    on_time_count = F.size(F.filter(recent_orders, lambda order: order["on_time"]))
    return {
        "last_order_at": to_timestamp_ntz(recent_orders[0]["ordered_at"]),
        "recent_orders": F.size(recent_orders),
        "recent_sla_pct": percent(on_time_count, F.size(recent_orders)),
    }
