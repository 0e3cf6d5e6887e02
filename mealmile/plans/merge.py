"""Merge late-arriving orders and corrections into the fact table and its daily summary."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.measures import (
    ADDITIVE_MEASURES,
    mean_minutes,
    rollup_aggregates,
)
from mealmile.functions.nulls import null_safe_isin, all_not_null
from mealmile.operators.conform import conform_to_schema
from mealmile.operators.dedupe import last_per_key
from mealmile.operators.integrity import with_rejection_reason
from mealmile.operators.star import aggregate_sla_totals
from mealmile.sources.storage import materialize, scratch_scope
from mealmile.sources.stored_table import StoredTable, get_partition_values
from mealmile.sources.tables import APPLIED_SEQ, table_path, write_tables

DAILY_SLA_SCHEMA = schemas.schema_of(
    **dict.fromkeys(("date_id", *ADDITIVE_MEASURES), schemas.BIGINT)
)


def validate_and_deduplicate_staged(
    staged: DataFrame, dimensions: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into rows to upsert and rejected rows.

    For each order, the valid row with the highest `src_seq` is kept and cast to the fact schema,
    with `src_seq` renamed to `applied_seq`. Rows that violate a constraint are rejected with a
    `reason`.
    """
    validated = with_rejection_reason(staged, "fact_orders", dimensions)
    valid = validated.filter(F.col("reason").isNull()).select(
        *schemas.FACT_ORDERS.names, "src_seq"
    )
    upserts = conform_to_schema(last_per_key(valid, ["order_id"]), schemas.FACT_ORDERS)
    rejected = validated.filter(all_not_null("reason"))
    return upserts.withColumnRenamed("src_seq", APPLIED_SEQ), rejected


@scratch_scope()
def merge_staged(
    staged: DataFrame,
    star: Mapping[str, DataFrame],
    facts: StoredTable,
    output_dir: str,
) -> DataFrame:
    """Upsert each order's latest valid row into `facts`; return all orders with a `change_type`.

    `change_type` is relative to the fact table in `star` and is written to `merged_orders` for the
    upserted rows. Rejected rows go to `rejected_orders`. Only date partitions that gain or lose a
    row are rewritten.
    """
    upserts, rejected = validate_and_deduplicate_staged(
        staged, {name: star[name] for name in schemas.DIMENSIONS}
    )
    upserts = materialize(upserts)
    existing = star["fact_orders"].join(upserts, "order_id", "left_semi")
    change_types = upserts.select("order_id").join(
        existing.select("order_id", F.lit("updated").alias("change_type")),
        "order_id",
        "left",
    )
    reports = {
        "merged_orders": change_types.fillna("inserted"),
        "rejected_orders": rejected,
    }
    change_types = write_tables(staged.sparkSession, reports, output_dir)[
        "merged_orders"
    ]
    facts.upsert(upserts, ["order_id"])

    # Join only the rows upserted by this or an earlier merge; all other rows bypass the join.
    merged = facts.read()
    is_upserted = F.col(APPLIED_SEQ).isNotNull()
    labelled = merged.filter(is_upserted).join(change_types, "order_id", "left")
    all_orders = labelled.unionByName(
        merged.filter(~is_upserted), allowMissingColumns=True
    )
    return all_orders.fillna({"change_type": "kept"}).drop(APPLIED_SEQ)


@scratch_scope()
def refresh_daily_summary(
    staged: DataFrame, star: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Refresh the stored `daily_sla` table to match the fact table with `staged` merged in.

    Finding the replaced orders requires a scan of four fact columns, which also recomputes the
    daily totals. It therefore does not matter whether the merge, or any other change, ran first.
    Only date partitions affected by an upsert or with stale totals are rewritten, and a partition
    left without orders is cleared.
    """
    spark = staged.sparkSession
    source = F.col("source")
    upserts, _ = validate_and_deduplicate_staged(
        staged, {name: star[name] for name in schemas.DIMENSIONS}
    )
    upserts = materialize(
        upserts.select("order_id", "date_id", "is_on_time", "delivery_minutes")
    )
    replaced = upserts.select("order_id", F.lit("replaced").alias("source"))
    existing = (
        star["fact_orders"]
        .join(replaced, "order_id", "left")
        .fillna({"source": "kept"})
    )
    incoming = upserts.withColumn("source", F.lit("staged"))
    totals_by_source = materialize(
        aggregate_sla_totals(existing, "date_id", source).union(
            aggregate_sla_totals(incoming, "date_id", source)
        )
    )

    def aggregate_daily(*sources: str) -> DataFrame:
        return (
            totals_by_source.filter(source.isin(*sources))
            .groupBy("date_id")
            .agg(*rollup_aggregates())
        )

    summary = StoredTable(
        spark, table_path(output_dir, "daily_sla"), DAILY_SLA_SCHEMA, "date_id"
    )
    if not summary.exists():
        summary.replace(aggregate_daily("kept", "replaced"))
    stored = summary.read()
    current = aggregate_daily("kept", "staged")
    affected_dates = get_partition_values(
        aggregate_daily("replaced", "staged"), "date_id"
    )
    stale_dates = get_partition_values(
        stored.subtract(current).union(current.subtract(stored)), "date_id"
    )
    dates_to_rewrite = list({*affected_dates, *stale_dates})
    summary.replace(
        current.filter(null_safe_isin("date_id", dates_to_rewrite)), dates_to_rewrite
    )
    return summary.read().select(
        "date_id",
        F.col("orders").alias("total_orders"),
        F.col("on_time").alias("on_time_orders"),
        mean_minutes().alias("avg_delivery_min"),
        null_safe_isin("date_id", affected_dates).alias("refreshed"),
    )
