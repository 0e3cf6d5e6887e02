"""Load staged fact batches all-or-nothing, enforcing the warehouse's types and constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import null_safe_isin
from mealmile.operators import integrity
from mealmile.operators.conform import conform_to_schema
from mealmile.operators.joins import lookup_join
from mealmile.sources.storage import materialize, scratch_scope
from mealmile.sources.stored_table import StoredTable, get_partition_values
from mealmile.sources.tables import table_path, write_table

# Maps each violation count column in the load report to the rules it covers.
VIOLATION_CATEGORIES = {
    "key_faults": (integrity.NULL_KEY, integrity.DUPLICATE_KEY),
    "reference_faults": (integrity.UNKNOWN_KEY,),
    "type_faults": (integrity.INVALID_VALUE,),
}


def find_batch_violations(
    staged: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate each batch independently and return one row per violation.

    The result has the columns `batch_id`, `src_seq`, `column_name` and `rule`.
    """
    id_columns = ["batch_id", "src_seq"]
    key_columns = ["batch_id", "order_id"]
    row_violations = integrity.explode_violations(
        integrity.with_rejection_reason(staged, "fact_orders", dimensions), id_columns
    )
    duplicate_keys = materialize(
        staged.groupBy(*key_columns).count().filter(F.col("count") > 1)
    )
    duplicate_rows = lookup_join(
        staged.select("src_seq", *key_columns), duplicate_keys, key_columns, "left_semi"
    )
    return row_violations.union(
        duplicate_rows.select(
            *id_columns, F.lit("order_id"), F.lit(integrity.DUPLICATE_KEY)
        )
    )


@scratch_scope()
def load_batches(
    staged: DataFrame, dimensions: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Load the batches that have no violations and return a load report covering every batch.

    Writes `batch_faults`, `load_report` and `loaded_batches`. The last is partitioned by batch:
    resubmitting a batch overwrites its partition, or clears it if the batch is now rejected. Loads
    are therefore idempotent, and other batches from earlier runs are preserved.
    """
    violations = write_table(
        find_batch_violations(staged, dimensions), output_dir, "batch_faults"
    )
    batch_results = materialize(_build_load_report(staged, violations))
    accepted = lookup_join(
        staged, batch_results.filter("accepted"), ["batch_id"], "left_semi"
    )
    conformed = conform_to_schema(accepted, schemas.FACT_ORDERS)
    path = table_path(output_dir, "loaded_batches")
    batch_ids = get_partition_values(batch_results, "batch_id")
    target_table = StoredTable(staged.sparkSession, path, conformed.schema, "batch_id")
    target_table.replace(conformed, batch_ids)
    loaded_by_batch = (
        target_table.read()
        .filter(null_safe_isin("batch_id", batch_ids))
        .groupBy("batch_id")
    )
    report = batch_results.join(
        loaded_by_batch.agg(F.count("*").alias("loaded_rows")), "batch_id", "left"
    )
    return write_table(report.fillna({"loaded_rows": 0}), output_dir, "load_report")


def _build_load_report(staged: DataFrame, violations: DataFrame) -> DataFrame:
    invalid_rows = violations.groupBy("batch_id", "src_seq").agg(
        *(
            F.bool_or(F.col("rule").isin(*rules)).alias(category)
            for category, rules in VIOLATION_CATEGORIES.items()
        )
    )
    violation_counts = invalid_rows.groupBy("batch_id").agg(
        *(F.count_if(category).alias(category) for category in VIOLATION_CATEGORIES)
    )
    return (
        staged.groupBy("batch_id")
        .agg(F.count("*").alias("staged_rows"))
        .join(violation_counts, "batch_id", "left")
        .fillna(0, list(VIOLATION_CATEGORIES))
        .withColumn("accepted", F.greatest(*VIOLATION_CATEGORIES) == 0)
    )
