"""Test reconciliation of staged rows against stored orders. All orders here are synthetic."""

from pyspark.sql import functions as F

from mealmile.operators import joins
from mealmile.quality.load_audits import diff_staged_orders
from mealmile.quality.queries import reconcile_staged_orders
from tests.building import table, collect_sorted_tuples


def test_stored_orders_scan_applies_bloom_filter(spark, data_dir):
    plan = (
        reconcile_staged_orders(spark, data_dir)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert any("might_contain" in line for line in filters)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(20_000).select(F.col("id").cast("string"))
    keys_df = values_df.filter("id LIKE '%0'")
    filtered_df = values_df.filter(joins.bloom_might_contain(F.col("id"), keys_df))
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 3_000


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_BYTES", 8)
    keys_df = spark.range(5_000)
    assert (
        keys_df.filter(joins.bloom_might_contain(F.col("id"), keys_df)).count() == 5_000
    )


def test_diff_handles_null_empty_and_duplicate_ids_and_empty_tables(strained_spark):
    def collect_diff(staged, stored):
        staged = table(strained_spark, "staged_orders", staged)
        return collect_sorted_tuples(
            diff_staged_orders(staged, table(strained_spark, "fact_orders", stored))
        )

    order_ids = [None, "", "twice", "twice", "new"]
    staged = [
        {"src_seq": seq, "order_id": order_id} for seq, order_id in enumerate(order_ids)
    ]
    stored = [{"order_id": order_id} for order_id in (None, "", "twice", "other")]
    stored.append({"order_id": "twice", "time_picked": "noon"})
    assert collect_diff(staged, stored) == [
        ("", 1, "same", ""),
        ("new", 4, "new", ""),
        ("twice", 3, "changed", "time_picked"),
        ("twice", 3, "same", ""),
    ]
    assert [status for _, _, status, _ in collect_diff(staged, [])] == ["new"] * 3
    assert collect_diff([], stored) == collect_diff(staged[:1], stored) == []
