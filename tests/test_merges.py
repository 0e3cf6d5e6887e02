"""Tests for jobs that repeatedly modify the same stored tables."""

import re
from pathlib import Path

import pytest

from mealmile import schemas
from mealmile.catalog import QUERIES
from mealmile.plans import batches, merge, publish
from mealmile.sources import storage
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import (
    open_for_upserts,
    read_dimensions,
    read_star_schema,
    read_table,
)
from tests.building import (
    SimulatedStop,
    create_df,
    stop,
    append_rows,
    read_stored_table,
    table,
    collect_sorted_tuples,
)
from tests.test_query_plans import explain_plan

KEYED_SCHEMA = "key string, day int, value int"


@pytest.fixture
def warehouse_dir(tmp_path):
    for name in schemas.DIMENSIONS:
        append_rows(tmp_path, name, [])
    append_rows(tmp_path, "dim_date", [{"date_id": day} for day in range(5)])
    append_rows(
        tmp_path,
        "fact_orders",
        [{"order_id": "stays", "date_id": 0}, {"order_id": "moves"}],
    )
    return str(tmp_path)


def create_keyed_table(spark, folder):
    return StoredTable(
        spark,
        f"{folder}/table",
        create_df(spark, KEYED_SCHEMA).schema,
        partition_by="day",
    )


def list_parquet_files(folder):
    return sorted(path for path in Path(folder).rglob("*.parquet") if path.is_file())


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, output_dir):
    target = create_keyed_table(spark, output_dir)
    create_df(
        spark, KEYED_SCHEMA, ("a", 1, 0), ("b", 2, 0), (None, None, 0)
    ).write.parquet(target.path)
    target.upsert(create_df(spark, KEYED_SCHEMA, ("c", 3, 1)), ["key"])
    untouched_files = list_parquet_files(f"{target.path}/day=1")
    path_counts = []
    for value in (2, 3, 4):
        target.upsert(
            create_df(spark, KEYED_SCHEMA, (None, 3, value), ("b", 3, value)), ["key"]
        )
        path_counts.append(len(list(Path(output_dir).rglob("*"))))
    expected = [("a", 1, 0), ("b", 3, 4), ("c", 3, 1), (None, 3, 4)]
    assert collect_sorted_tuples(target.read()) == expected
    assert (
        collect_sorted_tuples(spark.read.parquet(target.path), "key", "day", "value")
        == expected
    )
    assert list_parquet_files(f"{target.path}/day=1") == untouched_files != []
    assert len(set(path_counts)) == 1


@pytest.mark.parametrize(
    "step, is_committed",
    [("commit", False), ("finish", True), ("_empty_partitions", True)],
)
def test_interrupted_upsert_is_atomic(
    spark, output_dir, monkeypatch, step, is_committed
):
    target = create_keyed_table(spark, output_dir)
    target.replace(create_df(spark, KEYED_SCHEMA, ("a", 1, 0), ("b", 2, 0)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(StoredTable, step, stop)
        target.upsert(create_df(spark, KEYED_SCHEMA, ("a", 3, 1)), ["key"])
    expected = [("a", 3, 1) if is_committed else ("a", 1, 0), ("b", 2, 0)]
    assert collect_sorted_tuples(target.read()) == expected
    target.upsert(create_df(spark, KEYED_SCHEMA, ("c", 4, 2)), ["key"])
    assert (
        collect_sorted_tuples(target.read()) == [*expected, ("c", 4, 2)]
        and not target.unfinished()
    )


def test_discard_staging_ignores_directories_not_created_by_this_process(
    spark, tmp_path
):
    (tmp_path / "foreign").mkdir()
    storage.discard_staging(spark, str(tmp_path / "foreign"))
    assert (tmp_path / "foreign").exists()


@pytest.mark.parametrize("merge_first", [False, True])
def test_later_file_takes_precedence_regardless_of_src_seq(
    spark, warehouse_dir, merge_first
):
    fact_table = open_for_upserts(spark, warehouse_dir, "fact_orders")
    for src_seq, day in ((10, 2), (5, 3), (5, 3)):
        row = {"src_seq": src_seq, "order_id": "moves", "date_id": day}
        staged_df = table(spark, "staged_orders", [row])
        for is_merge in (merge_first, not merge_first):
            star_schema = read_star_schema(spark, warehouse_dir)
            if is_merge:
                merged_df = merge.merge_staged(
                    staged_df, star_schema, fact_table, warehouse_dir
                )
            else:
                summary_df = merge.refresh_daily_summary(
                    staged_df, star_schema, warehouse_dir
                )
        assert collect_sorted_tuples(merged_df, "date_id", "change_type") == [
            (0, "kept"),
            (day, "updated"),
        ]
        counts_df = (
            read_stored_table(spark, warehouse_dir, "fact_orders")
            .groupBy("date_id")
            .count()
        )
        assert (
            collect_sorted_tuples(summary_df, "date_id", "total_orders")
            == collect_sorted_tuples(counts_df)
            == [(0, 1), (day, 1)]
        )


def test_loaded_batch_is_deleted_when_later_rejected(spark, warehouse_dir, output_dir):
    dimensions = read_dimensions(spark, warehouse_dir)
    batch1_row, batch2_row = (
        {"src_seq": n, "batch_id": n, "order_id": "a"} for n in (1, 2)
    )
    invalid_row = {"src_seq": 3, "batch_id": 1, "order_id": None}
    for rows, expected_report, expected_counts in (
        ([batch1_row, batch2_row], [(1, True, 1), (2, True, 1)], [(1, 1), (2, 1)]),
        ([batch1_row, invalid_row], [(1, False, 0)], [(2, 1)]),
    ):
        report_df = batches.load_batches(
            table(spark, "staged_orders", rows), dimensions, output_dir
        )
        assert (
            collect_sorted_tuples(report_df, "batch_id", "accepted", "loaded_rows")
            == expected_report
        )
        stored_df = read_stored_table(spark, output_dir, "loaded_batches")
        assert (
            collect_sorted_tuples(stored_df.groupBy("batch_id").count())
            == expected_counts
        )


@pytest.mark.parametrize(
    "job", ["upsert_fact_orders", "stream_upsert_orders", "append_cleaned_orders"]
)
def test_reports_do_not_shuffle_modified_fact_table(
    strained_spark, awkward_dir, output_dir, job
):
    QUERIES[job](strained_spark, awkward_dir, output_dir)
    for name in schemas.DIMENSIONS:
        if not Path(output_dir, f"{name}.parquet").exists():
            append_rows(output_dir, name, [])
    for report_name in publish.LABEL_COLUMNS:
        assert not re.search(
            "order_id", explain_plan(QUERIES[report_name](strained_spark, output_dir))
        )
    stored_df = read_stored_table(strained_spark, output_dir, "fact_orders")
    fact_df = read_table(strained_spark, output_dir, "fact_orders")
    assert (
        collect_sorted_tuples(stored_df, *fact_df.columns)
        == collect_sorted_tuples(fact_df)
        != []
    )
