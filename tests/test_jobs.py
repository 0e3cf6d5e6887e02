"""Test batch job outputs, idempotency and recovery after interruption."""

import shutil
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from mealmile import schemas
from mealmile.catalog import QUERIES
from mealmile.operators.integrity import count_violations
from mealmile.operators.modeling import build_star
from mealmile.plans import extend, ingest, prepare, publish, queries
from mealmile.plans.rebuild import Rebuild
from mealmile.sources import storage
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import read_star_schema, read_table, table_path
from mealmile.sources.warehouse import Warehouse
from tests.building import (
    SimulatedStop,
    column,
    stop,
    append_rows,
    read_stored_table,
    table,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def export_dir(spark, data_dir, tmp_path_factory):
    """Return a directory of CSV files reconstructed from the delivery_csv_lines table."""
    folder = tmp_path_factory.mktemp("export")
    lines_by_file = defaultdict(dict)
    for file_name, line_no, text in read_table(
        spark, data_dir, "delivery_csv_lines"
    ).collect():
        lines_by_file[file_name][line_no] = text + "\n"
    for file_name, lines in lines_by_file.items():
        (folder / file_name).write_bytes(
            "".join(map(lines.get, sorted(lines))).encode()
        )
    return str(folder)


def test_dimensions_use_first_occurrence_regardless_of_partitioning(strained_spark):
    order_dates = [date(2022, 3, 19), date(2022, 2, 11), None, date(2022, 3, 19)]
    rows = [
        {
            "src_seq": 10 * index,
            "order_date": order_date,
            "courier_id": "c",
            "courier_age": 37 - index,
        }
        for index, order_date in enumerate(order_dates)
    ]
    star = build_star(
        table(strained_spark, "orders_cleaned", reversed(rows)).repartition(3)
    )
    assert column(star["fact_orders"].orderBy("src_seq"), "date_id") == [1, 2, 3, 1]
    assert column(star["dim_courier"], "courier_age") == [37]


def test_file_ingestion_matches_line_ingestion_without_duplicates(
    spark, data_dir, export_dir, output_dir
):
    expected = queries.ingest_raw_csv(spark, data_dir, output_dir).orderBy(
        "file_name", "line_no"
    )
    expected = expected.select(*schemas.SOURCE_COLUMNS).collect()
    records_df = ingest.ingest_files(spark, export_dir, output_dir)
    assert (
        ingest.with_source_sequence(records_df)
        .orderBy("src_seq")
        .drop("src_seq")
        .collect()
        == expected
    )
    assert False in column(
        read_stored_table(spark, output_dir, "file_headers"), "header_ok"
    )


def test_staged_csv_files_contain_all_star_schema_tables(spark, data_dir, output_dir):
    facts_df = queries.build_star_schema(spark, data_dir, output_dir)
    staged_tables = prepare.read_staged_star(spark, output_dir)
    for name in schemas.DIMENSIONS:
        dimension_df = staged_tables[name].withColumnsRenamed(
            {"month_name": "month", "year_no": "year"}
        )
        assert_matches_sql(dimension_df, f"build_{name}", data_dir)
    assert collect_sorted_tuples(staged_tables["fact_orders"]) == collect_sorted_tuples(
        facts_df.drop("src_seq")
    )
    counts = dict(read_stored_table(spark, output_dir, "table_row_counts").collect())
    assert counts == {name: df.count() for name, df in staged_tables.items()}
    null_counts_df = read_stored_table(spark, output_dir, "foreign_key_nulls").filter(
        "null_count > 0"
    )
    assert set(column(null_counts_df, "column_name")) <= {"courier_id"}


def test_rebuild_resumes_after_interruption_and_restarts_for_new_input(
    spark, awkward_dir, export_dir, output_dir, monkeypatch
):
    rebuild = Rebuild(spark, table_path(awkward_dir, "deliveries_raw"), output_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(Warehouse, "row_counts", stop)
        rebuild.run()
    with monkeypatch.context() as patch:
        for completed_step in ("profile", "clean", "model"):
            patch.setattr(Rebuild, completed_step, stop)
        assert_matches_sql(rebuild.run(), "rebuild_warehouse_from_raw", awkward_dir)
    reasons = set(
        column(
            read_stored_table(spark, f"{output_dir}/audit", "refused_facts"), "reason"
        )
    )
    assert {
        "order_id:null_key",
        "order_id:repeated_key",
        "time_picked:unfit_value",
    } <= reasons

    weekly_df = Rebuild(spark, export_dir, output_dir, "csv").run()
    counts = read_stored_table(spark, f"{output_dir}/audit", "row_counts").first()
    assert (
        counts.raw_rows
        == ingest.read_accepted_records(spark, f"{output_dir}/ingested").count()
    )
    assert (
        counts.raw_rows
        == counts.dropped_rows + counts.refused_rows + counts.loaded_rows
    )
    assert sum(column(weekly_df, "total_orders")) == counts.loaded_rows > 0


def test_publish_replaces_previous_reports_atomically(
    spark, data_dir, awkward_dir, output_dir, monkeypatch
):
    def assert_published(source_dir):
        for name in publish.LABEL_COLUMNS:
            report_df = publish.read_published_report(spark, output_dir, name)
            assert_matches_sql(report_df, name, source_dir, ordered=True)

    queries.publish_kpi_report(spark, awkward_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(storage, "write_marker", stop)
        queries.publish_kpi_report(spark, data_dir, output_dir)
    assert_published(awkward_dir)
    queries.publish_kpi_report(spark, data_dir, output_dir)
    assert_published(data_dir)


def test_staged_batch_load_is_idempotent(spark, data_dir, output_dir):
    queries.load_staged_batches(spark, data_dir, output_dir)
    report_df = queries.load_staged_batches(spark, data_dir, output_dir)
    assert_matches_sql(report_df, "load_staged_batches", data_dir)
    loaded_df = read_stored_table(spark, output_dir, "loaded_batches")
    assert loaded_df.count() == sum(column(report_df, "loaded_rows")) > 0
    schemas.require_columns(loaded_df.schema, schemas.FACT_ORDERS)


def test_append_assigns_same_ids_after_interruption_and_is_idempotent(
    spark, data_dir, output_dir, monkeypatch
):
    original_replace = StoredTable.replace

    def fail_on_dim_date(stored_table, df):
        (stop if "dim_date" in stored_table.path else original_replace)(
            stored_table, df
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(StoredTable, "replace", fail_on_dim_date)
        queries.append_cleaned_orders(spark, data_dir, output_dir)
    added_df = queries.append_cleaned_orders(spark, data_dir, output_dir)
    assert_matches_sql(added_df, "append_cleaned_orders", data_dir)
    skipped_df = read_stored_table(spark, output_dir, "skipped_orders")
    assert (
        added_df.count() + skipped_df.count()
        == read_table(spark, data_dir, "orders_cleaned").count()
    )
    assert not read_stored_table(spark, output_dir, "unfit_values").isEmpty()

    assert queries.append_cleaned_orders(spark, data_dir, output_dir).isEmpty()
    star = read_star_schema(spark, output_dir)
    for name, original_df in read_star_schema(spark, data_dir).items():
        assert count_violations(star, name).first().violating_rows == 0
        assert original_df.subtract(star[name]).isEmpty()


def test_incremental_load_resumes_after_interruption_and_ingests_each_file_once(
    spark, data_dir, export_dir, tmp_path, output_dir, monkeypatch
):
    landing_dir = shutil.copytree(export_dir, tmp_path / "inbox")
    warehouse = Warehouse(spark, output_dir)
    baseline_counts = extend.orders_by_day(read_table(spark, data_dir, "fact_orders"))
    warehouse.seed_from(data_dir)
    original_write_marker = storage.write_marker

    def fail_on_add_marker(session, path):
        (stop if path.endswith("/add") else original_write_marker)(session, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(storage, "write_marker", fail_on_add_marker)
        extend.extend_from_files(warehouse, str(landing_dir))
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "ingest_files", stop)
        for _ in range(2):
            extend.extend_from_files(warehouse, str(landing_dir))
            growth_df = extend.weekly_growth(warehouse, baseline_counts)
            assert_matches_sql(growth_df, "extend_warehouse_from_exports", data_dir)
    counts = read_stored_table(
        spark, f"{output_dir}/intakes/000001", "row_counts"
    ).first()
    assert counts.added_rows == sum(column(growth_df, "added_orders")) > 0

    synthetic_line = "late,c,30,4,20,70,20,70,1-6-2025,10:00:00,10:05:00,Fog,Low,1,Meal,van,0,No,Urban,20"
    (landing_dir / "late.csv").write_text(
        f"{schemas.EXPORT_HEADER}\n{synthetic_line}\n{synthetic_line}\n"
    )
    extend.extend_from_files(warehouse, str(landing_dir))
    counts = read_stored_table(
        spark, f"{output_dir}/intakes/000002", "row_counts"
    ).first()
    assert (counts.accepted_rows, counts.skipped_rows, counts.added_rows) == (2, 1, 1)
    festival_df = publish.read_published_report(
        spark, f"{output_dir}/reports", "festival_impact"
    )
    assert (
        sum(column(festival_df, "order_count"))
        == warehouse.table("fact_orders").count()
    )


@pytest.mark.parametrize(
    "job", ["build_star_schema", "explain_late_orders", "rebuild_warehouse_from_raw"]
)
def test_jobs_clean_up_scratch_tables(spark, awkward_dir, output_dir, job):
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"), "mealmile")
    existing_paths = set(scratch_root.glob("scratch-*"))
    assert not QUERIES[job](spark, awkward_dir, output_dir).isEmpty()
    assert set(scratch_root.glob("scratch-*")) == existing_paths


def test_fact_orders_upsert_is_idempotent(spark, awkward_dir, output_dir):
    for _ in range(2):
        merged_df = queries.upsert_fact_orders(spark, awkward_dir, output_dir)
        assert_matches_sql(merged_df, "upsert_fact_orders", awkward_dir)
    facts_df = read_table(spark, output_dir, "fact_orders")
    assert collect_sorted_tuples(facts_df) == collect_sorted_tuples(
        merged_df.drop("change_type")
    )
    violations_df = queries.staged_batch_faults(spark, awkward_dir).filter(
        "rule != 'repeated_key'"
    )
    rejected_df = read_stored_table(spark, output_dir, "rejected_orders")
    assert collect_sorted_tuples(rejected_df, "src_seq") == collect_sorted_tuples(
        violations_df.select("src_seq").distinct()
    )


def test_dim_courier_upsert_is_idempotent(spark, awkward_dir, output_dir):
    first_run_rows = collect_sorted_tuples(
        queries.upsert_dim_courier(spark, awkward_dir, output_dir).drop("change_type")
    )
    second_run_df = queries.upsert_dim_courier(spark, awkward_dir, output_dir)
    assert set(column(second_run_df, "change_type")) == {"kept"}
    assert (
        collect_sorted_tuples(read_table(spark, output_dir, "dim_courier"))
        == first_run_rows
    )


def test_daily_summary_refreshes_in_place_when_order_date_changes(spark, tmp_path):
    folder = str(tmp_path)
    for name in schemas.DIMENSIONS:
        append_rows(folder, name, [])
    append_rows(folder, "dim_date", [{"date_id": date_id} for date_id in range(5)])
    append_rows(
        folder,
        "fact_orders",
        [{"order_id": "stays", "date_id": 0}, {"order_id": "moves"}],
    )
    for date_id in (2, 3):
        append_rows(
            folder,
            "staged_orders",
            [{"src_seq": date_id, "order_id": "moves", "date_id": date_id}],
        )
        for _ in range(2):
            summary_df = queries.refresh_daily_sla(spark, folder, folder)
            actual = collect_sorted_tuples(
                summary_df, "date_id", "total_orders", "refreshed"
            )
            assert actual == [(0, 1, False), (date_id, 1, True)]
        merged_df = queries.upsert_fact_orders(spark, folder, folder)
        assert collect_sorted_tuples(merged_df, "date_id", "change_type") == [
            (0, "kept"),
            (date_id, "updated"),
        ]
