"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from mealmile.catalog import QUERIES
from mealmile.operators import repair
from mealmile.plans import prepare, publish
from mealmile.reports.kpis import management_reports
from mealmile.sources.csv_files import scan_lines
from mealmile.sources.raw_export import extract_file_data_lines, parse_lines
from mealmile.sources.tables import read_star_schema, read_table, write_tables

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8_000


def explain_plan(df, mode="formatted"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_scanned_columns(df, table_name):
    read_schemas = re.findall(
        rf"Location: .*{table_name}\.parquet.*\n(?:.+\n)*?ReadSchema: (.*)",
        explain_plan(df),
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def test_each_report_scans_fact_table_once_with_column_pruning(spark, data_dir):
    for name in publish.LABEL_COLUMNS:
        (columns,) = get_scanned_columns(QUERIES[name](spark, data_dir), "fact_orders")
        assert len(columns) <= 5


def test_management_reports_share_fact_table_scan(spark, data_dir):
    reports = management_reports(read_star_schema(spark, data_dir))
    assert not any(
        get_scanned_columns(report_df, "fact_orders") for report_df in reports.values()
    )


def test_parsing_prunes_unused_columns(spark, data_dir):
    funnel_df = QUERIES["drop_funnel"](spark, data_dir)
    expected_columns = {"time_orderd", "city", "restaurant_latitude"}
    assert get_scanned_columns(funnel_df, "deliveries_raw") == [expected_columns]


def test_cleaning_has_no_shuffle_or_python_udf_and_fits_jit_limit(spark, data_dir):
    orders_df = repair.filter_usable_orders(
        repair.parse_orders(read_table(spark, data_dir, "deliveries_raw"))
    )
    cleaned_df = repair.impute_and_enrich_orders(
        orders_df, repair.CleaningStatistics(30, 4.5, "Fog", "Low", 55)
    )
    assert not re.search("Exchange|Python", explain_plan(cleaned_df))
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(cleaned_df, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_cleaning_pushes_down_latitude_filter(spark, data_dir, output_dir, monkeypatch):
    written_tables = {}

    def capture_and_write(session, tables, folder):
        written_tables.update(tables)
        return write_tables(session, tables, folder)

    monkeypatch.setattr(prepare, "write_tables", capture_and_write)
    QUERIES["clean_deliveries"](spark, data_dir, output_dir)
    plan = explain_plan(written_tables["orders_cleaned"])
    assert (
        "GreaterThanOrEqual(restaurant_latitude,6.0)" in plan and "Exchange" not in plan
    )


def test_parsing_file_lines_does_not_shuffle(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a,b\n1,2\n")
    _, data_lines_df = extract_file_data_lines(scan_lines(spark, str(tmp_path)))
    plan = explain_plan(parse_lines(data_lines_df), "simple")
    assert plan.count("FileScan text") == 1 and not re.search(r"\bExchange", plan)


@pytest.mark.parametrize(
    "name",
    [
        "courier_ranking",
        "courier_weekly_leaderboard",
        "stratified_order_sample",
        "reconcile_staged_orders",
    ],
)
def test_window_group_limit_applies_before_shuffle(spark, data_dir, name):
    plan = explain_plan(QUERIES[name](spark, data_dir), "simple")
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("name", ["courier_ranking", "restaurant_prep", "weekly_sla"])
def test_dimension_joins_respect_broadcast_threshold(strained_spark, data_dir, name):
    assert "Broadcast" not in explain_plan(QUERIES[name](strained_spark, data_dir))


@pytest.mark.parametrize(
    "name, column",
    [
        ("courier_retention", "courier_id"),
        ("restaurant_rolling_sla", "restaurant_id"),
        ("dropoff_heatmap", "delivery_lat"),
    ],
)
def test_not_null_filters_are_pushed_down(spark, data_dir, name, column):
    plan = explain_plan(QUERIES[name](spark, data_dir))
    assert re.search(rf"PushedFilters: .*IsNotNull\({column}\)", plan)
