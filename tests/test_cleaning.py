"""Tests for the cleaning operators and the cleaning job. The dirty records are synthetic."""

import pytest

from mealmile.operators import cleaning, repair
from mealmile.plans import prepare
from mealmile.plans.queries import clean_deliveries, profile_raw_deliveries
from mealmile.schemas import SchemaMismatch
from tests.building import (
    column,
    create_df,
    read_stored_table,
    table,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql

VALID_RECORD = {
    "time_orderd": "12:00:00",
    "city": " Metropolitian ",
    "restaurant_latitude": 12.0,
}


def raw_rows(spark, *overrides):
    rows = [
        VALID_RECORD | {"src_seq": i} | override for i, override in enumerate(overrides)
    ]
    return table(spark, "deliveries_raw", rows)


def values(spark, data_type, *column_values):
    return create_df(
        spark, f"value {data_type}", *((value,) for value in column_values)
    )


def test_filter_coordinates_drops_invalid_values(spark):
    latitudes_df = values(
        spark, "double", 0.0, -12.9, 5.999, 6.0, None, float("nan"), float("inf")
    )
    assert column(cleaning.filter_coordinates(latitudes_df, "value"), "value") == [6.0]


def test_median_is_interpolated_and_then_truncated(spark):
    imputed_df = cleaning.impute_median(
        values(spark, "double", 29.0, 30.0, None), ["value"]
    )
    assert column(imputed_df, "value") == [29, 30, 29.5]
    assert column(cleaning.truncate_to_int(imputed_df, ["value"]), "value") == [
        29,
        30,
        29,
    ]


def test_impute_mode_breaks_ties_by_smallest_value_and_ignores_nulls(spark):
    imputed_df = cleaning.impute_mode(
        values(spark, "string", "Low", "Jam", None, None), ["value"]
    )
    assert column(imputed_df, "value") == ["Low", "Jam", "Jam", "Jam"]


def test_percentile_cap_is_interpolated_and_preserves_nulls(spark):
    capped_df = cleaning.cap_percentile(
        values(spark, "double", 1.0, 2.0, 3.0, 10.0, None), "value"
    )
    assert column(capped_df, "value") == [1, 2, 3, pytest.approx(9.79), None]


def test_imputation_and_capping_are_noops_on_all_null_or_empty_input(spark):
    all_null_df = values(spark, "double", None)
    assert column(cleaning.impute_median(all_null_df, ["value"]), "value") == [None]
    assert cleaning.cap_percentile(all_null_df.limit(0), "value").isEmpty()


def test_parse_dates_with_custom_format(spark):
    strings_df = values(spark, "string", "2022-03-19", "x")
    parsed_df = cleaning.parse_dates(strings_df, ["value"], "yyyy-MM-dd")
    assert list(map(str, column(parsed_df, "value"))) == ["2022-03-19", "None"]


def test_dropped_row_is_attributed_to_first_failed_rule(spark):
    raw_df = raw_rows(
        spark,
        {"time_orderd": "NaN ", "city": None},
        {"city": "NaN", "restaurant_latitude": 0.0},
        {"restaurant_latitude": -0.0},
        {"restaurant_latitude": float("nan")},
        {"time_orderd": " "},
    )
    failed_rules_df = repair.parse_orders(raw_df).select(
        repair.drop_rule().alias("rule")
    )
    assert column(failed_rules_df, "rule") == [*repair.DROP_RULES, None]


def test_capping_does_not_mark_late_orders_on_time(spark):
    raw_df = raw_rows(
        spark, {"time_taken_min": "(min) 10"}, {"time_taken_min": "(min) 31"}
    )
    statistics = repair.CleaningStatistics(minutes_cap=20.5)
    cleaned_df = repair.impute_and_enrich_orders(
        repair.parse_orders(raw_df), statistics
    )
    assert collect_sorted_tuples(cleaned_df, "delivery_minutes", "is_on_time") == [
        (10, 1),
        (20.5, 0),
    ]


def test_imputation_statistics_exclude_dropped_rows(spark, output_dir):
    invalid_row = {
        "city": "NaN",
        "weatherconditions": "conditions Fog",
        "delivery_person_age": "60",
    }
    raw_df = raw_rows(
        spark,
        {"weatherconditions": "conditions Sunny", "delivery_person_age": "20"},
        {"weatherconditions": "conditions NaN", "delivery_person_age": "old"},
        invalid_row,
        invalid_row,
    )
    cleaned_df = prepare.clean_export(raw_df, output_dir)
    checked_columns = (
        "weather",
        "courier_age",
        "city_type",
        "multi_deliveries",
        "is_festival",
    )
    assert (
        collect_sorted_tuples(cleaned_df, *checked_columns)
        == [("Sunny", 20, "Metropolitan", 0, "No")] * 2
    )


def test_rejects_mismatched_schema(spark, output_dir):
    raw_df = raw_rows(spark, {}).drop("city")
    mistyped_df = raw_df.withColumn(
        "vehicle_condition", raw_df.vehicle_condition.cast("string")
    )
    with pytest.raises(
        SchemaMismatch, match="vehicle_condition should be int.*city .* missing"
    ):
        prepare.clean_export(mistyped_df, output_dir)


def test_cleaning_overwrites_previous_output_and_writes_reports(
    spark, data_dir, awkward_dir, output_dir
):
    clean_deliveries(spark, data_dir, output_dir)
    cleaned_df = clean_deliveries(spark, awkward_dir, output_dir)
    assert_matches_sql(cleaned_df, "clean_deliveries", awkward_dir)
    for report in ("drop_funnel", "imputation_report", "outlier_report"):
        assert_matches_sql(
            read_stored_table(spark, output_dir, report), report, awkward_dir
        )
    remaining_nulls = dict(
        read_stored_table(spark, output_dir, "remaining_nulls")
        .drop("row_count")
        .collect()
    )
    null_counts = cleaned_df.toPandas().isna().sum()
    assert remaining_nulls == null_counts[null_counts > 0].to_dict()
    assert remaining_nulls.keys().isdisjoint(repair.IMPUTED_COLUMNS)


def test_profiling_writes_auxiliary_reports(spark, awkward_dir, output_dir):
    profile_raw_deliveries(spark, awkward_dir, output_dir)
    query_by_report = {
        "first_rows": "preview_raw_rows",
        "value_counts": "category_value_counts",
        "coordinate_audit": "coordinate_audit",
    }
    for report, query_name in query_by_report.items():
        assert_matches_sql(
            read_stored_table(spark, output_dir, report), query_name, awkward_dir
        )
