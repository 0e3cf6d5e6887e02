"""Test loading CSV files written by external tools. The edge cases and errors are synthetic."""

import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.cli import main
from mealmile.plans import handovers, prepare, queries
from mealmile.sources.csv_files import read_csv, read_csv_fields
from mealmile.sources.tables import read_table, write_tables
from tests.building import column, create_df, read_stored_table, collect_sorted_tuples

LINE_ENDINGS = ["\n", "\r\n"]
DEFAULT_FACT_ROW = dict.fromkeys(schemas.FACT_ORDERS.names, "") | {
    "order_id": "007",
    "courier_id": "c",
    "date_id": "1.0",
    "order_type": " two\r\nlines\r",
    "delivery_minutes": "24.5",
    "distance_km": "1.005",
    "is_peak_hour": "True",
    "time_ordered": "9:5:0",
}


def write_csv(path, header, rows, line_ending="\r\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_ending).writerows([header, *rows])
        file.write(line_ending)


def write_export(path, orders):
    columns = schemas.ORDERS_CLEANED.names[1:]
    write_csv(
        path, columns, [[order.get(name) for name in columns] for order in orders]
    )


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing the accumulator each time a row is read."""
    return df.filter(
        F.udf(lambda: accumulator.add(1) is None, "boolean").asNondeterministic()()
    )


def write_staged_tables(folder, **overrides):
    rows_by_table = {
        "dim_courier": [["c", "24.0", "4.5", ""]],
        "dim_date": [[1, "2025-03-01", "Saturday", "true", "March", 2025]],
        "fact_orders": [DEFAULT_FACT_ROW.values()],
    } | overrides
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        if (rows := rows_by_table.get(name, [])) is not None:
            write_csv(
                folder / f"{name}.csv", [name.upper() for name in schema.names], rows
            )
    return str(folder)


@pytest.mark.parametrize("last", ["note", "km"])
def test_lf_and_crlf_parse_identically_with_explicit_and_inferred_schemas(
    spark, tmp_path, last
):
    notes = ["Urban", "a\r\nb", "a\rb\n", None, ' "x" ']
    rows = [
        (n, n % 2 == 0, date(2025, 1, n), note, n / 4)
        for n, note in enumerate(notes, 1)
    ]
    source_df = create_df(
        spark, "n int, flag boolean, day date, note string, km double", *rows
    )
    source_df = source_df.select(*source_df.drop(last).columns, last)
    for name, line_ending in zip(("a b.csv", "b[1].csv"), LINE_ENDINGS):
        write_csv(
            tmp_path / "mixed" / name,
            source_df.columns,
            source_df.collect(),
            line_ending,
        )
        write_csv(
            tmp_path / str(len(line_ending)) / "one.csv",
            source_df.columns,
            source_df.collect(),
            line_ending,
        )
    for folder, expected_df in (
        ("1", source_df),
        ("2", source_df),
        ("mixed", source_df.union(source_df)),
    ):
        for schema in (source_df.schema, None):
            actual_df = read_csv(spark, str(tmp_path / folder), schema)
            assert actual_df.dtypes == source_df.dtypes and collect_sorted_tuples(
                actual_df
            ) == collect_sorted_tuples(expected_df)


def test_external_export_produces_same_facts_as_source_table(
    spark, data_dir, tmp_path, output_dir
):
    cleaned_df = (
        read_table(spark, data_dir, "orders_cleaned").orderBy("src_seq").drop("src_seq")
    )
    cleaned_df = cleaned_df.selectExpr("*", "'007' AS remark")
    rows = cleaned_df.withColumn(
        "courier_age", cleaned_df.courier_age.cast("double")
    ).collect()
    write_csv(tmp_path / "export" / "a.csv", cleaned_df.columns, rows[:999], "\n")
    write_csv(
        tmp_path / "export" / "b.csv",
        cleaned_df.columns[::-1],
        (r[::-1] for r in rows[999:]),
    )
    modelled_df = handovers.model_cleaned_csv(
        spark, str(tmp_path / "export"), output_dir
    )

    facts_df = (
        queries.build_star_schema(spark, data_dir).orderBy("src_seq").drop("src_seq")
    )
    sorted_df = modelled_df.orderBy("row_no")
    assert column(sorted_df, "row_no") == list(range(1, len(rows) + 1))
    assert (
        sorted_df.select(*facts_df.columns).collect()
        == facts_df.replace("", None).collect()
    )
    assert column(sorted_df, "order_date") == [row.order_date for row in rows]
    inferred_types = dict(
        collect_sorted_tuples(
            read_stored_table(spark, output_dir, "input_columns"),
            "column_name",
            "inferred_type",
        )
    )
    assert inferred_types == dict(cleaned_df.dtypes) | {"remark": "int"}


def test_modelling_scans_records_three_times_and_facts_twice(
    strained_spark, tmp_path, output_dir, monkeypatch
):
    """Scan records for type inference, dimensions and facts; scan facts for CSV export and attributes."""
    record_reads, fact_reads = (
        strained_spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def instrumented_read(*args, **kwargs):
        return with_read_counter(read_csv_fields(*args, **kwargs), record_reads)

    def instrumented_write(*args, **kwargs):
        tables = write_tables(*args, **kwargs).items()
        return {
            name: with_read_counter(df, fact_reads) if name == "fact_orders" else df
            for name, df in tables
        }

    monkeypatch.setattr(handovers, "read_csv_fields", instrumented_read)
    monkeypatch.setattr(prepare, "write_tables", instrumented_write)
    write_export(tmp_path / "export.csv", [{"order_id": n} for n in range(10)])
    handovers.model_cleaned_csv(
        strained_spark, str(tmp_path / "export.csv"), output_dir
    )
    assert (record_reads.value, fact_reads.value) == (30, 20)


@pytest.mark.parametrize("copies", [0, 2])
def test_nulls_duplicates_and_empty_files_are_modelled_and_counted(
    strained_spark, tmp_path, output_dir, copies
):
    export_path = tmp_path / "export"
    order_date = date(2025, 3, 1)
    orders = [
        {"order_id": "o", "courier_id": "c", "order_date": order_date},
        {"courier_age": 31},
        {},
    ]
    write_export(export_path / "a.csv", [])
    write_export(export_path / "b.csv", orders * copies)
    (export_path / "c.csv").touch()
    modelled_df = handovers.model_cleaned_csv(
        strained_spark, str(export_path), output_dir
    )

    def read_report(name, *columns):
        return collect_sorted_tuples(
            read_stored_table(strained_spark, output_dir, name), *columns
        )

    expected = [
        ("o", 1, None, order_date),
        (None, 2, 31, None),
        (None, 2, 31, None),
    ] * copies
    actual = collect_sorted_tuples(
        modelled_df, "row_no", "order_id", "date_id", "courier_age", "order_date"
    )
    assert actual == [(row_no, *row) for row_no, row in enumerate(expected, 1)]
    assert set(read_report("input_columns", "rows_read")) == {(len(expected),)}
    null_counts = dict.fromkeys(schemas.FOREIGN_KEYS, 0) | {"courier_id": 2 * copies}
    assert read_report("foreign_key_nulls") == [
        (key, null_counts[key], len(expected)) for key in sorted(null_counts)
    ]
    row_counts = [2, 1, 2, 1, 1, len(expected)] if expected else [0] * 6
    assert dict(read_report("table_row_counts")) == dict(
        zip(schemas.WAREHOUSE_TABLES, row_counts)
    )


def test_headers_are_read_from_every_file_without_full_scan(spark, tmp_path):
    for index in range(4):
        header = ["a", "b"] if index else ["b", "a"]
        write_csv(
            tmp_path / f"{index}.csv", header, [[name * 50 for name in header]] * 20_000
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", "1")
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem

    def get_bytes_read():
        return sum(stats.getBytesRead() for stats in hadoop_fs.getAllStatistics())

    bytes_before = get_bytes_read()
    fields_df = read_csv_fields(session, str(tmp_path))
    assert get_bytes_read() - bytes_before < (tmp_path / "0.csv").stat().st_size
    assert collect_sorted_tuples(fields_df.groupBy("a", "b").count()) == [
        ("a" * 50, "b" * 50, 80_000)
    ]


def test_staging_load_casts_to_warehouse_schema(spark, tmp_path, output_dir, capsys):
    staging_dir = write_staged_tables(tmp_path / "staging")
    main(["load", staging_dir, output_dir])
    assert "09:05:00" in capsys.readouterr().out
    [order] = handovers.load_staging_folder(spark, staging_dir, output_dir).collect()
    assert {
        name: value for name, value in order.asDict().items() if value is not None
    } == {
        "order_id": "007",
        "courier_id": "c",
        "date_id": 1,
        "order_type": " two\r\nlines\r",
        "delivery_minutes": 24,
        "distance_km": Decimal("1.01"),
        "is_peak_hour": True,
        "time_ordered": "09:05:00",
        "courier_rating": Decimal("4.50"),
        "order_date": date(2025, 3, 1),
    }


def test_invalid_staging_data_raises_specific_error_and_leaves_warehouse_unchanged(
    spark, tmp_path, output_dir
):
    handovers.load_staging_folder(
        spark, write_staged_tables(tmp_path / "good"), output_dir
    )
    error_cases = {
        "lacks the table dim_date": {"dim_date": None},
        "MALFORMED_RECORD": {"dim_location": [[1, "Urban", "one too many"]]},
        "dim_location.location_id:null_key": {"dim_location": [["", "Urban"]]},
        "dim_courier.courier_rating:unfit_value": {
            "dim_courier": [["c", 24, "NaN", 1]]
        },
        "fact_orders.courier_id:unknown_key": {"dim_courier": []},
        "fact_orders.order_id:repeated_key": {
            "fact_orders": [DEFAULT_FACT_ROW.values()] * 2
        },
    }
    for index, (expected_error, overrides) in enumerate(error_cases.items()):
        with pytest.raises(Exception, match=expected_error):
            handovers.load_staging_folder(
                spark,
                write_staged_tables(tmp_path / str(index), **overrides),
                output_dir,
            )
    assert collect_sorted_tuples(
        read_stored_table(spark, output_dir, "dim_courier")
    ) == [("c", 24, Decimal("4.50"), None)]
    assert read_stored_table(spark, output_dir, "fact_orders").count() == 1
