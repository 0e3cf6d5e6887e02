"""Tests for CSV I/O, scratch storage and the warehouse. Edge-case strings are synthetic."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.plans import prepare
from mealmile.session import run_concurrently
from mealmile.sources import storage, tables
from mealmile.sources.csv_files import read_csv, scan_lines, write_csv
from mealmile.sources.raw_export import extract_file_data_lines
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.warehouse import LoadValidationError, Warehouse
from tests.building import (
    SimulatedStop,
    column,
    create_df,
    stop,
    table,
    collect_sorted_tuples,
)


def test_csv_round_trip_preserves_text_precision_and_row_order(
    strained_spark, output_dir
):
    rng = random.Random(8)
    alphabet = [*'a ,"\\\n\r\t#\0é🍜', "\r\n", "NaN", "\N{BYTE ORDER MARK}"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(2_000)]
    numbers = [rng.random() * 10.0 ** rng.randint(-30, 30) for _ in texts]
    rows = list(zip(range(1, 2_001), texts, numbers, texts))
    rows += [(2_001, None, None, None), (2_002, "x" * 100_000, float("-inf"), "")]
    original_df = create_df(
        strained_spark, "place long, first string, number double, last string", *rows
    )
    write_csv(original_df.repartition(4), output_dir, order_by="place")
    schema = original_df.drop("place").schema
    reloaded_df = read_csv(
        strained_spark, output_dir, schema, row_number="place", keep_empty_text=True
    )
    assert sorted(map(tuple, reloaded_df.collect())) == rows

    files = sorted(Path(output_dir).glob("*.csv"))
    contents = [io.StringIO(path.read_bytes().decode(), newline="") for path in files]
    records = [record for content in contents for record in csv.DictReader(content)]
    assert len(files) > 1 and [record["last"] for record in records[:2_000]] == texts


def test_csv_read_infers_schema_and_write_overwrites_previous_export(spark, output_dir):
    write_csv(spark.range(100).repartition(3), output_dir)
    write_csv(
        create_df(spark, "n int, `x.y` double, flag boolean", (1, 2.5, True)),
        output_dir,
    )
    assert collect_sorted_tuples(read_csv(spark, output_dir, row_number="row_no")) == [
        (1, 1, 2.5, True)
    ]


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    for name, count in (("a.csv", 900), ("b.csv", 30)):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, count + 1))
        )
    lines = extract_file_data_lines(scan_lines(session, str(tmp_path)))[1].collect()
    assert len(lines) == 930 and all(
        line.line_no == int(line.line_text) for line in lines
    )


def test_scratch_tables_are_stored_in_checkpoint_dir_until_released(spark):
    scratch_df = storage.materialize(spark.range(3))
    path = scratch_df.inputFiles()[0]
    assert spark.conf.get("spark.checkpoint.dir") in path
    storage.release(scratch_df)
    assert not storage.exists(spark, path)


def test_scratch_scope_releases_only_its_own_tables_across_threads(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, lambda: storage.materialize(spark.range(3))
        )
        storage.release(storage.materialize(scoped_df))
    assert not storage.exists(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == 3


def test_retain_transfers_table_to_enclosing_scope(spark):
    with storage.scratch_scope():
        with storage.scratch_scope():
            retained_df = storage.retain(
                storage.materialize(spark.range(3), free_shuffles=True)
            )
        assert retained_df.count() == 3
    assert not storage.exists(spark, retained_df.inputFiles()[0])


def test_only_scratch_tables_can_be_released(spark, data_dir):
    with pytest.raises(KeyError):
        storage.release(tables.read_table(spark, data_dir, "dim_date"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def build_small_star_schema(spark, *fact_rows):
    rows = {
        "dim_courier": [{"courier_id": ""}],
        "dim_date": [{"date_id": 1}],
        "fact_orders": fact_rows,
    }
    return {
        name: table(spark, name, rows.get(name, []))
        for name in schemas.WAREHOUSE_TABLES
    }


def test_load_via_csv_staging_preserves_values(spark, awkward_dir, tmp_path):
    star_schema = tables.read_star_schema(spark, awkward_dir)
    valid_time_filter = (
        "nvl(time_ordered, '0:0:0') LIKE '0%' AND nvl(time_picked, '2:') LIKE '2:%'"
    )
    star_schema["fact_orders"] = star_schema["fact_orders"].filter(valid_time_filter)
    prepare.stage_star(spark, star_schema, str(tmp_path / "staging"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(
        prepare.read_staged_star(spark, str(tmp_path / "staging"), own_files=True)
    )
    assert warehouse.list_tables() == list(star_schema)
    for name, expected_df in star_schema.items():
        assert (
            collect_sorted_tuples(warehouse.table(name))
            == collect_sorted_tuples(expected_df)
            != []
        )


def test_constraint_violation_rejects_load_and_preserves_existing_tables(
    spark, output_dir
):
    warehouse = Warehouse(spark, output_dir)
    warehouse.load(
        build_small_star_schema(
            spark, {"order_id": "kept", "courier_id": "", "date_id": None}
        )
    )
    invalid_rows = [{"order_id": "twice"}, {"order_id": "twice"}, {"order_id": None}]
    invalid_rows += [
        {"order_id": "a", "date_id": 2},
        {"order_id": "b", "time_picked": "24:05:00"},
    ]
    report_df = warehouse.load(
        build_small_star_schema(
            spark, {"order_id": "fine", "date_id": 1}, *invalid_rows
        )
    )
    assert ("fact_orders", 6, 5, 1) in collect_sorted_tuples(report_df)
    assert column(warehouse.table("fact_orders"), "order_id") == ["kept"]


def test_failed_cast_rejects_load_and_removes_staging_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    star_schema = build_small_star_schema(
        spark, {"order_id": "a", "time_picked": "24:05:00"}
    )
    star_schema["fact_orders"] = star_schema["fact_orders"].withColumn(
        "distance_km", F.lit(1e9)
    )
    expected_violations = (
        "fact_orders.distance_km:unfit_value, fact_orders.time_picked:unfit_value"
    )
    with pytest.raises(LoadValidationError, match=f"refused: {expected_violations}$"):
        warehouse.load_or_raise(star_schema)
    assert warehouse.list_tables() == [] and not list(tmp_path.rglob("*.parquet"))


def test_load_evaluates_fact_table_once(spark, output_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    star_schema = build_small_star_schema(spark, {"order_id": "a"}, {"order_id": "b"})
    star_schema["fact_orders"] = star_schema["fact_orders"].mapInArrow(
        count_rows, schemas.FACT_ORDERS
    )
    assert (
        Warehouse(spark, output_dir).load_or_raise(star_schema)["fact_orders"]
        == rows_read.value
        == 2
    )


def test_interrupted_load_preserves_existing_orders_and_can_be_retried(
    spark, output_dir, monkeypatch
):
    warehouse = Warehouse(spark, output_dir)
    original_write = StoredTable.write_aside
    warehouse.load(build_small_star_schema(spark, {"order_id": "old"}))
    correction_df = table(spark, "fact_orders", [{"order_id": "corrected"}])
    warehouse.open_for_upserts("fact_orders").upsert(correction_df, ["order_id"])

    def fail_on_fact_table(target, df):
        return (stop if "fact_orders" in target.path else original_write)(target, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(StoredTable, "write_aside", fail_on_fact_table)
        warehouse.load(build_small_star_schema(spark, {"order_id": "new"}))
    assert sorted(column(warehouse.table("fact_orders"), "order_id")) == [
        "corrected",
        "old",
    ]
    warehouse.load(build_small_star_schema(spark, {"order_id": "new"}))
    assert column(warehouse.table("fact_orders"), "order_id") == ["new"]


def test_malformed_staged_file_fails_before_load(spark, tmp_path):
    prepare.stage_star(spark, build_small_star_schema(spark), str(tmp_path))
    (tmp_path / "dim_location.csv" / "extra.csv").write_text(
        "location_id,city_type\none,Urban\n"
    )
    with pytest.raises(PySparkException, match="MALFORMED_RECORD"):
        prepare.read_staged_star(spark, str(tmp_path))


def test_warehouse_sql_lists_and_queries_tables_by_name(spark, awkward_dir):
    warehouse = Warehouse(spark.newSession(), awkward_dir)
    assert set(column(warehouse.sql("SHOW TABLES"), "tableName")) == set(
        schemas.WAREHOUSE_TABLES
    )
    statement = "SELECT location_id FROM dim_location WHERE city_type = :city"
    assert collect_sorted_tuples(warehouse.sql(statement, {"city": "Urban"})) == [
        (1,),
        (7,),
    ]
