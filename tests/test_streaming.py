"""Test that streams match batch results across micro-batch splits, restarts and replays."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from mealmile.catalog import QUERIES
from mealmile.operators import repair
from mealmile.plans.queries import staged_batch_faults
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import read_table
from mealmile.streaming import intake, monitors, service_level
from mealmile.streaming.runtime import read_table_stream
from tests import awkward_tables
from tests.building import (
    SimulatedStop,
    column,
    stop,
    append_rows,
    read_stored_table,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql, assert_same_table

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
STREAM_SOURCE_TABLES = ("deliveries_raw", "staged_orders")


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Return each stream's output directory and result after three batches of shuffled rows.

    During the second batch, every stream that modifies a stored table fails right after its
    first commit, forcing a replay of that batch. Some staged rows are duplicated.
    """
    root = tmp_path_factory.mktemp("streams")
    tables = awkward_tables.build_tables()
    input_dir = str(root / "inbox")
    original_commit = StoredTable.commit
    tables["staged_orders"] += tables["staged_orders"][:100]
    for name, rows in tables.items():
        random.Random(9).shuffle(rows)
        append_rows(input_dir, name, [] if name in STREAM_SOURCE_TABLES else rows)

    def commit_and_fail(*args):
        original_commit(*args)
        raise SimulatedStop

    def run_stream(name):
        try:
            return QUERIES[name](spark, input_dir, str(root / name))
        except StreamingQueryException as error:
            assert "SimulatedStop" in str(error)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for batch_index in range(3):
            for name in STREAM_SOURCE_TABLES:
                append_rows(input_dir, name, tables[name][batch_index::3])
            patch.setattr(
                StoredTable,
                "commit",
                commit_and_fail if batch_index == 1 else original_commit,
            )
            results = list(pool.map(run_stream, STREAMING_QUERIES))
    return {
        name: (str(root / name), result)
        for name, result in zip(STREAMING_QUERIES, results)
    }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_result_after_restart_and_replay(
    interrupted, awkward_dir, name
):
    assert_matches_sql(interrupted[name][1], name, awkward_dir)


def test_every_raw_row_is_cleaned_or_quarantined_once(spark, interrupted, awkward_dir):
    stream_dir, cleaned_df = interrupted["stream_clean_deliveries"]
    raw_df = read_table(spark, awkward_dir, "deliveries_raw")
    dropped_df = read_stored_table(spark, stream_dir, "dropped_records")
    expected_dropped_df = raw_df.join(cleaned_df, "src_seq", "left_anti")
    assert_same_table(
        dropped_df.drop("drop_rule").toArrow(), expected_dropped_df.toArrow()
    )
    assert set(column(dropped_df, "drop_rule")) == set(repair.DROP_RULES)


def test_records_without_id_are_quarantined_once(spark, interrupted, awkward_dir):
    stream_dir, orders_df = interrupted["stream_distinct_orders"]
    quarantined_count = read_stored_table(
        spark, stream_dir, "unidentified_records"
    ).count()
    raw_count = read_table(spark, awkward_dir, "deliveries_raw").count()
    assert quarantined_count + sum(column(orders_df, "copies")) == raw_count


@pytest.mark.parametrize(
    "name, stream, recorded",
    [
        ("stream_distinct_orders", "distinct", "RocksDBStateStoreProvider"),
        ("stream_quality_monitor", "hours", '"spark.sql.shuffle.partitions":"8"'),
    ],
)
def test_state_store_config_applies_to_stream_without_modifying_session(
    strained_spark, awkward_dir, tmp_path, name, stream, recorded
):
    original_conf = strained_spark.conf.getAll
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(strained_spark.conf, "set", stop)
        QUERIES[name](strained_spark, awkward_dir, str(tmp_path))
    assert recorded in (tmp_path / "checkpoints" / stream / "offsets" / "0").read_text()
    assert strained_spark.conf.getAll == original_conf


def test_correction_cost_is_independent_of_history_size(strained_spark, tmp_path):
    valid_fields = {
        "time_orderd": "10:00:00",
        "city": "Urban",
        "restaurant_latitude": 20.0,
    }
    batch_metrics = []
    for history_size in (5, 2_000):
        input_dir, stream_dir = (
            str(tmp_path / f"{prefix}-{history_size}") for prefix in ("inbox", "output")
        )
        orders = [
            valid_fields | {"id": str(n), "src_seq": n, "time_taken_min": "40"}
            for n in range(history_size)
        ]
        append_rows(input_dir, "deliveries_raw", orders)
        job = service_level.weekly_sla(
            read_table_stream(strained_spark, input_dir, "deliveries_raw"), stream_dir
        )
        job.catch_up()
        append_rows(
            input_dir,
            "deliveries_raw",
            [orders[0] | {"src_seq": history_size, "time_taken_min": "9"}],
        )
        (query,) = job.start(interval="100 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        (batch,) = (
            progress for progress in query.recentProgress if progress.numInputRows
        )
        batch_metrics.append(
            (batch.numInputRows, batch.stateOperators[0].numRowsUpdated)
        )
        assert collect_sorted_tuples(
            job.result(), "total_orders", "on_time_orders"
        ) == [(history_size, 1)]
    assert batch_metrics == [(1, 1), (1, 1)]


def build_valid_record(order_id, src_seq, order_date, minutes):
    valid_fields = {
        "time_orderd": "10:00:00",
        "city": "Urban",
        "restaurant_latitude": 20.0,
    }
    order_fields = {
        "id": order_id,
        "src_seq": src_seq,
        "order_date": order_date,
        "time_taken_min": minutes,
    }
    return valid_fields | order_fields


def test_weekly_sla_uses_native_aggregation_with_constant_state_per_order(
    strained_spark, tmp_path, output_dir
):
    versions = [build_valid_record("a", n, "3-3-2025", str(n)) for n in range(3_000)]
    append_rows(
        tmp_path,
        "deliveries_raw",
        [*versions, build_valid_record("b", 3_000, "3-3-2025", "1")],
    )
    stream_df = read_table_stream(strained_spark, str(tmp_path), "deliveries_raw")
    job = service_level.weekly_sla(stream_df, output_dir)
    (query,) = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (batch,) = (progress for progress in query.recentProgress if progress.numInputRows)
    assert [operator.operatorName for operator in batch.stateOperators] == [
        "stateStoreSave"
    ]
    assert collect_sorted_tuples(job.result(), "total_orders", "avg_delivery_min") == [
        (2, 1_500)
    ]
    state_df = strained_spark.read.format("statestore").load(
        f"{output_dir}/checkpoints/weeks"
    )
    state_bytes = {row.key.order_id: len(row.value[0]) for row in state_df.collect()}
    assert state_bytes["a"] == state_bytes["b"]


def test_correction_retracts_current_order_version(
    strained_spark, tmp_path, output_dir
):
    steps = [
        (
            [(2, "3-3-2025", "40"), (1, "3-3-2025", "5")],
            (date(2025, 3, 3), 1, 0, 40, 0),
        ),
        (
            [(4, "3-3-2025", "7"), (5, "11-3-2025", "20")],
            (date(2025, 3, 10), 1, 1, 20, 100),
        ),
        (
            [(3, "3-3-2025", "50"), (5, "11-3-2025", "20")],
            (date(2025, 3, 10), 1, 1, 20, 100),
        ),
        ([(6, None, None)], (None, 1, 0, None, 0)),
        ([(7, "4-3-2025", "30")], (date(2025, 3, 3), 1, 1, 30, 100)),
    ]
    for versions, expected_row in steps:
        for version in versions:
            append_rows(tmp_path, "deliveries_raw", [build_valid_record("a", *version)])
        result_df = QUERIES["stream_weekly_sla"](
            strained_spark, str(tmp_path), output_dir
        )
        assert collect_sorted_tuples(result_df) == [expected_row]


def test_overdue_records_are_quarantined_once(spark, interrupted):
    stream_dir, _ = interrupted["stream_city_load"]
    overdue_seqs = column(
        read_stored_table(spark, stream_dir, "overdue_records"), "src_seq"
    )
    assert len(overdue_seqs) == len(set(overdue_seqs)) > 0


def test_rejected_rows_are_quarantined_once(spark, interrupted, awkward_dir):
    stream_dir, _ = interrupted["stream_upsert_orders"]
    rejected_df = intake.rejected_orders(spark, stream_dir).read()
    violations_df = staged_batch_faults(spark, awkward_dir).filter(
        "rule != 'repeated_key'"
    )
    assert collect_sorted_tuples(rejected_df, "src_seq") == collect_sorted_tuples(
        violations_df.select("src_seq").distinct()
    )


def test_frozen_statistics_are_not_recomputed_for_newer_export(
    spark, data_dir, awkward_dir, output_dir
):
    initial_stats, later_stats = (
        intake.freeze_statistics(
            read_table(spark, input_dir, "orders_cleaned"), output_dir
        )
        for input_dir in (data_dir, awkward_dir)
    )
    assert later_stats == initial_stats and initial_stats.minutes_cap > 30


def test_running_stream_processes_new_files_incrementally(
    spark, awkward_dir, tmp_path, output_dir
):
    rows = awkward_tables.build_tables()["deliveries_raw"]
    append_rows(tmp_path, "deliveries_raw", rows[:100])
    stream_df = read_table_stream(
        spark, str(tmp_path), "deliveries_raw", files_per_batch=1
    )
    job = monitors.monitor_quality(stream_df, output_dir)
    (query,) = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert sum(column(job.result(), "row_count")) == 100
        append_rows(tmp_path, "deliveries_raw", rows[100:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), "stream_quality_monitor", awkward_dir)
