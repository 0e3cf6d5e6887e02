"""Incrementally load new export files into an existing warehouse, without a full rebuild.

Each load has a numbered folder under `intakes` in the warehouse, holding its quarantined lines,
cleaned and skipped orders, and `row_counts`. `taken_files` lists the files of all completed loads.
An interrupted load is resumed first, from its stored tables, so that its records are cleaned
together and get the same ids regardless of which files have arrived since.
"""

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmile.functions.measures import mean_minutes, rollup_aggregates
from mealmile.functions.times import week_start
from mealmile.operators.integrity import IntegrityError, table_row_counts
from mealmile.operators.star import aggregate_sla_totals
from mealmile.plans import append, ingest, prepare
from mealmile.plans.publish import publish_reports
from mealmile.plans.resuming import run_stage
from mealmile.schemas import STRING, schema_of
from mealmile.sources import storage
from mealmile.sources.literal import counts_frame
from mealmile.sources.stored_table import StoredTable
from mealmile.sources.tables import (
    read_with_inferred_schema,
    read_star_schema,
    read_table,
    table_path,
    write_table,
)
from mealmile.sources.warehouse import Warehouse

# Called with a DataFrame of the `file_name`s to ingest and the output folder.
IngestFn = Callable[[DataFrame, str], object]


def extend_from_files(warehouse: Warehouse, export_dir: str) -> None:
    """Load the CSV files in `export_dir`, skipping file names that an earlier run processed."""
    files = warehouse.spark.read.load(export_dir, "binaryFile")
    files = files.select("_metadata.file_name", "path")

    def ingest_new_files(new_files: DataFrame, folder: str) -> None:
        paths = [row.path for row in files.join(new_files, "file_name").collect()]
        ingest.ingest_files(
            warehouse.spark, list(map(storage.escape_glob, paths)), folder
        )

    _run_incremental_load(warehouse, files.select("file_name"), ingest_new_files)


def extend_from_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Like `extend_from_files`, but for files provided as a DataFrame of lines."""

    def ingest_new_files(new_files: DataFrame, folder: str) -> None:
        ingest.ingest_lines(lines, folder, only_files=new_files)

    _run_incremental_load(
        warehouse, lines.select("file_name").distinct(), ingest_new_files
    )


def orders_by_day(facts: DataFrame) -> DataFrame:
    """Count `earlier_orders` per day and location, as the pre-load baseline for `weekly_growth`."""
    daily_counts = facts.groupBy("date_id", "location_id").agg(
        F.count("*").alias("earlier_orders")
    )
    return storage.materialize(daily_counts)


def weekly_growth(warehouse: Warehouse, baseline_counts: DataFrame) -> DataFrame:
    """Return total and added orders, restaurant counts and SLA metrics per week and location."""
    sla_totals = aggregate_sla_totals(
        warehouse.table("fact_orders"), "date_id", "location_id", "restaurant_id"
    )
    weekly_totals = (
        sla_totals.unionByName(baseline_counts, allowMissingColumns=True)
        .join(warehouse.table("dim_date"), "date_id", "left")
        .groupBy(week_start(F.col("order_date")).alias("week_start"), "location_id")
        .agg(
            *rollup_aggregates(),
            F.zeroifnull(F.sum("earlier_orders")).alias("earlier_orders"),
            F.count_distinct("restaurant_id").alias("restaurants"),
        )
    )
    return weekly_totals.filter(F.col("orders") > 0).select(
        "week_start",
        "location_id",
        F.col("orders").alias("total_orders"),
        (F.col("orders") - F.col("earlier_orders")).alias("added_orders"),
        "restaurants",
        F.col("on_time").alias("on_time_orders"),
        mean_minutes().alias("avg_delivery_min"),
    )


def _run_incremental_load(
    warehouse: Warehouse, available_files: DataFrame, ingest_fn: IngestFn
) -> None:
    spark = warehouse.spark
    loads_dir = posixpath.join(warehouse.folder, "intakes")
    load_number = max(len(storage.list_names(spark, loads_dir)), 1)
    current_load = _IncrementalLoad(
        warehouse, posixpath.join(loads_dir, f"{load_number:06d}")
    )
    if storage.exists(spark, posixpath.join(current_load.markers, "ingest")):
        current_load.finish()
        current_load = _IncrementalLoad(
            warehouse, posixpath.join(loads_dir, f"{load_number + 1:06d}")
        )
    with storage.scratch_scope():
        new_files = storage.materialize(
            available_files.join(current_load.taken.read(), "file_name", "left_anti")
        )
        if new_files.isEmpty():
            return
        files = write_table(new_files, current_load.folder, "files")
    run_stage(
        spark,
        current_load.markers,
        "ingest",
        partial(ingest_fn, files, current_load.folder),
    )
    current_load.finish()


class _IncrementalLoad:
    """The post-ingestion stages of one incremental load, whose state is stored in `folder`."""

    def __init__(self, warehouse: Warehouse, folder: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = folder
        self.markers = posixpath.join(folder, "_stages")
        processed_files_path = table_path(warehouse.folder, "taken_files")
        self.taken = StoredTable(
            self.spark, processed_files_path, schema_of(file_name=STRING)
        )

    def finish(self) -> None:
        """Run the stages that have not completed yet."""
        for stage in ("clean", "select", "add", "reconcile", "report", "record"):
            run_stage(self.spark, self.markers, stage, getattr(self, stage))

    def clean(self) -> None:
        """Clean the accepted records as a single batch."""
        records = ingest.with_source_sequence(
            ingest.read_accepted_records(self.spark, self.folder)
        )
        prepare.clean_export(records, self.folder)

    def select(self) -> None:
        """Identify the new orders before the warehouse is modified."""
        cleaned = read_table(self.spark, self.folder, "orders_cleaned")
        append.select_new_orders(cleaned, self.warehouse, self.folder)

    def add(self) -> None:
        """Append new rows to the dimensions, then to the fact table."""
        append.add_orders(self._stored("new_orders"), self.warehouse)

    def reconcile(self) -> None:
        """Check that every accepted record was dropped, skipped or loaded into the warehouse."""
        facts = self.warehouse.table("fact_orders")
        stage_outputs = {
            "accepted_rows": ingest.read_accepted_records(self.spark, self.folder),
            "skipped_rows": self._stored("skipped_orders"),
            "added_rows": facts.join(
                self._stored("new_orders"), "order_id", "left_semi"
            ),
        }
        counts = dict(sorted(table_row_counts(stage_outputs).collect()))
        funnel = self._stored("drop_funnel").collect()
        counts["dropped_rows"] = sum(step.rows_dropped for step in funnel)
        accounted_rows = (
            counts["dropped_rows"] + counts["skipped_rows"] + counts["added_rows"]
        )
        if accounted_rows != counts["accepted_rows"]:
            raise IntegrityError(f"Rows went missing between stages: {counts}")
        write_table(counts_frame(self.spark, counts), self.folder, "row_counts")

    def report(self) -> None:
        """Publish the management reports from the updated tables."""
        folder = self.warehouse.folder
        publish_reports(
            read_star_schema(self.spark, folder), posixpath.join(folder, "reports")
        )

    def record(self) -> None:
        """Mark this load's files as processed."""
        self.taken.upsert(self._stored("files"), ["file_name"])

    def _stored(self, table: str) -> DataFrame:
        return read_with_inferred_schema(self.spark, self.folder, table)
