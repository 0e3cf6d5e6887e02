"""End-to-end pipeline from a raw export to the published reports, run in resumable stages.

Each stage reads the output of earlier stages, writes to its own folder and then writes a
completion marker. A restart on the same input skips completed stages; any other input starts
a new run.
"""

import hashlib
import posixpath
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import all_not_null
from mealmile.operators import integrity
from mealmile.operators.conform import conform_to_schema
from mealmile.operators.joins import lookup_join
from mealmile.operators.modeling import attach_surrogate_keys, build_dimensions
from mealmile.plans import ingest, prepare
from mealmile.plans.publish import publish_reports, read_published_report
from mealmile.plans.resuming import run_stage
from mealmile.session import run_concurrently
from mealmile.sources import storage
from mealmile.sources.literal import counts_frame
from mealmile.sources.tables import (
    read_with_inferred_schema,
    read_star_schema,
    read_table,
    table_path,
    write_table,
    write_tables,
)
from mealmile.sources.warehouse import Warehouse

SOURCE_FORMATS = ("parquet", "csv")


def validate_orders(cleaned: DataFrame) -> DataFrame:
    """Add a `reason` column with each cleaned order's rejection reason, or null if it is valid.

    Among otherwise valid rows with the same `order_id`, only the lowest `src_seq` is accepted.
    """
    validated = integrity.with_rejection_reason(cleaned, "fact_orders")
    valid_by_order = validated.filter(F.col("reason").isNull()).groupBy("order_id")
    order_counts = valid_by_order.agg(
        F.min("src_seq").alias("first_seq"), F.count("*").alias("copies")
    )
    duplicates = storage.materialize(
        order_counts.filter(F.col("copies") > 1).drop("copies")
    )
    is_duplicate = F.col("src_seq") > F.col("first_seq")
    reason = F.coalesce(
        "reason",
        integrity.violation_label("order_id", integrity.DUPLICATE_KEY, is_duplicate),
    )
    return lookup_join(validated, duplicates, ["order_id"]).select(
        *cleaned.columns, reason.alias("reason")
    )


class Rebuild:
    """Full rebuild from `source`, a raw Parquet table or a folder of CSV files, into `output_dir`.

    The output contains the folders `ingested` (CSV only), `profile`, `cleaned`, `modelled` (the
    dimensions), `warehouse`, `audit` (rejected facts and row counts) and `reports`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        source_format: str = "parquet",
    ):
        if source_format not in SOURCE_FORMATS:
            raise ValueError(f"source_format must be one of {SOURCE_FORMATS}")
        self.spark = spark
        self.source = source
        self.output_dir = output_dir
        self.source_format = source_format

    def run(self) -> DataFrame:
        """Run all pending stages and return the weekly SLA report."""
        run_if_pending = partial(run_stage, self.spark, self._marker_folder())
        if self.source_format == "csv":
            run_if_pending("ingest", self.ingest)
        run_concurrently(
            self.spark,
            partial(run_if_pending, "profile", self.profile),
            partial(run_if_pending, "clean", self.clean),
        )
        run_if_pending("model", self.model)
        run_if_pending("load", self.load)
        run_if_pending("report", self.report)
        weekly_sla = read_published_report(
            self.spark, self._folder("reports"), "weekly_sla"
        )
        return weekly_sla.orderBy(F.asc_nulls_last("week_start"))

    def ingest(self) -> None:
        """Parse the CSV files into a raw table."""
        ingest.ingest_files(self.spark, self.source, self._folder("ingested"))

    def profile(self) -> None:
        """Profile the raw table."""
        prepare.profile_export(self._raw(), self._folder("profile"))

    def clean(self) -> None:
        """Clean the raw orders and write the result."""
        prepare.clean_export(self._raw(), self._folder("cleaned"))

    def model(self) -> None:
        """Build the dimension tables from all cleaned orders and write them."""
        dimensions = build_dimensions(self._cleaned())
        renamed = {
            name: df.toDF(*schemas.TABLES[name].names)
            for name, df in dimensions.items()
        }
        write_tables(self.spark, renamed, self._folder("modelled"))

    def load(self) -> None:
        """Attach surrogate keys to the facts, quarantine invalid rows and load the rest.

        Facts are loaded directly from the cleaned table into the typed fact table.
        """
        star = {name: self._modelled(name) for name in schemas.DIMENSIONS}
        facts = attach_surrogate_keys(validate_orders(self._cleaned()), star)
        observation = Observation()
        facts = facts.select("src_seq", *schemas.FACT_ORDERS.names, "reason")
        star["dim_courier"] = star["dim_courier"].filter(all_not_null("courier_id"))
        star["fact_orders"] = facts.filter(F.col("reason").isNull()).drop(
            "src_seq", "reason"
        )
        conformed = {
            name: conform_to_schema(df, schemas.TABLES[name], False)
            for name, df in star.items()
        }
        observed_facts = facts.observe(
            observation,
            F.count("*").alias("cleaned_rows"),
            F.count("reason").alias("refused_rows"),
        )
        rejected = observed_facts.filter(all_not_null("reason"))
        warehouse_dir = self._folder("warehouse")
        _, loaded_counts = run_concurrently(
            self.spark,
            partial(write_table, rejected, self._folder("audit"), "refused_facts"),
            partial(
                Warehouse(self.spark, warehouse_dir).load_or_raise,
                conformed,
                orders_screened=True,
            ),
        )
        self._reconcile(observation.get | {"loaded_rows": loaded_counts["fact_orders"]})

    def report(self) -> None:
        """Publish the management reports from the loaded tables."""
        publish_reports(
            read_star_schema(self.spark, self._folder("warehouse")),
            self._folder("reports"),
        )

    def _reconcile(self, counts: dict[str, int]) -> None:
        """Check that every raw row was dropped, rejected or loaded, and write the row counts."""
        funnel = read_with_inferred_schema(
            self.spark, self._folder("cleaned"), "drop_funnel"
        ).collect()
        dropped_count = sum(step.rows_dropped for step in funnel)
        counts = {
            "raw_rows": min(funnel).rows_before,
            **counts,
            "dropped_rows": dropped_count,
        }
        retained_count = counts["raw_rows"] - dropped_count
        if (
            not retained_count
            == counts["cleaned_rows"]
            == counts["refused_rows"] + counts["loaded_rows"]
        ):
            raise integrity.IntegrityError(
                f"Rows went missing between stages: {counts}"
            )
        write_table(
            counts_frame(self.spark, counts), self._folder("audit"), "row_counts"
        )

    def _marker_folder(self) -> str:
        """Return the last run's marker folder if the input is unchanged, else create a new one."""
        runs_folder = self._folder("_runs")
        run_ids = storage.list_names(self.spark, runs_folder)
        fingerprint = self._fingerprint()
        is_restart = bool(run_ids) and run_ids[-1].endswith(fingerprint)
        run_id = run_ids[-1] if is_restart else f"{len(run_ids) + 1:06d}-{fingerprint}"
        storage.write_marker(self.spark, posixpath.join(runs_folder, run_id, "started"))
        return posixpath.join(runs_folder, run_id)

    def _fingerprint(self) -> str:
        """Hash the input format and the input files' paths, sizes and modification times."""
        files = self.spark.read.format("binaryFile").load(self.source)
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        summary = (self.source_format, *files.agg(F.count("*"), digest).first())
        return hashlib.sha256(repr(summary).encode()).hexdigest()[:16]

    def _raw(self) -> DataFrame:
        if self.source_format == "csv":
            records = ingest.read_accepted_records(self.spark, self._folder("ingested"))
            return ingest.with_source_sequence(records)
        return self.spark.read.parquet(self.source)

    def _folder(self, name: str) -> str:
        return posixpath.join(self.output_dir, name)

    def _cleaned(self) -> DataFrame:
        return read_table(self.spark, self._folder("cleaned"), "orders_cleaned")

    def _modelled(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_staging_schema(schemas.TABLES[name]))
        return reader.parquet(table_path(self._folder("modelled"), name))
