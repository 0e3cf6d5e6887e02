"""Publish the six management reports atomically and build a single-table overview of them."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile.operators.integrity import union_all
from mealmile.reports.kpis import management_reports
from mealmile.sources import storage
from mealmile.sources.tables import read_with_inferred_schema, write_tables

# The columns that identify a row in each report.
LABEL_COLUMNS = {
    "weekly_sla": ("week_start",),
    "bottleneck_factors": ("factor",),
    "courier_ranking": ("performance_group", "courier_id"),
    "geo_hotspots": ("city_type", "distance_bucket"),
    "restaurant_prep": ("restaurant_id",),
    "festival_impact": ("is_festival",),
}

# Maps report-specific column names to the standard names of the three shared metrics.
COLUMN_ALIASES = {
    "total_orders": "order_count",
    "avg_total_delivery_min": "avg_delivery_min",
    "on_time_pct": "sla_pct",
}

_PUBLISHED_SUFFIX = ".published"


@storage.scratch_scope()
def publish_reports(
    star: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish the reports as a new version, preserving each one's sort order, and return them.

    A DataFrame's file listing is fixed when it is created, so all six reports reflect the same
    warehouse snapshot. The new version becomes current only after every report is written: readers
    never see a mix of versions, and a failed run leaves the previous version current.
    """
    spark = star["fact_orders"].sparkSession
    folder = _version_folder(output_dir, _current_version(spark, output_dir) + 1)
    reports = write_tables(spark, management_reports(star), folder)
    storage.write_marker(spark, folder + _PUBLISHED_SUFFIX)
    return reports


def read_published_report(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one report from the current published version."""
    folder = _version_folder(output_dir, _current_version(spark, output_dir))
    return read_with_inferred_schema(spark, folder, name)


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports, giving each row a string label that is null if any label column is."""

    def to_overview_rows(name):
        label, *remaining_parts = (
            F.col(column).cast("string") for column in LABEL_COLUMNS[name]
        )
        for part in remaining_parts:
            label = F.concat(label, F.lit("|"), part)
        report = reports[name].withColumnsRenamed(COLUMN_ALIASES)
        return report.select(
            F.lit(name).alias("report"), label.alias("label"), *COLUMN_ALIASES.values()
        )

    return union_all(map(to_overview_rows, reports))


def _current_version(spark: SparkSession, output_dir: str) -> int:
    markers = [
        name
        for name in storage.list_names(spark, output_dir)
        if name.endswith(_PUBLISHED_SUFFIX)
    ]
    return (
        int(markers[-1].removeprefix("edition-").removesuffix(_PUBLISHED_SUFFIX))
        if markers
        else 0
    )


def _version_folder(output_dir: str, version: int) -> str:
    return posixpath.join(output_dir, f"edition-{version:06d}")
