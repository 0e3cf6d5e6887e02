"""Profiling, cleaning and modelling jobs that prepare a raw table for the warehouse load."""

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.operators import repair
from mealmile.operators.cleaning import filter_coordinates
from mealmile.operators.integrity import table_row_counts
from mealmile.operators.modeling import build_star
from mealmile.operators.stages import coalesce_if_small
from mealmile.quality import cleaning_reports, profiling
from mealmile.session import run_concurrently
from mealmile.sources.csv_files import read_csv, write_csv
from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import exists, materialize, scratch_scope
from mealmile.sources.tables import write_table, write_tables

# Raw table columns required for profiling and cleaning.
RAW_SCHEMA = schemas.schema_of(src_seq=schemas.BIGINT, **schemas.SOURCE_TYPES)

_NULL_COUNTS_SCHEMA = schemas.schema_of(
    column_name=schemas.STRING, null_count=schemas.BIGINT, row_count=schemas.BIGINT
)


@scratch_scope()
def profile_export(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write a column profile, row preview, value counts and a GPS audit; return the profile."""
    profile, audit = profiling.profile_with_audit(raw, schemas.SOURCE_COLUMNS)
    reports = {
        "column_profile": profile,
        "first_rows": profiling.preview_rows(raw),
        "value_counts": profiling.value_counts(raw),
        "coordinate_audit": audit,
    }
    return write_tables(raw.sparkSession, reports, output_dir)["column_profile"]


@scratch_scope()
def clean_export(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write `orders_cleaned` and the cleaning reports; return the cleaned table.

    The export is read twice: once to compute the value counts for the statistics and reports, and
    once to write the rows, with the latitude filter pushed down to the scan. Only the value counts
    are shuffled.
    """
    schemas.require_columns(raw.schema, RAW_SCHEMA)
    profile = repair.CleaningProfile.of(repair.parse_orders(raw))
    statistics = repair.fit_statistics(profile.kept_values)
    parsed = repair.parse_orders(filter_coordinates(raw, "restaurant_latitude"))
    enriched = repair.impute_and_enrich_orders(
        repair.filter_usable_orders(parsed), statistics
    )
    null_observation = Observation()
    tables = {
        "orders_cleaned": enriched.observe(
            null_observation, profiling.null_counts_array(enriched)
        ),
        "drop_funnel": cleaning_reports.drop_funnel(profile.rows_by_rule),
        "imputation_report": cleaning_reports.imputation_report(
            profile.kept_values, statistics
        ),
        "outlier_report": cleaning_reports.outlier_report(
            profile.kept_values, statistics
        ),
    }
    cleaned = write_tables(raw.sparkSession, tables, output_dir)["orders_cleaned"]
    remaining_nulls = [row for row in null_observation.get["rows"] if row.null_count]
    write_table(
        literal_frame(raw.sparkSession, remaining_nulls, _NULL_COUNTS_SCHEMA),
        output_dir,
        "remaining_nulls",
    )
    return cleaned


@scratch_scope()
def model_orders(
    cleaned: DataFrame, output_dir: str, members: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Stage the six star schema tables as CSV with null-key and row-count reports; return them.

    The tables are also written as Parquet under `modelled`, where the fact table keeps its
    `src_seq`. `members` is passed through to `build_star`.
    """
    spark = cleaned.sparkSession
    write_modelled = partial(
        write_tables, spark, folder=posixpath.join(output_dir, "modelled")
    )
    star = build_star(cleaned, members, write_modelled)
    facts = star["fact_orders"]
    null_observation = Observation()
    observed_facts = facts.observe(
        null_observation, profiling.null_counts_array(facts, list(schemas.FOREIGN_KEYS))
    )
    stage_star(spark, star | {"fact_orders": observed_facts}, output_dir)
    _write_star_reports(star, null_observation, output_dir)
    return star


def stage_star(spark: SparkSession, star: Mapping[str, DataFrame], folder: str) -> None:
    """Write each star schema table as a CSV folder with headers, overwriting any existing one."""
    write_tasks = [
        partial(write_csv, table.drop("src_seq"), _staged_path(folder, name))
        for name, table in star.items()
    ]
    run_concurrently(spark, *write_tasks)


def read_staged_star(
    spark: SparkSession, folder: str, own_files: bool = False
) -> dict[str, DataFrame]:
    """Read the six staged CSV tables by column position, leaving their measures as doubles.

    External files are materialized to scratch tables, so a malformed file fails here. Set
    `own_files` for files written by `stage_star`: these skip materialization, and only they
    distinguish empty strings from nulls.
    """

    def read_staged_table(name, schema):
        path = _staged_path(folder, name)
        if not exists(spark, path) and not exists(
            spark, path := path.removesuffix(".csv")
        ):
            raise FileNotFoundError(f"{folder} lacks the table {name}")
        options = {"keep_empty_text": own_files, "own_files": own_files}
        df = read_csv(spark, path, schemas.to_staging_schema(schema), **options)
        return df if own_files else materialize(df)

    read_tasks = [
        partial(read_staged_table, name, schema)
        for name, schema in schemas.WAREHOUSE_TABLES.items()
    ]
    return dict(zip(schemas.WAREHOUSE_TABLES, run_concurrently(spark, *read_tasks)))


def _write_star_reports(
    star: Mapping[str, DataFrame], null_observation: Observation, folder: str
) -> None:
    """Write foreign key null counts and row counts, reusing fact counts observed during staging."""
    null_counts = profiling.null_counts(
        star["fact_orders"], list(schemas.FOREIGN_KEYS), observed=null_observation
    )
    null_counts = write_table(null_counts, folder, "foreign_key_nulls")
    fact_count = coalesce_if_small(null_counts).select(
        F.lit("fact_orders"), F.max("row_count")
    )
    dimension_counts = table_row_counts(
        {name: star[name] for name in schemas.DIMENSIONS}
    )
    write_table(dimension_counts.union(fact_count), folder, "table_row_counts")


def _staged_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.csv")
