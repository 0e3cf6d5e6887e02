"""Read and write named Parquet tables. Any job's output directory can be another job's input."""

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mealmile import schemas
from mealmile.session import run_concurrently
from mealmile.sources.stored_table import StoredTable

# Column holding the `src_seq` of the staged row that last updated an order; null on initial load.
APPLIED_SEQ = "applied_seq"


def table_path(folder: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return posixpath.join(folder, f"{name}.parquet")


def open_for_upserts(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Open a warehouse table as an upsert target. The fact table is partitioned by `date_id`."""
    path = table_path(folder, name)
    if name != "fact_orders":
        return StoredTable(spark, path, schemas.TABLES[name])
    column_types = schemas.column_types(schemas.FACT_ORDERS) | {
        APPLIED_SEQ: schemas.BIGINT
    }
    return StoredTable(
        spark, path, schemas.schema_of(**column_types), partition_by="date_id"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest committed state of a table using its schema from `schemas.TABLES`.

    The schema is not checked against the files, so missing columns are read as null. For external
    input, use `read_with_inferred_schema` and `schemas.require_columns`.
    """
    table = StoredTable(spark, table_path(folder, name), schemas.TABLES[name])
    if name in schemas.WAREHOUSE_TABLES and table.unfinished():
        return table.read()
    df = spark.read.schema(table.schema).parquet(table.path)
    return df if df.columns == table.schema.names else df.select(*table.schema.names)


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a plain Parquet table, inferring the schema from its files."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five dimension tables, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in schemas.DIMENSIONS}


def read_star_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five dimension tables and the fact table, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in schemas.WAREHOUSE_TABLES}


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the named table with `df` and return a DataFrame that reads the written files.

    Rows are rebalanced before a partitioned write to avoid small files while still spreading
    skewed partitions across tasks. Disable `rebalance` for a low-cardinality partition column,
    where the shuffle is not worth its cost.
    """
    output_df = df.hint("rebalance", partition_by) if partition_by and rebalance else df
    path = table_path(folder, name)
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, "overwrite", partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the written tables, keyed by name."""
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))
