"""Helpers for building small test inputs and reading results."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealmile import schemas
from mealmile.sources.literal import literal_frame
from mealmile.sources.tables import read_with_inferred_schema, table_path


def create_df(spark, ddl, *rows):
    return literal_frame(spark, rows, StructType.fromDDL(ddl))


def table(spark, table_name, rows):
    """Create a DataFrame from dicts using the table's declared schema; missing columns are null."""
    schema = schemas.TABLES[table_name]
    return literal_frame(
        spark, [[row.get(c) for c in schema.names] for row in rows], schema
    )


def append_rows(folder, table_name, rows):
    """Append dict rows to a table in `folder` as one Parquet file, using its declared schema."""
    path = Path(table_path(str(folder), table_name))
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLES[table_name])
    )
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(arrow_table, path / ".arriving")
    (path / ".arriving").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def read_stored_table(spark, folder, table_name):
    return read_with_inferred_schema(spark, str(folder), table_name)


def column(df, name):
    return [row[name] for row in df.collect()]


def collect_sorted_tuples(df, *columns):
    """Collect all or the given columns as tuples, sorted so the order is independent of partitioning."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise SimulatedStop
