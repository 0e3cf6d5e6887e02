"""Create small DataFrames from local Python data."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mealmile.schemas import BIGINT, schema_of


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Embed `rows` in the query plan, using Arrow to avoid starting Python workers on executors."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Return a single-row DataFrame with one column per count."""
    return literal_frame(
        spark, [counts.values()], schema_of(**dict.fromkeys(counts, BIGINT))
    )
