"""Spark stage tuning helpers, including broadcast size checks and optimizer barriers."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables up to this size, such as the calendar, are broadcast even if automatic broadcasts are off.
TINY_BYTES_SETTING = "spark.mealmile.tinyTableBytes"
DEFAULT_TINY_BYTES = 64 * 2**10


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is reliable for stored tables but too high for most others."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is within the tiny-table limit or the session's broadcast threshold.

    Call `materialize` first on a join or aggregation result that is likely to be small.
    """
    spark = df.sparkSession
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    tiny_threshold = int(spark.conf.get(TINY_BYTES_SETTING, str(DEFAULT_TINY_BYTES)))
    return estimated_bytes(df) <= max(broadcast_threshold, tiny_threshold)


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a stored table to one partition if it `is_small`, so aggregation needs no shuffle."""
    return table.coalesce(1) if is_small(table) else table


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition without reading the rest.

    This is the `LocalLimit` of `limit(1)` without the `GlobalLimit`, which would keep only one row.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def add_optimizer_barrier(df: DataFrame, name: str) -> DataFrame:
    """Force columns to be evaluated at this point by observing the row count as a query metric.

    Spark would otherwise inline parsing expressions into every downstream filter that uses them,
    and whole-stage codegen would fuse the chain into one method. The JVM does not JIT-compile
    methods over 8,000 bytes, which makes them several times slower. An observed metric prevents
    both without a shuffle or a write, and unused columns are still pruned.
    """
    return df.observe(f"{name}-{uuid.uuid4().hex[:8]}", F.count("*").alias("rows"))
