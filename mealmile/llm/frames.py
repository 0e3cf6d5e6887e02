"""DataFrame helpers shared by the corpus operators."""

import os
import pickle
from collections.abc import Callable
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile.functions.text import quote_identifier
from mealmile.operators.graph import connected_components
from mealmile.sources.storage import retain, materialize, scratch_scope


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and free its shuffle files."""
    return materialize(df, free_shuffles=True)


def repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition a narrow table to one partition per core before it is materialized.

    The shuffle partition count is tuned for text data and would produce tiny files for ids.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def materialize_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and release its other scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope():
            return retain(settle(job(*args, **kwargs)))

    return wrapper


def sanitize_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing invalid UTF-8 bytes with U+FFFD."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def attach(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join `left` to a narrow table that grows with the corpus, with few rows per key.

    This avoids both a broadcast and a sort of the wide side. If `right` is materialized, adaptive
    query execution splits skewed partitions across several tasks.
    """
    return left.join(right.hint("shuffle_hash"), on, how)


def deduplicate_by_id(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `order_by` values per key.

    The check for duplicates shuffles only the keys.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if (
        non_null_df.select(F.col(key).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    max_row = F.max_by(
        F.struct(*map(quote_identifier, df.columns)), F.struct(*order_by)
    )
    return (
        non_null_df.groupBy(F.col(key).alias("id"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )


@materialize_result
def lowest_reachable(edges: DataFrame) -> DataFrame:
    """Label each `node` of `src`-`dst` edges with its component's minimum id as `component_id`."""
    components = connected_components(edges)
    min_ids = repartition_per_core(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return repartition_per_core(
        attach(components, settle(min_ids), "component").drop("component")
    )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, using cloudpickle to include its classes."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
