"""Weighted stratified sampling that keeps rare groups represented."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealmile.operators.joins import null_safe_join


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding `draw_no`, `stratum_rows` and `sample_weight`.

    Rows are ranked by a seeded hash of their unique `key`, so the sample is uniform and does not
    depend on partitioning. Spark applies the limit in each task before the shuffle, so a skewed
    stratum is never moved to a single partition in full.
    """
    window = Window.partitionBy(*strata).orderBy(F.xxhash64(F.lit(seed), key), key)
    sampled_df = df.withColumn("draw_no", F.row_number().over(window)).filter(
        F.col("draw_no") <= size
    )
    stratum_sizes = df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return null_safe_join(sampled_df, stratum_sizes, strata).withColumn(
        "sample_weight", weight
    )
