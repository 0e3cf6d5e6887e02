"""Test that order-sensitive jobs stay correct when simulated executor loss removes shuffle output."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from mealmile.catalog import QUERIES
from tests.comparing import assert_matches_sql

EXECUTOR_LOSS_COUNT = 8


@pytest.mark.parametrize(
    "name", ["export_cleaned_csv", "build_star_schema", "courier_concurrent_orders"]
)
def test_results_are_correct_after_shuffle_output_loss(
    strained_spark, awkward_dir, name
):
    spark_env = strained_spark._jvm.org.apache.spark.SparkEnv.get()

    def verify_query():
        assert_matches_sql(
            QUERIES[name](strained_spark, awkward_dir), name, awkward_dir
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(verify_query)
        for _ in range(EXECUTOR_LOSS_COUNT):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        future.result()
