"""Tests that corpus jobs return the same rows when executor loss removes shuffle output."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from mealmile.llm import queries
from tests.building import collect_sorted_tuples

EXECUTOR_LOSS_COUNT = 12


@pytest.mark.parametrize(
    "query", [queries.archive_pages, queries.token_stream, queries.repeated_strings]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    strained_spark, data_dir, query
):
    spark_env = strained_spark._jvm.org.apache.spark.SparkEnv.get()
    expected = collect_sorted_tuples(query(strained_spark, data_dir))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: collect_sorted_tuples(query(strained_spark, data_dir))
        )
        for _ in range(EXECUTOR_LOSS_COUNT):
            wait([future], timeout=0.3)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert future.result() == expected
