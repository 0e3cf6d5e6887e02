"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance; results are the same in any session.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName("mealmile").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` and apply `settings` without affecting the original session."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the logical plan of `df` to a cloned session with `settings` applied."""
    session = clone_session(df.sparkSession, settings)
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs use executors that a large job leaves idle. Each thread inherits the
    caller's context and job group, so cancelling the group stops all of them.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
