import os

import pytest

from mealmile import schemas
from mealmile.operators.stages import TINY_BYTES_SETTING
from mealmile.session import build_session
from tests import awkward_tables
from tests.building import append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that treats small tables as large, with a non-UTC time zone and ANSI off.

    Automatic broadcast joins and partition coalescing are disabled, so joins are salted and ordered
    operations run across multiple partitions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TINY_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_tables.build_tables().items():
        append_rows(base_dir, table_name, rows)
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for table_name in schemas.TABLES:
        append_rows(base_dir, table_name, [])
    return str(base_dir)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
