"""Resumable stages: completion markers let an interrupted run skip finished work on restart."""

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession

from mealmile.sources import storage

log = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession, marker_folder: str, name: str, work: Callable[[], object]
) -> None:
    """Run `work` unless the stage's completion marker exists; `work` must write all its results."""
    marker_path = posixpath.join(marker_folder, name)
    if storage.exists(spark, marker_path):
        log.info("Skipping finished stage %s", name)
        return
    log.info("Running stage %s", name)
    with storage.scratch_scope():
        work()
    storage.write_marker(spark, marker_path)
