"""Streaming file I/O for tasks, on storage shared by all executors.

Spark's `binaryFile` source loads each file fully into memory and has no writer, so formats such as
web archives use Arrow filesystems instead: local or mounted folders, HDFS, S3, GCS and Azure.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmile.sources.storage import list_names, qualify_path


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder, raising if it is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the `path` of each file in `folder` matching a glob, without reading its content."""
    if not list_names(spark, folder):
        return spark.range(0).select(F.lit("").alias("path"))
    return spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).select("path")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file_atomically(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so a failed task leaves no partial `path`."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder, name = posixpath.split(fs_path)
    filesystem.create_dir(folder)
    temp_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
