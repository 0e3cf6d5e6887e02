"""Hadoop file system helpers and scratch tables that survive executor loss."""

import logging
import posixpath
import re
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mealmile.session import with_settings

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_folders: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_staging_folders: set[str] = set()
_scratch_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, so that any storage scheme works."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the session's default scheme and host if omitted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file. It cannot be partially written, so it is a safe commit marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_marker_file(spark: SparkSession, path: str, line: str) -> None:
    """Create or overwrite a marker file with a single line of ASCII text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    stream.write(bytearray(line, "ascii"))
    stream.close()


def read_marker_file(spark: SparkSession, path: str) -> str:
    """Return the line written by `write_marker_file`, or an empty string if the file is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readLine() or ""


def write_staging(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new staging folder that this process can later commit or discard."""
    df.write.parquet(folder, "errorifexists", partition_by)
    _staging_folders.add(folder)


def commit_staging(spark: SparkSession, folder: str, path: str) -> None:
    """Rename a staging folder to its final path, which must not already exist."""
    _staging_folders.remove(folder)
    fs, staging_path = _resolve_hadoop_path(spark, folder)
    if exists(spark, path) or not fs.rename(
        staging_path, _resolve_hadoop_path(spark, path)[1]
    ):
        raise OSError(f"Could not move {folder} to {path}")


def discard_staging(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder, but only if this process created it."""
    if folder in _staging_folders:
        _staging_folders.remove(folder)
        fs, staging_path = _resolve_hadoop_path(spark, folder)
        fs.delete(staging_path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in `spark.checkpoint.dir`.

    Only a session on a single machine may do without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mealmile-"))
    return sc.getCheckpointDir()


def _unique_folder_path(spark: SparkSession, purpose: str) -> str:
    return posixpath.join(
        get_shared_folder(spark), "mealmile", f"{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return a job's output folder: `chosen` if given, otherwise a new path in shared storage."""
    folder = chosen or _unique_folder_path(spark, job)
    log.info("%s writes to %s", job, folder)
    return folder


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write `df` to a scratch Parquet table in the shared folder and return that table.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and has accurate size statistics for join planning. It is deleted when the
    enclosing `scratch_scope` exits, or otherwise when the driver exits. With `free_shuffles`,
    upstream shuffle files are deleted immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    folder = _unique_folder_path(spark, "scratch")
    (with_settings(df, _SHUFFLE_CLEANUP_CONF) if free_shuffles else df).write.parquet(
        folder
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    table = spark.read.schema(df.schema).parquet(folder)
    _scratch_folders[table] = folder
    for current_scope in _scratch_scopes.get()[-1:]:
        current_scope.append(table)
    return table


def retain(table: DataFrame) -> DataFrame:
    """Keep a scratch table beyond the current `scratch_scope` so it can be returned as a result."""
    *outer_scopes, current_scope = _scratch_scopes.get()
    current_scope[:] = [other for other in current_scope if other is not table]
    if outer_scopes:
        outer_scopes[-1].append(table)
    return table


def release(table: DataFrame) -> None:
    """Delete a table returned by `materialize`. Call this once nothing will read it again."""
    fs, hadoop_path = _resolve_hadoop_path(
        table.sparkSession, _scratch_folders.pop(table)
    )
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch tables created in a block or decorated job that writes its results."""
    scope_tables = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), scope_tables))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for table in scope_tables:
            if table in _scratch_folders:
                release(table)
