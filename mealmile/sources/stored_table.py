"""Plain Parquet tables with atomic full-table and partition overwrites.

Spark's overwrite deletes the old rows before the new ones are durable. Each change is therefore
written to a staging folder, committed by recording it in a marker file, and only then copied into
the table. A failure before the commit leaves the table unchanged. After the commit, readers use the
staged rows until the copy completes, which the next writer handles if it was interrupted. No
history is kept, and a table supports only one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from mealmile.functions.nulls import null_safe_isin
from mealmile.operators.joins import null_safe_join
from mealmile.sources import storage


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct partition values in `df`. Each is a folder, so the list is small."""
    return [row[column] for row in df.select(column).distinct().collect()]


class TableCommit(NamedTuple):
    """A staging folder name and the partitions it replaces (None for the whole table)."""

    name: str
    partitions: list | None


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at `path`, optionally partitioned by the `partition_by` column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table exists on storage or has a pending commit."""
        return storage.exists(self.spark, self.path) or self.unfinished() is not None

    def read(self) -> DataFrame:
        """Return the current rows as a plain Parquet scan. Call again after any write."""
        pending_commit = self.unfinished()
        if pending_commit is None:
            return self._scan(self.path)
        staged_df = self.read_aside(pending_commit)
        if pending_commit.partitions is None:
            return staged_df
        return (
            self._scan(self.path)
            .filter(~self._is_in(pending_commit.partitions))
            .union(staged_df)
        )

    def replace(self, df: DataFrame, partitions: list | None = None) -> None:
        """Overwrite the table, or only `partitions`, with `df`. Partitions may end up empty."""
        self.commit(self.write_aside(df, partitions))
        self.finish()

    @storage.scratch_scope()
    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df`, which must be unique on `keys`, rewriting only the affected partitions."""
        df = storage.materialize(df)
        existing_df = self.read()
        partitions = None
        if self.exists() and df.isEmpty():
            return
        if partition_column := self.partition_by:
            matched_df = null_safe_join(
                existing_df, df.select(*keys), keys, "left_semi"
            )
            affected_df = matched_df.select(partition_column).union(
                df.select(partition_column)
            )
            partitions = get_partition_values(affected_df, partition_column)
            existing_df = existing_df.filter(self._is_in(partitions))
        unchanged_df = null_safe_join(existing_df, df.select(*keys), keys, "left_anti")
        self.replace(unchanged_df.unionByName(df, allowMissingColumns=True), partitions)

    def write_aside(self, df: DataFrame, partitions: list | None = None) -> TableCommit:
        """Stage `df` for `replace`. A table that is not yet partitioned is rewritten in full."""
        df = df.select(*self.schema.names)
        if partitions is not None:
            to_rewrite = self._also_due(partitions)
            if to_rewrite != partitions:
                unchanged_df = self.read().filter(~self._is_in(partitions))
                df = df.union(
                    unchanged_df
                    if to_rewrite is None
                    else unchanged_df.filter(self._is_in(to_rewrite))
                )
            partitions = to_rewrite
        change = TableCommit(
            f"{posixpath.basename(self.path)}-{uuid.uuid4().hex}", partitions
        )
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by)
        storage.write_staging(df, self._aside(change.name), self.partition_by)
        return change

    def read_aside(self, change: TableCommit) -> DataFrame:
        """Read the staged rows of a change, whether or not it has been committed."""
        return self._scan(self._aside(change.name))

    def abandon(self, change: TableCommit) -> None:
        """Discard a staged change that was never committed."""
        storage.discard_staging(self.spark, self._aside(change.name))

    def commit(self, change: TableCommit) -> None:
        """Commit a staged change. For a new table, just rename the staging folder into place."""
        if self.exists():
            storage.write_marker_file(self.spark, self._record, json.dumps(change))
        else:
            storage.commit_staging(self.spark, self._aside(change.name), self.path)

    def finish(self) -> None:
        """Apply the pending commit, if any, by copying its staged rows into the table."""
        if pending_commit := self.unfinished():
            overwrite_mode = (
                "static" if pending_commit.partitions is None else "dynamic"
            )
            writer = self.read_aside(pending_commit).write
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path, "overwrite", self.partition_by
            )
            self._empty_partitions(pending_commit)
            storage.write_marker_file(self.spark, self._record, "")
            storage.discard_staging(self.spark, self._aside(pending_commit.name))

    def unfinished(self) -> TableCommit | None:
        """Return the pending commit that has not yet been copied into the table, if any."""
        commit_json = storage.read_marker_file(self.spark, self._record)
        return TableCommit(*json.loads(commit_json)) if commit_json else None

    def _also_due(self, partitions: list) -> list | None:
        """Return `partitions` plus those of any pending commit, which the new commit supersedes.

        Return None if the whole table must be rewritten.
        """
        pending_commit = self.unfinished() or TableCommit("", [])
        names = storage.list_names(self.spark, self.path)
        is_unpartitioned = not all(
            name.startswith((f"{self.partition_by}=", "_", ".")) for name in names
        )
        return (
            None
            if is_unpartitioned or pending_commit.partitions is None
            else partitions + pending_commit.partitions
        )

    def _empty_partitions(self, change: TableCommit) -> None:
        """Truncate replaced partitions with no new rows, which Spark's dynamic overwrite skips."""
        values = (
            "__HIVE_DEFAULT_PARTITION__" if v is None else v
            for v in change.partitions or ()
        )
        to_truncate = {f"{self.partition_by}={value}" for value in values}
        to_truncate -= set(storage.list_names(self.spark, self._aside(change.name)))
        for folder in (posixpath.join(self.path, name) for name in to_truncate):
            if storage.exists(self.spark, folder):
                empty_df = (
                    self.spark.read.schema(self.schema)
                    .parquet()
                    .drop(self.partition_by)
                )
                empty_df.write.parquet(folder, "overwrite")

    def _is_in(self, partitions: list) -> Column:
        return null_safe_isin(self.partition_by, partitions)

    def _scan(self, folder: str) -> DataFrame:
        folders = [folder] if storage.exists(self.spark, folder) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*folders)
            .select(*self.schema.names)
        )

    def _aside(self, name: str) -> str:
        return posixpath.join(posixpath.dirname(self.path), "_changes", name)

    @property
    def _record(self) -> str:
        return self._aside(f"{posixpath.basename(self.path)}.json")
