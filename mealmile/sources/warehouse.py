"""A warehouse of six typed Parquet tables in one directory, with constraints enforced on load."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.operators import integrity
from mealmile.operators.conform import conform_to_schema, unfit_values
from mealmile.schemas import BIGINT, STRING, schema_of
from mealmile.session import run_concurrently
from mealmile.sources import tables
from mealmile.sources.literal import literal_frame
from mealmile.sources.stored_table import StoredTable

LOAD_REPORT_SCHEMA = schema_of(
    table_name=STRING, staged_rows=BIGINT, violating_rows=BIGINT, row_count=BIGINT
)


class LoadValidationError(integrity.IntegrityError):
    """Raised when staged tables violate a key or type constraint. No table is committed."""


class Warehouse:
    """The star schema stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def list_tables(self) -> list[str]:
        """Return the names of the warehouse tables that exist."""
        return [
            name
            for name in schemas.WAREHOUSE_TABLES
            if self.open_for_upserts(name).exists()
        ]

    def table(self, name: str) -> DataFrame:
        """Read the current state of a table."""
        return tables.read_table(self.spark, self.folder, name)

    def open_for_upserts(self, name: str) -> StoredTable:
        """Open a table as an upsert target."""
        return tables.open_for_upserts(self.spark, self.folder, name)

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL against the warehouse tables, binding any `:name` parameters.

        The current state of each table is first registered as a temporary view in the session.
        """
        for name in self.list_tables():
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(statement, args=parameters)

    def row_counts(self) -> DataFrame:
        """Return the `table_name` and `row_count` of each existing table."""
        names = self.list_tables()
        if not names:
            raise FileNotFoundError(f"There is no warehouse in {self.folder}")
        return integrity.table_row_counts({name: self.table(name) for name in names})

    def recreate(self, names: Iterable[str] = schemas.WAREHOUSE_TABLES) -> None:
        """Recreate the named tables as empty tables with their declared schemas."""
        empty_tables = {
            name: literal_frame(self.spark, [], schemas.TABLES[name]) for name in names
        }
        with self._replacing(empty_tables):
            pass

    def load(self, staged_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Load like `load_or_raise`, but report violations instead of raising.

        The report follows `LOAD_REPORT_SCHEMA`. Time-of-day values are stored without padding.
        If the load is rejected, any missing tables are created empty.
        """
        renamed_tables = _rename_columns_by_position(staged_tables)
        try:
            stored_counts = self._store(renamed_tables, pad_clocks=False)
            validation_counts = [(stored_counts[name], 0) for name in renamed_tables]
        except LoadValidationError:
            checks = (
                integrity.count_violations(renamed_tables, name).first
                for name in renamed_tables
            )
            validation_counts = run_concurrently(self.spark, *checks)
            self.recreate(set(renamed_tables) - set(self.list_tables()))
            stored_counts = dict(self.row_counts().collect())
        report_rows = [
            (name, *counts, stored_counts[name])
            for name, counts in zip(renamed_tables, validation_counts)
        ]
        return literal_frame(self.spark, report_rows, LOAD_REPORT_SCHEMA)

    def load_or_raise(
        self, staged_tables: Mapping[str, DataFrame], orders_screened: bool = False
    ) -> dict[str, int]:
        """Overwrite all six tables, matching columns by position, and return their row counts.

        Each table is computed once and written as an uncommitted copy, whose keys and types are
        then validated. Any violation rejects the whole load, and readers see the previous tables
        until all six have passed. An interrupted load is safe to retry.
        """
        return self._store(
            _rename_columns_by_position(staged_tables),
            pad_clocks=True,
            orders_screened=orders_screened,
        )

    def seed_from(
        self, source_dir: str, names: Iterable[str] = schemas.WAREHOUSE_TABLES
    ) -> None:
        """Copy the named tables from another warehouse, skipping any that already exist here."""

        def seed_table(name):
            target = self.open_for_upserts(name)
            if not target.exists():
                source_df = tables.read_table(self.spark, source_dir, name)
                target.replace(
                    target.read().unionByName(source_df, allowMissingColumns=True)
                )

        run_concurrently(self.spark, *(partial(seed_table, name) for name in names))

    def _store(
        self,
        staged_tables: Mapping[str, DataFrame],
        pad_clocks: bool,
        orders_screened: bool = False,
    ) -> dict[str, int]:
        """Write, validate and commit the tables, then reconcile stored and staged row counts."""
        conversions = {
            name: _TypeConversion(df, name, pad_clocks)
            for name, df in staged_tables.items()
        }
        with self._replacing(
            {name: conversion.rows for name, conversion in conversions.items()}
        ) as uncommitted_tables:
            violations = set(
                integrity.broken_rules(uncommitted_tables, orders_screened)
            )
            if violations := violations.union(
                *(conversion.broken_rules() for conversion in conversions.values())
            ):
                raise LoadValidationError(
                    f"The load is refused: {', '.join(sorted(violations))}"
                )
        stored_counts = dict(self.row_counts().collect())
        expected_counts = {
            name: conversion.row_count() for name, conversion in conversions.items()
        }
        if stored_counts != expected_counts:
            raise integrity.IntegrityError(
                f"Stored {stored_counts} rows of the staged {expected_counts}"
            )
        return stored_counts

    @contextmanager
    def _replacing(
        self, new_tables: Mapping[str, DataFrame]
    ) -> Iterator[dict[str, DataFrame]]:
        """Write and yield uncommitted tables; commit in order on success or roll back on error."""
        get_path = partial(tables.table_path, self.folder)
        pending_changes = {}
        targets = {
            name: StoredTable(self.spark, get_path(name), schemas.TABLES[name])
            for name in new_tables
        }

        def write_uncommitted(name):
            pending_changes[name] = targets[name].write_aside(new_tables[name])
            return name, targets[name].read_aside(pending_changes[name])

        try:
            yield dict(
                run_concurrently(
                    self.spark,
                    *(partial(write_uncommitted, name) for name in new_tables),
                )
            )
        except Exception:
            for name, change in pending_changes.items():
                targets[name].abandon(change)
            raise
        for name, target in targets.items():
            target.commit(pending_changes[name])
        run_concurrently(self.spark, *(target.finish for target in targets.values()))


class _TypeConversion:
    """Cast a staged table to its declared schema and collect metrics when `rows` is written.

    A failed cast produces null, so failures are detected by comparing each column's non-null
    count before and after the cast.
    """

    def __init__(self, staged_df: DataFrame, table_name: str, pad_clocks: bool):
        self.table = table_name
        self.before = Observation()
        self.after = Observation()
        schema = schemas.TABLES[table_name]
        count_exprs = [
            F.count(name).alias(name)
            for name in ("*", *unfit_values(staged_df, schema))
        ]
        typed_df = conform_to_schema(
            staged_df.observe(self.before, *count_exprs), schema, pad_clocks
        )
        self.rows = typed_df.observe(self.after, *count_exprs)

    def row_count(self) -> int:
        return self.before.get.get("*", 0)

    def broken_rules(self) -> list[str]:
        mismatched_counts = self.before.get.items() - self.after.get.items()
        return [
            f"{self.table}.{name}:{integrity.INVALID_VALUE}"
            for name, _ in mismatched_counts
        ]


def _rename_columns_by_position(
    staged_tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Apply the warehouse column names by position, returning dimensions before the fact table."""
    table_schemas = schemas.WAREHOUSE_TABLES
    return {
        name: staged_tables[name].toDF(*schema.names)
        for name, schema in table_schemas.items()
    }
