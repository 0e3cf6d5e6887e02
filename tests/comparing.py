"""Helpers for comparing a query's result with that of its DuckDB reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from mealmile import plain_sql, schemas


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in schemas.TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(record: tuple):
    non_float_keys = [repr(value) for value in record if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.5g}" for value in record if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, comparing floats with a small tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    left, right = _to_tuples(actual), _to_tuples(expected)
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    mismatches = [
        pair for pair in zip(left, right) if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_matches_sql(
    result_df, query_name: str, data_dir, ordered: bool = False
) -> None:
    assert_same_table(
        result_df.toArrow(), run_sql(plain_sql.statement(query_name), data_dir), ordered
    )
