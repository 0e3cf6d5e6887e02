"""Null-handling predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def null_safe_isin(column_name: str, values: list) -> Column:
    """Return whether the column is in `values`, where None matches null. Never returns null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.col(column_name).isNull(), None in values).otherwise(
        F.col(column_name).isin(non_null_values)
    )
