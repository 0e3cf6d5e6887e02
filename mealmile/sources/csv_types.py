"""Cast CSV string columns to a declared schema or one inferred from all of their values.

Other tools may write an integer as `24` or `24.0` and a boolean as `true` or `True`. Both forms
parse to the same value.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from mealmile.functions.numbers import DECIMAL_PATTERN
from mealmile.functions.text import quote_identifier
from mealmile.operators.stages import add_optimizer_barrier
from mealmile.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, schema_of

# Inference picks the first of these types that can represent every value in a column.
INFERRED_TYPES = (BOOLEAN, INT, BIGINT, DOUBLE, DATE)

_COLUMNS_PER_STEP = 8

# Failed casts throw costly exceptions internally, even in `try_cast`, so check the format first.
_INTEGER_PATTERN = r"^[\x00-\x20\x7f]*+[+-]?0*[0-9]{1,19}+[\x00-\x20\x7f]*+(?:\.0*+)?\z"
_TYPE_PATTERNS = {
    BOOLEAN: r"^(?i:true|false)\z",
    DOUBLE: rf"{DECIMAL_PATTERN}|^(?i:nan|[+-]?inf(?:inity)?)\z",
    DATE: r"^[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}(?: 00:00:00)?\z",
}


def try_parse_as(text: Column, dtype: DataType) -> Column:
    """Parse a string column as `dtype`, returning null for invalid values."""
    if isinstance(dtype, IntegralType):
        return F.when(
            text.rlike(_INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(dtype),
        )
    if dtype in _TYPE_PATTERNS:
        return F.when(text.rlike(_TYPE_PATTERNS[dtype]), text.try_cast(dtype))
    return text.try_cast(dtype)


def infer_schema(df: DataFrame, text_columns: Collection[str] = ()) -> StructType:
    """Infer column types in a single scan. `text_columns` and all-null columns remain strings."""
    names = [name for name in df.columns if name not in text_columns]
    types = dict.fromkeys(df.columns, STRING)
    if names:
        unpivoted_df = df.unpivot(
            [], list(map(quote_identifier, names)), "name", "text"
        ).dropna()
        type_checks = (_all_parse_as(F.col("text"), dtype) for dtype in INFERRED_TYPES)
        for name, *type_matches in (
            unpivoted_df.groupBy("name").agg(*type_checks).collect()
        ):
            types[name] = [*INFERRED_TYPES, STRING][[*type_matches, True].index(True)]
    return schema_of(**types)


def _all_parse_as(text: Column, dtype: DataType) -> Column:
    """Check that all values in a group parse as `dtype`; range-check INT to avoid failed casts."""
    if dtype == INT:
        return F.bool_and(
            try_parse_as(text, BIGINT).between(-(2**31), 2**31 - 1).eqNullSafe(True)
        )
    return F.bool_and(try_parse_as(text, dtype).isNotNull())


def cast_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Cast string columns to their types in `schema`. Invalid values raise an error when read."""

    def cast_or_raise(name: str, dtype: DataType) -> Column:
        text = F.col(quote_identifier(name))
        error_prefix = F.lit(
            f"MALFORMED_RECORD in {source}: {name} is no {dtype.simpleString()}: "
        )
        cast_error = F.when(text != "", F.raise_error(F.concat(error_prefix, text)))
        return F.coalesce(try_parse_as(text, dtype), cast_error)

    fields_to_cast = [field for field in schema if field.dataType != STRING]
    for start in range(0, len(fields_to_cast), _COLUMNS_PER_STEP):
        batch = fields_to_cast[start : start + _COLUMNS_PER_STEP]
        casts = {
            field.name: cast_or_raise(field.name, field.dataType) for field in batch
        }
        df = add_optimizer_barrier(df.withColumns(casts), "typed")
    return df
