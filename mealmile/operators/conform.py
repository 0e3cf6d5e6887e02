"""Cast staged data to the warehouse schema. Values that cannot be converted become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from mealmile import schemas
from mealmile.functions.times import normalize_time, is_valid_time


def convert_type(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, rounding half to even for integers and half away from zero for decimals."""
    if source_type == target_type:
        return value
    if source_type == schemas.DOUBLE and isinstance(target_type, IntegralType):
        value = F.rint(value)
    return value.try_cast(target_type)


def conform_to_schema(
    df: DataFrame, schema: StructType, normalize_times: bool = True
) -> DataFrame:
    """Cast the columns in `schema` to their target types, leaving other columns unchanged.

    With `normalize_times`, time-of-day columns are formatted as HH:mm:ss.
    """
    source_types = schemas.column_types(df.schema)
    conversions = {
        name: convert_type(F.col(name), source_types[name], target_type)
        for name, target_type in schemas.column_types(schema).items()
        if source_types[name] != target_type
    }
    if normalize_times:
        conversions |= {
            name: normalize_time(F.col(name)) for name in _time_columns(schema)
        }
    return df.withColumns(conversions)


def unfit_values(df: DataFrame, schema: StructType) -> dict[str, Column]:
    """Return a predicate per converted column that is true if a non-null value fails to convert."""
    source_types = schemas.column_types(df.schema)
    cast_failures = {
        name: F.col(name).isNotNull()
        & convert_type(F.col(name), source_types[name], target_type).isNull()
        for name, target_type in schemas.column_types(schema).items()
        if name in source_types and source_types[name] != target_type
    }
    return cast_failures | {
        name: F.col(name).isNotNull() & ~is_valid_time(F.col(name))
        for name in _time_columns(schema)
    }


def _time_columns(schema: StructType) -> list[str]:
    return [name for name in schemas.TIME_OF_DAY_COLUMNS if name in schema.names]
