"""Validate warehouse constraints with queries, since Parquet tables do not enforce them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmile import schemas
from mealmile.functions.nulls import all_not_null
from mealmile.operators.conform import unfit_values
from mealmile.operators.joins import lookup_join_all
from mealmile.operators.stages import add_optimizer_barrier, is_small
from mealmile.sources.storage import materialize

NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
UNKNOWN_KEY = "unknown_key"
INVALID_VALUE = "unfit_value"


class IntegrityError(RuntimeError):
    """Raised when stored data violates a key constraint or does not reconcile with the input."""


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table."""
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "1L AS rows")
        for name, df in tables.items()
    ]
    names = F.explode(F.lit(list(tables))).alias("table_name")
    zero_counts = (
        tagged_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(names, F.col("id").alias("rows"))
    )
    return (
        union_all([*tagged_dfs, zero_counts])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def primary_key_violations(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return each null or duplicate key as a string `key_value`, with `row_count` and `extra_aggs`."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("row_count"), *extra_aggs)
    violations = key_counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))
    return violations.withColumn(key, F.col(key).cast("string")).withColumnRenamed(
        key, "key_value"
    )


def foreign_key_violations(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns, `column_name` and `key_value` for each non-null orphaned key."""
    joined, orphan_flags = _check_foreign_keys(
        facts.select(*keep, *schemas.FOREIGN_KEYS), dimensions
    )
    orphan_values = {
        key: F.when(is_orphan, F.col(key).cast("string"))
        for key, is_orphan in orphan_flags.items()
    }
    unpivoted = joined.withColumns(orphan_values).unpivot(
        list(keep), list(orphan_values), "column_name", "key_value"
    )
    return unpivoted.filter(all_not_null("key_value"))


def violation_label(column: str, rule: str, is_violated: Column) -> Column:
    """Return a `column:rule` label where the rule is violated, otherwise null."""
    return F.when(is_violated, f"{column}:{rule}")


def reason(*labels: Column) -> Column:
    """Faults listed like `order_id:null_key,date_id:unknown_key`; null if there are none."""
    return F.nullif(F.concat_ws(",", *labels), F.lit(""))


def type_violations(df: DataFrame, table: str) -> list[Column]:
    """Return a `violation_label` for each column that may fail to convert to its warehouse type."""
    failure_flags = unfit_values(df, schemas.WAREHOUSE_TABLES[table])
    return [
        violation_label(column, INVALID_VALUE, is_invalid)
        for column, is_invalid in failure_flags.items()
    ]


def with_rejection_reason(
    df: DataFrame, table: str, dimensions: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Add a `reason` column listing the row-level constraints of `table` that each row violates.

    Foreign keys are checked against the given `dimensions`. Duplicate keys are left to the caller,
    because they are an error in a load but an update in a merge.
    """
    key = schemas.PRIMARY_KEYS[table]
    joined, orphan_flags = _check_foreign_keys(df, dimensions or {})
    labels = [
        violation_label(key, NULL_KEY, F.col(key).isNull()),
        *(
            violation_label(column, UNKNOWN_KEY, is_orphan)
            for column, is_orphan in orphan_flags.items()
        ),
        *type_violations(df, table),
    ]
    return add_optimizer_barrier(
        joined.select(*df.columns, reason(*labels).alias("reason")), "checked"
    )


def explode_violations(checked_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode `reason` into one row per violation: the `keep` columns, `column_name` and `rule`."""
    exploded = checked_df.select(
        *keep, F.explode(F.split("reason", ",")).alias("entry")
    )
    return exploded.select(
        *keep,
        F.substring_index("entry", ":", 1).alias("column_name"),
        F.substring_index("entry", ":", -1).alias("rule"),
    )


def broken_rules(
    star_tables: Mapping[str, DataFrame], orders_screened: bool = False
) -> list[str]:
    """Return the constraints the six staged tables violate, e.g. `dim_date.date_id:null_key`.

    Primary keys, foreign keys and type conversions are checked in a single aggregation, with one
    scan per table. Set `orders_screened` if facts with an invalid id or value were already rejected.
    """

    def build_entry(
        table: str, column: str, value: Column, pk_count: int | None
    ) -> Column:
        fields = (
            F.lit(table),
            F.lit(column),
            value.cast("string"),
            F.lit(pk_count).cast("int"),
        )
        return F.struct(*fields).cast(
            "struct<owner:string,name:string,value:string,members:int>"
        )

    def extract_entries(table: str, df: DataFrame) -> DataFrame:
        key, entries = schemas.PRIMARY_KEYS[table], []
        if table == "fact_orders":
            for name, dimension in schemas.FOREIGN_KEYS.items():
                entries.append(
                    F.when(
                        all_not_null(name), build_entry(dimension, name, F.col(name), 0)
                    )
                )
        if table != "fact_orders" or not orders_screened:
            entries.append(build_entry(table, key, F.col(key), 1))
            for name, is_invalid in unfit_values(
                df, schemas.WAREHOUSE_TABLES[table]
            ).items():
                entries.append(
                    F.when(is_invalid, build_entry(table, name, F.lit(None), None))
                )
        return df.select(F.inline(F.array(*entries))).filter(all_not_null("owner"))

    pk_count = F.sum("members")
    rule = (
        F.when(pk_count.isNull(), INVALID_VALUE)
        .when(F.col("value").isNull(), NULL_KEY)
        .when(pk_count > 1, DUPLICATE_KEY)
        .when(pk_count == 0, UNKNOWN_KEY)
    )
    table = F.when(pk_count == 0, "fact_orders").otherwise(F.col("owner"))
    grouped = union_all(extract_entries(*item) for item in star_tables.items()).groupBy(
        "owner", "name", "value"
    )
    violations = grouped.agg(
        F.concat(table, F.lit("."), "name", F.lit(":"), rule).alias("rule")
    )
    return sorted(
        row.rule for row in violations.select("rule").dropna().distinct().collect()
    )


def count_violations(star_tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Return `staged_rows` and `violating_rows` for one of the six staged tables.

    A row counts as violating if its primary key is duplicated or it has a rejection `reason`.
    """
    dimensions = {
        name: star_tables[name] for name in schemas.DIMENSIONS if table == "fact_orders"
    }
    key_counts = (
        with_rejection_reason(star_tables[table], table, dimensions)
        .groupBy(schemas.PRIMARY_KEYS[table])
        .agg(F.count("*").alias("copies"), F.count("reason").alias("faulty"))
    )
    violation_count = F.when(F.col("copies") > 1, F.col("copies")).otherwise(
        F.col("faulty")
    )
    return key_counts.agg(
        F.zeroifnull(F.sum("copies")).alias("staged_rows"),
        F.zeroifnull(F.sum(violation_count)).alias("violating_rows"),
    )


def _check_foreign_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` with a marker column per foreign key, and a predicate per key that flags orphans.

    For a large dimension, the distinct foreign keys are anti-joined first. The orphaned keys are
    usually few enough to broadcast, which avoids shuffling full rows.
    """
    lookups, orphan_flags = [], {}
    for name, dimension in dimensions.items():
        key = schemas.PRIMARY_KEYS[name]
        dim_keys = dimension.select(key)
        is_matched = F.col(f"_listed_{key}").isNotNull()
        if is_small(dim_keys):
            lookup_keys, orphan_flags[key] = (
                dim_keys.distinct(),
                all_not_null(key) & ~is_matched,
            )
        else:
            fact_keys = df.select(key).filter(all_not_null(key)).groupBy(key).count()
            lookup_keys, orphan_flags[key] = (
                materialize(fact_keys.join(dim_keys, key, "left_anti")),
                is_matched,
            )
        lookups.append(
            (lookup_keys.select(key, F.lit(True).alias(f"_listed_{key}")), [key])
        )
    return lookup_join_all(df, lookups), orphan_flags
