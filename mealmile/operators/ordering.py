"""Ordered row numbers, running totals and forward fills without a single-partition window.

Rows are range-partitioned on the full sort key, which splits even one very large group evenly, and
materialized so that partitions cannot change when a task is retried. Each partition is then scanned
independently and adjusted by the carry from the preceding partitions. Only that carry, one row per
partition, is collected to the driver. The sort order must be total: end it with a unique column.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mealmile.sources.literal import literal_frame
from mealmile.sources.storage import materialize

PARTITION_ID = "_slice"
POSITION = "_position"

SortOrder = Sequence[Column | str]


def number_rows(
    df: DataFrame, order_by: SortOrder, output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in `order_by` order as `output_column`, from `after` + 1."""
    partitioned = _range_partition(df, order_by)
    partition_stats = partitioned.groupBy(PARTITION_ID).agg(
        F.min(POSITION), F.count("*")
    )
    offsets = {}
    for partition_id, first_position, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = after + 1 - first_position
        after += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = F.col(POSITION) + F.expr(f"array({offsets_sql})")[F.col(PARTITION_ID)]
    return partitioned.select(*df.columns, row_number.alias(output_column))


def running_totals(
    df: DataFrame, order_by: SortOrder, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in `totals` with its cumulative sum, including the current row."""
    amounts = {name: F.coalesce(amount, F.lit(0)) for name, amount in totals.items()}
    rows = _with_carry(
        _range_partition(df, order_by),
        {name: F.sum(amount) for name, amount in amounts.items()},
        combine=lambda acc, value: acc + value,
        initial=0,
    )
    cumulative_sums = {
        name: F.col(_carry_column_name(name))
        + F.sum(amount).over(_running_partition_window())
        for name, amount in amounts.items()
    }
    return rows.withColumns(cumulative_sums).select(*df.columns, *totals)


def fill_forward(
    df: DataFrame, key: str, order_by: SortOrder, fill_columns: Mapping[str, str]
) -> DataFrame:
    """Add forward-filled columns, where `fill_columns` maps each output name to its source column.

    Each row gets the last non-null value up to and including itself among rows with the same
    `key`. Rows with a null key get null.
    """
    keyed_values = {
        name: F.when(
            F.col(column).isNotNull(), F.struct(key, F.col(column).alias("value"))
        )
        for name, column in fill_columns.items()
    }
    rows = _with_carry(
        _range_partition(df, [key, *order_by]),
        {
            name: F.max_by(
                keyed_value, F.when(keyed_value.isNotNull(), F.col(POSITION))
            )
            for name, keyed_value in keyed_values.items()
        },
        combine=lambda acc, value: value or acc,
        initial=None,
    )
    latest = {
        name: F.coalesce(
            F.last(keyed_value, ignorenulls=True).over(_running_partition_window()),
            _carry_column_name(name),
        )
        for name, keyed_value in keyed_values.items()
    }
    same_key_values = {
        name: F.when(F.col(name)[key] == F.col(key), F.col(name)["value"])
        for name in fill_columns
    }
    return (
        rows.withColumns(latest)
        .withColumns(same_key_values)
        .select(*df.columns, *fill_columns)
    )


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        PARTITION_ID: F.spark_partition_id(),
        POSITION: F.monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_columns))


def _running_partition_window() -> WindowSpec:
    window = Window.partitionBy(PARTITION_ID).orderBy(POSITION)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _with_carry(
    partitioned: DataFrame,
    aggregates: Mapping[str, Column],
    combine: Callable,
    initial: object,
) -> DataFrame:
    """Assign each partition its own task and join the combined aggregates of all earlier ones."""
    per_partition = partitioned.groupBy(PARTITION_ID).agg(
        *(
            aggregate.alias(_carry_column_name(name))
            for name, aggregate in aggregates.items()
        )
    )
    carry_rows, acc = [], [initial] * len(aggregates)
    for partition_id, *values in sorted(
        per_partition.collect(), key=lambda row: row[PARTITION_ID]
    ):
        carry_rows.append((partition_id, *acc))
        acc = list(map(combine, acc, values))
    partition_count = carry_rows[-1][0] + 1 if carry_rows else 1
    carry_df = literal_frame(partitioned.sparkSession, carry_rows, per_partition.schema)
    return partitioned.repartitionById(partition_count, PARTITION_ID).join(
        F.broadcast(carry_df), PARTITION_ID
    )
