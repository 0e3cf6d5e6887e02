"""Array column expressions that scale to long arrays."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would recompute it inside every lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the inclusive prefix scan of an array, by default its cumulative sum.

    The stride doubles at each step, for O(n log n) operations in total. Appending to a result
    array instead would copy it n times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)
