"""Numeric parsing and rounding. Unparseable, infinite and NaN values become null."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "1d", "0x1p3" and "Infinity", which are invalid in an export.
DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]++ *\z"


def is_finite(number: Column) -> Column:
    """Return whether the number is neither infinite nor NaN (which Spark sorts above all)."""
    return (number >= -sys.float_info.max) & (number <= sys.float_info.max)


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    return null_if_not_finite(
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces; null on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def round_half_even(number: Column, decimals: int) -> Column:
    """Scale, round half to even and unscale in double precision. Never returns negative zero.

    Restaurant keys depend on this exact behaviour: 76.60665 rounds to 76.6066.
    """
    scale = 10.0**decimals
    return F.rint(number * scale) / scale + 0.0


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as a percentage, or null if the denominator is zero.

    Uses a single division so that exact .5 ties are not lost to floating-point error.
    """
    return F.try_divide(numerator * 100.0, denominator)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow, so ratios can be compared by cross-multiplication."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
