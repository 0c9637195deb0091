"""Exact rounding and truncation helpers, all built from Spark SQL expressions.

Means are reported rounded half to even.  Averaging doubles and then rounding
depends on summation order and mis-rounds exact ties, so a rounded mean is
computed from an exact integer sum and count: values are scaled to integer
units (whole numbers, or tenths for one-decimal percentages), summed as longs,
and the quotient is rounded half to even with integer arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half to even, for integral columns.

    The result is a long; it is null when either side is null or the
    denominator is not positive.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    r = F.pmod(a, b)
    q = F.call_function("div", a - r, b)
    bump = (
        F.when(r * 2 > b, F.lit(1))
        .when(r * 2 == b, F.pmod(q, F.lit(2)))
        .otherwise(F.lit(0))
    )
    return F.when(b > 0, q + bump)


def to_units(value: Column, decimals: int) -> Column:
    """A value with at most ``decimals`` decimals as an exact integer count of units."""
    if decimals == 0:
        return value.cast("long")
    return F.round(value * (10**decimals)).cast("long")


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """(numerator / denominator) rounded half to even to ``decimals`` places, as a double.

    Both inputs are integral; the rounding is exact.
    """
    scaled = numerator.cast("long") * (10**decimals)
    return (half_even_div(scaled, denominator) / F.lit(10**decimals)).cast("double")


def rounded_mean(unit_sum: Column, count: Column, value_decimals: int, decimals: int) -> Column:
    """Exact mean rounded half to even, from a sum of integer units and a count.

    ``unit_sum`` is the sum of ``to_units(value, value_decimals)``; the mean is
    rounded to ``decimals`` places and returned as a double, null when the
    count is zero.
    """
    shift = decimals - value_decimals
    if shift >= 0:
        q = half_even_div(unit_sum * (10**shift), count)
    else:
        q = half_even_div(unit_sum, count * (10**-shift))
    return (q / F.lit(10**decimals)).cast("double")


def round_half_even(value: Column, decimals: int) -> Column:
    """Half-to-even rounding of a double by scaling, the way NumPy rounds."""
    factor = float(10**decimals)
    return F.rint(value * factor) / factor


def truncate(value: Column, to: str = "long") -> Column:
    """Truncate toward zero, as a cast does."""
    return value.cast(to)
