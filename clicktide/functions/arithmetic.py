"""Exact, overflow-safe integer arithmetic and the model's rounding rule."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB_BITS = 16


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def exact_sum(value: Column) -> Column:
    """Sum integers into an exact decimal, for up to 2**47 rows per group.

    Summing 16-bit limbs as longs is several times faster than summing wide decimals row by row.
    """
    long_value = value.cast("long")
    limbs = [
        F.shiftright(long_value, _LIMB_BITS * i).bitwiseAND(2**_LIMB_BITS - 1)
        for i in range(3)
    ]
    limbs.append(F.shiftright(long_value, _LIMB_BITS * 3))
    partial_sums = (
        F.sum(limb).cast("decimal(20,0)") * 2 ** (_LIMB_BITS * i)
        for i, limb in enumerate(limbs)
    )
    return reduce(add, partial_sums)


def rounded_mean(value: Column) -> Column:
    """Compute the exact mean of integers and round it, with ties toward positive infinity."""
    count = F.count(value)
    return floor_div(exact_sum(value) * 2 + count, count * 2)


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer-valued double, with ties toward positive infinity (-2.5 becomes -2).

    Adding 0.5 and flooring would be wrong just below a tie, where the addition itself rounds up.
    """
    nearest_even = F.rint(value)
    return F.when(value - nearest_even == 0.5, nearest_even + 1).otherwise(nearest_even)


def to_long_or_null(value: Column, bits: int) -> Column:
    """Cast an integer-valued double to long, or return null if it overflows a signed integer of width ``bits``."""
    bound = float(2 ** (bits - 1))
    return F.when((value >= -bound) & (value < bound), value.try_cast("long"))
