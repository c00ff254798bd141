"""Percentages and growth rates for counts. Division by zero returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without the precision loss of converting to double."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return F.try_divide(part * 100.0, total)


def rounded_percent(
    part: Column, total: Column, *, halves_to_even: bool = False
) -> Column:
    """Return a percentage of two counts to two decimals, rounding half up or half to even.

    Integer arithmetic detects ties exactly, whereas a double cannot represent values like 1.005.
    """
    scaled = part.cast("long") * 20_000 + total
    hundredths = integer_divide(scaled, total * 2)
    if halves_to_even:
        is_tie = hundredths * total * 2 == scaled
        hundredths = F.when(is_tie, hundredths - hundredths % 2).otherwise(hundredths)
    return hundredths / 100


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`."""
    return (F.try_divide(current, previous) - 1) * 100
