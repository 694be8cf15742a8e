"""Exact integer arithmetic and null-aware ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``, as BIGINT."""
    long_value = value.cast("long")
    return long_value - F.pmod(long_value, F.lit(step))


def floor_div(value: Column, step: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    return F.call_function("div", floor_to(value, step), F.lit(step))


def null_if_zero(count: Column) -> Column:
    """Replace a zero count with null so that dashboards show an empty cell."""
    return F.when(count != 0, count)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)
