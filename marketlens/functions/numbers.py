"""Arithmetic with the library's conventions for missing values, zero denominators and ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    least,
    lit,
    rint,
    try_divide,
    when,
)

# Smaller differences are treated as floating-point error caused by summation order.
TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that both are treated as missing."""
    return when(~isnan(value), value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return null_to_zero(try_divide(numerator, denominator))


def clamp_min(value: Column, min_value: float) -> Column:
    """Clamp values to at least `min_value`. Unlike `greatest`, this preserves nulls."""
    return when(value < min_value, min_value).otherwise(value)


def clamp(
    value: Column, min_value: Column | float, max_value: Column | float
) -> Column:
    """Clamp a non-null value to the range `[min_value, max_value]`."""
    return least(greatest(value, lit(min_value)), lit(max_value))


def rounded_sort_key(value: Column, decimals: int = 9) -> Column:
    """Return a sort key that treats values equal to `decimals` decimal places as ties."""
    return rint(value * 10.0**decimals)


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale values from `[min_value, max_value]` to `[0, 1]`.

    For a zero-width range, return 1 if `max_value` is positive and 0 otherwise.
    """
    width = max_value - min_value
    return (
        when(width >= TOLERANCE, try_divide(value - min_value, width))
        .when(max_value > 0, 1.0)
        .otherwise(0.0)
    )
