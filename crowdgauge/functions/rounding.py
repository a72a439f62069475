"""Rounding expressions. All reported values are rounded half to even to avoid bias on ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for products of sums of 32-bit counts, which overflow BIGINT.
WIDE_INTEGER = "decimal(38,0)"


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round a double to `digits` decimal places, matching NumPy's result."""
    if digits == 0:
        return F.rint(value)
    return F.rint(value * 10.0**digits) / 10.0**digits


def rounded_mean(value: Column | str) -> Column:
    """Return an aggregate expression for the mean, rounded to an integer."""
    return round_half_even(F.avg(value)).cast("int")


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact quotient of two integers, rounded to `digits` decimal places.

    Dividing as doubles would let floating-point error decide ties such as 1.015. The denominator
    must be non-negative; a zero denominator yields null.
    """
    scaled = numerator.cast(WIDE_INTEGER) * 10**digits
    divisor = F.when(denominator > 0, denominator.cast(WIDE_INTEGER))
    remainder = F.pmod(scaled, divisor)
    floor_quotient = F.call_function("div", scaled - remainder, divisor)
    should_round_up = remainder * 2 + F.pmod(floor_quotient, F.lit(2)) > divisor
    return (floor_quotient + should_round_up.cast("long")) / 10.0**digits
