"""Arithmetic helpers with no direct Spark built-in equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves NULL."""
    return (
        when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )
