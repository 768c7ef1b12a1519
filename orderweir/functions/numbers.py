"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer without converting to floating point."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))
