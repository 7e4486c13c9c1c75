"""Sums and ratios with consistent handling of empty groups, division by zero and undefined results."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, nanvl, try_divide, when

# Tolerances for floating-point error when purchases and returns cancel out: per fact row, and per multi-row total.
ROW_TOLERANCE = 1e-9
TOTAL_TOLERANCE = 1e-6


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    return coalesce(
        F.sum(value if where is None else when(where, as_column(value))), lit(0.0)
    )


def sum_with_tolerance(
    value: Column | str, tolerance: float, where: Column | None = None
) -> Column:
    """Like :func:`sum_or_zero`, but return exactly 0 if the sum's absolute value is below ``tolerance``."""
    total = sum_or_zero(value, where)
    return when(F.abs(total) < tolerance, 0.0).otherwise(total)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark propagates NaN through sums and sorts it above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < math.inf


def is_positive_finite(value: Column | str) -> Column:
    return (as_column(value) > 0) & is_finite(value)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide without raising an error: x/0 is infinity with the sign of x, while 0/0 and inf/inf are null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    without_negative_zero = try_divide(dividend, divisor) + 0.0
    return nan_to_null(
        when(divisor == 0, dividend * math.inf).otherwise(without_negative_zero)
    )


def divide_if_positive(dividend: Column | str, divisor: Column | str) -> Column:
    """Compute a growth rate or share. Return null unless the divisor exceeds ``TOTAL_TOLERANCE``."""
    return when(as_column(divisor) > TOTAL_TOLERANCE, try_divide(dividend, divisor))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Apply banker's rounding, pre-rounding to 6 decimals so floating-point summation order can't affect ties."""
    return bround(F.round(value, 6), decimals)
