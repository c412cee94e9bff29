"""Numeric rounding for measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.columns import ColumnLike, as_column

# Doubles of this magnitude or greater have no fractional part.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def round_half_even(column: ColumnLike, decimals: int) -> Column:
    """Round a double's exact binary value to at most seven decimal places, with ties to even.

    ``bround`` rounds the decimal representation, so it treats 2.675 as a tie although the stored
    value is slightly lower. This function resolves such apparent ties using the rounding error
    from scaling, matching IEEE-compliant publishers while staying in double arithmetic.
    """
    value, scale = as_column(column), 10.0**decimals
    scaled = value * scale
    # Split the value into high and low parts, each with few enough significant bits to scale exactly.
    high_part = value.cast("float").cast("double")
    error = (high_part * scale - scaled) + (value - high_part) * scale
    correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) * 0.5
    ).otherwise(-0.0)
    return F.when(
        F.abs(scaled) < _MIN_INTEGRAL_DOUBLE, F.rint(scaled + correction) / scale
    ).otherwise(value)
