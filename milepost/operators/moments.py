"""Mean and standard deviation from folds, avoiding the catastrophic cancellation of floating-point sums of squares.

Values are converted to fixed point in units of 1e-10 and summed exactly, so the standard deviation is
accurate for near-constant values and exactly 0 for constant ones. Suitable for values up to about 1,000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.operators.folds import Fold, count_of, sum_of

_FIXED_POINT_SCALE = 1e10


def moment_folds(value: Column) -> dict[str, Fold]:
    """Return the count, sum and sum-of-squares folds required by :func:`count_mean_stddev`."""
    scaled = F.rint(value * _FIXED_POINT_SCALE).cast("long").cast("decimal(14)")
    return {
        "_count": count_of(present(value)),
        "_sum": sum_of(scaled),
        "_squares": sum_of(scaled * scaled),
    }


def count_mean_stddev() -> tuple[Column, Column, Column]:
    """Return the count, mean and sample standard deviation of the aggregated values."""
    count = F.col("_count")
    total = F.col("_sum")
    sum_squares = F.col("_squares")
    # Centre both sums on the integer part of the mean while they are still exact.
    integer_mean = F.expr("_sum div nullif(_count, 0)")
    remainder = total - integer_mean * count
    sum_squared_deviations = (sum_squares - integer_mean * (total + remainder)).cast(
        "double"
    ) - remainder.cast("double") ** 2 / count
    return (
        count,
        F.try_divide(total.cast("double"), count) / _FIXED_POINT_SCALE,
        F.sqrt(F.try_divide(sum_squared_deviations, count - 1)) / _FIXED_POINT_SCALE,
    )
