"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module
ranks the values slice by slice, then selects the required ranks with a regular aggregate::

    with_quantile_ranks(df, ["camera_id"], "delay", "record_id").groupBy("camera_id").agg(quantile("delay", 0.5))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.columns import present
from milepost.operators.folds import count_of
from milepost.operators.sequences import Sequences


def with_quantile_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id: str,
    distinct: bool = False,
) -> DataFrame:
    """Add the rank and count columns required by :func:`quantile`. If ``distinct``, deduplicate by ``row_id``."""
    non_null_count = count_of(present(value_col))
    by_value = Sequences.of(df, keys, [value_col, row_id])
    if distinct:
        by_value = by_value.distinct()
    return by_value.with_totals(
        so_far={"_rank": non_null_count}, overall={"_values": non_null_count}
    ).rows


def quantile(value_col: str, q: float) -> Column:
    """Return an aggregate that interpolates the value at position ``q * (n - 1)`` of the n sorted non-null values."""
    position = (F.col("_values") - 1) * q
    lower = F.max(F.when(F.col("_rank") - 1 == F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("_rank") - 1 == F.ceil(position), F.col(value_col)))
    return F.least(lower + (upper - lower) * F.max(position - F.floor(position)), upper)
