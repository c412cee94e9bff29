"""Mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.columns import ColumnLike

# 2^13 buckets give a standard error of about 1.1% and use at most 8 kB.
_HLL_LG_CONFIG_K = 13


def distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first so empty strings aren't skipped."""
    return F.hll_sketch_agg(F.xxhash64(value), _HLL_LG_CONFIG_K)
