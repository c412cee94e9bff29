"""Aggregates with mergeable partial results, so that a group can be aggregated in chunks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.columns import ColumnLike, as_column


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate.

    ``aggregate`` reduces a column of values or partial results, and ``merge`` combines two of them. Both ignore nulls.
    """

    value: Column
    aggregate: Callable[[ColumnLike], Column]
    merge: Callable[[Column, Column], Column]

    def where(self, condition: Column) -> Fold:
        """Return a copy of this fold that aggregates only the rows matching ``condition``."""
        return replace(self, value=F.when(condition, self.value))


def sum_of(value: ColumnLike) -> Fold:
    return Fold(as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def count_of(condition: Column | None = None) -> Fold:
    """Return a fold that counts the rows matching ``condition``, or all rows if it is omitted."""
    return sum_of(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def min_of(value: ColumnLike) -> Fold:
    return Fold(as_column(value), F.min, F.least)


def max_of(value: ColumnLike) -> Fold:
    return Fold(as_column(value), F.max, F.greatest)
