"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str

UNKNOWN = "unknown"


def as_column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def present(*values: ColumnLike) -> Column:
    """Return true where all values are non-null."""
    return reduce(and_, (as_column(value).isNotNull() for value in values))


def any_of(*conditions: Column) -> Column:
    return reduce(or_, conditions)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions only once.

    Predicate pushdown inlines an expression into every filter that references its column. Generators
    act as an optimization barrier, so the columns are passed through a single-row generator.
    """
    extended_df = df.withColumns(dict(columns))
    generator = F.inline(F.array(F.struct(*columns)))
    return extended_df.select(*extended_df.drop(*columns).columns, generator).select(
        extended_df.columns
    )


def coalesce_unknown(text: ColumnLike) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def normalize_text(text: ColumnLike) -> Column:
    """Trim and lowercase text so that comparisons ignore case and surrounding spaces."""
    return F.lower(F.trim(text))


def label(text: ColumnLike) -> Column:
    """Return the normalized text, or null if it is empty."""
    return F.nullif(normalize_text(text), F.lit(""))
