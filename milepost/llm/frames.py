"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so input column names cannot collide with internal ones."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Restore the columns packed by ``pack_row``. Extra columns replace those of the same name or are appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name: column.alias(name) for name, column in extra_columns.items()}
        ).values()
    )


def with_row_index(df: DataFrame, name: str) -> DataFrame:
    """Materialize the DataFrame and add a consecutive zero-based index in its current row order.

    Each task numbers its own rows. Only the per-partition counts are gathered and broadcast.
    """
    materialized = materialize(df.withColumn(name, F.monotonically_increasing_id()))
    materialized = materialized.withColumn("_partition", F.shiftright(name, _ROW_BITS))
    preceding_rows = F.sum("count").over(Window.orderBy("_partition")) - F.col("count")
    offsets = (
        materialized.groupBy("_partition")
        .count()
        .select("_partition", preceding_rows.alias("_first"))
    )
    row_index = F.col("_first") + F.col(name) % 2**_ROW_BITS
    return (
        materialized.join(F.broadcast(offsets), "_partition")
        .withColumn(name, row_index)
        .drop("_partition", "_first")
    )
