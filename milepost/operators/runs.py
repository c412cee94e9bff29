"""Find runs of consecutive rows (gaps and islands), for any number of rows per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.folds import Fold, count_of
from milepost.operators.sequences import SLICE, Sequences

PairPredicate = Callable[[Column, Column], Column]


def collapse_runs(
    sequences: Sequences,
    is_same_run: PairPredicate,
    columns: Sequence[str] = (),
    totals: Mapping[str, Fold] | None = None,
    leg: PairPredicate | None = None,
    leg_totals: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's rows whose adjacent pairs all satisfy ``is_same_run(earlier, later)``.

    Callbacks receive two adjacent rows as structs of the order columns and ``columns``. Each output row
    has the keys, three such structs (``first``, ``last`` and ``following``, the key's next row if any),
    the ``rows`` count and the ``totals`` aggregates. ``leg`` computes a value for each adjacent pair
    in a run, and ``leg_totals`` aggregate those values through the ``leg`` column.

    For a skewed key, runs are first found within each slice. Only a slice's first and last runs can
    cross a slice boundary, so only those need to be shuffled to a single task per key for merging.
    """
    totals, leg_totals = {"rows": count_of(), **(totals or {})}, leg_totals or {}
    folds = {**totals, **leg_totals}

    def merge_runs(
        df: DataFrame,
        partition_cols: list[str],
        order_by: Sequence[str],
        first: Column,
        last: Column,
    ) -> DataFrame:
        window = Window.partitionBy(partition_cols).orderBy(*order_by)
        previous = F.col("_before")
        continues_run = F.col("_joins")
        flagged = df.withColumns(
            {
                "_before": F.lag(last).over(window),
                "following": F.coalesce("following", F.lead(first).over(window)),
            }
        ).withColumn(
            "_joins",
            F.coalesce(F.col("_may_join") & is_same_run(previous, first), F.lit(False)),
        )
        if leg:
            flagged = flagged.withColumn("leg", leg(previous, first)).withColumns(
                {
                    name: fold.merge(F.col(name), fold.where(continues_run).value)
                    for name, fold in leg_totals.items()
                }
            )
        run_id = F.count_if(~continues_run).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            flagged.withColumn("_run", run_id)
            .groupBy(*partition_cols, "_run")
            .agg(
                F.min(F.when(~continues_run, first)).alias("first"),
                F.max(F.struct(last.alias("last"), "following")).alias("_end"),
                *(fold.aggregate(name).alias(name) for name, fold in folds.items()),
            )
            .select(*partition_cols, "_run", "first", "_end.*", *folds)
        )

    row = F.struct(*sequences.order, *columns)
    single_row_runs = sequences.sliced.withColumns(
        {
            **{name: fold.value for name, fold in totals.items()},
            **{name: F.lit(None) for name in ("following", *leg_totals)},
            "_may_join": F.lit(True),
        }
    )
    slice_runs = merge_runs(
        single_row_runs, sequences.part, sequences.order, row, row
    ).withColumnRenamed("_run", "_piece")
    if not sequences.is_sliced:
        return slice_runs.drop("_piece")

    is_first_in_slice = F.col("_piece") == 1
    is_last_in_slice = F.col("following").isNull()
    partial_runs = slice_runs.withColumns(
        {
            "_may_join": is_first_in_slice,
            "_inside": F.when(~is_first_in_slice & ~is_last_in_slice, F.col(SLICE)),
        }
    )
    merged_runs = merge_runs(
        partial_runs,
        [*sequences.keys, "_inside"],
        (SLICE, "_piece"),
        F.col("first"),
        F.col("last"),
    )
    return merged_runs.drop("_inside", "_run")
