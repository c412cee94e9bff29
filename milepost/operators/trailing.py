"""Trailing-window aggregates at many probe timestamps, without a range join.

A range join matches every probe with every reading in its window, which is quadratic for a hot
key. If time is bucketed into periods of the window length, any window is a suffix of one period
plus a prefix of the next. One forward and one backward cumulative aggregate therefore answer all
probes at once, for minima and maxima as well as for sums (van Herk, 1992).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.clock import MICROS_PER_SECOND, period_index
from milepost.functions.columns import with_columns_evaluated_once
from milepost.operators.folds import Fold
from milepost.operators.sequences import Sequences

# Partition column: a probe depends only on rows with the same key and period.
PERIOD = "period"

# Row roles, in tie-breaking order for rows at the same offset within a period.
_OPEN_PROBE, _THIS_PERIOD, _CLOSED_PROBE, _LAST_PERIOD = range(4)


def assign_periods(
    df: DataFrame,
    window_s: int,
    reading_ts: Column,
    probe_ts: Column,
    include_end: bool,
) -> DataFrame:
    """Assign rows to periods for :func:`compute_trailing_totals`; also supports streaming DataFrames.

    A row is a reading if ``reading_ts`` is non-null, and a probe if ``probe_ts`` is non-null. A probe's window
    runs from ``window_s`` seconds before its timestamp (inclusive) to its timestamp (inclusive if ``include_end``).
    """

    def build_assignment(ts: Column, role: int) -> Column:
        period = period_index(ts, window_s) + int(role == _LAST_PERIOD)
        phase = F.pmod(F.unix_micros(ts), F.lit(window_s * MICROS_PER_SECOND))
        return F.struct(
            period.alias(PERIOD), phase.alias("_phase"), F.lit(role).alias("_role")
        )

    assignments = F.array(
        build_assignment(reading_ts, _THIS_PERIOD),
        build_assignment(reading_ts, _LAST_PERIOD),
        build_assignment(probe_ts, _CLOSED_PROBE if include_end else _OPEN_PROBE),
    )
    return df.select("*", F.inline(assignments)).where(F.col(PERIOD).isNotNull())


def compute_trailing_totals(
    assigned_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    aggregates: Mapping[str, Fold],
) -> DataFrame:
    """Return each probe with aggregates over its key's readings in its window, or nulls if there are none.

    Rows are deduplicated by ``id_col``.
    """
    role = F.col("_role")
    periods = Sequences.of(
        assigned_df, [*keys, PERIOD], ["_phase", "_role", id_col]
    ).distinct()
    cumulative = periods.with_totals(
        so_far={
            name: fold.where(role == _THIS_PERIOD) for name, fold in aggregates.items()
        },
        from_here={
            f"_earlier_{name}": fold.where(role == _LAST_PERIOD)
            for name, fold in aggregates.items()
        },
    )
    probes_df = cumulative.rows.where(role.isin(_OPEN_PROBE, _CLOSED_PROBE))
    merged_cols = {
        name: fold.merge(F.col(name), F.col(f"_earlier_{name}"))
        for name, fold in aggregates.items()
    }
    return with_columns_evaluated_once(probes_df, merged_cols).select(
        *assigned_df.drop(PERIOD, "_phase", "_role").columns, *aggregates
    )
