"""Per-key window functions that stay parallel under key skew.

A regular window sends all rows of a key to one task. This module uses a bounded sample to detect
skewed keys and choose their range boundaries. Each skewed key is range-partitioned into slices in
proportion to its size, however its rows are distributed in sort order. Windows run per slice.
Cross-slice state, such as the row preceding a slice or the running total, is computed from one
summary row per slice and broadcast back.

Sampling only affects load balancing: results match those of a regular window. All rows are shuffled
once, and without skewed keys the query plan is the same as for a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.columns import ColumnLike, with_columns_evaluated_once
from milepost.operators.folds import Fold
from milepost.session import TASK_ROWS_THRESHOLD, get_shuffle_partitions

# A skewed key's slices are numbered in sort order. Other keys have a null slice.
SLICE = "_slice"

# Each partition's worth of a skewed key's rows is split into about this many slices.
SAMPLES_PER_PARTITION = 32
# Bounds the data collected to the driver and both broadcasts: slice boundaries and slice summaries.
MAX_SAMPLE_SIZE = 2**16

_KEY_BUCKETS = 256


@dataclass(frozen=True)
class Sequences:
    """Ordered rows for each non-null key. Rows that tie in the sort order must be exact duplicates."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_mass_copies: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Slice keys that are too large for one task. Skew detection scans ``df``, so do expensive work afterwards."""
        spark = df.sparkSession
        unsliced = cls(df, tuple(keys), tuple(order_by))
        # A hash bucket's size is an upper bound on the row count of each key in it.
        bucket_sizes = [
            size
            for _, size in df.groupBy(F.pmod(F.hash(*keys), F.lit(_KEY_BUCKETS)))
            .count()
            .collect()
        ]
        max_task_rows = max(
            TASK_ROWS_THRESHOLD.of(spark),
            sum(bucket_sizes) // get_shuffle_partitions(spark),
        )
        if max(bucket_sizes, default=0) <= max_task_rows:
            return unsliced
        # Collect the boundaries so every task uses the same ones, even after an executor is lost.
        skewed_keys = _find_skewed_keys(
            df, keys, order_by, sum(bucket_sizes), max_task_rows
        ).toArrow()
        if not skewed_keys.num_rows:
            return unsliced
        boundaries = spark.createDataFrame(skewed_keys.select([*keys, "_cuts"]))
        sliced = _with_slice(
            df, boundaries, keys, order_by, max(skewed_keys["_places"].to_pylist())
        )
        return replace(
            unsliced,
            sliced=sliced,
            has_mass_copies=skewed_keys["_places"] != skewed_keys["_sampled"],
        )

    @property
    def is_sliced(self) -> bool:
        return SLICE in self.sliced.columns

    @property
    def part(self) -> list[str]:
        """The window partition columns: the keys, plus the slice column if present."""
        return [*self.keys, SLICE] if self.is_sliced else list(self.keys)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def transform(
        self, func: Callable[[DataFrame], DataFrame], split_by: Sequence[str] = ()
    ) -> Sequences:
        """Apply ``func`` to filter or extend the rows without re-slicing; ``split_by`` adds key columns."""
        return replace(self, sliced=func(self.sliced), keys=(*self.keys, *split_by))

    def select(self, *columns: ColumnLike) -> Sequences:
        """Select the given columns along with the partition and order columns."""
        return replace(
            self, sliced=self.sliced.select(*self.part, *self.order, *columns)
        )

    def distinct(self) -> Sequences:
        """Deduplicate rows. Duplicates are adjacent once sorted, so this normally needs no extra shuffle.

        If the sample contained duplicates, they are frequent enough to remove before the window shuffle instead.
        """
        if self.has_mass_copies:
            return replace(self, sliced=self.sliced.distinct())
        sort_key = F.struct(*self.order)
        flagged = self.sliced.withColumn(
            "_is_copy", F.lag(sort_key).over(self._inside(F.asc)).eqNullSafe(sort_key)
        )
        return replace(self, sliced=flagged.where(~F.col("_is_copy")).drop("_is_copy"))

    def with_neighbours(
        self, *columns: str, so_far: Mapping[str, Fold] | None = None
    ) -> Sequences:
        """Add ``previous`` and ``following`` structs with the order columns and ``columns`` of the adjacent rows.

        Running totals in ``so_far`` are computed in the same pass.
        """
        row = F.struct(*self.order, *columns)
        row_window = self._inside(F.asc)
        slice_window = self._across(F.asc)
        neighbours = {
            "previous": (
                F.lag(row).over(row_window),
                F.lag(F.max(row)).over(slice_window),
                F.coalesce,
            ),
            "following": (
                F.lead(row).over(row_window),
                F.lead(F.min(row)).over(slice_window),
                F.coalesce,
            ),
        }
        return self._stitch(neighbours | self._running(so_far or {}, F.asc))

    def with_totals(
        self,
        so_far: Mapping[str, Fold] | None = None,
        from_here: Mapping[str, Fold] | None = None,
        overall: Mapping[str, Fold] | None = None,
    ) -> Sequences:
        """Add running (``so_far``), reverse running (``from_here``) and ``overall`` aggregates per key."""
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        columns = self._running(so_far or {}, F.asc) | self._running(
            from_here or {}, F.desc
        )
        row_window = self._inside(F.asc).rowsBetween(start, end)
        slice_window = self._across(F.asc).rowsBetween(start, end)
        for name, fold in (overall or {}).items():
            partial_agg = fold.aggregate(fold.value)
            columns[name] = (
                partial_agg.over(row_window),
                fold.aggregate(partial_agg).over(slice_window),
                _coalesce_global_and_local,
            )
        return self._stitch(columns)

    def _running(
        self, folds: Mapping[str, Fold], direction: Callable[[str], Column]
    ) -> dict[str, tuple]:
        start, columns = Window.unboundedPreceding, {}
        row_window = self._inside(direction).rowsBetween(start, 0)
        slice_window = self._across(direction).rowsBetween(start, -1)
        for name, fold in folds.items():
            partial_agg = fold.aggregate(fold.value)
            columns[name] = (
                partial_agg.over(row_window),
                fold.aggregate(partial_agg).over(slice_window),
                fold.merge,
            )
        return columns

    def _inside(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(self.part).orderBy(*map(direction, self.order))

    def _across(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(direction(SLICE))

    def _stitch(
        self, columns: Mapping[str, tuple[Column, Column, Callable[..., Column]]]
    ) -> Sequences:
        """Add columns, each specified as (within-slice expression, cross-slice expression, merge function)."""
        local_df = self.sliced.withColumns(
            {name: within_slice for name, (within_slice, _, _) in columns.items()}
        )
        if not self.is_sliced:
            return replace(self, sliced=local_df)
        slice_summaries = (
            self.sliced.where(F.col(SLICE).isNotNull())
            .groupBy(self.part)
            .agg(
                *(
                    cross_slice.alias(f"_carried_{name}")
                    for name, (_, cross_slice, _) in columns.items()
                )
            )
        )
        merged_columns = {
            name: merge(F.col(name), F.col(f"_carried_{name}"))
            for name, (_, _, merge) in columns.items()
        }
        merged_df = local_df.join(
            F.broadcast(slice_summaries), self.part, "left"
        ).withColumns(merged_columns)
        return replace(self, sliced=merged_df.select(local_df.columns))


def _coalesce_global_and_local(own: Column, all_slices: Column) -> Column:
    return F.coalesce(all_slices, own)


def _find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    total_rows: int,
    max_task_rows: int,
) -> DataFrame:
    """Return each skewed key's sample size (``_sampled``), sorted distinct boundaries (``_cuts``) and their count (``_places``)."""
    sample_size = min(
        SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_SAMPLE_SIZE // 2,
        total_rows,
    )
    sample = (
        df.select(*keys, *order_by)
        .sample(fraction=sample_size / total_rows, seed=0)
        .limit(MAX_SAMPLE_SIZE)
    )
    boundaries = F.sort_array(F.collect_set(F.struct(*order_by)))
    return (
        sample.groupBy(*keys)
        .agg(
            F.count("*").alias("_sampled"),
            F.size(boundaries).cast("long").alias("_places"),
            boundaries.alias("_cuts"),
        )
        .where(F.col("_sampled") > max(max_task_rows * sample_size / total_rows, 1))
    )


def _with_slice(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Add each row's slice index (the number of boundaries at or before it) using a binary search unrolled for codegen."""
    sliced = df.join(
        F.broadcast(boundaries.withColumn(SLICE, F.lit(0))), list(keys), "left"
    )
    sort_key = F.struct(*order_by)
    slice_index = F.col(SLICE)
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = slice_index + 2**bit
        at_or_after_boundary = F.try_element_at("_cuts", probe_index) <= sort_key
        sliced = sliced.withColumn(
            SLICE, F.when(at_or_after_boundary, probe_index).otherwise(slice_index)
        )
    return with_columns_evaluated_once(
        sliced.select(*df.columns, SLICE), {SLICE: slice_index}
    )
