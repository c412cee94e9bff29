"""Track frequent items per group in a stream using a fixed number of counters.

Uses Misra-Gries summaries, which can be merged without adding error (Agarwal et al., 2012). Each
task pre-aggregates its own rows, so only summaries are shuffled and a hot key costs no more
than any other.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_SUMMARY_SCHEMA = "total bigint, items array<string>, counts array<bigint>"


@dataclass
class FrequentItemsSummary:
    """A Misra-Gries summary that underestimates each count by at most ``total / (counters + 1)``."""

    counters: int
    total: int = 0
    counts: Counter = field(default_factory=Counter)

    def add(self, total: int, items: Iterable[str], counts: Iterable[int]) -> None:
        self.total += int(total)
        self.counts.update(dict(zip(items, map(int, counts))))
        if len(self.counts) > self.counters:
            *top_items, (_, threshold) = self.counts.most_common(self.counters + 1)
            self.counts = Counter(
                {
                    item: count - threshold
                    for item, count in top_items
                    if count > threshold
                }
            )

    def as_row(self) -> tuple[int, list[str], list[int]]:
        return self.total, list(self.counts), list(self.counts.values())


def track_frequent_items(
    stream: DataFrame, group_col: str, item_col: str, num_counters: int
) -> DataFrame:
    """Return an update stream with one row per group: its exact ``total``, ``items`` and estimated ``counts``.

    ``group_col`` and ``item_col`` must be non-null string columns.
    """
    columns = [group_col, "total", "items", "counts"]
    schema = f"{group_col} string, {_SUMMARY_SCHEMA}"

    def summarise_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries = defaultdict(lambda: FrequentItemsSummary(num_counters))
        for pdf in pdfs:
            for key, items in pdf.groupby(group_col)[item_col]:
                counts = items.value_counts()
                summaries[key].add(len(items), counts.index, counts)
        if summaries:
            yield pd.DataFrame(
                [(key, *summary.as_row()) for key, summary in summaries.items()],
                columns=columns,
            )

    def merge_summaries(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        summary = FrequentItemsSummary(num_counters)
        if state.exists:
            summary.add(*state.get)
        for pdf in pdfs:
            for partial_summary in pdf[columns[1:]].itertuples(index=False):
                summary.add(*partial_summary)
        state.update(summary.as_row())
        yield pd.DataFrame([(*key, *summary.as_row())], columns=columns)

    partial_summaries = stream.select(group_col, item_col).mapInPandas(
        summarise_partition, schema
    )
    return partial_summaries.groupBy(group_col).applyInPandasWithState(
        merge_summaries, schema, _SUMMARY_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
