"""Mix sources according to target weights using capped water-filling.

A word budget is allocated to sources by weight. A source that would exceed ``max_epochs`` is capped,
and its excess is redistributed until no source is over its cap. Each source's documents are then
repeated for a whole number of epochs, and a seeded sample covers the fractional remainder.

Planning uses only per-source aggregates, so no source is ever collected or sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.frames import (
    WORD_PATTERN,
    with_row_index,
    text_or_empty,
    unpack_row,
    pack_row,
)
from milepost.operators.lookup import join_lookup
from milepost.sources.scratch import materialize

_DRAW_BITS = 60
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """The budget as a multiple of the total word count, the maximum epochs per source, and the sampling seed."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("the budget and the epochs must not be negative")


def build_mixing_plan(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute a repeat count for each row of ``doc_id``, ``text`` and ``source``, given a ``weight`` per ``source``.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (per source), ``taken`` (word count
    including repeats), ``source`` and ``repeats``. The result is independent of row order and partitioning.

    Null is treated as a regular source. A source with no positive weight or no words gets no budget, and if it
    has multiple weights, the maximum is used. Null or empty text has size 0. Documents are never truncated.
    Duplicate rows each count and are sampled together. Empty input yields empty output; other columns are ignored.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    plan = join_lookup(
        doc_sizes, _compute_quotas(doc_sizes, weights, config), ["key"]
    ).withColumn("repeats", _repeat_count())
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "repeats * size AS taken",
        "key.source",
        "repeats",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each row as many times as ``build_mixing_plan`` specifies, preserving all columns."""
    quotas = _compute_quotas(_compute_document_sizes(docs, config), weights, config)
    docs_with_quotas = join_lookup(
        docs.select(pack_row(), _source_join_key(), _sampling_hash(config)),
        quotas,
        ["key"],
    )
    return unpack_row(
        docs_with_quotas.select(
            "row", F.explode(F.array_repeat(F.lit(0), _repeat_count().cast("int")))
        )
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = with_row_index(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")), "place"
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _sampling_hash(config: MixtureConfig) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - _DRAW_BITS
    ).alias("draw")


def _repeat_count() -> Column:
    return F.expr("epochs + if(draw < cut OR draw = filler, 1, 0)")


def _compute_document_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(
        docs.select("doc_id", _source_join_key(), word_count, _sampling_hash(config))
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute full ``epochs`` per source. Rows whose hash is below ``cut`` or equals ``filler`` get one extra repeat."""
    weights = (
        weights.where("weight > 0 AND NOT isnan(weight)")
        .groupBy(_source_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
    )
    targets = _water_fill(
        materialize(sources.withColumn("weight", F.expr("double(nvl(weight, 0))"))),
        config,
    )
    targets = targets.withColumn(
        "epochs", F.expr("nvl(floor(try_divide(target, source_size)), 0)")
    )
    candidates = doc_sizes.where("size > 0").select("key", "draw", "size")
    cutoffs = _cuts(
        candidates,
        targets.selectExpr("key", "target - epochs * source_size AS wanted").where(
            "wanted > 0"
        ),
    )
    # The next document in hash order may be very long, so fill the remaining quota with the best fit instead.
    unsampled = join_lookup(candidates, cutoffs, ["key"]).where(
        "draw >= cut AND size < 2 * wanted"
    )
    fit_errors = unsampled.groupBy("key", "wanted", "draw").agg(
        F.expr("abs(sum(size) - wanted) AS miss")
    )
    fillers = (
        fit_errors.where("miss < wanted")
        .groupBy("key")
        .agg(F.expr("min(struct(miss, draw)).draw AS filler"))
    )
    return targets.join(cutoffs.select("key", "cut"), "key", "left").join(
        fillers, "key", "left"
    )


def _water_fill(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute ``target`` per source. Each pass clamps sources at their cap and allocates the remainder by weight."""
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    words_per_weight, num_clamped = 0.0, None
    while True:
        at_cap = weight * words_per_weight >= cap
        clamped_words = F.sum(F.when(at_cap, cap).otherwise(0))
        totals = sources.agg(
            F.count_if(at_cap).alias("clamped"),
            (F.sum("source_size") * config.budget - clamped_words).alias("left"),
            F.sum(F.when(~at_cap, weight)).alias("open_weight"),
        ).first()
        if totals.clamped == num_clamped or not totals.open_weight:
            return sources.select(
                "key",
                "source_size",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = max(totals.left / totals.open_weight, words_per_weight)
        num_clamped = totals.clamped


def _cuts(candidates: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return, per source, the first sampling hash that overflows the ``wanted`` word quota, and the unfilled quota.

    Each pass sums word counts over 1,024 hash ranges, then narrows to the range where the quota is exhausted.
    """
    cutoffs = quotas.withColumn("cut", F.lit(0).cast("long"))
    for shift in reversed(range(0, _DRAW_BITS, _BITS_PER_PASS)):
        in_range = join_lookup(candidates, cutoffs, ["key"]).where(
            f"shiftright(draw ^ cut, {shift + _BITS_PER_PASS}) = 0"
        )
        buckets = in_range.groupBy(
            "key", "wanted", F.shiftright("draw", shift).alias("slice")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("cut"),
            F.max("draw").alias("last"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("key").orderBy("slice")
        ) - F.col("words")
        cutoff_buckets = buckets.withColumn(
            "wanted", F.col("wanted") - preceding_words
        ).where("wanted >= 0 AND wanted < words")
        cutoff_buckets = materialize(
            cutoff_buckets.select("key", "wanted", "cut", "last")
        )
        cutoffs = cutoff_buckets.drop("last")
        if cutoff_buckets.where("cut < last").isEmpty():
            break
    return cutoffs
