"""Unsupervised quality filtering: heuristic rules, then robust outlier detection per language and source.

Document statistics are transformed into approximately normal features. A document is rejected if its
robust Mahalanobis distance within its language and source exceeds a threshold. Only DataFrame
functions are used, and texts are read once and never shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.frames import WORD_PATTERN, let, text_or_empty, split_words
from milepost.llm.robust_scatter import chi_square_quantile, with_robust_distance
from milepost.operators.lookup import join_lookup
from milepost.sources.scratch import materialize

REPEAT_WINDOW = 8
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_POSITION_BITS = 31

# Each transformed statistic is divided by its minimum standard deviation. Most documents have no symbols or
# repeats, so without this floor a single occurrence would make a document an outlier.
_FEATURE_EXPRS = {
    "size": "ln(n_words) / 0.5",
    "word_length": "ln(word_chars / n_words) / 0.05",
    "symbols": "asin(sqrt(n_symbols / word_chars)) / 0.03",
    "non_letters": "asin(sqrt(n_non_letters / word_chars)) / 0.06",
    "capitals": "asin(sqrt(n_capitals / word_chars)) / 0.05",
    "variety": "asin(sqrt(n_distinct_words / n_words)) / 0.06",
    "repeats": "asin(sqrt(n_repeat_words / n_words)) / 0.2",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the heuristic rules and outlier detection.

    ``support`` is the fraction of a group used for the robust estimate. ``false_rejections`` is the expected
    rejection rate for normally distributed data. Every group except the whole corpus needs at least
    ``min_group`` texts that pass the heuristic rules.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    false_rejections: float = 1e-4
    min_group: int = 30

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.support <= 1
            and 0 < self.false_rejections < 1
            and self.min_words > 0
        ):
            raise ValueError(
                "support must be from 0.5 to 1, false_rejections between 0 and 1, min_words positive"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality filters to each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns ``doc_id``, ``COUNT_COLUMNS``, ``base_failed`` (failed a heuristic rule), ``kept`` and ``distance``
    (squared; null if a heuristic rule failed). Sources with too few documents are pooled within their language.
    If the pool is also too small, it falls back to the whole language, then to the whole corpus regardless of size.

    A null text has no words and is rejected. Long texts are not truncated. A null language or source is treated
    as a regular group. Duplicate rows each get a result. Texts are deduplicated before estimation, so that many
    copies can't dominate the estimate. Empty input gives empty output, and other columns are ignored.
    """
    failure_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    stats = materialize(
        compute_text_statistics(docs).withColumn("base_failed", F.expr(failure_expr))
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items())
    features = materialize(
        stats.where("NOT base_failed")
        .selectExpr("origin", "text_hash", *feature_exprs)
        .distinct()
    )
    features = join_lookup(
        features, _assign_estimation_groups(features, rules.min_group), ["origin"]
    )
    distances = with_robust_distance(features, list(_FEATURE_EXPRS), rules.support)
    distances = distances.where("judged").select("origin", "text_hash", "distance")
    threshold = chi_square_quantile(1 - rules.false_rejections, len(_FEATURE_EXPRS))
    is_accepted = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= threshold, F.lit(True)
    )
    scored = stats.join(materialize(distances), ["origin", "text_hash"], "left")
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", is_accepted.alias("kept"), "distance"
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's text statistics with its ``doc_id``, ``origin`` and ``text_hash``."""
    texts = docs.select(
        "doc_id",
        F.struct("lang", "source").alias("origin"),
        text_or_empty().alias("text"),
    )
    text, words = F.col("text"), F.col("words")
    tokenized = texts.withColumn("words", split_words(text)).withColumn(
        "hashes", F.transform(words, lambda w: F.xxhash64(w))
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words, F.col("hashes")),
        "n_distinct_words": F.size(F.array_distinct("hashes")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    counts = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select(
        "doc_id", "origin", F.xxhash64(text).alias("text_hash"), *counts
    )


def _assign_estimation_groups(features: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``origin`` to every estimation ``group`` it contributes to. ``judged`` marks the one that scores it."""
    origin_counts = materialize(features.groupBy("origin").count())
    is_small = F.col("count") < min_group_size
    lang_window = Window.partitionBy("origin.lang")
    scoring_scope = (
        F.when(~is_small, "source")
        .when(
            F.sum(F.when(is_small, F.col("count"))).over(lang_window) >= min_group_size,
            "pool",
        )
        .when(F.sum("count").over(lang_window) >= min_group_size, "language")
        .otherwise("corpus")
    )
    scopes = F.array(
        F.when(is_small, "pool").otherwise("source"), F.lit("language"), F.lit("corpus")
    )
    groups = origin_counts.withColumn("own", scoring_scope).withColumn(
        "scope", F.explode(scopes)
    )
    lang_expr = "if(scope = 'corpus', NULL, origin.lang)"
    source_expr = "if(scope = 'source', origin.source, NULL)"
    group_expr = (
        f"to_json(struct(scope, {lang_expr} AS lang, {source_expr} AS source)) AS group"
    )
    groups = groups.selectExpr("origin", group_expr, "scope = own AS judged")
    return groups.join(
        groups.where("judged").select("group").distinct(), "group", "semi"
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. Only n-grams with matching hashes are compared as text."""

    def double_ngram_width(ngram_hashes: Column, width: int) -> Column:
        count = F.greatest(F.size(ngram_hashes) - width, F.lit(0))
        left_hashes = F.slice(ngram_hashes, 1, count)
        right_hashes = F.slice(ngram_hashes, width + 1, count)
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    def extract_ngram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_duplicate_ngram_words(ngram_hashes: Column) -> Column:
        # Pack the position into the low bits so each (hash, position) pair sorts as a single long.
        packed_hashes = F.transform(
            ngram_hashes,
            lambda h, i: F.shiftleft(h, _POSITION_BITS).bitwiseOR(i.cast("long")),
        )
        candidates = _filter_duplicates_by_key(
            packed_hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
        )
        duplicates = _filter_duplicates_by_key(
            F.transform(candidates, extract_ngram), lambda ngram: ngram["words"]
        )
        return F.when(_count_duplicates(ngram_hashes) == 0, 0).otherwise(
            let(F.sort_array(duplicates["start"]), _count_covered_words)
        )

    for step in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, functools.partial(double_ngram_width, width=2**step))
    return let(hashes, count_duplicate_ngram_words)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key is not unique. Their natural ordering must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            ),
        )

    return let(F.sort_array(values), filter_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
