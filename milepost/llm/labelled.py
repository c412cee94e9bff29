"""Fold assignment and sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 40_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, by the CRC-32 of its ``doc_id`` string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored. If an id has multiple labels or texts, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
