"""Toxicity scoring with a linear model over character n-grams (based on Wang and Manning, 2012).

Each feature is a binary n-gram indicator scaled by its naive Bayes log-count ratio, which compares the
n-gram's frequency in toxic and non-toxic texts. With this scaling, the logistic regression penalises
discriminative n-grams less than uninformative ones.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.llm.additive_model import logistic
from milepost.llm.arrays import changes, iter_texts, counts_to_offsets, iter_text_slices
from milepost.llm.labelled import MAX_EXAMPLES, sample_labelled_texts
from milepost.sources.scratch import materialize

_HASH_BITS = 22
_TEXT_BYTES_PER_BATCH = 2**17
# An odd multiplier with well-mixed bits: approximately 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_examples`` labelled documents.

    Feature selection bounds the model size by keeping the top ``max_features`` n-grams whose G-statistic against
    the label is at least ``min_evidence``. ``penalty`` is the L2 regularisation strength relative to the summed
    loss, in which toxic examples are reweighted to balance the classes.
    """

    ngram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    max_examples: int = MAX_EXAMPLES
    max_features: int = 2**14
    min_evidence: float = 10.83
    smoothing: float = 1.0
    penalty: float = 10.0
    iterations: int = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are ``intercept`` plus the ``weights`` of the hashed ``ngrams`` present in a text."""

    ngram_lengths: tuple[int, ...]
    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from text. See ``sample_labelled_texts`` for label edge cases.

    If no n-gram is discriminative, the model always predicts the fraction of toxic examples, or 0 if there are none.
    """
    examples = materialize(
        sample_labelled_texts(docs, labels, "toxic", training.max_examples)
    )
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(
            training.ngram_lengths,
            np.empty(0, int),
            np.empty(0),
            math.inf if n_toxic else -math.inf,
        )
    ngrams, ratios = _compute_log_count_ratios(examples, n_toxic, n_clean, training)
    if not len(ngrams):
        return ToxicityModel(
            training.ngram_lengths, ngrams, ratios, math.log(n_toxic / n_clean)
        )
    build_vectors = functools.partial(
        _build_scaled_vectors,
        lengths=training.ngram_lengths,
        ngrams=ngrams,
        ratios=ratios,
    )
    vectors = examples.mapInArrow(
        build_vectors, StructType().add("label", "integer").add("features", VectorUDT())
    )
    # Standardising the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        standardization=False,
        weightCol="weight",
        regParam=training.penalty / (2 * n_clean),
        maxIter=training.iterations,
    )
    class_weight = F.when(F.col("label") == 1, n_clean / n_toxic).otherwise(1.0)
    lr_model = estimator.fit(materialize(vectors).withColumn("weight", class_weight))
    return ToxicityModel(
        training.ngram_lengths,
        ngrams,
        lr_model.coefficients.toArray() * ratios,
        lr_model.intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is toxic. Requires no shuffle.

    Null and empty texts are scored by the intercept alone. Scores are not normalised by length, and identical
    texts get identical scores. Other columns are preserved, except that an existing ``score`` column is
    overwritten. Empty input gives empty output.
    """

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        log_odds = np.full(len(texts), model.intercept)
        for chunk, row_idx, feature_idx in _iter_ngram_occurrences(
            texts, model.ngram_lengths, model.ngrams
        ):
            log_odds[chunk] += np.bincount(
                row_idx, model.weights[feature_idx], chunk.stop - chunk.start
            )
        return pa.array(logistic(log_odds))

    return docs.withColumn("score", toxicity_udf("text"))


def _compute_log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select n-grams by G-statistic and return their hashes in ascending order with their log-count ratios."""
    counts = examples.mapInArrow(
        functools.partial(_count_ngrams, lengths=training.ngram_lengths),
        "ngram long, toxic long, clean long",
    )
    counts = counts.groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    pooled_rate = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for count, class_size in ((F.col("toxic"), n_toxic), (F.col("clean"), n_clean))
        for observed, expected in (
            (count, class_size * pooled_rate),
            (class_size - count, class_size * (1 - pooled_rate)),
        )
    )
    significant = counts.withColumn("evidence", g_statistic).where(
        F.col("evidence") >= training.min_evidence
    )
    selected = (
        significant.orderBy(F.desc("evidence"), "ngram")
        .limit(training.max_features)
        .toArrow()
        .sort_by("ngram")
    )
    toxic_rate = (selected["toxic"].to_numpy() + training.smoothing) / (
        n_toxic + 2 * training.smoothing
    )
    clean_rate = (selected["clean"].to_numpy() + training.smoothing) / (
        n_clean + 2 * training.smoothing
    )
    return selected["ngram"].to_numpy(), np.log(toxic_rate / clean_rate)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency in the toxic and clean texts of a partition."""
    counts = np.zeros(2 << _HASH_BITS, np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for chunk, row_idx, ngram in _iter_ngram_occurrences(batch["text"], lengths):
            np.add.at(counts, 2 * ngram + labels[chunk][row_idx], np.int32(1))
    observed_ngrams = np.flatnonzero(counts[::2] | counts[1::2])
    clean_counts, toxic_counts = counts.reshape(-1, 2)[observed_ngrams].T.astype(
        np.int64
    )
    yield pa.record_batch(
        {"ngram": observed_ngrams, "toxic": toxic_counts, "clean": clean_counts}
    )


def _build_scaled_vectors(
    batches: Iterator[pa.RecordBatch],
    lengths: tuple[int, ...],
    ngrams: np.ndarray,
    ratios: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, row_idx, feature_idx in _iter_ngram_occurrences(
            batch["text"], lengths, ngrams
        ):
            n_rows = chunk.stop - chunk.start
            offsets = np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32)
            sparse_fields = {
                "type": np.zeros(n_rows, np.int8),
                "size": np.full(n_rows, len(ngrams), np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, feature_idx.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, ratios[feature_idx]),
            }
            features = pa.record_batch(sparse_fields).to_struct_array()
            yield pa.record_batch(
                {"label": batch["label"][chunk], "features": features}
            )


def _iter_ngram_occurrences(
    texts: pa.Array, lengths: tuple[int, ...], ngrams: np.ndarray | None = None
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, row indices, n-gram hashes) per chunk of texts, with the (row, hash) pairs sorted and deduplicated.

    If ``ngrams`` is given, only those n-grams are included, identified by their index in ``ngrams``.
    """
    feature_lookup = np.full(2**_HASH_BITS, -1, np.int32)
    vocabulary = (
        np.arange(len(feature_lookup), dtype=np.int32) if ngrams is None else ngrams
    )
    feature_lookup[vocabulary] = np.arange(len(vocabulary), dtype=np.int32)
    in_vocabulary = feature_lookup >= 0
    for chunk in iter_text_slices(texts, _TEXT_BYTES_PER_BATCH):
        padded = [f" {text.lower()} " for text in iter_texts(texts[chunk])]
        # Treat line breaks and other control characters as spaces.
        code_points = np.maximum(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
        )
        sizes = np.array([len(text) for text in padded])
        row_ends = counts_to_offsets(sizes)[1:]
        row_by_position = np.repeat(np.arange(len(sizes)), sizes)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        matches = []
        for length in range(1, max(lengths) + 1):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> np.uint32(15)) + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length in lengths:
                ngram = hashes >> np.uint32(32 - _HASH_BITS)
                starts = np.flatnonzero(in_vocabulary.take(ngram))
                row_idx = row_by_position[starts]
                matches.append(
                    (row_idx << _HASH_BITS | feature_lookup[ngram[starts]])[
                        starts + length <= row_ends[row_idx]
                    ]
                )
        pairs = np.sort(np.concatenate(matches))
        pairs = pairs[changes(pairs)]
        yield chunk, pairs >> _HASH_BITS, pairs & (2**_HASH_BITS - 1)
