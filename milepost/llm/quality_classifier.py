"""Text quality scoring with an interpretable additive model whose lookup tables can be inspected and plotted."""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from milepost.llm.arrays import iter_bytes
from milepost.llm.labelled import MAX_EXAMPLES, sample_labelled_texts

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "distinct_word_pairs",
    "commonest_word",
    "short_words",
    "repeated_lines",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from the text of up to ``max_examples`` documents.

    ``FEATURES`` are extracted on the executors, so no text is collected to the driver.
    See ``sample_labelled_texts`` for how invalid and duplicate labels are handled.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    examples = sample_labelled_texts(docs, labels, "quality", max_examples)
    table = (
        examples.select("doc_id", "label", extract_features("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the full ``text`` is high quality. Requires no shuffle.

    Null text is scored as an empty string, and the score depends only on the text. An existing ``score``
    column is overwritten, and all others are preserved. Empty input yields empty output.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return docs.withColumn("score", predict_quality("text"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    return np.array(
        [_compute_feature_vector(text) for text in iter_bytes(texts)]
    ).reshape(-1, len(FEATURES))


def _compute_feature_vector(text: bytes) -> list[float]:
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_words = max(len(words), 1)
    num_lines = max(len(lines), 1)
    return [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / num_words),
        math.log1p(len(words) / num_lines),
        len(word_counts) / num_words,
        (len(set(zip(words, words[1:]))) + 1) / num_words,
        max(word_counts.values(), default=0) / num_words,
        np.count_nonzero(word_lengths <= 3) / num_words,
        (len(lines) - len(set(lines))) / num_lines,
    ]
