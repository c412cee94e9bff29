"""Queries that run the corpus operators on the tables in a directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding, label). Results contain digests instead of texts and token ids,
so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.embedding_dedup import group_similar_embeddings
from milepost.llm.identifiers import IDENTIFIER_KINDS
from milepost.llm.labelled import in_fold
from milepost.llm.mixing import assign_cyclic_weights, build_mixing_plan
from milepost.llm.packing import pack_documents
from milepost.llm.quality_classifier import score_quality, train_quality_model
from milepost.llm.quality_rules import evaluate_quality
from milepost.llm.repeats import deduplicate_substrings
from milepost.llm.sanitisation import sanitise
from milepost.llm.simhash import group_by_simhash
from milepost.llm.toxicity import score_toxicity, train_toxicity_model
from milepost.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# (number of folds, index of the fold held out from training)
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, for a budget of 150% of the corpus and up to 2 epochs per source."""
    docs = read_corpus_table(spark, data_dir)
    return build_mixing_plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine threshold of 0.98."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    chunks = pack_documents(read_corpus_table(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster, using a maximum Hamming distance of 4."""
    clusters = group_by_simhash(read_corpus_table(spark, data_dir))
    return clusters.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document removal counts and a digest of the remainder."""
    deduplicated = deduplicate_substrings(read_corpus_table(spark, data_dir))
    deduplicated = deduplicated.withColumn(
        "n_removed",
        F.expr("aggregate(removed, 0L, (n, cut) -> n + cut.end - cut.start)"),
    )
    return deduplicated.selectExpr(
        "doc_id",
        "length(kept) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal identifiers (PII) and the spans of the terms that disclose them."""
    detections = sanitise(read_corpus_table(spark, data_dir).select("doc_id", "text"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in IDENTIFIER_KINDS
    )
    digest = F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias(
        "base_sha256"
    )
    return detections.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the heuristic rules and outlier check."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*QUALITY_FOLD)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return _select_predictions(
        score_quality(docs, model), is_held_out, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_FOLD)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), is_held_out, TOXICITY_THRESHOLD
    )


def _select_predictions(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
