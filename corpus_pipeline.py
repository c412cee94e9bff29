"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes near-duplicates, sanitises PII, mixes sources by weight, then
tokenises and packs the result. Each stage is materialized as Parquet in shared storage before
the next one reads it, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.frames import unpack_row, pack_row
from milepost.llm.labelled import in_fold
from milepost.llm.mixing import assign_cyclic_weights, mix_sources
from milepost.llm.packing import pack_documents
from milepost.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_FOLD,
    TOXICITY_THRESHOLD,
    read_corpus_table,
)
from milepost.llm.sanitisation import sanitise
from milepost.llm.simhash import drop_near_duplicates
from milepost.llm.toxicity import score_toxicity, train_toxicity_model
from milepost.session import apply_defaults
from milepost.sources.scratch import materialize

# Python workers are reused across stages and retain the memory allocated for their largest batch. Plans run
# lazily, after the stage function returns, so this default stays set on sessions that did not configure it.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below the toxicity threshold, or all of them if ``labels`` has no toxic examples."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    labels = read_corpus_table(spark, sf_dir, "labels").where(~in_fold(*TOXICITY_FOLD))
    scored_df = score_toxicity(
        docs.select("text", pack_row()), train_toxicity_model(docs, labels)
    )
    return unpack_row(scored_df.where(F.col("score") < TOXICITY_THRESHOLD))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form one cluster, as do identical rows."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise PII in every row and recompute ``n_chars`` for modified texts. Null texts stay null."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    clean_df = sanitise(
        docs.select("text", F.struct(F.expr("* EXCEPT (text)")).alias("row"))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(clean_df, text=F.col("text"), n_chars=n_chars).select(
        *(f"`{name}`" for name in docs.columns)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, emitting each at most twice. Null is treated as a regular source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into chunks with token ids and positions. A null text is one token."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    chunks = pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("pii", remove_personal_data),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
