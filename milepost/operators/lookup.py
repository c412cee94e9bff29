"""Join a large DataFrame to a lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.session import (
    BROADCAST_BYTES_THRESHOLD,
    TASK_ROWS_THRESHOLD,
    get_shuffle_partitions,
)
from milepost.sources.files import StoragePath
from milepost.sources.scratch import make_scratch_path, materialize

# Parquet compresses repetitive data very well, so assume each row takes at least this many bytes.
_MIN_ROW_BYTES = 8
# Expected number of sampled rows per task's worth of input rows.
_SAMPLES_PER_TASK = 10
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_MAX_SALTS_PER_PARTITION = 4


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that tolerates key skew in ``df``.

    The lookup table is materialized to measure its size. A small table is broadcast; a large one
    is shuffled, with the skewed keys of ``df`` salted across several tasks.
    """
    path = make_scratch_path(df.sparkSession, "lookup")
    return join_stored_lookup(df, materialize(lookup_df, path), path, keys, how)


def join_stored_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    path: str,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform ``join_lookup`` with a lookup table that is already stored at ``path``."""
    spark = df.sparkSession
    max_bytes = BROADCAST_BYTES_THRESHOLD.of(spark)
    if (
        StoragePath(spark, path).size() <= max_bytes
        and lookup_df.count() * _MIN_ROW_BYTES <= max_bytes
    ):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, estimate_tasks_per_key(df, keys), how)


def estimate_tasks_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate how many ``tasks`` each non-null key needs, from a sample that omits most infrequent keys."""
    fraction = _SAMPLES_PER_TASK / max(
        TASK_ROWS_THRESHOLD.of(df.sparkSession), _SAMPLES_PER_TASK
    )
    sample = df.select(*keys).dropna().sample(fraction=fraction, seed=0)
    return sample.groupBy(*keys).agg((F.count("*") / _SAMPLES_PER_TASK).alias("tasks"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, tasks_per_key: DataFrame, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left shuffle join, salting skewed keys by their estimated number of ``tasks``.

    The join keys are the columns of ``tasks_per_key`` other than ``tasks``. A salted key's rows in
    ``df`` are distributed across its salts, and its rows in ``lookup_df`` are replicated to each.
    Only the N heaviest keys are salted, where N is the number of shuffle partitions. Any other key
    is lighter than all of them, so it has less than one partition's share of the work and joins as usual.
    """
    keys = tasks_per_key.drop("tasks").columns
    num_partitions = get_shuffle_partitions(df.sparkSession)
    skewed_keys = (
        tasks_per_key.where(F.col("tasks") > 1)
        .orderBy(F.desc("tasks"), *keys)
        .limit(num_partitions)
    )
    required_salts = F.ceil(
        F.least("tasks", F.lit(num_partitions * _MAX_SALTS_PER_PARTITION))
    )
    # Collect to the driver so both sides use the same salt counts, even if they are recomputed.
    salt_counts = skewed_keys.select(*keys, required_salts.alias("_salts")).toArrow()
    if not salt_counts.num_rows:
        return df.join(lookup_df, keys, how)
    salt_counts_df = F.broadcast(df.sparkSession.createDataFrame(salt_counts))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(salt_counts_df, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated = lookup_df.join(salt_counts_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
