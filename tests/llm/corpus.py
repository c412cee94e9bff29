"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key size draw weight repeats score spans fingerprint component_id document term group origin
    distance words order version kept piece offset node count""".split()

_SYLLABLES = "ka lo mi ne ru sa ti vo an el or un ber cho dra fen gil".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    full_rows = [
        (*(*row, "en", "web")[:2], *(row[2:] or ("en", "web")), len(row[1] or ""))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of documents, with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(data_dir, 'documents.parquet')}'"
        )
        return sorted(connection.execute(sql).fetchall(), key=repr)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles run across many tasks, as on a cluster."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
