"""Near-duplicate detection using SimHash fingerprints and the Gray-order index.

Fingerprints are deduplicated before the search, so any number of exact copies needs only one index entry.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import iter_bytes
from milepost.llm.components import with_component_id
from milepost.llm.frames import unpack_row, pack_row
from milepost.llm.gray_index import FINGERPRINT_BITS, find_near_duplicate_edges
from milepost.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents by ``text`` similarity, returning ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. ``component_id``
    is the minimum ``doc_id`` in the connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated, and duplicate rows are preserved. ``component_id`` is null only if every id in the component
    is null. Empty input gives empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    unique_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(
        unique_fingerprints.select("fingerprint"), max_distance
    )
    components = with_component_id(
        unique_fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )
    components = components.select(F.col("node").alias("fingerprint"), "component_id")
    return fingerprinted.join(components, "fingerprint").select(
        *fingerprinted.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the minimum ``doc_id`` from each ``group_by_simhash`` group, preserving all columns."""
    groups = group_by_simhash(docs, shingle_words, max_distance)
    canonical_keys = groups.where("doc_id <=> component_id").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    keyed_rows = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
        pack_row(),
    )
    return unpack_row(
        keyed_rows.dropDuplicates(["key"]).join(canonical_keys.distinct(), "key")
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a long, setting each bit that is set in over half its shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than ``shingle_words`` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in iter_bytes(texts)],
            pa.int64(),
        )

    return fingerprint_udf(text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, shingles),
            itertools.repeat(HASH_SEED),
        ),
        ">u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
