from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from milepost.llm.arrays import rebatch_by_key
from milepost.llm.components import EDGE_SCHEMA, with_component_id
from milepost.llm.gray_index import find_near_duplicate_edges
from milepost.llm.queries import read_corpus_table, simhash_duplicates
from milepost.llm.simhash import drop_near_duplicates, group_by_simhash
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    many_tasks,
    generate_text,
    collect_tuples,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_hamming_pairs(
    doc_ids: list[int], fingerprints: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    bits = fingerprints.view(np.uint64)
    return [
        (doc_ids[i], doc_ids[j])
        for i, j in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc.doc_id: reference_fingerprint(doc.text)
        for doc in read_corpus_table(spark, sample_dir).collect()
    }
    component_ids = reference_connected_components(
        fingerprints,
        reference_hamming_pairs(
            list(fingerprints), np.array(list(fingerprints.values()), np.uint64), 4
        ),
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert collect_tuples(simhash_duplicates(spark, sample_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(("distance", "pairs"), [(0, 200), (4, 9000), (7, 1000)])
def test_index_produces_same_components_as_brute_force(spark, distance, pairs):
    rng = random.Random(distance)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(pairs):
        fingerprint, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), distance + rng.randint(0, 1)
        )
        fingerprints |= {
            fingerprint,
            fingerprint ^ sum(1 << bit for bit in flipped_bits),
        }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), 6)) for _ in range(700)
    }
    unsigned = np.array(sorted(fingerprints), np.uint64)
    signed = unsigned.view(np.int64).tolist()
    neighbours = (
        np.flatnonzero(np.bitwise_count(unsigned[:i] ^ unsigned[i]) <= distance)
        for i in range(len(unsigned))
    )
    expected = [
        (signed[i], signed[j])
        for i, neighbour_indices in enumerate(neighbours)
        for j in neighbour_indices
    ]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), distance
    ).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (9, None),
        (8, ""),
        (7, " \x0b\n"),
        (1, long_text),
        (2, long_text + " more"),
        (3, "One TWO"),
        (4, "one\ttwo"),
    ]
    rows += [(5, "É"), (6, "é"), (6, "é"), (None, "é"), (None, "no id at all")]
    docs = documents(spark, rows)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in group_by_simhash(docs).collect()
    ]
    component_ids = [7, 7, 7, 1, 1, 3, 3, 5, 6, 6, 6, None]
    expected = [
        (doc_id, reference_fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "component_id") == [
        (doc_id, "mine") for doc_id in (1, 3, 5, 6, 7, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_by_simhash(documents(spark, [])).isEmpty()


def test_finds_components_of_chain_and_star_graphs_across_many_tasks(spark):
    node_ids = random.Random(0).sample(range(-500, 500), 700)
    edges = [
        *zip(node_ids[:299], node_ids[1:300]),
        *((node_ids[300], node_id) for node_id in node_ids[301:650]),
    ]
    nodes = spark.createDataFrame(
        [(node_id, i) for i, node_id in enumerate(node_ids)], "node long, first_id long"
    )
    with many_tasks(spark):
        result = with_component_id(
            nodes,
            spark.createDataFrame(
                [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
            ),
        )
        component_ids = [
            row.component_id for row in result.orderBy("first_id").collect()
        ]
    assert component_ids == [0] * 300 + [300] * 350 + [*range(650, 700)]


@pytest.mark.parametrize("size", [1, 3, 7, 100])
def test_rebatching_keeps_each_key_in_one_batch(size):
    keys = [1, 2, 2, 2, 2, 2, 2, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9, 9]
    batches = (
        pa.record_batch({"key": keys[start : start + size]})
        for start in range(0, len(keys), size)
    )
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 3)
    ]
    assert rebatched == [[1, 2, 2, 2, 2, 2, 2, 2, 2], [3, 4, 5, 5], [6, 7, 8], [9, 9]]
