from __future__ import annotations

import math

import numpy as np

from milepost.llm.embedding_dedup import group_similar_embeddings
from milepost.llm.product_codes import CODES, CodeShape, ProductCodes, normalize_rows
from tests.llm.corpus import (
    reference_connected_components,
    many_tasks,
    collect_tuples,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_returns_exactly_the_directions_above_threshold():
    codes = ProductCodes(CodeShape(width=64, blocks=3, words=6, seed=1))
    directions = np.array(
        [codes.direction(direction_id) for direction_id in range(CODES * 6**3)]
    )
    assert np.allclose(np.linalg.norm(directions, axis=1), 1, atol=1e-5)
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((40, 64)))
    expected = np.argwhere(vectors @ directions.T >= 0.25)
    assert len(expected) > 500 and np.array_equal(
        np.transpose(codes.list_decode(vectors, 0.25)), expected
    )


def test_links_pairs_just_above_cosine_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.standard_normal((1000, 64)))
    vectors = [
        *centres,
        *make_vectors_at_cosine(centres[:500], 0.9801, rng),
        *make_vectors_at_cosine(centres[500:], 0.9799, rng),
    ]
    embeddings_df = spark.createDataFrame(
        [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    link_counts = dict(
        collect_tuples(group_similar_embeddings(embeddings_df), "vec_id", "n_links")
    )
    assert (
        sum(link_counts[i] for i in range(500)) >= 490
        and max(link_counts.values()) == 1
    )
    assert not any(link_counts[i] for i in range(500, 1000))


def test_dense_cluster_with_duplicates_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosine(
        normalize_rows(rng.standard_normal((1, 64))).repeat(120, axis=0), 0.99, rng
    )
    chain = [normalize_rows(rng.standard_normal((1, 64)))]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.985, rng))
    vectors = np.concatenate([cluster, cluster[:5].repeat(20, axis=0), *chain])
    labels = (np.arange(len(vectors)) < 10).astype(int)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    embeddings_df = spark.createDataFrame(
        [(i, vector.tolist(), int(labels[i])) for i, vector in enumerate(vectors)],
        VECTOR_SCHEMA,
    )
    with many_tasks(spark):
        assert collect_tuples(
            group_similar_embeddings(embeddings_df, recall=0.9999, block_vectors=16)
        ) == sorted(expected, key=repr)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    rows += [(40, [1.0] * 200, 1), (41, [1.0] * 199 + [1.1], 1)]
    expected += [(40, 1, 40, True), (41, 1, 40, False)]
    assert collect_tuples(
        group_similar_embeddings(
            with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
        )
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(spark.createDataFrame([], VECTOR_SCHEMA)).isEmpty()
