"""All toxic and low-quality text in these tests is synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from milepost.llm.additive_model import BoostingConfig, fit_additive_model
from milepost.llm.labelled import sample_labelled_texts
from milepost.llm.quality_classifier import score_quality, train_quality_model
from milepost.llm.queries import quality_scores, read_corpus_table, toxicity_scores
from milepost.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, generate_text, collect_tuples

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = [
    (train_quality_model, score_quality),
    (train_toxicity_model, score_toxicity),
]
# Label column -> (query, number of folds, held-out fold, decision threshold).
QUERIES = {
    "quality": (quality_scores, 4, 2, 0.7),
    "toxic": (toxicity_scores, 5, 0, 0.5),
}
XFAIL_UNSEEN_INSULTS = pytest.mark.xfail(
    strict=True, reason="6 of 97 toxic documents share no insult with the examples"
)


@pytest.fixture(scope="module")
def scored(spark, large_sample_dir):
    labels = read_corpus_table(spark, large_sample_dir, "labels")
    results = {
        label: query(spark, large_sample_dir) for label, (query, *_) in QUERIES.items()
    }
    return {
        label: result.join(labels, "doc_id", "left").collect()
        for label, result in results.items()
    }


def held_out_recall(rows: list, label: str, value: int) -> float:
    return np.mean(
        [row.predicted == value for row in rows if row.held_out and row[label] == value]
    )


@pytest.mark.parametrize("label", QUERIES)
def test_scores_all_documents_with_high_held_out_accuracy(
    spark, large_sample_dir, scored, label
):
    rows, (_, num_folds, held_out_fold, threshold) = scored[label], QUERIES[label]
    assert len(rows) == read_corpus_table(spark, large_sample_dir).count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == held_out_fold)
        for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    assert (
        held_out_recall(rows, label, 0) + held_out_recall(rows, label, 1)
    ) / 2 > 0.95


@pytest.mark.parametrize(
    ("label", "value"),
    [
        ("quality", 0),
        ("quality", 1),
        ("toxic", 0),
        pytest.param("toxic", 1, marks=XFAIL_UNSEEN_INSULTS),
    ],
)
def test_per_class_recall_exceeds_95_percent(scored, label, value):
    assert held_out_recall(scored[label], label, value) > 0.95


@pytest.mark.parametrize("label", QUERIES)
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path, label
):
    query, num_folds, held_out_fold, _ = QUERIES[label]
    flipped_label_expr = f"if(crc32(string(doc_id)) % {num_folds} = {held_out_fold}, 1 - {label}, {label}) AS {label}"
    labels = read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, sample_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        dict(collect_tuples(query(spark, data_dir), "doc_id", "score"))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_handles_edge_case_rows_and_labels(spark, train, score):
    rows = [(i, generate_text(i) + " YOU BLOCKHEAD!!!" * (i % 2)) for i in range(200)]
    labels = [(i, i % 2, i % 2) for i in range(200)]
    labels += [(0, None, None), (2, 7, 7), (None, 1, 1), (999, 1, 1), (300, 0, 0)]
    rows += [
        (300, None),
        (301, ""),
        (302, generate_text(1, 100_000)),
        (None, rows[1][1]),
        rows[1],
        (303, "語"),
    ]
    docs = documents(spark, rows)
    result = score(docs, train(docs, spark.createDataFrame(labels, LABEL_SCHEMA)))
    assert result.columns == docs.columns and result.count() == len(rows)
    scores = dict(collect_tuples(result, "doc_id", "score"))
    assert all(0 <= value <= 1 for value in scores.values())
    assert (
        scores[300] == scores[301] and scores[None] == scores[1] > 0.7 > 0.3 > scores[0]
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_model_is_constant_with_fewer_than_two_classes(spark, train, score):
    docs = documents(spark, [(1, "one"), (2, "two")])
    empty_docs = documents(spark, [])
    for labels, expected in (([], 0.0), ([(1, 1, 1)], 1.0)):
        assert (
            collect_tuples(
                score(docs, train(docs, spark.createDataFrame(labels, LABEL_SCHEMA))),
                "score",
            )
            == [(expected,)] * 2
        )
    assert score(
        empty_docs, train(empty_docs, spark.createDataFrame([(1, 1, 1)], LABEL_SCHEMA))
    ).isEmpty()


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    docs = documents(
        spark, [(i, generate_text(i) + " blockhead" * (i % 4 == 0)) for i in range(300)]
    )
    model = train_toxicity_model(
        docs,
        spark.createDataFrame(
            [(i, 1, int(i % 4 == 0)) for i in range(300)], LABEL_SCHEMA
        ),
    )
    unseen_docs = documents(
        spark,
        [
            (1, generate_text(-1, 30_000) + "\nBlockheaded"),
            (2, generate_text(-1, 30_000)),
        ],
    )
    assert collect_tuples(
        score_toxicity(unseen_docs, model).selectExpr("doc_id", "score > 0.5")
    ) == [(1, True), (2, False)]


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    rows = [(i, "text") for i in range(100)] * 2
    labels = spark.createDataFrame([(i, 1, 0) for i in range(500)], LABEL_SCHEMA)
    sample_a, sample_b = (
        collect_tuples(
            sample_labelled_texts(
                documents(spark, rows, num_partitions), labels, "toxic", 30
            )
        )
        for num_partitions in (1, 5)
    )
    assert sample_a == sample_b and len(sample_a) == 30


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    additive_model, pairwise_model = (
        fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=num_pairs)
        )
        for num_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (additive_model, pairwise_model)
    ]
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and accuracy[0] < 0.6
        and accuracy[1] > 0.95
    )
