"""The low-quality text in these tests is generated by corrupting synthetic prose."""

from __future__ import annotations

import numpy as np
import pytest

from milepost.llm.quality_rules import COUNT_COLUMNS, evaluate_quality
from milepost.llm.queries import quality_verdicts, read_corpus_table
from milepost.llm.robust_scatter import chi_square_quantile, with_robust_distance
from milepost.llm.sql import TEXT_COUNTS_SQL
from tests.llm.corpus import documents, generate_text, run_reference_sql, collect_tuples


def test_sample_corpus_matches_reference_counts_and_quality_labels(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    assert collect_tuples(
        verdicts, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == run_reference_sql(TEXT_COUNTS_SQL, sample_dir)
    assert verdicts.where("base_failed AND kept").isEmpty()
    labelled = verdicts.where("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_tuples(
            labelled.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_robust_distance_resists_outlier_masking(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 90, 0], [90, 100, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([5, -5, 1], covariance, 1400)
    # The outliers look typical on each individual axis and are numerous enough to distort the sample covariance.
    points = np.concatenate([inliers, rng.normal([20, -20, 1], [4, 4, 0], (600, 3))])
    rows = [("a", i, *point) for i, point in enumerate(points.tolist())] + [
        (None, 0, 0.0, 0.0, 0.0)
    ]
    rows += [("b", i, *point) for i, point in enumerate((points + 500).tolist())]
    rows = spark.createDataFrame(
        rows, "group string, id int, x double, y double, z double"
    )
    results = (
        with_robust_distance(rows, ["x", "y", "z"], 0.6)
        .orderBy("group", "id")
        .collect()
    )
    assert results[0].distance is None
    distances_a, distances_b = np.array([row.distance for row in results[1:]]).reshape(
        2, -1
    )
    centred = inliers - inliers.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(inliers.T) + np.eye(3)) * centred).sum(
        axis=1
    )
    assert distances_a[:1400] == pytest.approx(
        expected, rel=0.2, abs=0.1
    ) and distances_b == pytest.approx(distances_a, rel=0.05, abs=0.05)
    assert np.mean(distances_a[1400:] > chi_square_quantile(0.999, 3)) > 0.95


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.5, 2), (0.975, 7), (0.999, 3))]
    assert actual == pytest.approx([1.386, 16.013, 16.266], abs=0.001)


def test_per_source_outlier_detection_is_robust_to_duplicates(spark):
    rows = [(i, generate_text(i, 50 + i), "en", None) for i in range(60)]
    rows += [
        (i, generate_text(i, i).upper(), "en", "telegrams") for i in range(60, 120)
    ]
    rows += [(i, generate_text(i, 80), "en", f"small{i}") for i in range(120, 160)]
    outliers = [(160, generate_text(160).upper(), None, "alone in its language")]
    outliers += [
        (200, generate_text(200, 90), "en", "telegrams"),
        (201, generate_text(201, 80).replace(" ", " | "), "en", "small"),
    ]
    outliers += [
        (300 + i, generate_text(300, 70).upper(), "en", None) for i in range(200)
    ]
    rejected = evaluate_quality(documents(spark, rows + outliers)).where("NOT kept")
    assert collect_tuples(rejected, "doc_id", "base_failed") == [
        (row[0], False) for row in outliers
    ]


def test_small_groups_fall_back_to_language_then_corpus_baseline(spark):
    rows = [(i, generate_text(i, 60 + i % 40), "en", "web") for i in range(150)]
    rows += [
        (i, generate_text(i, 60 + i % 40).upper(), "de", "telegrams")
        for i in range(150, 190)
    ]
    rows += [
        (200, generate_text(200, 80).upper(), "de", "small"),
        (201, generate_text(201, 80), "fr", "small"),
    ]
    outliers = [
        (300, generate_text(300, 80), "de", "small"),
        (301, generate_text(301, 80).upper(), "fr", "small"),
    ]
    verdicts = evaluate_quality(documents(spark, rows + outliers)).collect()
    assert len(verdicts) == len(rows + outliers) and all(
        row.distance is not None for row in verdicts
    )
    assert sorted(row.doc_id for row in verdicts if not row.kept) == [300, 301]


def test_handles_edge_case_rows(spark):
    eight_gram = "a b c d e f g h"
    unique_words = " ".join(f"w{i}" for i in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "é😀 #<\n \n \né😀 #<\né😀 #<\r"),
        (4, f"{eight_gram} x {eight_gram}"),
    ]
    rows += [
        *[(5, "a " * 9)] * 2,
        (6, f"{unique_words} {eight_gram} y {eight_gram}"),
        (None, "a " * 8),
    ]
    assert collect_tuples(
        evaluate_quality(documents(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    ) == [
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 0, 0, 0, 0, 0, True, False),
        (3, 6, 12, 6, 1, 0, True, False),
        (4, 17, 17, 0, 0, 16, True, False),
        *[(5, 9, 9, 0, 0, 9, True, False)] * 2,
        (6, 100_017, len(unique_words) - 99_999 + 17, 0, 0, 16, False, True),
        (None, 8, 8, 0, 0, 0, True, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
