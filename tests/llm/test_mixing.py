from __future__ import annotations

from collections import Counter

import pytest

from milepost.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_sources,
    build_mixing_plan,
)
from milepost.llm.queries import source_mix
from milepost.llm.sql import SOURCE_SIZES_SQL
from tests.llm.corpus import documents, run_reference_sql, collect_tuples

WEIGHT_SCHEMA = "source string, weight double"


def reference_water_filling(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets by iteratively capping allocations and redistributing the excess."""
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: (budget - sum(targets.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | shares
        targets |= newly_capped


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    plan = source_mix(spark, sample_dir)
    assert collect_tuples(plan, "doc_id", "size", "source_size") == run_reference_sql(
        SOURCE_SIZES_SQL, sample_dir
    )
    rows = plan.collect()
    sizes = {row.source: row.source_size for row in rows}
    targets = reference_water_filling(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_sizes = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in sizes
    }
    assert sampled_sizes == pytest.approx(targets, rel=0.02)
    assert all(row.taken == row.repeats * row.size and row.repeats <= 2 for row in rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # The budget is 150 words: "a" is capped immediately, "b" only after receiving the excess from "a".
    rows = [
        (i, "word", "en", "a" if i < 5 else "b" if i < 35 else None) for i in range(100)
    ]
    rows += [(100, None, "en", "hollow"), (None, " \n", "en", "hollow")]
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 2.0), ("b", 1.0), (None, 1.0), ("hollow", 9.0)],
        WEIGHT_SCHEMA,
    )
    plan = build_mixing_plan(documents(spark, rows), weights)
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    assert collect_tuples(totals) == [
        ("a", 5, 10.0, 10),
        ("b", 30, 60.0, 60),
        ("hollow", 0, 0.0, 0),
        (None, 65, 80.0, 80),
    ]


def test_mix_matches_plan_and_depends_on_seed_not_partitioning(spark):
    rows = [
        (i, "w " * (1 + i % 7), "en", "hot" if i % 3 else "unweighted")
        for i in range(3000)
    ]
    rows += [rows[1], (5000, "long " * 200_000, "en", "unweighted")]
    weights = spark.createDataFrame([("hot", 1.0)], WEIGHT_SCHEMA)
    config = MixtureConfig(budget=0.05)
    plan = build_mixing_plan(documents(spark, rows), weights, config).collect()
    assert sum(row.taken for row in plan) == pytest.approx(
        max(row.target for row in plan), abs=1
    )
    assert not any(row.repeats for row in plan if row.source == "unweighted")
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.repeats))
    docs = documents(spark, rows[::-1], partitions=7)
    mixed = mix_sources(docs, weights, config)
    assert mixed.columns == docs.columns and collect_tuples(
        mixed.select("row", "key", "draw").distinct()
    ) == [("mine",) * 3]
    assert Counter(row.doc_id for row in mixed.collect()) == planned_counts
    assert (
        Counter(
            row.doc_id
            for row in mix_sources(docs, weights, MixtureConfig(0.05, seed=1)).collect()
        )
        != planned_counts
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = documents(
        spark, [(1, "x", "en", source) for source in ("😀", None, "a", "B", "～")]
    )
    assert dict(collect_tuples(assign_cyclic_weights(docs, (3, 1, 2)))) == {
        "B": 3,
        "a": 1,
        "～": 2,
        "😀": 3,
        None: 1,
    }


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [])
    assert build_mixing_plan(docs, assign_cyclic_weights(docs, (1,))).isEmpty()
