from __future__ import annotations

import bisect
import hashlib
import random
import re

import numpy as np
import pytest

from milepost.llm.queries import read_corpus_table, repeated_passages
from milepost.llm.repeats import deduplicate_substrings
from milepost.llm.suffix_sort import rank_suffixes
from tests.llm.corpus import documents, many_tasks, generate_text, collect_tuples


def reference_remove_repeats(rows: list[tuple], span: int) -> list[tuple]:
    """Deduplicate substrings in input order and return (doc_id, removed spans, retained bytes) for each row."""
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - span + 1):
            if (window := data[start : start + span]) in seen:
                removal_mask[start : start + span] = b"x" * span
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def collect_cleaned_rows(cleaned_df) -> list[tuple]:
    return sorted(
        (
            (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
            for row in cleaned_df.collect()
        ),
        key=repr,
    )


@pytest.mark.parametrize("depth", [2, 8, 9, 17, 40, 100])
def test_suffix_ranks_match_naive_sort(depth):
    rng = np.random.default_rng(depth)
    text = np.tile(rng.choice([0, 97, 255], 37).astype(np.uint8), 120)
    text[rng.integers(len(text), size=60)] = rng.integers(256, size=60)
    starts = np.arange(len(text) - depth + 1)
    buckets = rng.integers(2, size=len(starts))
    keys = [
        (bucket, text[start : start + depth].tobytes())
        for bucket, start in zip(buckets, starts)
    ]
    sorted_keys = sorted(keys)
    assert rank_suffixes(text, starts, buckets, depth).tolist() == [
        bisect.bisect_left(sorted_keys, key) for key in keys
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = sorted(
        collect_tuples(read_corpus_table(spark, sample_dir), "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            rows, reference_remove_repeats(rows, 100)
        )
    ]
    assert collect_tuples(repeated_passages(spark, sample_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("span", "bucket_documents"), [(100, 512), (100, 3), (8, 5), (50, 5)]
)
def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, span, bucket_documents
):
    rng = random.Random(span)
    passage = generate_text(0, 50)
    texts = [
        generate_text(i, 9)
        + passage[: rng.randint(span - 2, span + 40)]
        + generate_text(-i - 500, 9)
        for i in range(1, 120)
    ]
    texts += [
        generate_text(200 + i, 3)
        + (generate_text(300 + i, 1) * span)[: span + rng.randint(0, 14)]
        + "?"
        for i in range(60)
    ]
    texts += [
        "a" * (span - 1),
        "a" * span,
        "a" * (span + 1),
        "é語" * 30_000,
        generate_text(7, 12_000) * 2,
        *[generate_text(8)] * 40,
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    with many_tasks(spark):
        cleaned_df = deduplicate_substrings(
            documents(spark, rows, partitions=6), span, bucket_documents
        )
        assert collect_cleaned_rows(cleaned_df) == sorted(
            reference_remove_repeats(rows, span), key=repr
        )


def test_handles_edge_case_rows(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (4, other_text[:70]),
        (5, other_text[70:140]),
        (6, other_text),
        (None, text + "!"),
    ]
    expected = reference_remove_repeats(rows, 100)
    assert [bool(spans) for _, spans, _ in expected] == [False] * 6 + [True]
    assert collect_cleaned_rows(
        deduplicate_substrings(documents(spark, [*rows, rows[2]]))
    ) == sorted([*expected, expected[2]], key=repr)


def test_different_texts_with_same_id_are_separate_documents(spark):
    cleaned_rows = collect_cleaned_rows(
        deduplicate_substrings(
            documents(spark, [(1, generate_text(1) + "a"), (1, generate_text(1) + "b")])
        )
    )
    assert sorted(len(retained_bytes) for _, _, retained_bytes in cleaned_rows) == [
        1,
        len(generate_text(1)) + 1,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "short")]])
def test_handles_empty_input_and_text_shorter_than_window(spark, rows):
    assert collect_cleaned_rows(
        deduplicate_substrings(documents(spark, rows))
    ) == reference_remove_repeats(rows, 100)
