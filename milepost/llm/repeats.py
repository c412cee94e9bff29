"""Exact substring deduplication across a corpus using suffix arrays (based on Lee et al., 2022).

Earlier occurrences of a substring are found by sorting suffixes up to the minimum match length and
comparing their bytes. The suffix array is partitioned into buckets, one per anchor:

1. Shuffle only the anchors. A suffix whose anchor occurs once has no duplicate and is skipped.
2. Sort the remaining suffixes within each task, which reduces each set of duplicates to one per task.
3. Shuffle these local first occurrences to their buckets as text segments, and sort them again.
   A skewed anchor is salted across several buckets by a hash of the whole window.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.anchors import (
    MAX_SPAN,
    MIN_SPAN,
    AnchorRuns,
    find_anchor_runs,
    hash_windows,
)
from milepost.llm.arrays import (
    to_binary_array,
    changes,
    flatten_to_bytes,
    counts_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    iter_text_slices,
    rebatch_by_key,
)
from milepost.llm.suffix_sort import rank_suffixes
from milepost.sources.scratch import materialize

MIN_BYTES = 100
BUCKET_DOCUMENTS = 512

_SUFFIXES_PER_BATCH = 2**18
_SEGMENTS_PER_BATCH = 2**11
_TEXT_BYTES_PER_BATCH = 4 * 2**20
_MAX_ID = 2**63 - 1

# Documents are ordered by ``order``, then ``version``; ``key`` is the join key back to the input rows.
_DOCUMENT_KEYS = ["key", "order", "version"]
_SPAN_SCHEMA = "key long, order long, version long, start int, end int"
# ``picked`` is a mask with one byte per window of ``text``, set if the window belongs to this bucket.
# When both are null, the span is an already confirmed duplicate.
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, bucket long, text binary, picked binary"


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, docs_per_bucket: int = BUCKET_DOCUMENTS
) -> DataFrame:
    """Remove from each ``text`` the bytes covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text. Matches may overlap, never cross
    documents, and are evaluated on the original input. Returns ``doc_id``, ``removed`` (maximal spans, as ``start``
    and exclusive ``end`` in UTF-8 bytes) and ``kept`` (binary, because a removal may split a character).

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as one document, and each
    gets its result. Null ids sort last; different texts with the same id are ordered by hash. Empty input gives
    empty output, and other columns are ignored. ``docs_per_bucket`` affects only partitioning, not the result.
    """
    if not MIN_SPAN <= min_bytes <= MAX_SPAN:
        raise ValueError(
            f"the length of a repeat must be from {MIN_SPAN} to {MAX_SPAN} bytes"
        )
    texts = docs.selectExpr(
        "bigint(doc_id)", "nvl(binary(text), X'') AS text"
    ).selectExpr(
        "*",
        "coalesce(doc_id, xxhash64(text)) AS key",
        f"nvl(doc_id, {_MAX_ID}) AS order",
        "xxhash64(text) AS version",
    )
    candidates = texts.join(
        _find_shared_anchors(texts, min_bytes, docs_per_bucket), "key"
    )
    segments = candidates.mapInArrow(
        functools.partial(_split_into_segments, span=min_bytes), _SEGMENT_SCHEMA
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    duplicate_spans = buckets.mapInArrow(
        functools.partial(_sort_buckets, span=min_bytes), _SPAN_SCHEMA
    )
    spans_by_key = duplicate_spans.groupBy("key").agg(
        F.collect_set(F.struct("version", "start", "end")).alias("repeats")
    )
    output_schema = (
        "doc_id long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return texts.join(spans_by_key, "key", "left").mapInArrow(
        _remove_spans, output_schema
    )


def _find_shared_anchors(
    texts: DataFrame, span: int, docs_per_bucket: int
) -> DataFrame:
    """For each ``key``, return its ``anchors`` that occur more than once in the corpus, with their bucket counts."""
    occurrences = texts.select("key", "text").mapInArrow(
        functools.partial(_extract_anchors, span=span),
        "key long, anchor long, spread long",
    )
    anchor_counts = occurrences.withColumn(
        "rows", F.count("*").over(Window.partitionBy("anchor", "spread"))
    )
    shared_anchors = materialize(
        anchor_counts.where("rows > 1 OR spread != 0").select("key", "anchor")
    )
    n_buckets = F.ceil(F.count("*") / docs_per_bucket).alias("buckets")
    skewed_anchors = materialize(
        shared_anchors.groupBy("anchor").agg(n_buckets).where("buckets > 1")
    )
    anchors = F.collect_set(
        F.struct("anchor", F.coalesce("buckets", F.lit(1)).alias("buckets"))
    )
    return (
        shared_anchors.join(skewed_anchors, "anchor", "left")
        .groupBy("key")
        .agg(anchors.alias("anchors"))
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchor occurrences, with a salt in ``spread`` to reduce skew.

    An anchor that recurs within a batch is known to be shared, so its rows are salted by document key.
    Two rows are still emitted with ``spread`` 0, to match single occurrences from other batches.
    """
    for batch in batches:
        runs = find_anchor_runs(*flatten_to_bytes(batch["text"]), span)
        is_recurring, first_indices = runs.recurring()
        key = batch["key"].to_numpy()[runs.row]
        salt = key | 1
        salt[first_indices] = 0
        rows = np.concatenate(
            [np.arange(len(key)), first_indices[is_recurring[first_indices]]]
        )
        yield pa.record_batch(
            {"key": key[rows], "anchor": runs.anchor[rows], "spread": salt[rows]}
        )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        data, offsets = flatten_to_bytes(batch["text"])
        anchor_entries = batch["anchors"].flatten()
        anchors, entry_indices = np.unique(
            anchor_entries.field("anchor").to_numpy(), return_index=True
        )
        runs = find_anchor_runs(data, offsets, span)
        runs = runs.take(np.argsort(runs.anchor))
        positions = np.searchsorted(anchors, runs.anchor).clip(max=len(anchors) - 1)
        is_shared = anchors[positions] == runs.anchor
        runs = runs.take(is_shared)
        bucket_counts = anchor_entries.field("buckets").to_numpy()[
            entry_indices[positions[is_shared]]
        ]
        documents = batch.select(_DOCUMENT_KEYS)
        base_offsets = _compute_document_offsets(documents) - offsets[:-1]
        duplicate_spans = [(np.empty(0, np.int64),) * 3]
        for chunk_slice in iter_chunk_slices(runs.windows, _SUFFIXES_PER_BATCH):
            chunk = runs.take(chunk_slice)
            run = np.repeat(np.arange(len(chunk.row)), chunk.windows)
            starts = concat_ranges(chunk.first, chunk.windows)
            row = chunk.row[run]
            is_first = ~chunk.recurring()[0][run]
            candidates = np.flatnonzero(~is_first)
            group_ids = np.cumsum(changes(chunk.anchor))[run[candidates]]
            is_duplicate, first_indices = _find_duplicate_suffixes(
                data, starts[candidates], group_ids, base_offsets[row[candidates]], span
            )
            is_first[candidates[first_indices]] = True
            duplicate_spans.append(
                _windows_to_spans(
                    row[candidates[is_duplicate]],
                    starts[candidates[is_duplicate]],
                    span,
                )
            )
            yield _build_segment_batch(
                documents,
                data,
                offsets,
                chunk,
                bucket_counts[chunk_slice],
                run[is_first],
                starts[is_first],
                span,
            )
        row, start, end = _merge_spans(*map(np.concatenate, zip(*duplicate_spans)))
        span_columns = _build_span_columns(
            documents, row, start - offsets[row], end - offsets[row]
        )
        nulls = pa.nulls(len(row), "binary")
        yield pa.record_batch(
            span_columns
            | {"bucket": span_columns["key"], "text": nulls, "picked": nulls}
        )


def _build_segment_batch(
    documents: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    runs: AnchorRuns,
    bucket_counts: np.ndarray,
    run: np.ndarray,
    starts: np.ndarray,
    span: int,
) -> pa.RecordBatch:
    """Group the windows at ``starts`` into one segment row per run and bucket."""
    salt = np.zeros(len(run), np.int64)
    skewed_indices = np.flatnonzero((bucket_counts > 1)[run])
    salt[skewed_indices] = (
        hash_windows(data, starts[skewed_indices], span)
        % bucket_counts[run[skewed_indices]]
    )
    sort_indices = skewed_indices[
        np.lexsort((salt[skewed_indices], run[skewed_indices]))
    ]
    salt[skewed_indices], starts[skewed_indices] = (
        salt[sort_indices],
        starts[sort_indices],
    )
    boundaries = np.flatnonzero(changes(run, salt))
    counts = np.diff(boundaries, append=len(run))
    segment_starts = starts[boundaries]
    row = runs.row[run[boundaries]]
    window_counts = starts[boundaries + counts - 1] - segment_starts + 1
    lengths = window_counts + span - 1
    mask_offsets = counts_to_offsets(window_counts)
    window_mask = np.zeros(mask_offsets[-1], np.uint8)
    window_mask[starts + np.repeat(mask_offsets[:-1] - segment_starts, counts)] = 1
    payload = {
        "bucket": runs.anchor[run[boundaries]] + salt[boundaries],
        "text": to_binary_array(
            data[concat_ranges(segment_starts, lengths)], counts_to_offsets(lengths)
        ),
        "picked": to_binary_array(window_mask, mask_offsets),
    }
    return pa.record_batch(
        _build_span_columns(
            documents,
            row,
            segment_starts - offsets[row],
            segment_starts - offsets[row] + lengths,
        )
        | payload
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", _SEGMENTS_PER_BATCH):
        yield batch.filter(batch["text"].is_null()).select(
            [*_DOCUMENT_KEYS, "start", "end"]
        )
        segments = batch.filter(batch["text"].is_valid())
        data, offsets = flatten_to_bytes(segments["text"])
        window_counts = np.diff(offsets) - span + 1
        window_mask = flatten_to_bytes(segments["picked"])[0].view(bool)
        row = np.repeat(np.arange(len(segments)), window_counts)[window_mask]
        starts = concat_ranges(offsets[:-1], window_counts)[window_mask]
        offset_deltas = segments["start"].to_numpy() - offsets[:-1]
        group_ids = np.cumsum(changes(segments["bucket"].to_numpy()))
        is_duplicate, _ = _find_duplicate_suffixes(
            data,
            starts,
            group_ids[row],
            (_compute_document_offsets(segments) + offset_deltas)[row],
            span,
        )
        row, start, end = _windows_to_spans(
            row[is_duplicate], starts[is_duplicate], span
        )
        yield pa.record_batch(
            _build_span_columns(
                segments, row, start + offset_deltas[row], end + offset_deltas[row]
            )
        )


def _find_duplicate_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    base_offsets: np.ndarray,
    span: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of suffixes with the same rank as an earlier one, and one first-occurrence index per rank.

    ``base_offsets + starts`` gives the order of the suffixes in the corpus.
    """
    ranks = rank_suffixes(data, starts, group_ids, span)
    positions = base_offsets + starts
    min_positions = np.full(len(ranks), _MAX_ID)
    np.minimum.at(min_positions, ranks, positions)
    is_duplicate = positions > min_positions[ranks]
    first_indices = np.full(len(ranks), -1)
    first_indices[ranks[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return is_duplicate, first_indices[first_indices >= 0]


def _compute_document_offsets(documents: pa.RecordBatch) -> np.ndarray:
    """Return base offsets that preserve document order, spaced further apart than the maximum text length."""
    order = documents["order"].to_numpy()
    version = documents["version"].to_numpy()
    sort_indices = np.lexsort((version, order))
    base_offsets = np.empty(len(order), np.int64)
    base_offsets[sort_indices] = (
        np.cumsum(changes(order[sort_indices], version[sort_indices])) << 32
    )
    return base_offsets


def _windows_to_spans(
    row: np.ndarray, starts: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge consecutive windows into byte spans, returned as row, start and end arrays."""
    boundaries = np.flatnonzero(changes(starts - np.arange(len(starts))))
    return (
        row[boundaries],
        starts[boundaries],
        starts[boundaries] + np.diff(boundaries, append=len(starts)) + span - 1,
    )


def _merge_spans(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Positions are offsets into the concatenated rows."""
    sort_indices = np.argsort(start)
    row = row[sort_indices]
    start = start[sort_indices]
    end = np.maximum.accumulate(end[sort_indices])
    is_new_span = changes(row)
    is_new_span[1:] |= start[1:] > end[:-1]
    return row[is_new_span], start[is_new_span], end[np.roll(is_new_span, -1)]


def _build_span_columns(
    documents: pa.RecordBatch, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    bounds = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
    return {name: documents[name].take(row) for name in _DOCUMENT_KEYS} | bounds


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
    ):
        data, offsets = flatten_to_bytes(docs["text"])
        version, start, end = (
            column.to_numpy() for column in docs["repeats"].flatten().flatten()
        )
        row = np.repeat(
            np.arange(len(docs)),
            docs["repeats"].value_lengths().fill_null(0).to_numpy(),
        )
        version_mask = version == docs["version"].to_numpy()[row]
        row, start, end = _merge_spans(
            row[version_mask],
            (start + offsets[row])[version_mask],
            (end + offsets[row])[version_mask],
        )
        removed_spans = pa.StructArray.from_arrays(
            [start - offsets[row], end - offsets[row]], ["start", "end"]
        )
        list_offsets = np.searchsorted(row, np.arange(len(docs) + 1))
        lengths = np.diff(
            np.stack([start, end], axis=1).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "removed": pa.ListArray.from_arrays(
                    list_offsets.astype(np.int32), removed_spans
                ),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - counts_to_offsets(end - start)[list_offsets],
                ),
            }
        )
