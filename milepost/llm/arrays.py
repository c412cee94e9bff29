"""Moving between Arrow columns and flat NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts, then where the last ends. Null is empty."""
    binary = texts.cast(pa.large_binary())
    if binary.null_count:
        binary = binary.fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The texts one at a time, as UTF-8. Null is empty."""
    data, offsets = flatten_to_bytes(texts)
    return (
        data[start:end].tobytes()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    )


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """The texts one at a time. Null is empty, and bytes that aren't UTF-8 read as the replacement character."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets, as a binary column."""
    bounds = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    ).cast("binary")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, then where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each that differs in any column from the row before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to ``limit`` at most. A larger row is a portion of its own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Consecutive texts of ``limit`` bytes at most, which bounds a task's memory whatever its batch size is."""
    return iter_chunk_slices(np.diff(flatten_to_bytes(texts)[1]), limit)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer ``key`` into batches of about ``rows`` rows that split no key."""
    waiting: list[pa.RecordBatch] = []
    count, last = 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        firsts = np.flatnonzero(changes(keys))[int(keys[0] == last) :]
        start, last = 0, keys[-1]
        while (index := np.searchsorted(firsts, start + rows - count)) < len(firsts):
            yield pa.concat_batches([*waiting, batch[start : firsts[index]]])
            waiting, count, start = [], 0, firsts[index]
        waiting.append(batch[start:])
        count += len(batch) - start
    if count:
        yield pa.concat_batches(waiting)
