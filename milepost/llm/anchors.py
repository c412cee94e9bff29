"""Minimiser anchors: partition keys that co-locate identical substrings without shuffling each one separately.

A *window* is a substring of ``span`` bytes. Its anchor is the hash of its smallest byte n-gram
under a fixed pseudorandom ordering (a minimiser; Roberts et al., 2004). Identical windows have
identical anchors, and a few dozen consecutive windows typically share one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from milepost.llm.arrays import changes
from milepost.llm.suffix_sort import sliding_word_view

MIN_SPAN, MAX_SPAN = 8, 2**15

# Small enough for a block to fit in the CPU cache and for its byte offsets to fit in 16 bits.
_WINDOWS_PER_BATCH = 2**15
# Fibonacci hashing constant (2 ** 64 / golden ratio): odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor. ``periodic`` flags runs where it may repeat."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray

    def take(self, index: np.ndarray | slice) -> AnchorRuns:
        return AnchorRuns(*(column[index] for column in self))

    def recurring(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of runs that may have duplicate windows within this set, and each anchor's first run index."""
        _, first_indices, group_ids = np.unique(
            self.anchor, return_index=True, return_inverse=True
        )
        return (np.bincount(group_ids, 1 + self.periodic) > 1)[group_ids], first_indices


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, span: int) -> AnchorRuns:
    """Find anchor runs for all windows that don't cross a text boundary. ``first`` is an offset into ``data``."""
    blocks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
    for start in range(0, len(data) - span + 1, _WINDOWS_PER_BATCH):
        run_starts, anchors, periodic = _find_block_runs(
            data[start : start + _WINDOWS_PER_BATCH + span - 1], span
        )
        blocks.append((run_starts + start, anchors, periodic))
    run_starts, anchors, periodic = map(np.concatenate, zip(*blocks))
    bounds = np.sort(np.concatenate([run_starts, offsets]), kind="stable")
    row_idx = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    window_counts = (
        np.minimum(bounds[1:], offsets[row_idx + 1] - span + 1) - bounds[:-1]
    )
    valid = np.flatnonzero(window_counts > 0)
    run_idx = np.searchsorted(run_starts, bounds[valid], "right") - 1
    return AnchorRuns(
        row_idx[valid],
        bounds[valid],
        window_counts[valid],
        anchors[run_idx],
        periodic[run_idx],
    )


def hash_windows(data: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Return a non-negative hash of each window's full contents."""
    words = sliding_word_view(data, "<")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, span - 8, 8), span - 8):
        hashes = _mix_hash(hashes + words[starts + offset])
    return (_mix_hash(hashes) >> np.uint64(1)).view(np.int64)


def _find_block_runs(
    data: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = sliding_word_view(data, "<").copy()
    width = 8
    while 6 * width <= span:
        hashes = _mix_hash(hashes)
        hashes = hashes[:-width] * np.uint64(width + 1) + hashes[width:]
        width = 2 * width
    hashes *= _HASH_MULTIPLIER
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    min_keys = (hashes >> np.uint64(48)).astype(np.uint32) << np.uint32(16) | np.arange(
        len(hashes), dtype=np.uint32
    )
    covered, ngrams_per_window = 1, span - width + 1
    while step := min(covered, ngrams_per_window - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    run_starts = np.flatnonzero(changes(min_keys))
    anchors = hashes[min_keys[run_starts] & 0xFFFF].view(np.int64)
    change_idx = np.flatnonzero(changes(anchors))
    return (
        run_starts[change_idx],
        anchors[change_idx],
        np.diff(change_idx, append=len(run_starts)) > 1,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
