"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), limited to a fixed depth.

Suffixes are grouped by their first two bytes. Multikey quicksort then sorts them to a shallow depth,
and blind tries sort the groups that still share a prefix. Each step is vectorised across all groups
with NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW_DEPTH = 16

_WORD_BYTES = 8


def rank_suffixes(
    text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket and then by their first ``depth`` bytes.

    A rank is the number of strictly smaller suffixes, so ties share a rank and sorting by rank gives the suffix array.
    Each suffix must have at least ``depth`` bytes, and ``depth`` must be at least two.
    """
    prefix_keys = (
        buckets.astype(np.int64) << 16
        | text[starts].astype(np.int64) << 8
        | text[starts + 1]
    )
    _, group, sizes = np.unique(prefix_keys, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(sizes) - sizes)[group]
    shallow_depth = min(SHALLOW_DEPTH, (depth - 1) // _WORD_BYTES * _WORD_BYTES)
    if shallow_depth:
        _multikey_quicksort(text, starts, group, sizes, ranks, shallow_depth)
    is_tied = np.bincount(ranks) > 1
    tied_idx = np.flatnonzero(is_tied[ranks])
    if len(tied_idx):
        tails = sliding_window_view(text, depth - shallow_depth)[
            starts[tied_idx] + shallow_depth
        ]
        ranks[tied_idx] += BlindTries(
            tails, (np.cumsum(is_tied) - 1)[ranks[tied_idx]]
        ).ranks()
    return ranks


def sliding_word_view(text: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as an unsigned 64-bit integer."""
    return np.ndarray(
        max(len(text) - _WORD_BYTES + 1, 0), f"{byte_order}u8", text, strides=(1,)
    )


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    group: np.ndarray,
    sizes: np.ndarray,
    ranks: np.ndarray,
    max_depth: int,
) -> None:
    """Refine ``ranks`` in place by three-way partitioning each group around a pivot word.

    After each pass, only the partition equal to the pivot advances to the next word.
    """
    words = sliding_word_view(text, ">")
    depth = np.zeros(len(sizes), np.int64)
    # Each group's last member is its pivot, so permute the suffixes to randomise the pivots.
    active = np.random.default_rng(0).permutation(len(starts))
    group = group[active]
    while (is_unsorted := (sizes > 1) & (depth < max_depth)).any():
        is_active = is_unsorted[group]
        active = active[is_active]
        group = (np.cumsum(is_unsorted) - 1)[group[is_active]]
        depth = depth[is_unsorted]
        keys = words[starts[active] + depth[group]].astype(np.uint64)
        pivots = np.empty(len(depth), np.uint64)
        pivots[group] = keys
        pivot = pivots[group]
        group = 3 * group + (keys >= pivot) + (keys > pivot)
        sizes = np.bincount(group, minlength=3 * len(depth))
        rank_offsets = np.zeros_like(sizes)
        rank_offsets[1::3], rank_offsets[2::3] = sizes[::3], sizes[::3] + sizes[1::3]
        ranks[active] += rank_offsets[group]
        depth = depth.repeat(3)
        depth[1::3] += _WORD_BYTES


class BlindTries:
    """One binary Patricia trie per group of equal-length strings.

    A node stores only the bit position at which its subtrees diverge. To insert a string, follow those bits
    to a leaf, find the first bit that differs from that leaf, and add a node above the first node on the
    path that tests a later bit.

    Pointers are stored in a flat array of slots: one per root, then two per node. Each is either a node
    index or the bitwise complement of a string index.
    """

    def __init__(self, strings: np.ndarray, group: np.ndarray) -> None:
        self._strings = strings
        self._group = group
        self._roots = group.max() + 1
        self._bits = np.empty(0, np.int64)
        self._links = np.empty(self._roots, np.int64)
        self._leaf = np.arange(len(group))
        self._links[group] = ~self._leaf
        pending = np.flatnonzero(self._links[group] != ~self._leaf)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank: the number of strictly smaller strings in its group."""
        levels = [np.flatnonzero(self._links[: self._roots] >= 0)]
        while len(levels[-1]):
            left = self._left_slots(levels[-1])
            child_slots = np.concatenate([left, left + 1])
            levels.append(child_slots[self._links[child_slots] >= 0])
        leaf_slots = np.flatnonzero(self._links < 0)
        slot_by_leaf = np.empty(len(self._leaf), np.int64)
        slot_by_leaf[~self._links[leaf_slots]] = leaf_slots
        slots = slot_by_leaf[self._leaf]
        sizes = np.bincount(slots, minlength=len(self._links))
        for level in reversed(levels):
            left = self._left_slots(level)
            sizes[level] = sizes[left] + sizes[left + 1]
        rank_offsets = np.zeros_like(sizes)
        for level in levels:
            left = self._left_slots(level)
            rank_offsets[left], rank_offsets[left + 1] = (
                rank_offsets[level],
                rank_offsets[level] + sizes[left],
            )
        return rank_offsets[slots]

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Map duplicates to existing leaves, insert at most one string per slot, and return the remaining indices."""
        leaf = ~self._links[
            self._descend(pending, np.full(len(pending), 8 * self._strings.shape[1]))
        ]
        differences = self._strings[pending] ^ self._strings[leaf]
        differs = differences.any(axis=1)
        self._leaf[pending[~differs]] = leaf[~differs]
        pending = pending[differs]
        split_bit = np.unpackbits(differences[differs], axis=1).argmax(axis=1)
        slots, selected = np.unique(
            self._descend(pending, split_bit), return_index=True
        )
        new, old = ~pending[selected], self._links[slots]
        children = np.where(
            self._bit_of(pending[selected], split_bit[selected]), [old, new], [new, old]
        )
        self._links[slots] = len(self._bits) + np.arange(len(slots))
        self._links, self._bits = np.append(self._links, children.T), np.append(
            self._bits, split_bit[selected]
        )
        return np.delete(pending, selected)

    def _descend(self, string_idx: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the slot where each string reaches a leaf or a node that tests a bit at or after ``stop_bit``."""
        slots = self._group[string_idx]
        active = np.arange(len(string_idx))
        while len(active := active[self._links[slots[active]] >= 0]):
            bit = self._bits[self._links[slots[active]]]
            should_descend = bit < stop_bit[active]
            active = active[should_descend]
            slots[active] = self._left_slots(slots[active]) + self._bit_of(
                string_idx[active], bit[should_descend]
            )
        return slots

    def _left_slots(self, slots: np.ndarray) -> np.ndarray:
        return self._roots + 2 * self._links[slots]

    def _bit_of(self, string_idx: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return self._strings[string_idx, bit >> 3] >> (7 - (bit & 7)) & 1
