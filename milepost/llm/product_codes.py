"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product meets a threshold.
The space is randomly rotated, and each code splits the axes into blocks of a few hundred random
codewords each. A code's directions are all combinations of one codeword per block. There are billions,
but those a vector passes can be enumerated from its few hundred inner products with the codewords.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CODES = 32
# Vectors are zero-padded to a multiple of this width, at which the caps are small enough to list-decode.
WIDTH_STEP = 64

_DIRECTIONS_PER_VECTOR = 512
_MAX_BITS_PER_BLOCK = 9
_CALIBRATION_PAIRS = 4096

# One (axes, codewords) tuple per block, with the codewords stored as matrix columns.
Code = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CodeShape:
    """Parameters needed to rebuild identical codes on the driver or any executor."""

    width: int
    blocks: int
    words: int
    seed: int

    @classmethod
    def for_vectors(cls, num_vectors: int, width: int, seed: int) -> CodeShape:
        """Scale the number of directions with ``num_vectors`` so that unrelated vectors rarely collide in a filter."""
        bits = max((num_vectors * _DIRECTIONS_PER_VECTOR // CODES).bit_length(), 14)
        num_blocks = math.ceil(bits / _MAX_BITS_PER_BLOCK)
        return cls(width, num_blocks, 2 ** math.ceil(bits / num_blocks), seed)


class ProductCodes:
    """An ensemble of independent codes, since a vector may be far from every direction of a single code.

    With few codes, such vectors force a low threshold, and all other vectors pass more filters than necessary.
    """

    def __init__(self, shape: CodeShape) -> None:
        self._shape = shape
        self._random = np.random.default_rng([shape.seed, shape.width])
        self._rotation = np.linalg.qr(
            self._random.standard_normal((shape.width, shape.width))
        )[0].astype(np.float32)
        self._codes = [self._draw_code() for _ in range(CODES)]

    def threshold_for(self, cosine: float, recall: float) -> float:
        """Estimate the threshold at which a ``recall`` fraction of pairs with this cosine similarity share a filter.

        It is calibrated on random pairs. Because the codes are randomly rotated, it holds for any data.
        """
        left, orthogonal = self._random.standard_normal(
            (2, _CALIBRATION_PAIRS, self._shape.width)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
        )
        left, right = self._turned(left), self._turned(
            cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        )
        pair_scores = np.full(len(left), -np.inf)
        for code in self._codes:
            scores = np.stack([self._scores(left, code), self._scores(right, code)])
            best_idx = scores.sum(axis=0, keepdims=True).argmax(axis=-1, keepdims=True)
            pair_scores = np.maximum(
                pair_scores,
                np.take_along_axis(scores, best_idx, -1).sum(axis=(2, 3)).min(axis=0),
            )
        return float(np.quantile(pair_scores, 1 - recall))

    def list_decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted parallel arrays of row indices and filter ids for every filter each unit vector passes.

        Directions are extended block by block and pruned once the best codewords of the remaining blocks
        cannot reach the threshold, so the cost scales with the output size.
        """
        matches, rotated = [], self._turned(vectors)
        for code_idx, code in enumerate(self._codes):
            scores = self._scores(rotated, code)
            max_scores = scores.max(axis=2)
            rows = np.flatnonzero(max_scores.sum(axis=1) >= threshold)
            filters = np.full(len(rows), code_idx)
            slack = max_scores[rows].sum(axis=1) - threshold
            for block in range(self._shape.blocks):
                next_slack = (
                    scores[rows, block] + (slack - max_scores[rows, block])[:, None]
                )
                prefix, codeword = np.nonzero(next_slack >= 0)
                rows = rows[prefix]
                filters = filters[prefix] * self._shape.words + codeword
                slack = next_slack[prefix, codeword]
            matches.append((rows, filters))
        rows, filters = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        return rows[order], filters[order]

    def direction(self, filter_id: int) -> np.ndarray:
        code_idx, *codeword_ids = np.unravel_index(
            filter_id, [CODES] + [self._shape.words] * self._shape.blocks
        )
        return sum(
            self._rotation[:, axes] @ codewords[:, i]
            for (axes, codewords), i in zip(self._codes[code_idx], codeword_ids)
        )

    def _draw_code(self) -> Code:
        shape, code = self._shape, []
        for axes in np.array_split(self._random.permutation(shape.width), shape.blocks):
            codewords = normalize_rows(
                self._random.standard_normal((shape.words, len(axes)))
            ) / math.sqrt(shape.blocks)
            code.append((axes, codewords.T.astype(np.float32)))
        return code

    def _turned(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype(np.float32) @ self._rotation[: vectors.shape[1]]

    @staticmethod
    def _scores(rotated: np.ndarray, code: Code) -> np.ndarray:
        return np.stack(
            [rotated[:, axes] @ codewords for axes, codewords in code], axis=1
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its maximum absolute value to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
