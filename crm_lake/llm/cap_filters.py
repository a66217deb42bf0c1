"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction that matches unit vectors whose inner product with it is at least the cap height.
A code's directions are all concatenations of one codeword from each of four random subcodes, after a random
rotation. A code thus has n_words**4 filters, but finding a vector's matches takes only 4 * n_words inner products.
"""

import math
from dataclasses import dataclass

import numpy as np

from crm_lake.llm.arrays import lengths_to_offsets, parent_indices

_PARTS = 4
# Shorter vectors are zero-padded: in low dimensions, caps would be narrower than the target angle.
_MIN_DIMENSIONS = 64
_FILTERS_PER_VECTOR = 3
_TRIAL_PAIRS = 2000
_MAX_SCORES_PER_BATCH = 1 << 20


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


@dataclass(frozen=True)
class ProductCode:
    """A random product code: a `rotation` matrix and `subcodes` indexed by (part, codeword, coordinate)."""

    rotation: np.ndarray
    subcodes: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, dimensions: int, n_words: int
    ) -> "ProductCode":
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        subcodes = l2_normalize(
            rng.standard_normal((_PARTS, n_words, dimensions // _PARTS))
        ) / math.sqrt(_PARTS)
        return cls(rotation.astype(np.float32), subcodes.astype(np.float32))

    def list_decode(
        self, unit_vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter id) pairs whose inner product is at least `height`.

        A codeword prefix is pruned if even the best codewords of the remaining parts cannot reach
        the height, so every surviving prefix yields at least one filter.
        """
        n_words = self.subcodes.shape[1]
        subvectors = (
            (unit_vectors @ self.rotation)
            .reshape(len(unit_vectors), _PARTS, -1)
            .transpose(1, 0, 2)
        )
        scores = subvectors @ self.subcodes.transpose(0, 2, 1)
        max_scores = scores.max(axis=2)
        matched_rows = np.flatnonzero(max_scores.sum(axis=0) >= height)
        rows = np.arange(len(matched_rows))
        sums = np.zeros(len(rows))
        filter_ids = np.zeros(len(rows), np.int64)
        for part in range(_PARTS):
            order = np.argsort(-scores[part, matched_rows], axis=1)
            sorted_scores = np.take_along_axis(
                scores[part, matched_rows], order, axis=1
            )
            required_scores = (
                height - sums - max_scores[part + 1 :, matched_rows].sum(axis=0)[rows]
            )
            # Scores are in [-1, 1], so offsetting rows by 8 gives one sorted array for a single binary search.
            search_keys = (
                8.0 * np.arange(len(matched_rows))[:, None] - sorted_scores
            ).ravel()
            offsets = lengths_to_offsets(
                np.searchsorted(search_keys, 8.0 * rows - required_scores, "right")
                - rows * n_words
            )
            parent = parent_indices(offsets)
            rows = rows[parent]
            rank = np.arange(len(parent)) - offsets[parent]
            sums = sums[parent] + sorted_scores[rows, rank]
            filter_ids = filter_ids[parent] * n_words + order[rows, rank]
        return matched_rows[rows], filter_ids


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes that share a cap height."""

    codes: tuple[ProductCode, ...]
    height: float

    @classmethod
    def tuned(
        cls, dimensions: int, n_filters: int, threshold: float, recall: float, seed: int
    ) -> "CapFilters":
        """Build enough codes of `n_filters` each that a pair at `threshold` shares a filter with probability `recall`.

        The rotation makes the collision probability depend only on the angle, so it is estimated from random pairs.
        """
        rng = np.random.default_rng(seed)
        dimensions = _PARTS * math.ceil(max(dimensions, _MIN_DIMENSIONS) / _PARTS)
        n_words = max(2, math.ceil(n_filters ** (1 / _PARTS)))
        height = _cap_height(dimensions, _FILTERS_PER_VECTOR / n_words**_PARTS)
        trial = cls((ProductCode.draw(rng, dimensions, n_words),), height)
        left_matches, right_matches = (
            set(zip(*trial.passed(side)))
            for side in _sample_pairs_at_cosine(rng, dimensions, threshold)
        )
        collision_prob = (len({row for row, _ in left_matches & right_matches}) + 1) / (
            _TRIAL_PAIRS + 2
        )
        n_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        return cls(
            tuple(ProductCode.draw(rng, dimensions, n_words) for _ in range(n_codes)),
            height,
        )

    @property
    def dimensions(self) -> int:
        return len(self.codes[0].rotation)

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching (row, filter id) pairs. Filter ids are unique across codes."""
        batch_size = max(
            1, _MAX_SCORES_PER_BATCH // (_PARTS * self.codes[0].subcodes.shape[1])
        )
        matches = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(unit_vectors), batch_size):
            for code_idx, code in enumerate(self.codes):
                rows, filter_ids = code.list_decode(
                    unit_vectors[start : start + batch_size], self.height
                )
                matches.append(
                    np.stack([start + rows, filter_ids * len(self.codes) + code_idx])
                )
        return tuple(np.concatenate(matches, axis=1))


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the height of the cap that covers `area_fraction` of the sphere."""
    heights = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(area, area_fraction * area[-1])])


def _sample_pairs_at_cosine(
    rng: np.random.Generator, dimensions: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    base, other = l2_normalize(rng.standard_normal((2, _TRIAL_PAIRS, dimensions)))
    orthogonal = l2_normalize(other - base * (base * other).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
