"""T-occurrence search over one block's posting lists, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Probe-to-merge cost ratio measured in the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._n_sets = len(sets)
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
        self._postings = np.sort(list_ids * len(sets) + set_ids)
        self._starts = np.searchsorted(
            self._postings, np.arange(len(self._elements) + 1) * len(sets)
        )
        self._holders = (self._postings % len(sets)).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of sets sharing at least `min_overlap` (>= 1) elements with the query.

        A set that appears in `min_overlap` lists must appear in at least `min_overlap - n_long` short ones,
        so only the short lists are merged, and the long lists are probed for the resulting candidates.
        """
        positions = np.searchsorted(self._elements, query)
        list_ids = positions[self._elements.take(positions, mode="clip") == query]
        matches = []
        if len(list_ids) >= min_overlap:
            lengths = self._starts[list_ids + 1] - self._starts[list_ids]
            n_long = min(
                min_overlap - 1,
                int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            )
            short_ids, long_ids = np.split(
                list_ids[np.argsort(lengths, kind="stable")], [len(list_ids) - n_long]
            )
            spans = zip(
                self._starts[short_ids].tolist(), self._starts[short_ids + 1].tolist()
            )
            long_base_keys = np.sort(long_ids) * self._n_sets
            for set_id, count in merge_skip(self._holders, spans, min_overlap - n_long):
                probes = long_base_keys + set_id
                hits = (
                    self._postings.take(
                        np.searchsorted(self._postings, probes), mode="clip"
                    )
                    == probes
                )
                if (overlap := count + np.count_nonzero(hits)) >= min_overlap:
                    matches.append((set_id, overlap))
        return tuple(np.array(matches, np.int64).reshape(-1, 2).T)


def merge_skip(
    values: Sequence[int], spans: Iterable[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value in at least `min_count` of the sorted, non-empty spans of `values`."""
    heap = [(values[start], start, stop) for start, stop in spans]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # No value below the head of the `min_count`-th list can appear in enough lists.
            popped.extend(heappop(heap) for _ in range(min_count - 1 - len(popped)))
            target = heap[0][0]
        for _, pos, stop in popped:
            if (pos := bisect_left(values, target, pos, stop)) < stop:
                heappush(heap, (values[pos], pos, stop))
