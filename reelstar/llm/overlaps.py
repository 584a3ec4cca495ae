"""Exact Jaccard similarity checks among a few hundred sets, pruning most pairs by their rarest members.

Each set is sorted by ascending member frequency. The overlap of two sets is bounded by the shorter of their suffixes
starting at the first common member, which must lie in a short prefix of both. These are the prefix and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Neither has false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class RankedSets:
    """Non-empty sets of hashes, with each hash replaced by its rank in ascending order of frequency across the sets."""

    def __init__(self, sets: Sequence[np.ndarray], threshold_percent: int):
        hashes, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        ranks = np.empty(len(frequencies), np.int32)
        ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies))
        self._percent = threshold_percent
        self._sizes = np.array(list(map(len, sets)))
        self._members = [
            np.sort(ranks[hashes.searchsorted(set_hashes)]) for set_hashes in sets
        ]
        # Any match must contain at least ``threshold_percent`` of the set. Hashes unique to one set cannot match.
        n_singletons = np.count_nonzero(frequencies == 1)
        prefixes = (
            members[: len(members) * (100 - threshold_percent) // 100 + 1]
            for members in self._members
        )
        self._prefixes = [prefix[prefix >= n_singletons] for prefix in prefixes]
        self._places = [
            members.searchsorted(prefix)
            for members, prefix in zip(self._members, self._prefixes)
        ]
        # Length of the suffix starting at each member of the current query set, or 0 for non-members.
        self._left = np.zeros(len(frequencies), np.int32)

    def alike(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` (one or more other set indices) whose similarity to ``query`` meets the threshold."""
        query_members = self._members[query]
        self._left[query_members] = np.arange(len(query_members), 0, -1)
        candidates = candidates[
            self._suffices(self._most_shared(candidates), query, candidates)
        ]
        if len(candidates):
            candidates = candidates[
                self._suffices(self._shared(candidates), query, candidates)
            ]
        self._left[query_members] = 0
        return candidates

    def _most_shared(self, candidates: np.ndarray) -> np.ndarray:
        candidate_indices, members = _gather_lists(self._prefixes, candidates)
        suffix_lengths = (
            self._sizes[candidates][candidate_indices]
            - _gather_lists(self._places, candidates)[1]
        )
        upper_bounds = np.zeros(len(candidates), np.int64)
        np.maximum.at(
            upper_bounds,
            candidate_indices,
            np.minimum(self._left[members], suffix_lengths),
        )
        return upper_bounds

    def _shared(self, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each candidate with the current query set."""
        candidate_indices, members = _gather_lists(self._members, candidates)
        return np.bincount(
            candidate_indices[self._left[members] > 0], minlength=len(candidates)
        )

    def _suffices(
        self, overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[query] + self._sizes[candidates] - overlap
        )


def _gather_lists(
    lists: list[np.ndarray], indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the selected lists into two arrays: the position of each value's list in ``indices``, and the values."""
    selected = [lists[index] for index in indices.tolist()]
    return np.repeat(
        np.arange(len(selected)), list(map(len, selected))
    ), np.concatenate(selected)
