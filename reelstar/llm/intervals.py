"""Coalesce two segmentations of the same byte range into groups, and find the overlapping intervals."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class CoalescedIntervals(NamedTuple):
    """The 0-based group id of each interval in A and B, and the indices of each overlapping pair, in offset order."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def coalesce(a_bounds: np.ndarray, b_bounds: np.ndarray) -> CoalescedIntervals:
    """Align the intervals defined by two strictly ascending offset arrays with the same first and last value.

    All intervals are sorted by start. A new group begins where a start reaches the running maximum of the previous
    ends. Intervals on the same side are disjoint, so within a group each later interval overlaps exactly one
    earlier interval: the one that ends at that maximum.
    """
    n_a = len(a_bounds) - 1
    starts = np.concatenate([a_bounds[:-1], b_bounds[:-1]])
    ends = np.concatenate([a_bounds[1:], b_bounds[1:]])
    indices = np.arange(len(starts), dtype=np.int32)
    order = np.lexsort((indices >= n_a, starts))
    starts, ends = starts[order], ends[order]
    prev_max_end = np.maximum.accumulate(np.concatenate([a_bounds[:1], ends]))[:-1]
    is_group_start = starts >= prev_max_end

    groups = np.empty_like(indices)
    groups[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    max_end_indices = np.maximum.accumulate(indices * (ends > prev_max_end))
    overlap_indices = np.flatnonzero(~is_group_start)
    later = order[overlap_indices]
    earlier = order[max_end_indices[overlap_indices - 1]]
    return CoalescedIntervals(
        groups[:n_a],
        groups[n_a:],
        np.minimum(later, earlier),
        np.maximum(later, earlier) - n_a,
    )
