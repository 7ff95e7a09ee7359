"""Union and difference of sorted posting lists using galloping search (Bentley and Yao, 1976; Demaine et al., 2000).

Instead of scanning linearly, each cursor doubles its stride until it would pass its target, then binary searches.
Merging lists of m and n ids takes about m log(n / m) comparisons. The search is vectorized across cursors.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from idweave.llm.batches import segment_ids

# Every Nth target is located first, and its position is the starting point for the targets that follow it.
_PROBE_STRIDE = 16


class PostingLists(NamedTuple):
    """One strictly increasing posting list per id range: list r is ``ids[bounds[r] : bounds[r + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "PostingLists":
        """Build posting lists from an Arrow list array with no nulls."""
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), bounds - bounds[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each range's list."""
        return np.diff(self.bounds)

    def only(self, mask: np.ndarray) -> "PostingLists":
        """Filter the posting lists by a boolean mask over ``ids``."""
        return PostingLists(self.ids[mask], np.append(0, np.cumsum(mask))[self.bounds])


def union(lists: Sequence[PostingLists]) -> PostingLists:
    """Return the per-range union of ``lists``, merging the shortest first using galloping search."""

    def merge(left: PostingLists, right: PostingLists) -> PostingLists:
        shorter, longer = sorted((left, right), key=lambda postings: len(postings.ids))
        positions, found = _seek(shorter, longer)
        missing = shorter.only(~found)
        return PostingLists(
            np.insert(longer.ids, positions[~found], missing.ids),
            longer.bounds + missing.bounds,
        )

    return reduce(merge, sorted(lists, key=lambda postings: len(postings.ids)))


def difference(lists: PostingLists, excluded: PostingLists) -> PostingLists:
    """Return the ids in ``lists`` that are not in the same range of ``excluded``."""
    return lists.only(~is_in(lists, excluded))


def is_in(lists: PostingLists, others: PostingLists) -> np.ndarray:
    """Return a boolean mask of the ids in ``lists`` that appear in the same range of ``others``."""
    return _seek(lists, others)[1]


def _seek(
    targets: PostingLists, postings: PostingLists
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion index in ``postings.ids``, within its own range, and whether it was found."""
    range_ids = segment_ids(targets.bounds)
    ends = postings.bounds[range_ids + 1]
    # Append a sentinel, since a cursor can stop one position past the end of the last list.
    ids = np.append(postings.ids, 0)
    positions = _gallop(ids, targets.ids, postings.bounds[range_ids], ends)
    return positions, (positions < ends) & (ids[positions] == targets.ids)


def _gallop(
    ids: np.ndarray, targets: np.ndarray, cursors: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Advance each cursor to the first id >= its target, or to the end of its list if there is none."""
    if len(targets) > _PROBE_STRIDE:
        probe_positions = _gallop(
            ids, *(values[::_PROBE_STRIDE] for values in (targets, cursors, ends))
        )
        cursors = np.maximum(
            cursors, np.repeat(probe_positions, _PROBE_STRIDE)[: len(targets)]
        )

    def can_advance(stride: int) -> np.ndarray:
        last = cursors + (stride - 1)
        return (last < ends) & (ids.take(last, mode="clip") < targets)

    stride = 1
    while (advance_mask := can_advance(stride)).any():
        cursors, stride = cursors + stride * advance_mask, stride * 2
    while stride := stride // 2:
        cursors = cursors + stride * can_advance(stride)
    return cursors
