"""Sorting suffixes by comparing hashes.

The common extension of two suffixes is found by binary search over prefix
polynomial hashes, so one comparison takes logarithmically many steps however
much text the suffixes share. A stable merge sort over such comparisons runs on
all groups of suffixes at once, one numpy step at a time.
"""

from __future__ import annotations

import numpy as np

from cbcflow.llm.spans import prefix_hashes, span_hashes


class HashedText:
    """A byte buffer with its prefix hashes."""

    def __init__(self, buf: np.ndarray):
        self.buf, self.prefix = buf, prefix_hashes(buf)

    def common(self, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
        """Length of the common extension of suffixes a[i] and b[i], up to `limit`."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), limit)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            equal = span_hashes(self.prefix, a, a + middle) == span_hashes(self.prefix, b, b + middle)
            low = np.where(open_ & equal, middle, low)
            high = np.where(open_ & ~equal, middle - 1, high)
        return low

    def after(self, a: np.ndarray, b: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether suffix a[i] sorts after b[i], and whether they agree over `limit` bytes."""
        same = self.common(a, b, limit)
        equal = same >= limit
        at = np.minimum(same, limit - 1)
        return ~equal & (self.buf[a + at] > self.buf[b + at]), equal


def sort_suffixes(text: HashedText, starts: np.ndarray, groups: np.ndarray, limit: int) -> np.ndarray:
    """The order that sorts suffixes by their first `limit` bytes inside each group.

    `groups` is non-decreasing and stays in place; equal suffixes keep their
    order. All suffixes have at least `limit` bytes.
    """
    order = np.arange(len(starts))
    first = np.searchsorted(groups, groups, side="left")
    size = np.searchsorted(groups, groups, side="right") - first
    run = 1
    while len(size) and run < size.max():
        # Each element finds its rank in the neighbouring run of its group by binary search.
        moving = np.flatnonzero(size > run)
        place = moving - first[moving]
        own = place // run
        left = own % 2 == 0
        other = first[moving] + np.where(left, own + 1, own - 1) * run
        end = np.minimum(other + run, first[moving] + size[moving])
        low, high = np.minimum(other, end), end
        base = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            mine, theirs = starts[order[moving[open_]]], starts[order[middle]]
            later, equal = text.after(mine, theirs, limit)
            later |= equal & ~left[open_]  # a right run goes behind its equals on the left
            low[open_] = np.where(later, middle + 1, low[open_])
            high[open_] = np.where(later, high[open_], middle)
        target = first[moving] + (own - own % 2) * run + place % run + (low - base)
        merged = order.copy()
        merged[target] = order[moving]
        order = merged
        run *= 2
    return order


def repeated_before(text: HashedText, starts: np.ndarray, groups: np.ndarray, limit: int) -> np.ndarray:
    """Whether each suffix's first `limit` bytes stand at an earlier place in its group.

    Neighbours in sorted order that agree by hash are compared byte by byte.
    """
    order = sort_suffixes(text, starts, groups, limit)
    a, b = starts[order[:-1]], starts[order[1:]]
    equal = (groups[:-1] == groups[1:]) & (span_hashes(text.prefix, a, a + limit) == span_hashes(text.prefix, b, b + limit))
    found = np.flatnonzero(equal)
    for part in np.array_split(found, len(found) // 50_000 + 1):
        bytes_ = np.arange(limit)
        equal[part] = (text.buf[a[part, None] + bytes_] == text.buf[b[part, None] + bytes_]).all(axis=1)
    out = np.zeros(len(starts), bool)
    out[order[1:]] = equal
    return out
