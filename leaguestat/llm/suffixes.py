"""Suffix order of a byte string by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data`` in ascending order, in about linear time.

    Suffixes first share a group when they begin with the same byte.  Groups
    are then visited from the highest down.  Each member points back to the
    nearest suffix of a lower group; suffixes pointed at equally often by one
    group move up together, out of their old group, as their Lyndon prefixes
    have just grown by the same pieces.  With the groups final, one pass from
    the smallest suffix up puts every suffix in its place, following the same
    pointers.  No smaller string is ever built and sorted in between.
    """
    size = len(data) + 1  # an end mark, smaller than any byte
    letters = np.append(data.astype(np.int64) + 1, 0)
    by_letter = np.argsort(letters, kind="stable")
    at = np.empty(size, np.int64)
    at[by_letter] = np.arange(size)
    slots, at = by_letter.tolist(), at.tolist()
    starts = np.searchsorted(letters[by_letter], letters)
    members = dict(zip(*(x.tolist() for x in np.unique(starts, return_counts=True))))
    starts = starts.tolist()
    back = [-1] * size
    end = size
    while end:
        group = starts[slots[end - 1]]
        if group == end - 1:  # alone: at most one suffix moves up, also alone
            suffix = slots[group]
            before = suffix - 1
            while before >= 0 and starts[before] > group:
                before = back[before]
            back[suffix] = before
            old = starts[before] if before >= 0 else 0
            if before >= 0 and members[old] > 1:
                members[old] -= 1
                last = old + members[old]
                here, other = at[before], slots[last]
                slots[here], slots[last], at[other], at[before] = other, before, here, last
                starts[before], members[last] = last, 1
            end = group
            continue
        pointed = defaultdict(int)
        for suffix in sorted(slots[group:end]):
            before = suffix - 1
            while before >= 0 and starts[before] >= group:
                same = starts[before] == group
                before = back[before]
                if same:
                    break
            back[suffix] = before
            if before >= 0:
                pointed[before] += 1
        by_count = defaultdict(list)
        for suffix, count in pointed.items():
            by_count[count].append(suffix)
        for count in sorted(by_count, reverse=True):
            moved = defaultdict(list)
            for suffix in by_count[count]:
                old = starts[suffix]
                moved[old].append(suffix)
                last = old + members[old] - len(moved[old])
                here, other = at[suffix], slots[last]
                slots[here], slots[last], at[other], at[suffix] = other, suffix, here, last
            for old, rising in moved.items():
                members[old] -= len(rising)
                new = old + members[old]
                members[new] = len(rising)
                for suffix in rising:
                    starts[suffix] = new
        end = group
    order, placed = [-1] * size, [False] * size
    free = list(range(size))
    order[0] = size - 1
    placed[size - 1] = True
    for rank in range(size):
        suffix = order[rank] - 1
        while suffix >= 0 and not placed[suffix]:
            group = starts[suffix]
            order[free[group]] = suffix
            free[group] += 1
            placed[suffix] = True
            suffix = back[suffix]
    return np.array(order[1:], np.int64)
