"""Suffix arrays by linear grouping.

All suffixes are grouped by their first symbol. Groups are taken in descending order; each suffix
of a group points to the nearest earlier one in a smaller group, and suffixes so pointed to move to
new groups right after their own, those with more pointers further back. In the end a group holds
the suffixes with one Lyndon prefix. One pass over the array then gives the order in each group,
following the same pointers, without renaming and recursion.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """The starts of all suffixes in ascending order; a suffix that begins another comes first."""
    n = len(symbols)
    sizes = Counter(symbols)
    first, at = {}, 0
    for symbol in sorted(sizes):
        first[symbol] = at
        at += sizes[symbol]
    group = [first[s] for s in symbols]  # a group is known by its first place in the array
    members: dict[int, set[int]] = defaultdict(set)
    for i, g in enumerate(group):
        members[g].add(i)
    starts = {g + len(m) - 1: g for g, m in members.items()}  # by last place
    smaller = [-1] * n

    def move(old: int, moved: list[int]) -> None:
        """Put members of a group into a new one right after it."""
        left = members[old]
        if len(moved) == len(left):
            return  # the whole group moves right after itself
        last = old + len(left) - 1
        new = last - len(moved) + 1
        left.difference_update(moved)
        members[new] = set(moved)
        for j in moved:
            group[j] = new
        starts[last], starts[new - 1] = new, old

    end = n - 1
    while end >= 0:
        g = starts[end]
        pointed = []
        for i in sorted(members[g]) if g < end else members[g]:
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed.append(j)
        if len(pointed) == 1:
            move(group[pointed[0]], pointed)
        elif pointed:
            by_count: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
            for j, count in Counter(pointed).items():
                by_count[count][group[j]].append(j)
            for count in sorted(by_count, reverse=True):
                for old, moved in by_count[count].items():
                    move(old, moved)
        end = g - 1

    order = [-1] * n
    placed = [False] * n
    free = {g: g for g in members}

    def emit(j: int) -> None:
        while j >= 0 and not placed[j]:
            placed[j] = True
            order[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]

    emit(n - 1)
    for k in range(n):
        emit(order[k] - 1)
    return order
