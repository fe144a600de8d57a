"""Suffix sorting by grouping, in linear time and without recursion.

Every suffix starts with a longest Lyndon word. Suffixes with the same one form
a group, and groups follow each other in the order of these words; inside a
group, order depends only on what follows the word. So groups are built first:
from the highest to the lowest, each group extends the nearest unfinished suffix
to the left of each of its members, found by pointers that skip finished ones.
Then one pass over the suffixes in ascending order fills all groups.
"""

from __future__ import annotations

from itertools import accumulate


def suffix_array(text: list[int]) -> list[int]:
    """Start positions of all suffixes of ``text``, in ascending order."""
    n = len(text) + 1
    values = sorted(set(text))
    names = {v: i + 1 for i, v in enumerate(values)}
    group = [names[v] for v in text]
    group.append(0)  # the end, smaller than everything
    members: list[list[int]] = [[] for _ in range(len(values) + 1)]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(members)
    lower = list(range(-1, len(values)))
    higher = [*range(1, len(values) + 1), -1]

    size = [len(m) for m in members]
    done = bytearray(n)
    left = list(range(-1, n - 1))

    def unfinished(i: int) -> int:
        """The nearest unfinished suffix to the left; shortens the pointers it follows."""
        j = left[i]
        if j >= 0 and done[j]:
            while j >= 0 and done[j]:
                j = left[j]
            while left[i] != j:
                left[i], i = j, left[i]
        return j

    order = []
    current = len(values)
    while current > 0:
        if size[current] == 1:
            i = next(i for i in members[current] if group[i] == current)
            members[current] = [i]
            order.append(current)
            done[i] = 1
            j = unfinished(i)
            if j >= 0 and size[group[j]] == 1:
                # A group that moves as a whole keeps its place and number.
                length[group[j]] += length[current]
                current = lower[current]
                continue
            moved = {(group[j], 1): [j]} if j >= 0 else {}
        else:
            members[current] = own = [i for i in members[current] if group[i] == current]
            order.append(current)
            for i in own:
                done[i] = 1
            # How often the group's word follows each unfinished suffix.
            follows: dict[int, int] = {}
            for i in own:
                j = unfinished(i)
                if j >= 0:
                    follows[j] = follows.get(j, 0) + 1
            moved = {}
            for j, times in follows.items():
                moved.setdefault((group[j], times), []).append(j)
        # More repetitions are higher; all are higher than what stays behind.
        for g, times in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            those = moved[g, times]
            if len(those) == size[g]:
                length[g] += times * length[current]
                continue
            new, above = len(members), higher[g]
            members.append(those)
            size.append(len(those))
            size[g] -= len(those)
            length.append(length[g] + times * length[current])
            lower.append(g)
            higher.append(above)
            higher[g] = new
            if above >= 0:
                lower[above] = new
            for j in those:
                group[j] = new
        current = lower[current]

    order.append(0)
    order.reverse()
    slot = [0] * len(members)
    for g, at in zip(order, accumulate((len(members[g]) for g in order), initial=0)):
        slot[g] = at
    # Suffixes by the position at which their Lyndon word ends.
    head, following = [-1] * (n + 1), [-1] * n
    for i in range(n - 1):
        end = i + length[group[i]]
        following[i] = head[end]
        head[end] = i
    found = [0] * n
    found[0] = n - 1
    for at in range(n):
        i = head[found[at]]
        while i >= 0:
            g = group[i]
            found[slot[g]] = i
            slot[g] += 1
            i = following[i]
    return found[1:]
