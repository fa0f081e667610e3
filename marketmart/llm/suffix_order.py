"""Linear-time suffix sorting by Lyndon prefixes.

A suffix's Lyndon prefix is the longest prefix that is smaller than all its own suffixes.
Suffixes are first gathered into groups of equal Lyndon prefixes.  That works from the highest group
down: each suffix of a group points to the nearest suffix before it that no higher group
holds, whose Lyndon prefix thereby grows, and which moves to a new group just above its own.
Then one pass over the growing result puts the suffixes of each group in order, without
naming or sorting anything again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_order(symbols: Sequence[int]) -> list[int]:
    """The begins of all suffixes in lexicographic order; a suffix comes before those it begins."""
    size = len(symbols)
    by_symbol: dict[int, list[int]] = defaultdict(list)
    for at, symbol in enumerate(symbols):
        by_symbol[symbol].append(at)
    names = sorted(by_symbol)
    members = [by_symbol[x] for x in names]
    group = [0] * size
    for number, each in enumerate(members):
        for at in each:
            group[at] = number
    below = list(range(-1, len(names) - 1))
    above = [*range(1, len(names)), -1]

    smaller = [-1] * size  # the nearest smaller suffix before each
    done = bytearray(size)
    current = len(names) - 1
    while current >= 0:
        own = members[current] = [at for at in members[current] if group[at] == current]
        for at in own:
            done[at] = 1
        pointed: list[list[int]] = []  # each target with the number of its pointers
        last = -1
        for at in own:
            target = at - 1
            while target >= 0 and done[target]:
                target = smaller[target]
            smaller[at] = target
            if target >= 0:
                if target == last:
                    pointed[-1][1] += 1
                else:
                    pointed.append([target, 1])
                    last = target
        moving: dict[tuple[int, int], list[int]] = {}
        for target, pointers in pointed:
            moving.setdefault((-pointers, group[target]), []).append(target)
        for pointers, old in sorted(moving) if len(moving) > 1 else moving:
            new, over = len(members), above[old]
            for target in (targets := moving[pointers, old]):
                group[target] = new
            members.append(targets)
            below.append(old)
            above.append(over)
            above[old] = new
            if over >= 0:
                below[over] = new
        current = below[current]

    free = [0] * len(members)  # the next free place of each group
    place = current = 0  # new groups stand above old ones, so the first stays lowest
    while current >= 0 and size:
        free[current] = place
        place += len(members[current])
        current = above[current]
    order = [-1] * size
    placed = bytearray(size)
    for rank in range(-1, size):
        at = (order[rank] if rank >= 0 else size) - 1
        while at >= 0 and not placed[at]:
            placed[at] = 1
            mine = group[at]
            order[free[mine]] = at
            free[mine] += 1
            at = smaller[at]
    return order
