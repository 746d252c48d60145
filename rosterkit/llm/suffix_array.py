"""Suffix arrays by linear grouping.

Suffixes are first grouped by the longest Lyndon word they begin with. Groups
are handled from the highest to the lowest: every member points to the nearest
suffix before it that lies in a lower group, and the suffixes pointed to grow
by the member's word, which splits their groups. The groups are then in order,
and one pass from the smallest suffix up puts each suffix behind its group's
earlier ones. Nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence


def _grouped(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """First place of each suffix's group, and its nearest lower suffix before it."""
    n = len(text)
    members: dict[int, list[int]] = {}
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(i)
    group, before = [0] * n, [-1] * n
    size, start_of_end, total = {}, {}, 0
    for symbol in sorted(by_symbol):
        found = by_symbol[symbol]
        members[total], size[total], start_of_end[total + len(found)] = found, len(found), total
        for i in found:
            group[i] = total
        total += len(found)

    end = n
    while end:
        now = start_of_end[end]
        pointed: dict[int, int] = {}
        for i in sorted(i for i in members.pop(now) if group[i] == now):
            lower = i - 1
            while lower >= 0 and group[lower] >= now:
                lower = before[lower]
            before[i] = lower
            if lower >= 0:
                pointed[lower] = pointed.get(lower, 0) + 1
        split: dict[int, list[tuple[int, int]]] = {}
        for i, times in pointed.items():
            split.setdefault(group[i], []).append((times, i))
        for old, moved in split.items():
            # The more often the word follows, the higher the suffix.
            moved.sort(reverse=True)
            stop, k = old + size[old], 0
            while k < len(moved):
                times, same = moved[k][0], []
                while k < len(moved) and moved[k][0] == times:
                    same.append(moved[k][1])
                    k += 1
                start = stop - len(same)
                size[old] -= len(same)
                if start == old:
                    # All of the group moved, so what is left takes its place.
                    members[old], size[old] = same, len(same)
                else:
                    members[start], size[start] = same, len(same)
                    for i in same:
                        group[i] = start
                start_of_end[stop] = start
                stop = start
            if size[old] and stop > old:
                start_of_end[stop] = old
        end = now
    return group, before


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of a sequence in ascending order."""
    group, before = _grouped(text)
    n = len(text)
    order, free, placed = [0] * n, {}, [False] * n
    at, suffix = -1, n
    while True:
        # Suffixes whose word ends where this one starts come next in their groups.
        i = suffix - 1
        while i >= 0 and not placed[i]:
            slot = free.get(group[i], group[i])
            order[slot], free[group[i]], placed[i] = i, slot + 1, True
            i = before[i]
        at += 1
        if at == n:
            return order
        suffix = order[at]
