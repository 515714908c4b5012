"""Lyndon words of a sequence, by the grouping phase of a suffix sorter.

A Lyndon word is smaller than each of its own proper suffixes.  Baier's suffix
sorter first gathers suffixes into groups that start with the same longest
Lyndon word; that phase alone tells the word's length at every place, in time
linear in the sequence.
"""

from __future__ import annotations


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``symbols``.

    Suffixes lie in ``order``, group after group, and a group is named by the
    place of its first one.  Groups are finished from the highest down.  A
    finished group's word is appended to the words that stand right before it:
    those suffixes move up into a group of their own, just above their old one.
    """
    count = len(symbols)
    order = sorted(range(count), key=symbols.__getitem__)
    place, group, last, length = [0] * count, [0] * count, [0] * count, [1] * count
    first = 0
    for at, suffix in enumerate(order):
        if symbols[suffix] != symbols[order[first]]:
            first = at
        place[suffix], group[suffix], last[first] = at, first, at

    lower = [-1] * count  # the nearest earlier suffix in a lower group
    lengths = [0] * count
    top = count - 1
    while top >= 0:
        current = group[order[top]]
        size = length[current]
        followed: dict[int, int] = {}
        for suffix in sorted(order[current:top + 1]):
            lengths[suffix] = size
            before = suffix - 1
            while before >= 0 and group[before] >= current:
                before = lower[before]
            lower[suffix] = before
            if before >= 0:
                followed[before] = followed.get(before, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for suffix, times in followed.items():
            moves.setdefault((times, group[suffix]), []).append(suffix)
        for times, old in sorted(moves, reverse=True):
            end, longer = last[old], length[old] + times * size
            for suffix in moves[times, old]:
                there, here = last[old], place[suffix]
                other = order[there]
                order[there], order[here] = suffix, other
                place[suffix], place[other] = there, here
                last[old] -= 1
            new = last[old] + 1
            for suffix in moves[times, old]:
                group[suffix] = new
            last[new], length[new] = end, longer
        top = current - 1
    return lengths
