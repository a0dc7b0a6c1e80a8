"""Suffix array by grouping suffixes on their Lyndon prefixes, in two linear passes.

Long texts are cut into words first. The suffixes of the different words and
those of the sequence of words are sorted; together they order all suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: The endings of words up to this length are sorted as they are.
SHORT_WORD = 64


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text``, bytes or other numbers, in lexicographic order.

    First pass: groups of suffixes, at first by first byte, are taken from the
    highest down. Every suffix of the group points to the nearest earlier one
    of a lower group; suffixes pointed to equally often leave their group for
    a new one right above it. In the end suffixes of one group share their
    longest Lyndon prefix.

    Second pass: walking the array upwards, the suffix before each entry, and
    what it points to, take the next free places of their groups.
    """
    n = len(text)
    if not n:
        return []
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    start = 0
    for i, s in enumerate(order):
        if text[s] != text[order[start]]:
            start = i
        place[s], group[s] = i, start
        size[start] += 1
    previous = [-1] * n
    last = n - 1
    while last >= 0:
        first = group[order[last]]
        if first == last:  # most groups have one suffix, which moves one other at most
            s = order[last]
            p = s - 1
            while p >= 0 and group[p] > first:
                p = previous[p]
            previous[s] = p
            if p >= 0:
                old = group[p]
                size[old] -= 1
                end = old + size[old]
                other, at = order[end], place[p]
                order[at], place[other] = other, at
                order[end], place[p] = p, end
                group[p] = end
                size[end] = 1
            last -= 1
            continue
        pointed: dict[int, int] = {}
        for s in sorted(order[first:last + 1]):
            p = s - 1
            while p >= 0 and group[p] > first:
                p = previous[p]
            if p >= 0 and group[p] == first:
                p = previous[p]
            previous[s] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, count in pointed.items():
            by_count.setdefault(count, []).append(p)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for p in by_count[count]:
                old = group[p]
                size[old] -= 1
                end = old + size[old]
                other, at = order[end], place[p]
                order[at], place[other] = other, at
                order[end], place[p] = p, end
                moved[old] = moved.get(old, 0) + 1
            for old, many in moved.items():
                new = old + size[old]
                size[new] = many
                for i in range(new, new + many):
                    group[order[i]] = new
        last = first - 1
    free = list(range(n))
    done = [False] * n
    found = [-1] * n

    def take(s: int) -> None:
        while s >= 0 and not done[s]:
            done[s] = True
            found[free[group[s]]] = s
            free[group[s]] += 1
            s = previous[s]

    take(n - 1)
    for i in range(n):
        take(found[i] - 1)
    return found


def suffix_ranks(text: bytes) -> np.ndarray:
    """One number for every place of ``text``, in the order of the suffixes that start there.

    ``text`` ends with a space, as every word then does. No word with its space
    begins another one, so a suffix is ordered by what is left of its first
    word, then by the words that follow.
    """
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for w in text.split(b" ")[:-1]], dtype=np.int64)
    lengths = np.array([len(w) + 1 for w in numbers], dtype=np.int64)
    ends = lengths.cumsum()
    if lengths.max() <= SHORT_WORD:
        endings = [word[i:] for word in (w + b" " for w in numbers) for i in range(len(word))]
        ranks = {ending: i for i, ending in enumerate(sorted(set(endings)))}
        rests = np.fromiter(map(ranks.__getitem__, endings), np.int64, len(endings))
    else:
        different = b" ".join(numbers) + b" "
        order = suffix_array(different)
        upto = np.repeat(ends, lengths)[order].tolist()
        rests = np.zeros(len(order), dtype=np.int64)
        rests[order] = np.cumsum([True, *(different[a:b] != different[c:d] for a, b, c, d in zip(
            order, upto, order[1:], upto[1:]))])

    first = (ends - lengths)[words]
    following = np.zeros(len(words) + 1, dtype=np.int64)
    following[suffix_array(rests[first].tolist())] = np.arange(1, len(words) + 1)
    size = lengths[words]
    place = np.arange(len(text)) + np.repeat(first - (size.cumsum() - size), size)
    return rests[place] * (len(words) + 1) + np.repeat(following[1:], size)
