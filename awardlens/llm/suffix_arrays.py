"""Order the suffixes of a text in two stages, and compare neighbours.

Only suffixes smaller than their successor are sorted directly. The others are
induced: scanning the sorted suffixes from the smallest on, each one puts the
suffix before it, if that is larger, at the next place of its first letter's
bucket. Both stages work on whole arrays.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every place on, as numbers in the order of the texts."""
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    return np.ndarray((len(padded) - 7,), ">u8", padded, 0, (1,))


def _sorted_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, eight at a time, going on only with ties."""
    order, slots, group = at.copy(), np.arange(len(at)), np.zeros(len(at), np.int64)
    for offset in range(0, depth, 8):
        if not len(slots):
            break
        own = order[slots]
        keys = words[own + offset].astype(np.uint64)
        turn = np.lexsort((keys, group))
        order[slots], keys = own[turn], keys[turn]
        new = np.r_[True, (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])]
        first = np.flatnonzero(new)
        sizes = np.diff(np.r_[first, len(new)])
        group, tied = np.repeat(slots[first], sizes), np.repeat(sizes > 1, sizes)
        slots, group = slots[tied], group[tied]
    return order


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes of the bytes ``data``, in the order of their first ``depth`` bytes."""
    n = len(data)
    if n < 2:
        return np.arange(n)
    turns = np.where(data[1:] != data[:-1], np.arange(n - 1), n)
    turns = np.minimum.accumulate(turns[::-1])[::-1]  # where the run of equal letters ends
    smaller = np.zeros(n, bool)  # than its successor
    inner = np.flatnonzero(turns < n)
    smaller[inner] = data[turns[inner]] < data[turns[inner] + 1]

    direct = _sorted_directly(_words(data, depth), np.flatnonzero(smaller), depth)
    ends = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    done = []

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        letters = data[before]
        turn = np.argsort(letters, kind="stable")
        before, letters = before[turn], letters[turn]
        cuts = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        if len(before):
            for part in np.split(before, cuts):
                induced[data[part[0]]].append(part)

    for letter in range(256):
        while induced[letter]:  # a run of the same letter fills its own bucket while it is scanned
            scanned = np.concatenate(induced[letter])
            induced[letter] = []
            done.append(scanned)
            induce(scanned)
        own = direct[ends[letter] : ends[letter + 1]]
        done.append(own)
        induce(own)
    return np.concatenate(done)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix of ``order`` shares with the next one, in steps of eight, up to ``depth``."""
    words = _words(data, depth)
    shared, alike = np.zeros(max(0, len(order) - 1), np.int64), np.arange(max(0, len(order) - 1))
    for offset in range(0, depth, 8):
        alike = alike[words[order[alike] + offset] == words[order[alike + 1] + offset]]
        shared[alike] += 8
    return shared
