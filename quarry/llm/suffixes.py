"""Suffix arrays in numpy: sorted suffixes and the prefixes that neighbours share."""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from every place on as one big-endian number; zeros follow the end."""
    padded = np.r_[data, np.zeros(size, np.uint8)]
    out = np.zeros(len(data), np.uint64)
    for k in range(size):
        out <<= np.uint64(8)
        out |= padded[k:k + len(data)]
    return out


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Start places of all suffixes of the byte array ``data`` in ascending order.

    Larsson-Sadakane refinement: suffixes are sorted by their first seven bytes;
    then only groups that are still tied are sorted again, by the rank of the
    suffix that starts where the compared part ends, which doubles that part.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.int64)
    left = np.minimum(n - np.arange(n), 7).astype(np.uint64)  # a suffix that ends sorts before longer ones
    keys = _words(data, 7) << np.uint64(8) | left
    order, places = np.argsort(keys), np.arange(n)
    keys, depth, rank = keys[order], 7, np.full(n + 1, -1)
    while True:
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[first, len(keys)])
        rank[order[places]] = np.repeat(places[first], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        if not len(places):
            return order
        tied = order[places]
        keys = rank[tied] * (n + 1) + rank[np.minimum(tied + depth, n)] + 1
        again = np.argsort(keys)
        order[places], keys, depth = tied[again], keys[again], depth * 2


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every place in ``order``, the bytes its suffix shares with the one before it.

    Kasai's bound: a suffix shares at least one byte less with its neighbour than
    the suffix one place earlier does with its own.  Places are taken at halving
    distances, so each starts from the bound of a place before it, is capped by
    the one after it, and whole levels are compared at once.
    """
    n = len(data)
    words = np.r_[_words(data, 8), np.zeros(1, np.uint64)]
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    step = 1 << n.bit_length()
    at = np.arange(min(n, 1))
    while step:
        low = np.maximum(shared[np.maximum(at - step, 0)] - step, 0)
        after = at + step
        high = np.where(after < n, shared[np.minimum(after, n - 1)] + step, n)
        shared[at] = low
        live = (before[at] >= 0) & (low < high)
        a, b, low = at[live], before[at[live]], low[live]
        while len(a):
            room = n - np.maximum(a, b)
            differ = words[np.minimum(a + low, n)] ^ words[np.minimum(b + low, n)]
            equal = sum((differ < np.uint64(1 << 64 - 8 * k)).astype(np.int64) for k in range(1, 8)) + (differ == 0)
            low = np.minimum(low + equal, room)
            shared[a] = low
            more = (differ == 0) & (low < room)
            a, b, low = a[more], b[more], low[more]
        step >>= 1
        at = np.arange(step, n, 2 * step) if step else at
    return shared[order]
