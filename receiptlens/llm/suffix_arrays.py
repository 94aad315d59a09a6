"""Suffix arrays and common prefixes of symbol sequences, in numpy.

Sorting follows Larsson and Sadakane: suffixes are first sorted by a few
symbols, then groups that are still equal are refined by the rank of the
suffix that starts where the compared part ends, which doubles the compared
length each time. Suffixes that already stand alone are never touched again.
"""

from __future__ import annotations

import numpy as np

# Two ranks and a position share one 64-bit integer up to this many symbols.
_BITS = 21
SHORT = (1 << _BITS) - 2


def _order(high: np.ndarray, low: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``positions`` sorted by (high, low, position), and which of them begin a new (high, low)."""
    if positions.size and max(int(high.max()), int(low.max()), int(positions.max())) <= SHORT + 1:
        packed = np.sort((high << 2 * _BITS) | (low << _BITS) | positions)
        key = packed >> _BITS
        return packed & ((1 << _BITS) - 1), np.concatenate([[True], key[1:] != key[:-1]])[: positions.size]
    by = np.lexsort((positions, low, high))
    high, low = high[by], low[by]
    changed = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return positions[by], np.concatenate([[True], changed])[: positions.size]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; symbols are integers from 0."""
    size = len(symbols)
    positions = np.arange(size, dtype=np.int64)
    if size < 2:
        return positions
    symbols = symbols.astype(np.int64) + 1
    # Bytes: the first four symbols fit two ranks; else one symbol each.
    width = 1
    high, low = symbols, np.append(symbols[1:], 0)
    if symbols.max() < 1 << 10:
        ahead = np.append(symbols, np.zeros(4, np.int64))
        high, low, width = ahead[:size] << 10 | ahead[1 : size + 1], ahead[2 : size + 2] << 10 | ahead[3 : size + 3], 2
    order, begins = _order(high, low, positions)
    rank = np.empty(size + 1, np.int64)
    rank[size] = 0
    slots = np.flatnonzero(begins)
    rank[order] = np.repeat(slots + 1, np.diff(np.append(slots, size)))
    compared = 2 * width
    unsorted = _in_groups(begins, positions)
    while unsorted.size:
        starts = order[unsorted]
        found, begins = _order(rank[starts], rank[np.minimum(starts + compared, size)], starts)
        order[unsorted] = found
        slots = np.flatnonzero(begins)
        rank[found] = np.repeat(unsorted[slots] + 1, np.diff(np.append(slots, unsorted.size)))
        unsorted = _in_groups(begins, unsorted)
        compared *= 2
    return order


def _in_groups(begins: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The slots whose suffix still equals a neighbour."""
    alone = begins & np.append(begins[1:], True)
    return slots[~alone]


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int, lanes: int = 4096) -> np.ndarray:
    """For each suffix by position: symbols shared with the one before it in ``order``, up to ``limit``.

    Kasai's walk: from one position to the next the shared length falls by at
    most one, so comparing resumes where it stopped. Many stretches of the text
    are walked side by side, one comparison each per step.
    """
    size = len(symbols)
    # One place more than there are suffixes: lanes that reach the end wait there.
    shared = np.zeros(size + 1, np.int32)
    before = np.full(size + 1, size + limit + 1)
    before[order[1:]] = order[:-1]
    # Beyond the end no two symbols are equal.
    here = np.concatenate([symbols.astype(np.int64), np.full(limit + 2, -1)])
    there = np.concatenate([symbols.astype(np.int64), np.full(2 * limit + 4, -2)])
    stretch = max(64, -(-size // lanes))
    at = np.arange(0, size, stretch)
    stop = np.minimum(at + stretch, size)
    length = np.zeros(len(at), np.int64)
    other = before[at]
    while at.size:
        for _ in range(32):
            same = (here[at + length] == there[other + length]) & (length < limit)
            length += same
            ended = np.flatnonzero(~same)
            place = at[ended]
            shared[place] = length[ended]
            at[ended] = place = np.minimum(place + 1, size)
            other[ended] = before[place]
            length[ended] = np.maximum(length[ended] - 1, 0)
        # A lane may have gone on into the next stretch, with the same results.
        going = at < stop
        at, stop, length, other = at[going], stop[going], length[going], other[going]
    return shared[:size]
