"""Suffix arrays by induced sorting, worked in batches of array operations."""

from __future__ import annotations

import numpy as np

#: An odd multiplier for hashes of substrings, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Numbers up to which a string of names is sorted by ranks, which takes fewer steps.
SHORT = 1 << 18


class Substrings:
    """Hashes of any substrings of an array of numbers, from sums over its beginnings."""

    def __init__(self, text: np.ndarray) -> None:
        n = len(text)
        powers, self.back = np.full(n + 1, FACTOR, np.uint64), np.full(n + 1, INVERSE, np.uint64)
        powers[0] = self.back[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.back, out=self.back)
        mixed = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers[:-1], dtype=np.uint64)])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the one after it; the last one, the sentinel, is."""
    n = len(text)
    rises = np.concatenate([text[:-1] < text[1:], [True]])
    differs = np.concatenate([text[:-1] != text[1:], [True]])
    at = np.where(differs, np.arange(n), n)
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _nth(symbols: np.ndarray) -> np.ndarray:
    """How many equal symbols stand before each."""
    if len(symbols) and symbols.max() < 1 << 16:
        symbols = symbols.astype(np.uint16)  # sorted by digits, which is faster
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    nth = np.empty(len(symbols), np.int64)
    nth[order] = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
    return nth


def _induce(text: np.ndarray, small: np.ndarray, bounds: np.ndarray, sorted_leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the leftmost-smaller ones in order."""
    n = len(text)
    found = np.full(n, -1)
    symbols = text[sorted_leftmost]
    counts = np.bincount(symbols, minlength=len(bounds) - 1)
    found[bounds[symbols + 1] - counts[symbols] + _nth(symbols)] = sorted_leftmost
    for forward in (True, False):
        # Each suffix puts the one before it, if that is of the sought kind, into the next place of its bucket.
        places = (bounds[:-1] if forward else bounds[1:] - 1).copy()
        step = 1 if forward else -1
        if not forward:
            kept = found >= 0
            kept &= ~small[found]  # smaller suffixes are placed anew
            found = np.where(kept, found, -1)
            found[0] = n - 1
        at, size, done = 0, 1024, 0
        while done < n:
            size = min(size, n - done)
            at = done if forward else n - 1 - done
            batch = found[at : at + size] if forward else found[at - size + 1 : at + 1][::-1]
            where = np.flatnonzero(batch > 0)
            before = batch[where] - 1
            sought = small[before] != forward
            where, before = where[sought], before[sought]
            symbols = text[before]
            slots = places[symbols] + step * _nth(symbols) if len(before) else before
            reach = (slots - at) * step
            limit = reach.min() if len(reach) else size
            if limit < size:  # a place within the batch is filled by it: stop before that place
                size = int(limit)
                held = where < size
                before, slots, symbols = before[held], slots[held], symbols[held]
            found[slots] = before
            if len(symbols):
                np.add.at(places, symbols, step)
            done += size
            size = 2 * size if limit >= size else max(16, size)
    return found


def sorted_by_ranks(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from ranks of their beginnings, which get twice as long each time."""
    rank, length = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-length] = rank[length:]
        pairs = rank * (rank.max() + 1) + after
        order = np.argsort(pairs)
        pairs = pairs[order]
        rank[order] = np.concatenate([[0], np.cumsum(pairs[1:] != pairs[:-1])])
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``text``, numbers from 0 whose last, and only the last, is 0.

    Suffixes smaller than their successor, but not preceded by such a one,
    are sorted first: their substrings up to the next one are sorted by
    inducing, get names in that order, and the string of names is sorted the
    same way, or by ranks if it is short.  From them, all other suffixes follow
    in two linear passes.
    """
    n = len(text)
    if n < 3:
        return np.argsort(text, kind="stable")
    small = smaller_than_next(text)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text))])
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, bounds, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    length = np.zeros(n, np.int64)
    length[leftmost] = np.diff(np.append(leftmost, n - 1)) + 1
    length[n - 1] = 1
    hashes = Substrings(text).hashes(order, length[order])
    new = np.concatenate([[False], (hashes[1:] != hashes[:-1]) | (length[order][1:] != length[order][:-1])])
    names = np.empty(n, np.int64)
    names[order] = np.cumsum(new)
    if new.sum() + 1 < len(leftmost):
        order = leftmost[(sorted_by_ranks if len(leftmost) <= SHORT else suffix_array)(names[leftmost])]
    return _induce(text, small, bounds, order)


def common_prefixes(text: np.ndarray, order: np.ndarray, longest: int) -> np.ndarray:
    """For each suffix, in order of the text, what it shares with the one before it in the array.

    The symbol 1 stands between texts of at most ``longest`` symbols; what a
    suffix shares is exact up to the end of its text.  At a text's start and
    where the symbols to the left differ, the length is found by halving;
    elsewhere it is one less than for the suffix to the left.
    """
    n = len(text)
    earlier = np.full(n, -1)
    earlier[order[1:]] = order[:-1]
    at = np.arange(n)
    free = (earlier > 0) & (at > 0)
    left = text[at[free] - 1]
    free[free] = (left == text[earlier[free] - 1]) & (left != 1)
    start = np.flatnonzero(~free & (earlier >= 0))
    other, shared = earlier[start], np.zeros(len(start), np.int64)
    parts = Substrings(text)
    step = 1 << max(1, longest).bit_length() - 1
    while step:
        fits = np.flatnonzero(np.maximum(start, other) + shared + step <= n)
        same = fits[parts.hashes(start[fits] + shared[fits], step) == parts.hashes(other[fits] + shared[fits], step)]
        shared[same] += step
        step //= 2
    reach = np.zeros(n, np.int64)
    reach[start] = shared + start
    return np.maximum(np.maximum.accumulate(reach) - at, 0)
