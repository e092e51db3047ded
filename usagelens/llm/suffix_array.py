"""Suffix arrays by induced sorting, in numpy.

A suffix is smaller or larger than the one after it.  The leftmost smaller
suffix of each run is sorted first, by naming the substrings between such
places and then, again and again, pairs of neighbouring names.  One pass over
the buckets of first bytes then induces the order of the larger suffixes and
one pass back that of the smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
HASH_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
BYTE_HASH = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)


class RollingHash:
    """64-bit hashes of any substrings of a byte array."""

    def __init__(self, data: np.ndarray):
        powers = np.cumprod(np.full(len(data), HASH_BASE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_HASH[data] * powers)])
        self.unshift = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(data), HASH_INVERSE))])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.unshift[start]


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where the suffix is smaller than the next one."""
    up = np.zeros(len(text), bool)
    up[:-1] = text[:-1] < text[1:]
    differs = np.ones(len(text), bool)
    differs[:-1] = text[:-1] != text[1:]
    ends = np.flatnonzero(differs)
    return np.repeat(up[ends], np.diff(ends, prepend=-1))


def _refine(ranks: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order rows of equal rank by a key of small integers; a rank counts the rows before it."""
    tied = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
    if not len(tied):
        return ranks
    both = ranks[tied] * (key.max() + 1) + key[tied]
    order = np.argsort(both)
    both, old, at = both[order], ranks[tied[order]], np.arange(len(tied))
    new_key = np.append(True, both[1:] != both[:-1])
    new_rank = np.append(True, old[1:] != old[:-1])
    ranks = ranks.copy()
    ranks[tied[order]] = old + np.maximum.accumulate(at * new_key) - np.maximum.accumulate(at * new_rank)
    return ranks


def _words(padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each start, ranked from 1."""
    word = np.lib.stride_tricks.sliding_window_view(padded, 8)[np.minimum(starts, len(padded) - 8)]
    return np.unique(np.ascontiguousarray(word).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1] + 1


def _sorted_leftmost(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost smaller suffixes in order, compared to at least ``depth`` bytes."""
    n = len(places)
    if not n:
        return places
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    length = np.diff(places, append=len(text))
    ranks = _refine(np.zeros(n, np.int64), _words(padded, places))
    # With equal bytes, the one whose next leftmost smaller place comes later is
    # smaller; so longer substrings come before those that have ended.
    for at in range(8, length.max() + 1, 8):
        live = length >= at
        key = np.full(n, n + 1)
        key[live] = _words(padded, places[live] + at)
        ranks = _refine(ranks, key)
    ranks = _refine(ranks, length.max() - length)
    step = 1
    while 2 * step < depth and step < n:
        following = np.zeros(n, np.int64)
        following[:-step] = ranks[step:] + 1
        ranks = _refine(ranks, following)
        step *= 2
    return places[np.argsort(ranks)]


def _induce(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], first: list, buckets) -> list[np.ndarray]:
    """Fill each bucket with the wanted suffixes, from the suffixes just after them in order."""
    filled = [[] for _ in range(256)]
    for place in first:
        filled[text[place]].append(np.array([place]))
    for c in buckets:
        new = np.concatenate(filled[c]) if filled[c] else np.zeros(0, np.int64)
        own = []
        while len(new):
            own.append(new)
            before = new[new > 0] - 1
            new = before[wanted[before] & (text[before] == c)]
        before = np.concatenate([*own, seeds[c]])
        before = before[before > 0] - 1
        before = before[wanted[before] & (text[before] != c)]
        heads = text[before]
        order = np.argsort(heads, kind="stable")
        cuts = np.flatnonzero(np.diff(heads[order], prepend=-1, append=256).astype(bool))
        for a, b in zip(cuts[:-1], cuts[1:]):
            filled[heads[order[a]]].append(before[order[a:b]])
        filled[c] = [np.concatenate(own)] if own else [np.zeros(0, np.int64)]
    return [f[0] for f in filled]


def suffix_array(text: np.ndarray, depth: int = 1 << 62) -> np.ndarray:
    """Starts of all suffixes of a uint8 array in order, compared to at least ``depth`` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    smaller = _smaller(text)
    places = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = _sorted_leftmost(text, places, depth)
    cuts = np.searchsorted(text[leftmost], np.arange(257))
    seeds = [leftmost[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    larger = _induce(text, ~smaller, seeds, [len(text) - 1], range(256))
    back = _induce(text, smaller, [x[::-1] for x in larger], [], range(255, -1, -1))
    return np.concatenate([part for c in range(256) for part in (larger[c], back[c][::-1])])


def repeated_windows(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``width`` bytes that start at more than one place of the texts.

    Returns, for each such start, a number of the string, the index of the text
    and the offset in it.  Strings do not cross from one text to the next.
    """
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    order = suffix_array(data, width)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    offset = np.arange(len(data)) - starts[owner]
    inside = offset + width <= sizes[owner]
    order = order[inside[order]]

    # For each place, does it share ``width`` bytes with the place before it in order?
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    hashes, common = RollingHash(data), np.zeros(len(data), bool)
    common[places] = hashes.of(places, places + width) == hashes.of(before[places], before[places] + width)

    same = common[order]
    string = np.cumsum(~same)
    repeated = same | np.append(same[1:], False)
    found = order[repeated]
    return string[repeated], owner[found], offset[found]
