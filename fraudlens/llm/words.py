"""Words and hashes of whole texts, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_BASE = 0xD6E8FEB86659FD93
_powers = np.ones((2, 1), np.uint64)


def _power(size: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64, at least ``size`` of each."""
    global _powers
    while _powers.shape[1] < size:
        n = _powers.shape[1]
        up, down = (np.uint64(pow(x, n, 2**64)) for x in (_BASE, pow(_BASE, -1, 2**64)))
        _powers = np.hstack([_powers, _powers * np.array([[up], [down]])])
    return _powers


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 data begin and end.

    Words are runs of anything but the space and the controls from tab to carriage return.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(data, np.uint8)]
    edge = np.flatnonzero(np.diff(inside))
    return edge[::2], edge[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of parts of ``data``; equal parts have equal hashes wherever they stand."""
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[np.frombuffer(data, np.uint8)] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the words of a text, in order; ``lower`` folds A-Z alone.

    A null text has no words.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    data = data.lower() if lower else data
    return span_hashes(data, *word_spans(data))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, in order.

    Fewer words than ``size`` make one window of them all; no words, none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * _ODD + words[k : k + len(out)])
    return out


def repeated_words(words: np.ndarray, size: int) -> int:
    """How many words stand in a window of ``size`` words that occurs twice or more."""
    if len(words) <= size:
        return 0
    _, which, counts = np.unique(window_hashes(words, size), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    inside = np.zeros(len(words), bool)
    for k in range(size):
        inside[starts + k] = True
    return int(inside.sum())


class SpanCache:
    """Token ids of parts of texts, each distinct part encoded once while it is remembered.

    ``encode`` turns a list of distinct parts into their lists of ids. Memory is bounded:
    a part can displace another, and all are forgotten when the ids fill up.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], slots: int = 2**20):
        self.encode, self.slots = encode, slots
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.places = np.zeros((self.slots, 2), np.int64)
        self.flat, self.used = np.zeros(8 * self.slots, np.int32), 0

    def ids(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has."""
        hashes = span_hashes(data, starts, ends) | np.uint64(1)
        slot = (hashes >> np.uint64(20)).astype(np.int64) & (self.slots - 1)
        places = self.places[slot]
        missing = np.flatnonzero(self.keys[slot] != hashes)
        if len(missing):
            _, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            new = self.encode([data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            sizes = np.fromiter(map(len, new), np.int64, len(new))
            if self.used + sizes.sum() > len(self.flat):
                self._forget()
                self.flat = np.zeros(max(len(self.flat), int(sizes.sum())), np.int32)
                if len(missing) < len(starts):
                    return self.ids(data, starts, ends)
            self.flat[self.used : self.used + sizes.sum()] = np.fromiter(chain.from_iterable(new), np.int32, int(sizes.sum()))
            found = np.stack([self.used + np.cumsum(sizes) - sizes, sizes], axis=1)
            self.used += int(sizes.sum())
            places[missing] = found[which]
            self.keys[slot[first]], self.places[slot[first]] = hashes[first], found
        sizes = places[:, 1]
        before = np.cumsum(sizes) - sizes
        return self.flat[np.repeat(places[:, 0] - before, sizes) + np.arange(int(sizes.sum()))], sizes
