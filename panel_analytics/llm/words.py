"""Words of a batch of texts as numpy arrays.

Several operators compare or score every word of every document.  Doing that
with one Python object per word is slow, so a batch of texts stays in Arrow's
own layout (one byte buffer) and a word is a pair of offsets plus a 64-bit
hash, which is taken from the bytes eight at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0xD6E8FEB86659FD93)  # odd, so that multiplying loses nothing
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= _FACTOR
    x ^= x >> np.uint64(32)
    x *= _FACTOR
    x ^= x >> np.uint64(32)
    return x


def is_space(data: np.ndarray) -> np.ndarray:
    """The ASCII white space that separates words: blank and 0x09 to 0x0D."""
    return (data == 0x20) | ((data - np.uint8(0x09)) < 5)


def not_letter(data: np.ndarray) -> np.ndarray:
    """Everything but ASCII letters and the bytes of non-ASCII characters."""
    return ((data | np.uint8(0x20)) - np.uint8(ord("a")) >= 26) & (data < 0x80)


@dataclass
class Words:
    """Words of consecutive texts.  ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray    # all bytes of all texts, then eight zero bytes
    bounds: np.ndarray  # text i holds data[bounds[i]:bounds[i + 1]]
    start: np.ndarray   # of each word, in data
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def eight_bytes(self, at: np.ndarray, length: np.ndarray | int = 8) -> np.ndarray:
        """The ``length`` (at most eight) bytes from each position, as one number."""
        every = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return every[at] & _MASKS[length]

    def hash(self) -> np.ndarray:
        """64-bit hashes of the words."""
        length = self.end - self.start
        out = mix(self.eight_bytes(self.start, np.minimum(length, 8)) + length.astype(np.uint64) * _FACTOR)
        longer, done = np.flatnonzero(length > 8), 8
        while len(longer):
            left = length[longer] - done
            out[longer] = mix(out[longer] * _FACTOR
                              + self.eight_bytes(self.start[longer] + done, np.minimum(left, 8)))
            longer, done = longer[left > 8], done + 8
        return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array (null: empty) and the bounds of each text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, between=is_space, lower: bool = True) -> Words:
    """Find the words of each text: longest runs of bytes that are not ``between`` words.

    ``lower`` folds ``A-Z`` before hashing.  A null text counts as an empty one.
    """
    raw, bounds = text_bytes(texts)
    n = len(raw)
    data = np.zeros(n + 8, np.uint8)
    data[:n] = raw
    if lower:
        data[:n] += ((raw - np.uint8(ord("A"))) < 26).astype(np.uint8) << np.uint8(5)
    inside = np.zeros(n + 2, bool)
    np.logical_not(between(raw), out=inside[1:-1])
    opens = inside[1:] & ~inside[:-1]   # position p starts a word
    closes = inside[:-1] & ~inside[1:]  # position p ends one
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # two texts that meet without white space
    opens[joined] = closes[joined] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, bounds, start, end, np.searchsorted(start, bounds))


def _sequence_hash(parts: list[np.ndarray]) -> np.ndarray:
    out = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        out += part
        out *= _FACTOR
        out ^= out >> np.uint64(31)
    return mix(out)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's hashes begin.

    A text with fewer words has one: its whole sequence.  A text without words has none.
    """
    h, first, n = words.hash(), words.first, words.counts()
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    begin = np.concatenate(([0], np.cumsum(many)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], many)
    h = np.concatenate((h, np.zeros(size, np.uint64)))
    out = _sequence_hash([h[k:len(h) - size + k] for k in range(size)])[at]
    for length in range(1, size):
        short = np.flatnonzero(n == length)
        out[begin[short]] = _sequence_hash([h[first[short] + k] for k in range(length)])
    return out, begin


def distinct_per_text(values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and where each text's values begin."""
    values = values.copy()
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[begin[:-1][np.diff(begin) > 0]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[begin]


def slices(column: pa.Array, most_bytes: int = 1 << 20):
    """Consecutive row ranges ``(from, to)`` of about ``most_bytes`` of text each.

    A longer text has a range of its own, so memory follows the longest text
    and not the number of rows that Spark hands over at once.
    """
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield at, min(to, len(column))
        at = to
