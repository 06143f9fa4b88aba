"""Words of a whole Arrow batch of texts as numpy arrays.

Splitting and hashing word by word in Python costs microseconds a word; over
the UTF-8 buffer of a batch the same takes a few array passes. Memory stays
bounded for very long texts: the buffer is worked off in blocks that end
between words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_SPAN = 1 << 16
_random = np.random.default_rng(20240229)
#: One random value per byte and one odd factor per position in a word.
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 2**63, _SPAN, dtype=np.uint64) | np.uint64(1)

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts and the last ends. NULL is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    at = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    if data is None or not len(wide):
        return np.zeros(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(
    data: np.ndarray, at: np.ndarray, space: np.ndarray = ASCII_SPACE, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and how many words lie before each text's start (and in all).

    ``space`` marks the bytes that separate words. A word never spans two texts.
    """
    values = np.where(space, np.uint64(0), _BYTE[LOWER] if lower else _BYTE)
    hashes, starts = [], []
    heads = np.zeros(len(data) + 1, bool)
    heads[at] = True
    begin = 0
    while begin < len(data):
        end = _between_words(data, heads, space, begin)
        part = data[begin:end]
        gap = space[part]
        first = ~gap
        first[1:] &= gap[:-1] | heads[begin + 1 : end]
        first = np.flatnonzero(first)
        if len(first):
            place = np.arange(first[0], len(part), dtype=np.int64)
            place -= np.repeat(first, np.diff(first, append=len(part)))
            factor = _PLACE[place & (_SPAN - 1)]
            if place.max() >= _SPAN:
                factor *= (np.uint64(2) * (place >> 16).astype(np.uint64)) + np.uint64(1)
            factor *= values[part[first[0] :]]
            hashes.append(mix(np.add.reduceat(factor, first - first[0])))
            starts.append(first + begin)
        begin = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def _between_words(data: np.ndarray, heads: np.ndarray, space: np.ndarray, begin: int) -> int:
    """The end of a block from ``begin`` that cuts no word."""
    end = begin + BLOCK_BYTES
    while end < len(data):
        free = np.flatnonzero(heads[begin + 1 : end + 1] | space[data[begin:end]])
        if len(free):
            return begin + int(free[-1]) + 1
        end += BLOCK_BYTES
    return len(data)


def per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marks are set within each text."""
    found = np.searchsorted(np.flatnonzero(marks), at)
    return np.diff(found)


def groups(at: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Runs of texts [a, b) that hold about ``most`` items together, one text at least."""
    out, a = [], 0
    while a < len(at) - 1:
        b = max(a + 1, int(np.searchsorted(at, at[a] + most, "right")) - 1)
        out.append((a, b))
        a = b
    return out
