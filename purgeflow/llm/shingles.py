"""Word shingles of many texts at once, as sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range; equal ones stay equal, others stay apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(1 << 20, dtype=np.uint64) + np.uint64(977)) | np.uint64(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of all texts in a row (A-Z as a-z), and the number of words in each text."""
    data = np.frombuffer("\n".join(texts.to_pylist()).encode() if len(texts) else b"", np.uint8)
    ends = np.cumsum(np.array([len(b) for b in texts.cast(pa.binary()).to_pylist()], np.int64) + 1) - 1
    space = _SPACE[data]
    inside = np.flatnonzero(~space)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(inside) > 1) + 1])   # each word's first byte among those inside
    place = np.arange(len(inside)) - np.repeat(first, np.diff(np.append(first, len(inside))))
    part = _BYTE[_LOWER[data[inside]]] * _PLACE[place % len(_PLACE)] + (place >> 20).astype(np.uint64)
    count = np.diff(np.concatenate([[0], np.searchsorted(inside[first], ends)]))
    return mix(np.add.reduceat(part, first)), count


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order of hash, all texts in a row, and their numbers.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    words, count = word_hashes(texts)
    start = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(count)), count)
    left = np.repeat(start + count, count) - np.arange(len(words))          # words from here to the text's end
    value = np.zeros(len(words), np.uint64)
    for k in range(width):
        after = np.append(words[k:], np.zeros(min(k, len(words)), np.uint64))
        value = np.where(left > k, mix(value * np.uint64(3) + after + np.uint64(1)), value)
    whole = (left >= width) | (np.arange(len(words)) == np.repeat(start, count))
    owner, value = owner[whole], value[whole]
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[fresh], np.bincount(owner[fresh], minlength=len(count))
