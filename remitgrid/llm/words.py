"""Hashed words and word shingles of many texts at once, as numpy arrays.

Words are runs of ASCII letters, digits and any characters beyond ASCII; the case of
A to Z does not count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed in one go, small enough to stay in a processor's cache.
BLOCK = 1 << 17
BASE = 0x9E3779B97F4A7C15


def _letter_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for byte in range(256):
        if byte >= 128 or chr(byte).isalnum():
            table[byte] = ord(chr(byte).lower()) if byte < 128 else byte
    return table


LETTERS = _letter_table()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words in the order of the texts: their bytes in ``data``, their text and hashes."""

    data: np.ndarray
    text_starts: np.ndarray  # where each text starts in ``data``, and the last one ends
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    first: np.ndarray  # the first word of each text, and one behind the last
    hash: np.ndarray
    prefixes: list[np.ndarray]


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def hashed_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Words:
    """The words of each text (none of a missing one); ``prefixes`` are lengths in bytes to hash too."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    letters = LETTERS[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters > 0
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    longest = int(min(len(data), max(BLOCK, (end - start).max(initial=0)))) + 1
    powers, inverse = _powers(BASE, longest), _powers(pow(BASE, -1, 1 << 64), longest)
    hashes = [np.empty(len(start), np.uint64) for _ in range(1 + len(prefixes))]
    i = 0
    while i < len(start):
        at = start[i]
        j = max(i + 1, int(np.searchsorted(end, at + BLOCK, "right")))
        sums = np.zeros(end[j - 1] - at + 1, np.uint64)
        np.cumsum(letters[at : end[j - 1]] * powers[: len(sums) - 1], out=sums[1:])
        begin, stop = start[i:j] - at, end[i:j] - at
        for out, length in zip(hashes, (None, *prefixes)):
            upto = stop if length is None else np.minimum(stop, begin + length)
            out[i:j] = mix((sums[upto] - sums[begin]) * inverse[begin])
        i = j
    first = np.searchsorted(start, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, owner, first, hashes[0], hashes[1:])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the position of each one's first word.

    A text with fewer words has one shingle of all its words.
    """
    n = len(words.hash)
    last = words.first[1:][words.owner]
    place = np.arange(n)
    whole = (place + size <= last) | (place == words.first[:-1][words.owner])
    total, padded, inside = np.zeros(n, np.uint64), np.append(words.hash, np.zeros(size, np.uint64)), np.append(words.owner, np.full(size, -1))
    for k in range(size):
        same = inside[k : k + n] == words.owner
        total = total * np.uint64(BASE) + np.where(same, padded[k : k + n], np.uint64(0))
    at = place[whole]
    return mix(total[at]), at
