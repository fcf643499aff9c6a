"""64-bit hashes of words and word sequences, computed on whole arrays."""

from __future__ import annotations

import numpy as np

#: What a byte belongs to: nothing, a word, or a break between texts or their parts.
SPACE, WORD, BREAK = range(3)
BYTES_AT_ONCE = 1 << 18  # the working arrays fit a core's cache


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One unsigned 64-bit hash for each ordered pair of values."""
    value = first * np.uint64(0x9E3779B97F4A7C15) + second
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        value ^= value >> np.uint64(shift)
        value *= np.uint64(factor)
    return value ^ value >> np.uint64(32)


LETTERS = mix(np.arange(256, dtype=np.uint64), np.full(256, 7, np.uint64))


def byte_kinds(spaces: bytes, breaks: bytes) -> np.ndarray:
    """A table of :data:`SPACE`, :data:`WORD` and :data:`BREAK` by byte."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(spaces)] = SPACE
    kinds[list(breaks)] = BREAK
    return kinds


def hash_words(text: bytes, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word in ``text``; a run of breaks is a word of hash zero."""
    data = np.frombuffer(text, np.uint8)
    found, first = [], 0
    while first < len(data):
        last = first + BYTES_AT_ONCE
        while last < len(data) and kinds[data[last]] == WORD:
            last += 1
        found.append(hash_part(data[first:last], kinds, first))
        first = last
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def hash_part(data: np.ndarray, kinds: np.ndarray, offset: int) -> tuple:
    kind = kinds[data]
    starts = np.flatnonzero(np.diff(kind, prepend=np.uint8(SPACE)))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    data, kind, skipped = data[starts[0]:], kind[starts], starts[0]
    ends = np.append(starts[1:], skipped + len(data))
    lengths = ends - starts
    # A letter counts by a factor that depends on its place in the word.
    places = np.arange(len(data)) - np.repeat(starts - skipped, lengths)
    factors = mix(np.arange(lengths.max(), dtype=np.uint64), np.uint64(1)) | np.uint64(1)
    sums = np.add.reduceat(LETTERS[data] * factors[places], starts - skipped)
    hashes = np.maximum(mix(sums, lengths.astype(np.uint64)), np.uint64(1))
    hashes[kind == BREAK] = 0
    words = kind != SPACE
    return hashes[words], starts[words] + offset, ends[words] + offset
