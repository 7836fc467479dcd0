"""Sets of word shingles as hashes, for many texts at once."""

from __future__ import annotations

import numpy as np

from starforge.llm.hashing import mix, prefix_hashes, stretch_hashes

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Byte values with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_places(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of all words of texts laid end to end, and the n+1 offsets of each text's words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separator[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = offsets[1:-1]  # a word never runs on into the next text
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    starts[joints] = ends[joints] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and the n+1 offsets of each text's words."""
    data = LOWER[data]
    first, last, at = word_places(data, offsets, separator)
    return stretch_hashes(prefix_hashes(data), first, last), at


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted hashes, laid end to end, with n+1 offsets.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    hashes, at = word_hashes(data, offsets)
    n_words = np.diff(at)
    n = len(hashes)
    if not n:
        return hashes, np.zeros(len(offsets), dtype=np.int64)
    multipliers = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(n, dtype=np.uint64)
    left = np.repeat(at[1:], n_words) - np.arange(n)  # words from here to the text's end
    for k in range(words):
        part = hashes[k:] * multipliers[k]
        if k:
            part = np.where(left[: n - k] > k, part, np.uint64(0))
        rolled[: n - k] += part
    short = np.minimum(n_words, words)
    keep = left >= np.repeat(short, n_words)
    doc = np.repeat(np.arange(len(n_words)), n_words)[keep]
    rolled = mix(rolled[keep])
    out, ends, begin = [], [0], 0
    for size in np.bincount(doc, minlength=len(n_words)):
        own = np.sort(rolled[begin : begin + size])
        if size > 1:
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        out.append(own)
        ends.append(ends[-1] + len(own))
        begin += size
    return np.concatenate(out), np.array(ends, dtype=np.int64)
