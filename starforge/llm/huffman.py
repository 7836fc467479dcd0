"""Canonical length-limited Huffman codes, written and read by whole arrays."""

from __future__ import annotations

import numpy as np

#: Symbols between two bit offsets that a block keeps; decoding starts at all of them at once.
STRIDE = 128


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths (0 for unused symbols) of an optimal prefix code with no code longer than ``limit`` bits.

    Package-merge: pairs of the cheapest items of one level join the symbols of the next; a symbol is as
    long as the number of levels in which it is among the chosen items.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    items, levels = weights, [np.ones(len(weights), dtype=bool)]
    for _ in range(limit - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        items = both[rank]
        levels.append(rank < len(weights))
    take = 2 * len(order) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Codebook:
    """Codes that follow from the lengths alone: shorter first, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.limit = max(1, int(lengths.max(initial=1)))
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        span = np.uint64(1) << (self.limit - self.lengths[order]).astype(np.uint64)  # entries of the decoding table
        first = np.cumsum(span) - span
        self.codes[order] = first >> (self.limit - self.lengths[order]).astype(np.uint64)
        self.symbol_at = np.zeros(1 << self.limit, dtype=np.uint32)
        self.length_at = np.ones(1 << self.limit, dtype=np.int64)
        filled = int(span.sum())
        self.symbol_at[:filled] = np.repeat(order, span.astype(np.int64))
        self.length_at[:filled] = np.repeat(self.lengths[order], span.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of a block, and the bit offset of every STRIDE-th symbol."""
        sizes = self.lengths[symbols]
        at = np.cumsum(sizes) - sizes
        words = np.zeros((int(sizes.sum()) >> 5) + 3, dtype=np.uint64)
        if len(symbols):
            placed = self.codes[symbols] << (64 - sizes - (at & 31)).astype(np.uint64)
            word = at >> 5
            new = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            joined = np.bitwise_or.reduceat(placed, new)
            words[word[new]] |= joined >> np.uint64(32)
            words[word[new] + 1] |= joined & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), at[::STRIDE]

    def decode(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` symbols of a block."""
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        last, shift = len(pairs) - 1, 64 - self.limit
        at, mask = offsets.astype(np.int64), np.uint64((1 << self.limit) - 1)
        out = np.zeros((STRIDE, len(at)), dtype=np.uint32)
        for row in out:
            entry = ((pairs[np.minimum(at >> 5, last)] >> (shift - (at & 31)).astype(np.uint64)) & mask).astype(np.int64)
            row[:] = self.symbol_at[entry]
            at = at + self.length_at[entry]
        return out.T.reshape(-1)[:count]
