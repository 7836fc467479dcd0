"""Rolling 64-bit hashes over the bytes of many texts at once.

A text becomes UTF-8 bytes; every byte value stands for a fixed random number, and a
stretch of bytes hashes to the polynomial of those numbers modulo 2**64.  Prefix sums
give the hash of any stretch in constant time, so whole batches are hashed by a few
numpy passes.  Two different stretches share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SEED = 20240229
STEP = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(SEED)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes of text that one numpy pass covers; larger texts form a pass of their own.
PASS_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    np.multiply.accumulate(out, out=out)
    return out


STEP_INVERSE = np.uint64(pow(int(STEP), -1, 2**64))
_UP, _DOWN = powers(STEP, PASS_BYTES + 1), powers(STEP_INVERSE, PASS_BYTES + 1)


def step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, at least n of each."""
    if n <= len(_UP):
        return _UP, _DOWN
    return powers(STEP, n), powers(STEP_INVERSE, n)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """P with P[j] - P[i] = hash of data[i:j] times STEP**i."""
    up, _ = step_powers(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def stretch_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end), equal for equal bytes wherever they stand."""
    _, down = step_powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column laid end to end, and the n+1 offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def passes(batches: Iterable[pa.RecordBatch], column: str, size: int = PASS_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``size`` bytes of text; yields rows, bytes and offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end
