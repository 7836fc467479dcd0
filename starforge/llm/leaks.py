"""Benchmark items that training documents hold, also when they were edited or paraphrased in part.

Runs of three words of an item are its seeds, however common they are.  Where a document holds a seed, the passage
around it is aligned with the item by Smith-Waterman over words, and the share of the item that the alignment recovers
decides.  An alignment never scores more than the words of the item that the passage has, so passages with too few of
them are passed over without loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.hashing import STEP, mix, passes
from starforge.llm.shingles import word_hashes

SEED_WORDS = 3
#: Words of benchmark text that one scan of the documents looks for; larger benchmarks take several scans.
SCAN_WORDS = 5_000_000
#: Seeds found in documents that are looked at together; a document with more of them is looked at alone.
SEEDS_AT_ONCE = 1_000_000
MISMATCH, GAP = 0.5, 0.5  # what an alignment loses for a word replaced, added or left out; a match wins 1

#: ASCII characters other than letters and digits separate words, so punctuation doesn't matter.
BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

Batches = Iterator[pa.RecordBatch]


@dataclass
class Items:
    """Benchmark items as word hashes laid end to end, and their seeds sorted by hash."""

    ids: list[int | None]
    words: np.ndarray
    at: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str]) -> Items:
        joined = pa.array(texts, pa.string())
        for _, data, offsets in passes([pa.record_batch([joined], ["text"])], "text", 1 << 62):
            words, at = word_hashes(data, offsets, BETWEEN_WORDS)
            seeds, item, place = _runs_of_words(words, at)
            order = np.argsort(seeds, kind="stable")
            return cls(ids, words, at, seeds[order], item[order], place[order])
        none = np.zeros(0, dtype=np.int64)
        return cls([], none.view(np.uint64), np.zeros(1, dtype=np.int64), none.view(np.uint64), none, none)


def _runs_of_words(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and place in the text of every run of SEED_WORDS words; a shorter text is one run."""
    n_words = np.diff(at)
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(words)) - at[text]
    runs = np.zeros(len(words), dtype=np.uint64)
    left = n_words[text] - place
    for k in range(SEED_WORDS):
        runs[: len(words) - k] += np.where(left[: len(words) - k] > k, mix(words[k:] + np.uint64(k)), np.uint64(0))
    whole = left >= np.minimum(SEED_WORDS, n_words[text])
    return runs[whole], text[whole], place[whole]


def _finder(seeds: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Which of many hashes are among the sorted seeds; a table of their top bits settles nearly all."""
    shift = np.uint64(64 - 22)
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[(seeds >> shift).astype(np.int64)] = True

    def find(runs: np.ndarray) -> np.ndarray:
        hits = np.flatnonzero(maybe[(runs >> shift).astype(np.int64)])
        spot = np.searchsorted(seeds, runs[hits])
        return hits[(spot < len(seeds)) & (seeds[np.minimum(spot, len(seeds) - 1)] == runs[hits])]
    return find


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two sequences of words: its score and where it ends in the passage."""
    steps = GAP * np.arange(1, len(passage) + 1)
    above = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        here = np.maximum(above[:-1] + np.where(passage == word, 1.0, -MISMATCH), above[1:] - GAP)
        here = np.maximum.accumulate(np.maximum(here, 0) + steps) - steps
        above[1:] = here
        top = int(np.argmax(here))
        if here[top] > best:
            best, end = float(here[top]), top + 1
    return best, end


class _Vocabulary:
    """The words of each item as a table of bits, which may hold a word too many but never lacks one."""

    def __init__(self, items: Items):
        self.shift = np.uint64(64 - min(28, max(16, int(len(items.words)).bit_length() + 5)))
        self.bits = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.bits[self._spots(items.words, np.repeat(np.arange(len(items.ids)), np.diff(items.at)))] = True

    def _spots(self, words: np.ndarray, item: np.ndarray) -> np.ndarray:
        return (((words ^ (item.astype(np.uint64) * STEP)) * STEP) >> self.shift).astype(np.int64)

    def shared(self, words: np.ndarray, low: np.ndarray, high: np.ndarray, item: np.ndarray) -> np.ndarray:
        """How many of words[low:high] the item has, for each passage."""
        out = np.zeros(len(low), dtype=np.int64)
        ends = np.cumsum(high - low)
        begin = 0
        while begin < len(low):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + SEEDS_AT_ONCE, side="right")))
            size = (high - low)[begin:end]
            starts = np.cumsum(size) - size
            at = np.arange(int(size.sum())) + np.repeat(low[begin:end] - starts, size)
            known = self.bits[self._spots(words[at], np.repeat(item[begin:end], size))]
            out[begin:end] = np.add.reduceat(known, starts, dtype=np.int64)
            begin = end
        return out


def _match(items: Items, least: float, least_words: int) -> Callable[[Batches], Batches]:
    sizes = np.diff(items.at)

    def found(words: np.ndarray, item: int, first: int, last: int, low: int, high: int) -> tuple[float, int]:
        """Share of an item that words[low:high] recovers, and where it ends; first and last are offsets of its start."""
        own = items.words[items.at[item] : items.at[item + 1]]
        for start in (first, last):
            if start >= low and np.array_equal(words[start : min(high, start + len(own))], own):
                return 1.0, start + len(own)
        if np.isin(own, words[low:high]).sum() < least * len(own):
            return 0.0, 0
        score, stop = align(own, words[low:high])
        return score / len(own), low + stop

    def match(batches: Batches) -> Batches:
        find, vocabulary = _finder(items.seeds), _Vocabulary(items)
        for batch, data, offsets in passes(batches, "text"):
            words, at = word_hashes(data, offsets, BETWEEN_WORDS)
            runs, text, place = _runs_of_words(words, at)
            hits = find(runs)
            first, last = (np.searchsorted(items.seeds, runs[hits], side=s) for s in ("left", "right"))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            until = np.concatenate(([0], np.cumsum(last - first)))
            begin = 0
            while begin < len(hits):
                end = int(np.searchsorted(until, until[begin] + SEEDS_AT_ONCE, side="right")) - 1
                if end < len(hits):  # the seeds of a document stay together
                    whole = int(np.searchsorted(text[hits], text[hits[end]]))
                    end = whole if whole > begin else int(np.searchsorted(text[hits], text[hits[begin]], side="right"))
                n = (last - first)[begin:end]
                which = np.repeat(np.arange(begin, end), n)
                seed = np.arange(len(which)) + np.repeat(first[begin:end] - (until[begin:end] - until[begin]), n)
                begin = end
                long = sizes[items.item[seed]] >= least_words
                which, seed = which[long], seed[long]
                if not len(seed):
                    continue
                # Offsets of an item's start, in words of the pass; near ones form a passage.
                doc, item, offset = text[hits[which]], items.item[seed], place[hits[which]] - items.place[seed]
                offset += at[doc]
                order = np.lexsort((offset, item, doc))
                doc, item, offset = doc[order], item[order], offset[order]
                spread = sizes[item] // 2 + 2
                cuts = np.flatnonzero((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (np.diff(offset) > spread[1:])) + 1
                head, tail = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(doc)])) - 1
                doc, item, spread = doc[head], item[head], spread[head]
                low = np.maximum(at[doc], offset[head] - spread)
                high = np.minimum(at[doc + 1], offset[tail] + sizes[item] + spread)
                for k in np.flatnonzero(vocabulary.shared(words, low, high, item) >= least * sizes[item]).tolist():
                    pair = int(doc[k]), int(item[k])
                    if best.get(pair, (0.0, 0))[0] < 1:
                        score, stop = found(words, pair[1], int(offset[head[k]]), int(offset[tail[k]]), int(low[k]), int(high[k]))
                        if score >= least and score > best.get(pair, (0.0, 0))[0]:
                            best[pair] = score, stop - int(at[pair[0]])
            out: dict[str, list] = {c: [] for c in ("row", "item_id", "score", "first_word", "item_words")}
            for (d, i), (score, stop) in best.items():
                for c, v in zip(out, (d, items.ids[i], score, max(0, stop - int(sizes[i])), int(sizes[i])), strict=True):
                    out[c].append(v)
            ids = batch.column("doc_id").take(pa.array(out["row"], pa.int64()))
            keys = batch.column("text_key").take(pa.array(out["row"], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, pa.array(out["item_id"], pa.int64()), pa.array(out["score"], pa.float64()), pa.array(out["first_word"], pa.int64()), pa.array(out["item_words"], pa.int64())],
                ["doc_id", "text_key", "item_id", "score", "first_word", "item_words"])
    return match


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, least_words: int = 5) -> DataFrame:
    """Documents that hold at least ``least`` of a benchmark item.

    docs needs ``doc_id`` (long) and ``text``, benchmark ``item_id`` (long) and ``text``; other columns are ignored.  Returns
    one row for each document and item: doc_id, text_key (xxhash64 of the text), item_id, score (1 for a whole copy),
    first_word (about where the passage starts) and item_words.  Null and empty texts match nothing, nor do items of
    fewer than ``least_words`` words, which occur by chance.  Repeated rows each give rows of their own.
    """
    schema = "doc_id long, text_key long, item_id long, score double, first_word long, item_words long"
    rows = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    wanted = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    scans = 1 + int((wanted.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0) // SCAN_WORDS)
    out = docs.sparkSession.createDataFrame([], schema)
    for scan in range(scans):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).orderBy("item_id", "text").collect()  # bounded by SCAN_WORDS
        items = Items.of([r["item_id"] for r in part], [r["text"] for r in part])
        if len(items.seeds):
            out = out.union(rows.mapInArrow(_match(items, least, least_words), schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("text_key").alias("_leaked")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"].cast("string")) == F.col("_leaked"), "left_anti")
