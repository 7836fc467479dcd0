"""Files of token ids: texts through a public tokenizer, entropy-coded in blocks and read back.

A folder of token files holds two Parquet tables.  ``codebook`` has the code length of every id, from the
counts of the whole corpus.  ``blocks`` has the ids of whole documents in order of doc_id, some BLOCK_TOKENS
in a row of the table, as Huffman codes with a bit offset for every 128th id.  Each block can be read alone,
and readers reach the folder through Spark, wherever it lies.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.hashing import passes, prefix_hashes, stretch_hashes
from starforge.llm.huffman import Codebook, code_lengths
from starforge.llm.shingles import LOWER, word_places
from starforge.llm.tables import RunTables

BLOCK_TOKENS = 1 << 18
CACHED_WORDS = 400_000  # words whose ids a worker process remembers, some 60 MB; common ones soon come again
BLOCKS = "part int, start long, doc_ids array<long>, sizes array<long>, offsets array<long>, bits binary"

#: Kinds of bytes in a word: 1 letter, 2 digit, 3 other sign; 0 is white space, an apostrophe or part of a longer character.
_KIND = np.array([0 if b <= 32 or b >= 127 or b == ord("'") else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)])
_SMALL = np.array([97 <= b <= 122 for b in range(256)])
#: Whether a word can be cut between a byte of one kind and one of another; digits stand alone.
_CUT = np.array([[False] * 4, [False, False, True, True], [False, True, True, True], [False, True, True, False]])

Batches = Iterator[pa.RecordBatch]


def _cut_words(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into runs of letters, single digits and runs of other signs, as far as they are ASCII."""
    kind = _KIND[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = _CUT[kind[:-1], kind[1:]]
    cut[offsets] = False
    places = np.flatnonzero(cut)
    return np.sort(np.concatenate((first, places))), np.sort(np.concatenate((last, places))), at + np.searchsorted(places, offsets)


class WordIds:
    """Token ids of words, each encoded once.

    The tokenizer must cut at white space and drop it, so a text's ids are those of its words in a row.  Where it also cuts
    between letters, digits and other signs, or takes capitals as small letters, fewer different words are left.
    """

    _open: dict[str, WordIds] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        signs = [chr(b) for b in np.flatnonzero(_KIND == 3)]
        self.folds, self.cuts = ids("A") == ids("a"), ids(" ".join(f"a{s}b1{s}22c" for s in signs)) == ids(" ".join(f"a {s} b 1 {s} 2 2 c" for s in signs))
        # Words of small letters alone can skip the steps before the vocabulary where these leave such words as they are.
        self.direct, letters = Tokenizer.from_file(path), "abcdefghijklmnopqrstuvwxyz"
        before, split = self.direct.normalizer, self.direct.pre_tokenizer
        if (not before or before.normalize_str(letters) == letters) and (not split or [w for w, _ in split.pre_tokenize_str(letters)] == [letters]):
            self.direct.normalizer = self.direct.pre_tokenizer = None
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    @classmethod
    def of(cls, path: str) -> WordIds:
        """The one of this worker process."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def clear(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.start = np.zeros(1, dtype=np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end, and the n+1 offsets of each text's ids."""
        lower = LOWER[data]
        whole = lower.tobytes()
        plain = not any(s in whole for s in self.special)  # special tokens keep their case and stay in one piece
        if plain and self.folds:
            data = lower
        first, last, at = word_places(data, offsets)
        if plain and self.cuts:
            first, last, at = _cut_words(data, offsets, first, last, at)
        hashes, one, which = np.unique(stretch_hashes(prefix_hashes(data), first, last), return_index=True, return_inverse=True)
        if len(self.number) > CACHED_WORDS:
            self.clear()
        keys = hashes.tolist()
        number = np.fromiter(map(self.number.get, keys, repeat(-1)), dtype=np.int64, count=len(keys))
        new = np.flatnonzero(number < 0)
        if len(new):
            others = np.concatenate(([0], np.cumsum(~_SMALL[data])))
            letters = others[first[one[new]]] == others[last[one[new]]]
            new = np.concatenate((new[letters], new[~letters]))
            raw, n_letters = data.tobytes(), int(letters.sum())
            words = [raw[i:j].decode("utf-8") for i, j in zip(first[one[new]].tolist(), last[one[new]].tolist(), strict=True)]
            found = [e.ids for e in self.direct.encode_batch_fast(words[:n_letters], add_special_tokens=False)]
            found += [e.ids for e in self.tokenizer.encode_batch_fast(words[n_letters:], add_special_tokens=False)]
            number[new] = np.arange(len(self.number), len(self.number) + len(new))
            self.number.update(zip(hashes[new].tolist(), number[new].tolist(), strict=True))
            self.start = np.concatenate([self.start, self.start[-1] + np.cumsum([len(x) for x in found])])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32)])
        number = number[which]
        begin, size = self.start[number], self.start[number + 1] - self.start[number]
        ends = np.concatenate(([0], np.cumsum(size)))
        places = np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])
        return self.ids[places], ends[at]


def _encode_texts(tokenizer: str, end_id: int) -> Callable[[Batches], Batches]:
    def encode(batches: Batches) -> Batches:
        words = WordIds.of(tokenizer)
        for batch, data, offsets in passes(batches, "text"):
            ids, at = words.encode(data, offsets)
            ids = np.insert(ids, at[1:], end_id)
            at = (at + np.arange(len(at))).astype(np.int64)
            binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(at * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at)), binary.cast(pa.binary())], ["doc_id", "size", "ids"])
    return encode


def _count_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, dtype=np.int64)
    for _, data, _ in passes(batches, "ids"):
        own = np.bincount(np.ascontiguousarray(data).view("<u4"), minlength=len(counts))
        own[: len(counts)] += counts
        counts = own
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


def _write_blocks(lengths: np.ndarray) -> Callable[[Batches], Batches]:
    def write(batches: Batches) -> Batches:
        book, part, start = Codebook(lengths), TaskContext.get().partitionId(), 0
        for batch, data, _ in passes(batches, "ids", 4 * BLOCK_TOKENS):
            ids = np.ascontiguousarray(data).view("<u4")
            bits, offsets = book.encode(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([batch.column("doc_id")], pa.list_(pa.int64())),
                 pa.array([batch.column("size")], pa.list_(pa.int64())), pa.array([offsets]), pa.array([bits])],
                ["part", "start", "doc_ids", "sizes", "offsets", "bits"])
            start += len(ids)
    return write


def write_tokens(docs: DataFrame, tokenizer: str, path: str | None = None, end_id: int = 1) -> str:
    """Encode every text and write the token files; returns their folder.

    docs needs ``doc_id`` (long) and ``text``; other columns are ignored.  ``tokenizer`` is a file of the tokenizers
    library that every worker can read, of a kind that drops white space.  Each document ends with ``end_id``; an
    empty or null text has that id alone.  Documents are in order of doc_id, those without one first; repeated ids
    are in order of their content.  An empty table gives files without blocks.
    """
    tables = RunTables(docs.sparkSession, "tokens")
    path = path or f"{tables.path}/files"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = tables.keep(rows.mapInArrow(_encode_texts(tokenizer, end_id), "doc_id long, size long, ids binary"))
    # One row for each id of the vocabulary at most.
    counted = ids.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts, max(16, int(np.count_nonzero(counts)).bit_length()))
    book = docs.sparkSession.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int")
    book.coalesce(1).write.parquet(f"{path}/codebook")
    ordered = ids.withColumn("tie", F.xxhash64("ids")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(_write_blocks(lengths), BLOCKS).write.parquet(f"{path}/blocks")
    tables.drop(ids)
    return path


def _read_blocks(lengths: np.ndarray) -> Callable[[Batches], Batches]:
    def read(batches: Batches) -> Batches:
        book = Codebook(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, sizes, offsets = (batch.column(c)[row].values for c in ("doc_ids", "sizes", "offsets"))
                ends = np.concatenate(([0], np.cumsum(sizes.to_numpy())))
                ids = book.decode(batch.column("bits")[row].as_buffer(), offsets.to_numpy(), int(ends[-1]))
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ends[:-1] + batch.column("start")[row].as_py()), sizes, binary.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
    return read


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids of all documents before it), n_tokens (with the end
    id) and ids (unsigned 32-bit integers, little-endian)."""
    book = spark.read.schema("id long, length int").parquet(f"{path}/codebook").toPandas()  # bounded by the vocabulary
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, dtype=np.int64)
    lengths[book["id"]] = book["length"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written partition
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(starts, "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")
    return placed.mapInArrow(_read_blocks(lengths), "doc_id long, start long, n_tokens long, ids binary")
