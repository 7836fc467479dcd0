"""Removal of passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes that starts somewhere in a text is a suffix cut to that depth.  The
suffixes are put in groups of equal ones by most-significant-digit passes, and those that are alone in
their group leave after each pass:

1. by anchor, the piece of a suffix with the lowest hash.  Neighbouring suffixes share theirs, so one row
   stands for a run of suffixes, some 75 on average;
2. by all bytes of the run.  Equal runs hold equal suffixes throughout;
3. by the suffixes themselves, in runs that share their anchor with a different run: these are the edges of
   repeated passages.  If an anchor has more runs than one task should compare, they are cut into parts whose
   suffixes have more bytes in common than the anchor, and the parts go through passes 1 and 2 again.

A group that is left has the same bytes through the whole depth, so its members are exactly the repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.hashing import passes, prefix_hashes, stretch_hashes, text_bytes
from starforge.llm.tables import RunTables

ANCHOR_BYTES = 50
GROUP_ROWS = 1024  # different runs of one anchor that are compared at a time; more are cut into parts first
CUT = 4  # a run is cut into about so many parts at a time
_PLACE_BITS = np.uint64(32)


def _lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of values[i : i + width] for every i where the window fits."""
    low, span = values, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _anchors(prefix: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of the anchor of every window of ``length`` bytes, and the hashes of all pieces of ANCHOR_BYTES."""
    anchor = min(ANCHOR_BYTES, length)
    at = np.arange(len(prefix) - anchor)
    pieces = stretch_hashes(prefix, at, at + anchor)
    # The place in the low bits makes the leftmost of equal pieces the lowest.
    chosen = _lowest_in_window((pieces >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64), length - anchor + 1)
    return (chosen & np.uint64(2**32 - 1)).astype(np.int64), pieces


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut all windows of ``length`` bytes into runs that hold the same anchor.

    The anchor of a window is its piece of ANCHOR_BYTES with the lowest hash, so equal windows have equal
    anchors at equal places.  Returns text number, first window, last window, anchor hash, hash of all bytes.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    prefix = prefix_hashes(data)
    chosen, pieces = _anchors(prefix, length)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    fits = np.arange(len(chosen)) + length <= offsets[text + 1]
    start = np.flatnonzero(fits)
    if not len(start):
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
    own = chosen[start]
    new = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1))))
    first = start[new]
    last = start[np.concatenate((new[1:], [len(start)])) - 1]
    return text[first], first, last, pieces[own[new]], stretch_hashes(prefix, first, last + length)


Batches = Iterator[pa.RecordBatch]


def _runs(length: int) -> Callable[[Batches], Batches]:
    def runs(batches: Batches) -> Batches:
        for batch, data, offsets in passes(batches, "text"):
            text, first, last, anchor, whole = window_runs(data, offsets, length)
            keys = batch.column("text_key").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[text]), pa.array(first - offsets[text]), pa.array(last - offsets[text]),
                 pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                ["text_key", "first", "last", "anchor", "whole"])
    return runs


_PIECE = "text_key long, first long, anchor long, whole long, n long, piece binary"


def _pieces(length: int) -> Callable[[Batches], Batches]:
    """The bytes of the runs that a text stands for."""
    def pieces(batches: Batches) -> Batches:
        for batch, data, offsets in passes(batches, "text"):
            out: dict[str, list] = {c: [] for c in ("text_key", "first", "anchor", "whole", "n", "piece", "kinds")}
            for key, runs, begin in zip(batch.column("text_key").to_pylist(), batch.column("runs").to_pylist(), offsets[:-1].tolist(), strict=True):
                for run in runs:
                    out["text_key"].append(key)
                    for c in ("first", "anchor", "whole", "n", "kinds"):
                        out[c].append(run[c])
                    out["piece"].append(data[begin + run["first"] : begin + run["last"] + length].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if c == "piece" else pa.int64()) for c, v in out.items()], list(out))
    return pieces


def _parts(length: int, width: int) -> Callable[[Batches], Batches]:
    """Cut runs where the distance from a suffix to its anchor is a multiple of ``width``.

    Equal suffixes have equal distances, so they come into parts of the same distances.  The bytes that all suffixes of
    such distances have in common, length - width + 1 of them, are the part's anchor.
    """
    def parts(batches: Batches) -> Batches:
        for batch, data, offsets in passes(batches, "piece"):
            prefix = prefix_hashes(data)
            start, last = offsets[:-1], offsets[1:] - length
            anchor = _anchors(prefix, length)[0][start]
            nearest = (anchor - last) // width
            count = (anchor - start) // width - nearest + 1
            row = np.repeat(np.arange(len(count)), count)
            near = (nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * width
            from_, to = anchor[row] - near - width + 1, anchor[row] - near
            common = stretch_hashes(prefix, to, from_ + length)
            first, end = np.maximum(from_, start[row]), np.minimum(to, last[row]) + length
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(row)), pa.array(batch.column("first").to_numpy()[row] + first - start[row]),
                 pa.array(common.view(np.int64)), pa.array(stretch_hashes(prefix, first, end).view(np.int64)), batch.column("n").take(pa.array(row)),
                 pa.array([data[a:b].tobytes() for a, b in zip(first.tolist(), end.tolist(), strict=True)], pa.binary())],
                ["text_key", "first", "anchor", "whole", "n", "piece"])
    return parts


def _compare(length: int) -> Callable[[Batches], Batches]:
    """In rows sorted by anchor: the bytes from the first to the last suffix of each lone run that occurs in another run too."""
    def found(table: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(table.column("piece").combine_chunks())
        count = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        start = offsets[row] + place
        _, at, times = np.unique(stretch_hashes(prefix_hashes(data), start, start + length), return_inverse=True, return_counts=True)
        again = np.flatnonzero((times[at] > 1) & (table.column("n").to_numpy() == 1)[row])
        low, high = np.full(len(count), length), np.full(len(count), -1)
        np.minimum.at(low, row[again], place[again])
        np.maximum.at(high, row[again], place[again])
        # All repeats in a run hold its anchor, so those between the first and the last one add no bytes.
        rows = np.flatnonzero(high >= 0)
        first = table.column("first").to_numpy()[rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(table.column("text_key").to_numpy()[rows]), pa.array(first + low[rows]), pa.array(first + high[rows] + length)], ["text_key", "low", "high"])

    def compare(batches: Batches) -> Batches:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            anchor = table.column("anchor").to_numpy()
            cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            cut = int(cuts[-1]) if len(cuts) else 0
            if cut:
                yield found(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None and held.num_rows:
            yield found(held)
    return compare


def _cut(batches: Batches) -> Batches:
    """Merge the spans of each text and take their bytes out."""
    for batch, data, offsets in passes(batches, "text"):
        lists = batch.column("spans")
        at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        flat = lists.flatten()
        low, high = flat.field("low").to_numpy(), flat.field("high").to_numpy()
        spans, kept = [], []
        for i in range(batch.num_rows):
            text = data[offsets[i] : offsets[i + 1]]
            a, b = low[at[i] : at[i + 1]], high[at[i] : at[i + 1]]
            if len(a):
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate(b[order])
                new = np.concatenate(([True], a[1:] > b[:-1]))
                a, b = a[new], b[np.concatenate((new[1:], [True]))]
                marks = np.zeros(len(text) + 1, dtype=np.int8)
                marks[a] += 1
                marks[b] -= 1
                text = text[np.cumsum(marks[:-1]) == 0]
            spans.append([{"low": x, "high": y} for x, y in zip(a.tolist(), b.tolist(), strict=True)])
            kept.append(text.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"])


def _widths(length: int) -> list[int]:
    """How many distances from suffix to anchor a part covers, pass by pass; parts of one distance hold one suffix."""
    widths = [1]
    while widths[-1] * CUT < length - min(ANCHOR_BYTES, length) + 1:
        widths.append(widths[-1] * CUT)
    return widths[::-1]


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Take out of each text every byte that a string of ``length`` bytes covers which also starts anywhere else.

    docs needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row for each input row: doc_id,
    n_bytes (of the text in UTF-8), spans (the removed stretches [low, high) in bytes, apart and in order) and kept
    (the remaining bytes; they need not be whole characters).  Matches lie within one text, overlap freely and are
    judged on the input, so all copies go.  A null text is an empty one; repeated rows are copies of each other.
    """
    tables = RunTables(docs.sparkSession, "repeats")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    runs = keyed.select("text_key", "text").mapInArrow(_runs(length), "text_key long, first long, last long, anchor long, whole long")

    common = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    again = tables.keep(runs.join(common, "anchor", "left_semi"))
    kinds = again.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last")).alias("place"))
    kinds = tables.keep(kinds.select("anchor", "whole", "n", "place.*"))
    inside = again.join(kinds.where("n > 1").select("whole"), "whole").select("text_key", F.col("first").alias("low"), (F.col("last") + length).alias("high"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    to_compare = kinds.join(mixed, "anchor").groupBy("text_key").agg(F.collect_list(F.struct("anchor", "whole", "n", "kinds", "first", "last")).alias("runs"))
    one_text = keyed.select("text_key", "text").join(to_compare, "text_key").dropDuplicates(["text_key"])
    pieces = tables.keep(one_text.mapInArrow(_pieces(length), _PIECE + ", kinds long"))
    few, found, used = [pieces.where(F.col("kinds") <= GROUP_ROWS)], [inside], [again, kinds, pieces]
    for width in _widths(length):
        many = pieces.where(F.col("kinds") > GROUP_ROWS)
        if many.isEmpty():
            break
        parts = tables.keep(many.mapInArrow(_parts(length, width), _PIECE))
        alike = parts.groupBy("anchor", "whole").agg(F.sum("n").alias("n"), F.count("*").alias("runs"), F.min(F.struct("text_key", "first", "piece")).alias("one"))
        alike = tables.keep(alike.select("anchor", "whole", "n", "runs", "one.*"))
        found.append(parts.where("n = 1").join(alike.where("runs > 1").select("whole"), "whole").select(
            "text_key", F.col("first").alias("low"), (F.col("first") + F.length("piece")).alias("high")))
        mixed = alike.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
        pieces = tables.keep(alike.drop("runs").join(mixed, "anchor"))
        few.append(pieces.where(F.col("kinds") <= GROUP_ROWS))
        used += [parts, alike, pieces]
    dealt = reduce(DataFrame.unionByName, few).drop("kinds").repartition("anchor").sortWithinPartitions("anchor")
    found.append(dealt.mapInArrow(_compare(length), "text_key long, low long, high long"))

    spans = tables.keep(reduce(DataFrame.union, found).groupBy("text_key").agg(F.collect_set(F.struct("low", "high")).alias("spans")))
    tables.drop(*used)
    none = F.array().cast("array<struct<low:bigint,high:bigint>>")
    return keyed.join(spans, "text_key", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(
        _cut, "doc_id long, n_bytes long, spans array<struct<low:long,high:long>>, kept binary")
