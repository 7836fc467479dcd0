"""Packing of documents into sequences of fixed length, for training without padding or needless cuts.

Only lengths matter to a packing, and there are no more lengths than places in a sequence.  So the search works on how many
pieces have each length.  It packs one share of them and repeats the result for all equal shares; what it packed least
well goes back to the rest, which is packed the same way.  The work hardly depends on the number of documents.

The search is a grouping genetic algorithm.  Its individuals are packings and its genes whole sequences: a child takes
well-filled ones of one parent, then those of the other that the pieces left over still allow, and fits the displaced
pieces in where they leave the least room.  Islands breed packings side by side and send their best to each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.byte_ids import ByteIds
from starforge.llm.hashing import passes
from starforge.llm.places import place_within
from starforge.llm.tables import RunTables

SHARE = 8192  # pieces that one search packs
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 2, 8, 4
INJECTED = 48  # full sequences that a child takes from its second parent, at most

Packing = list[tuple[int, ...]]  # the lengths in each sequence, longest first
Batches = Iterator[pa.RecordBatch]


def best_fit(stock: Counter, capacity: int) -> Packing:
    """Put each piece, longest first, where it leaves the least room, or into a new sequence."""
    with_room: list[Packing] = [[] for _ in range(capacity + 1)]
    rooms = 0  # a bit for each room that some sequence has
    for length in sorted(stock.elements(), reverse=True):
        one, room = (), capacity
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            one = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        with_room[room - length].append((*one, length))
        rooms |= 1 << (room - length)
    return [one for group in with_room for one in group]


def tightest_fit(stock: Counter, capacity: int) -> Packing:
    """Open a sequence with the longest piece left and add those that together leave the least room, long ones first."""
    left, packing = sorted(stock.elements(), reverse=True), []
    while left:
        room, sums, ways = capacity - left[0], 1, []
        every = (1 << (room + 1)) - 1
        for length in left[1:]:  # a bit for each sum that the pieces so far can have
            ways.append(sums)
            sums |= sums << length & every
            if sums >> room:
                break
        total, taken = sums.bit_length() - 1, [0]
        for i in range(len(ways) - 1, -1, -1):
            if not ways[i] >> total & 1:
                taken.append(i + 1)
                total -= left[i + 1]
        packing.append(tuple(left[i] for i in sorted(taken)))
        for i in sorted(taken, reverse=True):
            del left[i]
    return packing


def breed(one: Packing, other: Packing, capacity: int, random: Random) -> Packing:
    """One parent's packing with some full sequences of the other; what they displace is packed anew with some of the worst."""
    full = [b for b in other if sum(b) == capacity]
    start = random.randrange(len(full) + 1)
    taken = full[start : start + random.randrange(1, INJECTED)]
    twice, loose = Counter(n for b in taken for n in b), Counter()
    packing, apart = [*taken], random.randrange(1, INJECTED)
    for b in sorted(one, key=lambda b: (sum(b) == capacity, random.random())):
        if apart > 0 or any(twice.get(n) for n in b):
            apart -= 1
            for n in b:
                if twice.get(n):
                    twice[n] -= 1
                else:
                    loose[n] += 1
        else:
            packing.append(b)
    return packing + max((fit(loose, capacity) for fit in (best_fit, tightest_fit)), key=fitness)


def fitness(packing: Packing) -> tuple[int, int]:
    """Fewer sequences are better, then those with the room left in few of them."""
    return -len(packing), sum(sum(b) ** 2 for b in packing)


def fewest(stock: Counter, capacity: int) -> int:
    """No packing has fewer sequences: no two pieces of over half the capacity share one, and few others fit beside them."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[list(stock)] = list(stock.values())
    n, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half, small = capacity // 2, np.arange(capacity // 2 + 1)  # pieces shorter than ``small`` are left out of account
    beside = (n[capacity - small] - n[half]) * capacity - (tokens[capacity - small] - tokens[half])
    others = tokens[half] - np.concatenate(([0], tokens[:half])) - beside
    return int(n[-1] - n[half] + max(0, np.max(-(-others // capacity))))


def evolve(population: list[Packing], stock: Counter, capacity: int, random: Random) -> list[Packing]:
    """Some generations of one island, best packing first; it ends early where none can be better."""
    if not population:
        population = [best_fit(stock, capacity)]
    for _ in range(GENERATIONS):
        if len(population[0]) == fewest(stock, capacity):
            break
        children = [breed(random.choice(population), random.choice(population), capacity, random) for _ in range(POPULATION)]
        population = sorted(population + children, key=fitness, reverse=True)[:POPULATION]
    return population


def pack_lengths(stock: np.ndarray, search: Callable[[Counter], Packing]) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sequences and how often each occurs, for ``stock[n]`` pieces of length n."""
    capacity, left = len(stock) - 1, stock.astype(np.int64)
    if left[capacity]:
        yield (capacity,), int(left[capacity])
    left[capacity] = left[0] = 0
    while pieces := int(left.sum()):
        shares = -(-pieces // SHARE)
        share = left // shares
        if share.sum() < SHARE // 4:  # too few of each length to repeat anything
            shares, share = 1, left
        left = left - shares * share
        packing = Counter(search(Counter({int(n): int(share[n]) for n in np.flatnonzero(share)})))
        # The better half goes out, and whatever wastes no more than the mean; a last share as a whole.
        fill = np.sort([sum(b) for b in packing.elements()])
        enough = min(fill.mean(), fill[len(fill) // 2]) if left.any() or shares > 1 else 0
        for b, n in packing.items():
            if sum(b) >= enough:
                yield b, n * shares
            else:
                np.add.at(left, list(b), n * shares)


def on_islands(spark: SparkSession, capacity: int) -> Callable[[Counter], Packing]:
    """A search in which each island is a task; between epochs it gets the best packing of its neighbour."""
    def search(stock: Counter) -> Packing:
        best: dict[int, Packing] = {}
        for epoch in range(EPOCHS):
            def island(batches: Batches, best: dict[int, Packing] = best, epoch: int = epoch) -> Batches:
                for batch in batches:
                    for i in batch.column("id").to_pylist():
                        elites = [best[k] for k in (i, (i + 1) % ISLANDS) if k in best]
                        packing = evolve(sorted(elites, key=fitness, reverse=True), stock, capacity, Random(epoch * ISLANDS + i))[0]
                        yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([packing], pa.list_(pa.list_(pa.int64())))], ["id", "packing"])
            found = spark.range(0, ISLANDS, 1, ISLANDS).mapInArrow(island, "id long, packing array<array<long>>").collect()  # SHARE lengths each
            best = {r["id"]: [tuple(b) for b in r["packing"]] for r in found}
            if max(map(fitness, best.values()))[0] == -fewest(stock, capacity):
                break
        return max(best.values(), key=fitness)
    return search


def _slots(packed: Iterator[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go: rows of length, number of the first such piece, first sequence, pieces of this
    length in each sequence and place of the first one; in order of the first two."""
    rows, before, sequence = [], Counter(), 0
    for one, times in packed:
        offset = 0
        for length, n in sorted(Counter(one).items()):
            rows.append((length, before[length], sequence, n, offset))
            before[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T


def pack_pieces(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add to each row the ``sequence_id`` and ``offset`` at which its ``length`` (1 to ``capacity``) has its place.

    Every sequence is filled from 0 without gaps.  Equal lengths are dealt out in ``order``, so the result is the same
    however the rows are read, but for rows that are equal in it.  Other columns
    stay as they are; earlier ones of the two new names are replaced.
    """
    spark, tables = pieces.sparkSession, RunTables(pieces.sparkSession, "packing")
    written = tables.keep(pieces.select("length", F.struct(*pieces.columns).alias("row")))
    stock = np.zeros(capacity + 1, dtype=np.int64)
    for row in written.groupBy("length").count().collect():  # a row for each length
        stock[row["length"]] = row["count"]
    slots = _slots(pack_lengths(stock, on_islands(spark, capacity)))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def find_place(own: pa.Array, place: pa.Array) -> pa.Array:
        length, first, sequence, n, offset = slots
        own, place = own.to_numpy(), place.to_numpy()
        at = np.searchsorted((length << 40) + first, (own << 40) + place, side="right") - 1
        nth = place - first[at]
        return pa.StructArray.from_arrays([pa.array(sequence[at] + nth // n[at]), pa.array(offset[at] + nth % n[at] * own)], ["sequence_id", "offset"])
    placed = place_within(written, "length", [f"row.{c}" for c in order], tables).withColumn("found", find_place("length", "place"))
    return placed.select(*(F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")), "found.*")


def _cut_texts(tokenizer: str, end_id: int, capacity: int) -> Callable[[Batches], Batches]:
    def cut(batches: Batches) -> Batches:
        encoder = ByteIds.of(tokenizer)
        for batch, data, offsets in passes(batches, "text"):
            ids, at = encoder.encode(data, offsets)
            ids = np.insert(ids, at[1:], end_id)
            at = (at + np.arange(len(at))).astype(np.int64)
            size = np.diff(at)
            n = -(-size // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            start = np.maximum(0, size[row] - (n[row] - piece) * capacity)  # the first piece is what is left over
            ends = np.append(at[row] + start, at[-1])
            binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(piece), pa.array(start), pa.array(np.diff(ends)), binary.cast(pa.binary())],
                                             ["doc_id", "piece", "start", "length", "ids"])
    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The token ids of each text and ``end_id`` after them, in pieces of at most ``capacity``.

    docs needs ``doc_id`` and ``text``; a null text is empty and has the end id alone.  Only texts with more ids are cut: all
    pieces but the first have ``capacity`` ids.  ``tokenizer`` is a file of the tokenizers library, of a byte-level kind,
    that every worker can read.  Returns doc_id, piece (from 0), start, length and ids (unsigned 32-bit, little-endian).
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_cut_texts(tokenizer, end_id, capacity), "doc_id long, piece long, start long, length long, ids binary")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The ids of each whole sequence, from the packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids", "doc_id")))  # at most as many as a sequence has places
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"))
