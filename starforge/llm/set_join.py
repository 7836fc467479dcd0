"""Similarity join of documents by the Jaccard similarity of their word shingles.

Documents that could be similar are gathered in signature trees.  A leaf holds one set of
shingles; an inner node holds the OR of the bitmaps below it and the range of their set sizes.
Two trees are walked together: a pair of nodes is left out when the largest overlap that their
bitmaps and sizes allow is too small for the threshold.  Pairs of leaves that remain are compared
exactly.  Pairs that are already connected through other links are not compared again, so a group
of n copies costs about n comparisons, not n * n.

Which documents share a tree is decided by minima of random permutations of their shingles
(``bands`` keys of ``rows`` minima each).  Documents at the threshold share no key with a chance of
(1 - 0.75**5)**60, below one in ten million.  Equal sets count as one leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.hashing import mix, passes
from starforge.llm.shingles import shingle_sets
from starforge.llm.tables import RunTables

LEAVES = 64  # leaves that one task takes from a tree at a time
FAN_OUT = 8  # leaves below an inner node


def _set_ids(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit id for each non-empty set, equal for equal sets."""
    filled = at[:-1][np.diff(at) > 0]
    ids = np.zeros(len(at) - 1, dtype=np.uint64)
    if len(filled):
        sums = np.add.reduceat(mix(sets + np.uint64(1)), filled)
        ids[np.diff(at) > 0] = mix(sums ^ np.add.reduceat(sets, filled))
    return ids


def _describe(words: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch, data, offsets in passes(batches, "text"):
            sets, at = shingle_sets(data, offsets, words)
            sizes = np.diff(at)
            filled = np.flatnonzero(sizes)
            keys = np.zeros((len(filled), bands), dtype=np.uint64)
            for k in range(bands * rows if len(filled) else 0):
                low = np.minimum.reduceat(sets * factors[k], at[:-1][filled])
                band = k // rows
                keys[:, band] = mix(keys[:, band] + low + np.uint64(band + 1))
            ends = np.zeros(len(sizes) + 1, dtype=np.int32)
            np.cumsum((sizes > 0) * bands, out=ends[1:])
            ids = _set_ids(sets, at).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(ids, mask=sizes == 0),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                ["doc_id", "text_key", "n_shingles", "set_id", "keys"])
    return describe


def _sets_of(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in passes(batches, "text"):
            sets, at = shingle_sets(data, offsets, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), batch.column("tree"),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(sets.view(np.int64)))],
                ["set_id", "tree", "shingles"])
    return sets_of


class SignatureTree:
    """Leaves in order of set size with their bitmaps, and inner nodes over FAN_OUT leaves each."""

    def __init__(self, sets: list[np.ndarray], bits: int):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.bitmaps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for row, own in zip(self.bitmaps, sets, strict=True):
            bit = own.view(np.uint64) % np.uint64(bits)
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        # Shingles that share a bit with another of the same set: an overlap may exceed the common bits by as many.
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        first = np.arange(0, len(sets), FAN_OUT)
        self.node_bitmaps = np.bitwise_or.reduceat(self.bitmaps, first, axis=0)
        self.node_hidden = np.maximum.reduceat(self.hidden, first)
        self.node_least = np.minimum.reduceat(self.sizes, first)
        self.node_most = np.maximum.reduceat(self.sizes, first)


def _possible(a: tuple, b: tuple, percent: int) -> np.ndarray:
    """Which pairs of nodes (bitmaps, hidden, least, most) could hold a pair of sets at the threshold."""
    common = np.bitwise_count(a[0][:, None, :] & b[0][None, :, :]).sum(axis=2, dtype=np.int64)
    overlap = np.minimum(common + np.minimum(a[1][:, None], b[1]), np.minimum(a[3][:, None], b[3]))
    return (100 + percent) * overlap >= percent * (a[2][:, None] + b[2])


def walk(a: SignatureTree, b: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of leaves of two trees that bitmaps and sizes don't rule out."""
    nodes = _possible((a.node_bitmaps, a.node_hidden, a.node_least, a.node_most),
                      (b.node_bitmaps, b.node_hidden, b.node_least, b.node_most), percent)
    for i, j in zip(*np.nonzero(nodes), strict=True):
        x, y = slice(i * FAN_OUT, (i + 1) * FAN_OUT), slice(j * FAN_OUT, (j + 1) * FAN_OUT)
        leaves = _possible((a.bitmaps[x], a.hidden[x], a.sizes[x], a.sizes[x]), (b.bitmaps[y], b.hidden[y], b.sizes[y], b.sizes[y]), percent)
        for k, m in zip(*np.nonzero(leaves), strict=True):
            yield x.start + int(k), y.start + int(m)


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _join(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links within one group of leaves: between its two sides, or within it when it has one side only.

    Only links that connect leaves not yet connected are returned; ``group`` names what earlier links connect.
    """
    def join(table: pa.Table) -> pa.Table:
        ids, side, group = (table.column(c).to_numpy() for c in ("set_id", "side", "grp"))
        lists = table.column("shingles").combine_chunks()
        at, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        sets = [flat[at[i] : at[i + 1]] for i in range(len(ids))]
        order = np.lexsort((ids, [len(s) for s in sets]))
        largest = max(map(len, sets))
        bits = 1 << min(16, max(9, (8 * largest - 1).bit_length()))
        sides = [order[side[order] == k] for k in np.unique(side)]
        trees = [SignatureTree([sets[i] for i in own], bits) for own in sides]
        known = {g: g for g in group.tolist()}

        def top(g: int) -> int:
            while known[g] != g:
                known[g] = g = known[known[g]]
            return g

        out: list[tuple[int, int]] = []
        for i, j in walk(trees[0], trees[-1], percent):
            if len(sides) == 1 and i >= j:
                continue
            x, y = sides[0][i], sides[-1][j]
            g, h = top(int(group[x])), top(int(group[y]))
            if g != h and _linked(sets[x], sets[y], percent):
                known[g] = h
                out.append((int(ids[x]), int(ids[y])))
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})
    return join


def _block(column: str, blocks: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(F.col(column)), F.greatest(blocks, F.lit(1)).cast("long"))


def _tree_links(leaves: DataFrame, percent: int, tables: RunTables) -> DataFrame:
    """Links (a, b) that connect all leaves of a tree which links at the threshold connect.

    leaves: set_id, tree (its root's set_id), shingles; each set once.
    """
    schema = "a long, b long"
    sizes = leaves.groupBy("tree").agg(F.ceil(F.count("*") / LEAVES).alias("blocks"))
    dealt = leaves.join(sizes, "tree")
    # Every part of a large tree also gets the root, so near copies of one text are connected at once.
    within = dealt.withColumn("block", F.explode(F.when(
        F.col("set_id") == F.col("tree"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(_block("set_id", F.col("blocks"))))))
    within = within.select("tree", "block", F.lit(0).alias("side"), "set_id", F.col("set_id").alias("grp"), "shingles")
    first = tables.keep(within.groupBy("tree", "block").applyInArrow(_join(percent), schema))

    # Parts of large trees against each other: all leaves outside the largest connected group meet all leaves.
    large = dealt.where("blocks > 1")
    groups = connected_components(first, tables)
    placed = tables.keep(large.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("grp", F.coalesce("component", "set_id")).drop("component"))
    counts = placed.groupBy("tree", "grp").agg(F.count("*").alias("n"))
    rest = counts.groupBy("tree").agg(F.max_by("grp", "n").alias("main"), F.ceil((F.sum("n") - F.max("n")) / LEAVES).alias("rest_blocks")).where("rest_blocks > 0")
    split = placed.join(rest, "tree")
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = split.where("grp <> main").withColumn("i", _block("set_id", F.col("rest_blocks"))).withColumn("j", numbers("blocks")).withColumn("side", F.lit(0))
    all_ = split.withColumn("j", _block("set_id", F.col("blocks"))).withColumn("i", numbers("rest_blocks")).withColumn("side", F.lit(1))
    columns = ["tree", "i", "j", "side", "set_id", "grp", "shingles"]
    across = one.select(columns).union(all_.select(columns)).groupBy("tree", "i", "j").applyInArrow(_join(percent), schema)
    return first.union(tables.keep(across))


def similar_documents(docs: DataFrame, percent: int = 75, words: int = 5, bands: int = 60, rows: int = 5) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` / 100.

    docs needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row for each input row:
    doc_id, text_key (xxhash64 of the text), n_shingles, group_id (the same for all documents of a group; null
    without words) and component_id (the smallest doc_id of the group).  A text without words, empty or null,
    has no shingles and is its own component.  Rows without doc_id take part, but never name a group unless all
    its rows lack one.  Repeated rows and repeated ids are each a document of their own.
    """
    tables = RunTables(docs.sparkSession, "set-join")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    described = tables.keep(keyed.mapInArrow(_describe(words, bands, rows), "doc_id long, text_key long, n_shingles long, set_id long, keys array<long>"))

    one_each = described.where("set_id is not null").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    distinct = described.join(one_each, ["set_id", "text_key"], "left_semi").select("set_id", F.explode("keys").alias("key"))
    shared = distinct.groupBy("key").agg(F.min("set_id").alias("root"), F.max("set_id").alias("other")).where("root <> other")
    near = distinct.join(shared.select("key", "root"), "key").where("set_id <> root").select("root", "set_id").distinct()
    trees = connected_components(near, tables)

    members = one_each.join(trees.select(F.col("id").alias("set_id"), F.col("component").alias("tree")), "set_id")
    leaves = keyed.select("text_key", "text").join(members, "text_key").select("set_id", "tree", "text").dropDuplicates(["set_id"])
    leaves = tables.keep(leaves.mapInArrow(_sets_of(words), "set_id long, tree long, shingles array<long>"))
    groups = connected_components(_tree_links(leaves, percent, tables), tables)

    grouped = described.drop("keys").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("group_id", F.coalesce("component", "set_id"))
    names = grouped.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(names, "group_id", "left").select(
        "doc_id", "text_key", "n_shingles", "group_id",
        F.when(F.col("group_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def one_of_each_group(docs: DataFrame, **options: int) -> DataFrame:
    """The rows of ``docs`` that remain when one document of each group of similar ones stays: that with the smallest id.

    Rows without words all stay.  Of repeated rows and ids, one row stays.
    """
    found = similar_documents(docs, **options)
    stay = found.where(F.col("group_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_key", "group_id")
    kept = stay.groupBy("group_id", "doc_id").agg(F.min("text_key").alias("text_key")).where("group_id is not null").select("doc_id", "text_key")
    kept = kept.union(stay.where("group_id is null").select("doc_id", "text_key").distinct())
    keyed = docs.withColumn("_key", F.xxhash64(F.col("text").cast("string")))
    same = keyed["doc_id"].cast("long").eqNullSafe(kept["doc_id"]) & (keyed["_key"] == kept["text_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_key"]).drop("_key")
