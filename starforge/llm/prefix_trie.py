"""Prefix trie of conversations: where they begin alike, and what a shared prefix saves.

Conversations are ordered by their turns and cut into ranges of about SHARD_TURNS turns, so those with a common prefix
lie side by side.  Each range gives its turns small numbers and grows a ternary search tree of them: a node has the turns
that are smaller, those that follow, and those that are larger.  Conversations go in from the middle of the range outwards,
which keeps the trees of equals balanced.  A node that a neighbouring range may have too lies on the way to the first or
last conversation of a range; only these few are merged across ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import RunTables

SHARD_TURNS = 200_000
ID_RANGE = 1000  # ids of equal conversations are gathered in ranges of so many
TURN_BYTES = 16
NO_ENDS = sha256(b"").hexdigest()
_NODE = ("edge boolean, key binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved long, ends string")
_KINDS = {"boolean": pa.bool_(), "binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in (c.split() for c in _NODE.split(", "))])


def turn_key(role: Column, text: Column) -> Column:
    """The first half of the SHA-256 of a turn; null counts as empty."""
    role, text = F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text.cast("string"), F.lit(""))
    return F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES))


def distinct_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Each distinct sequence of turns with the conversations that consist of it, a row for each range of their ids."""
    one = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").cast("long").alias("turn"), turn_key(F.col("role"), F.col("text")).alias("key"),
        F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).alias("size")).alias("one"))
    if conv_ids is not None:
        one = one.unionByName(conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = one.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("all"))
    paths = whole.select("conv_id", F.unhex(F.array_join(F.transform("all", lambda t: F.hex(t["key"])), "")).alias("path"), F.col("all.size").alias("sizes"))
    return paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("ids")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("members"))


def middle_first(n: int) -> Iterator[int]:
    """0..n-1, the middle of each stretch before what lies on either side."""
    open_ = [(0, n)]
    while open_:
        low, high = open_.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_ += [(middle + 1, high), (low, middle)]


class TurnTree:
    """A ternary search tree over sequences of numbers; node 0 is the empty sequence."""

    def __init__(self):
        self.turn, self.up, self.depth, self.size = [-1], [-1], [0], [0]
        self.smaller, self.after, self.larger = [-1], [-1], [-1]

    def _add(self, turn: int, up: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.up, up), (self.depth, self.depth[up] + 1), (self.size, size),
                              (self.smaller, -1), (self.after, -1), (self.larger, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """Add a sequence; returns its nodes from the root on."""
        way, turn_of = [0], self.turn
        for turn, size in zip(turns, sizes, strict=True):
            at, side = way[-1], self.after
            while (node := side[at]) >= 0 and turn_of[node] != turn:
                at, side = node, self.smaller if turn < turn_of[node] else self.larger
            if node < 0:
                side[at] = node = self._add(turn, way[-1], size)
            way.append(node)
        return way


def _number_turns(paths: list[bytes]) -> list[int]:
    """Small numbers for the turns of all paths in a row, in the order of their keys."""
    halves = np.frombuffer(b"".join(paths), dtype=">u8").astype(np.uint64).reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0]))
    new = np.any(halves[order[1:]] != halves[order[:-1]], axis=1)
    out = np.zeros(len(halves), dtype=np.int64)
    out[order[1:]] = np.cumsum(new)
    return out.tolist()


def _read_paths(batches: Iterator[pa.RecordBatch]) -> tuple[list, ...]:
    """Paths, sizes of their turns, counts, smallest ids and digests of all ids, from rows in order of path and ids."""
    paths, sizes, counts, firsts, ends = [], [], [], [], []
    for batch in batches:
        for path, size, n, first, members in zip(*(batch[c].to_pylist() for c in ("path", "sizes", "n", "first", "members")), strict=True):
            if paths and path == paths[-1]:
                counts[-1] += n
                ends[-1].update(b",")
            else:
                for column, value in ((paths, path), (sizes, size), (counts, n), (firsts, first), (ends, sha256())):
                    column.append(value)
            ends[-1].update(members.encode())
    return paths, sizes, counts, firsts, [e.hexdigest() for e in ends]


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range; those on its edges count without what hangs below other nodes on the edges."""
    paths, sizes, counts, firsts, digests = _read_paths(batches)
    if not paths:
        return
    turns, starts = _number_turns(paths), np.concatenate(([0], np.cumsum([len(s) for s in sizes]))).tolist()
    tree, last_of, ways = TurnTree(), {}, {}
    for row in middle_first(len(paths)):
        way = tree.insert(turns[starts[row] : starts[row + 1]], sizes[row])
        last_of[way[-1]] = row
        if row in (0, len(paths) - 1):
            ways[row] = way
    total = len(tree.turn)
    keys: dict[int, bytes] = {}
    for row, way in ways.items():
        prefix = sha256()
        for depth, node in enumerate(way):
            if depth:
                prefix.update(paths[row][(depth - 1) * TURN_BYTES : depth * TURN_BYTES])
            keys[node] = prefix.digest()
    members, children, leaves, saved = ([0] * total for _ in range(4))
    first, up = [2**63 - 1] * total, tree.up
    for node, row in last_of.items():
        members[node], first[node] = counts[row], firsts[row]
    for node in range(total - 1, 0, -1):  # every node comes after the one above it
        above = up[node]
        members[above] += members[node]
        first[above] = min(first[above], first[node])
        if node not in keys:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * tree.size[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    above_key = [keys.get(p) for p in up]
    known = [first[p] if p >= 0 and p not in keys else None for p in up]
    ends = [digests[last_of[i]] if i in last_of else None for i in range(total)]
    columns = [[i in keys for i in range(total)], [keys.get(i) for i in range(total)], above_key, tree.depth, tree.size, first, known, members, children, leaves, saved, ends]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA)


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the nodes on the edges of all ranges, from the deepest to the root."""
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    rows.sort(key=lambda r: -r["depth"])
    by_key = {r["key"]: r for r in rows}
    for r in rows:
        r["n_leaves"] += not r["n_children"]
        r["saved"] += (r["n_convs"] - 1) * r["size"]
        above = by_key.get(r["parent"])
        if above:
            r["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved"] += r["saved"]
    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conv_ids`` may name conversations without turns.  Turns are in order of
    their number, null first; those with the same number, repeated rows too, all count, in the order of their digests.
    Null roles and texts are empty.  A conversation's turns must fit into a task's memory, at some 50 bytes for each.
    Without conversations there is no node.

    Returns conv_id (smallest of those that begin so), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (code points of prefixes that need not be read again, over the whole subtree) and ends_sha256 (of the sorted ids of
    conversations that end here).
    """
    tables = RunTables(turns.sparkSession, "trie")
    paths = tables.keep(distinct_paths(turns, conv_ids))
    n_turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = paths.repartitionByRange(-(-n_turns // SHARD_TURNS) or 1, "path").sortWithinPartitions("path", "ids")
    nodes = tables.keep(ranges.mapInArrow(_grow, _NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    edges = nodes.where("edge").groupBy("key").agg(*(F.max(c).alias(c) for c in ("edge", "parent", "depth", "size", "parent_conv_id", "ends")), F.min("conv_id").alias("conv_id"), *sums)
    # Two ways from root to leaf for each range, whatever the number of conversations.
    joined = tables.keep(edges.select(nodes.columns).repartition(1).mapInArrow(_join_edges, _NODE))
    inner = nodes.where(~F.col("edge"))
    below = inner.where("parent is not null").drop("parent_conv_id").join(joined.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return joined.unionByName(inner.where("parent is null")).unionByName(below).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
