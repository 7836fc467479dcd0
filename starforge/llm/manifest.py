"""Manifests of datasets: Merkle trees that prove for each row that it is still the one listed.

Every row has a digest.  The rows of a group, in their order, are the leaves of a tree in which two neighbours become
the digest of both; the groups' roots are the leaves of one more tree, whose root stands for the whole dataset.

Trees are stored in blocks of at most 2**height leaves.  The root of a block is a leaf of the tier above, which is cut
into blocks the same way, until one block is left.  Within a block the nodes lie in van Emde Boas order: the upper half
of the levels first, then each subtree below it in one piece, all of them split at half their height again.  So the way
from a leaf to the root stays within few stretches of memory at every scale.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.places import place_within
from starforge.llm.tables import RunTables

HEIGHT = 10
STEPS = "array<struct<before:string,after:string>>"
_DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: each is its length in bytes, a colon and its text, or a dash if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest leads to along the siblings in ``steps``."""
    return F.aggregate(steps, digest, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings in ``steps``, from leaf to root."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda s: F.concat(s["before"], s["after"]))), 256)


@lru_cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """For each level of a complete tree, root first: where its nodes lie in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, dtype=np.int64),)
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    starts = 2 ** len(upper) - 1 + np.arange(2 ** len(upper)) * (2 ** len(lower) - 1)
    return (*upper, *((starts[:, None] + a).ravel() for a in lower))


def build_nodes(leaves: Sequence[str], height: int) -> np.ndarray:
    """The nodes of a tree over up to 2**height leaves, given as hex digests; a node without neighbour is hashed alone."""
    nodes, level = np.zeros((2 ** (height + 1) - 1, 32), dtype=np.uint8), leaves
    for at in reversed(addresses(height + 1)):
        nodes[at[: len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), dtype=np.uint8).reshape(-1, 32)
        level = [sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return nodes


def _texts(nodes: np.ndarray, there: np.ndarray) -> pa.Array:
    """Hex digests where ``there`` is true, in order, and empty strings elsewhere."""
    text = _DIGITS[np.stack([nodes >> 4, nodes & 15], axis=-1)]
    ends = np.concatenate(([0], np.cumsum(there.ravel() * 64))).astype(np.int32)
    return pa.StringArray.from_buffers(there.size, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(text)))


def sibling_steps(nodes: np.ndarray, n: int, height: int) -> pa.ListArray:
    """For each of n leaves the siblings on its way to the root of the block."""
    level = np.arange(height)
    own = np.arange(n)[:, None] >> level
    other = own ^ 1
    there, left = other <= (n - 1) >> level, other < own
    address = np.zeros((n, height), dtype=np.int64)
    for k, at in enumerate(reversed(addresses(height + 1)[1:])):
        address[:, k] = at[other[:, k]]
    sides = [_texts(nodes[address[side]], side) for side in (there & left, there & ~left)]
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))


def _build_tier(nodes: DataFrame, height: int, path: str) -> DataFrame:
    """Write the blocks over (tree, place, total, digest, item) and read them back."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        items = rows["item"].combine_chunks()
        items = pa.StructArray.from_arrays(items.flatten(), [f.name for f in items.type])  # every field may be null
        total = rows["total"][0].as_py()
        own = min(height, (total - 1).bit_length())
        nodes = build_nodes(rows["digest"].to_pylist(), own)
        return pa.table({
            "tree": rows["tree"][:1], "block": pa.array([rows["place"][0].as_py() >> height]), "whole": pa.array([total <= 2**height]),
            "blocks": pa.array([-(-total // 2**height)]), "height": pa.array([own], pa.int32()), "root": pa.array([nodes[0].tobytes().hex()]),
            "nodes": pa.array([nodes.tobytes()]), "items": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), items)})
    item = nodes.schema["item"].dataType.simpleString()
    blocks = nodes.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block").applyInArrow(
        build, f"tree string, block long, whole boolean, blocks long, height int, root string, nodes binary, items array<{item}>")
    blocks.write.parquet(path)
    return nodes.sparkSession.read.schema(blocks.schema).parquet(path)


def _build_tiers(nodes: DataFrame, height: int, path: str) -> DataFrame:
    """Tier upon tier until each tree is whole in one block; returns (tree, tier, digest) of the roots."""
    roots, tier = None, 0
    while True:
        blocks = _build_tier(nodes, height, f"{path}/{tier}")
        ended = blocks.where("whole").select("tree", F.lit(tier).alias("tier"), F.col("root").alias("digest"))
        roots = ended if roots is None else roots.union(ended)
        further = blocks.where("not whole")
        if not further.select("tree").head(1):
            return roots
        nodes = further.select("tree", F.col("block").alias("place"), F.col("blocks").alias("total"), F.col("root").alias("digest"),
                               F.struct("tree", F.col("block").alias("place"), F.lit(tier).alias("tier")).alias("item"))
        tier += 1


def write_manifest(rows: DataFrame, digest: Column, group: str = "lang", order: Sequence[str] = ("doc_id",), keep: Sequence[str] = (), path: str | None = None, height: int = HEIGHT) -> str:
    """Write the manifest of a dataset; returns its folder.

    ``digest`` is the digest of a row, as from ``row_digest``.  Groups are in the order of their values, null first, and
    rows in that of ``order``, then of their digests, so repeated rows and ties give the same root however they are read.
    The manifest holds the columns in ``order`` and ``keep`` with each leaf and nothing else of the rows.  An empty
    dataset gives a manifest without leaves or root.
    """
    tables = RunTables(rows.sparkSession, "manifest")
    path = path or f"{tables.path}/files"
    # A sign before each value keeps the order and sets null apart from the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), digest.alias("digest"), F.struct(*dict.fromkeys([*order, *keep])).alias("item"))
    placed = place_within(leaves, "tree", [*(f"item.{c}" for c in order), "digest"], tables)
    roots = _build_tiers(placed, height, f"{path}/trees")
    items = roots.select(F.lit("").alias("all"), "digest", F.struct("tree", F.lit(0).cast("long").alias("place"), "tier").alias("item"))
    _build_tiers(place_within(items, "all", ["item.tree"], tables).withColumnRenamed("all", "tree"), height, f"{path}/forest")
    return path


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            items, height = one["items"][0].values, one["height"][0].as_py()
            nodes = np.frombuffer(one["nodes"][0].as_buffer(), dtype=np.uint8).reshape(-1, 32)
            own = nodes[addresses(height + 1)[-1][: len(items)]]
            again = pa.array(np.zeros(len(items), dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [items, _texts(own, np.ones(len(items), dtype=bool)), sibling_steps(nodes, len(items), height), *(one[c].take(again) for c in ("above", "subroot", "top"))],
                ["item", "digest", "own", "above", "subroot", "top"])


def _prove_tier(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(item, digest, steps, subroot, top) of each leaf of the blocks, given (tree, block, above, subroot, top)."""
    item = blocks.schema["items"].dataType.elementType.simpleString()
    known = blocks.join(above, ["tree", "block"], "left").withColumn("top", F.coalesce("top", "root")).withColumn("above", F.coalesce("above", F.array().cast(STEPS)))
    proofs = known.select("items", "height", "nodes", "above", "subroot", "top").mapInArrow(_prove, f"item {item}, digest string, own {STEPS}, above {STEPS}, subroot string, top string")
    return proofs.select("item", "digest", F.concat("own", "above").alias("steps"), "subroot", "top")


def _tiers(spark: SparkSession, path: str) -> list[DataFrame]:
    """The tiers below a folder, lowest first; in the last one every tree is whole."""
    tiers = []
    while not tiers or tiers[-1].where("not whole").select("tree").head(1):
        tiers.append(spark.read.parquet(f"{path}/{len(tiers)}"))
    return tiers


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """The kept columns of every row of a manifest, its ``digest``, ``steps`` (siblings from leaf to root; a side without
    one is empty), and the roots of its group (``subroot``) and of the whole dataset (``root``)."""
    above = spark.createDataFrame([], f"tree string, block long, above {STEPS}, subroot string, top string")
    for blocks in reversed(_tiers(spark, f"{path}/forest")):
        proofs = _prove_tier(blocks, above)
        above = proofs.select("item.tree", F.col("item.place").alias("block"), F.col("steps").alias("above"), "subroot", "top")
    groups = proofs.select("item.tree", "item.tier", F.lit(0).cast("long").alias("block"), F.col("steps").alias("above"), F.col("digest").alias("subroot"), "top")
    above = None
    trees = _tiers(spark, f"{path}/trees")
    for tier in reversed(range(len(trees))):
        ended = groups.where(F.col("tier") == tier).drop("tier")
        proofs = _prove_tier(trees[tier], ended if above is None else above.unionByName(ended))
        above = proofs.select("item.*", "steps", "subroot", "top").select("tree", F.col("place").alias("block"), F.col("steps").alias("above"), "subroot", "top") if tier else None
    return proofs.select("item.*", "digest", "steps", "subroot", F.col("top").alias("root"))
