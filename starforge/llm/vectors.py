"""Near-duplicate vectors by p-stable hashing for Euclidean distance and exact cosine checks.

On unit vectors a cosine of c is a distance of sqrt(2 - 2c).  A table cuts ``projections`` random projections
into cells of ``width``; vectors in the same cells share a bucket and are compared exactly.  With the defaults,
two vectors at a cosine of 0.93 meet in one of the 90 tables with a chance of 0.999, at 0.97 of 0.99999999.
A pair that meets in several tables counts in the first one only, which both sides' bucket keys tell, so links
are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components, smallest_reachable
from starforge.llm.hashing import mix
from starforge.llm.tables import RunTables

BLOCK_ROWS = 256  # vectors of a bucket that one step compares with as many others

Batches = Iterator[pa.RecordBatch]


def _hash(tables: int, projections: int, width: float, seed: int) -> Callable[[Batches], Batches]:
    def hashed(batches: Batches) -> Batches:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            rows, vectors, labels, keys = [], [], [], []
            wanted = zip(batch.column("row").to_pylist(), batch.column("label").to_pylist(), batch.column("embedding"), strict=True)
            by_size: dict[int, list] = {}
            for row, label, vector in wanted:
                values = vector.values
                if label is None or values is None or values.null_count or not len(values):
                    continue
                v = values.to_numpy().astype(np.float64)
                if np.isfinite(v).all() and v.any():
                    by_size.setdefault(len(v), []).append((row, label, v))
            for size, found in by_size.items():
                if size not in planes:
                    random = np.random.default_rng([seed, size])
                    planes[size] = random.standard_normal((size, tables * projections)), random.uniform(0, width, tables * projections)
                x = np.stack([v for _, _, v in found])
                unit = x / np.abs(x).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                cells = np.floor((unit @ planes[size][0] + planes[size][1]) / width).astype(np.int64).view(np.uint64).reshape(len(x), tables, projections)
                own = mix(np.array([label for _, label, _ in found], dtype=np.int64).view(np.uint64))[:, None] + np.arange(tables, dtype=np.uint64) + np.uint64(size << 20)
                for k in range(projections):
                    own = mix(own * np.uint64(3) + cells[:, :, k])
                rows += [row for row, _, _ in found]
                vectors += [v.tobytes() for v in x]
                keys += own.view(np.int64).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(vectors, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["row", "vector", "keys"])
    return hashed


def _groups(batches: Batches, column: str) -> Iterator[pa.Table]:
    """The rows of each value of a column that the batches are sorted by."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            if begin == end:
                continue
            if held and held[0].column(column)[0].as_py() != values[begin]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _compare(least: float) -> Callable[[Batches], Batches]:
    """Number of links that this bucket is the first to show, and links that connect what the bucket connects."""
    def compare(batches: Batches) -> Batches:
        for group in _groups(batches, "task"):
            row, side, table = (group.column(c).to_numpy() for c in ("row", "side", "bucket"))
            x = np.stack([np.frombuffer(v.as_buffer(), dtype=np.float64) for v in group.column("vector")])
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            near = x @ x.T >= least
            near &= np.triu(np.ones_like(near), 1) if (side == side[0]).all() else (side[:, None] < side[None, :])
            i, j = np.nonzero(near)
            if not len(i):
                continue
            keys = np.stack([k.values.to_numpy() for k in group.column("keys")])
            count = np.zeros(len(row), dtype=np.int64)
            for begin in range(0, len(i), 4096):
                a, b = i[begin : begin + 4096], j[begin : begin + 4096]
                first = np.argmax(keys[a] == keys[b], axis=1)
                new = keys[a, first] == table[0]
                np.add.at(count, a[new], 1)
                np.add.at(count, b[new], 1)
            label = smallest_reachable(i, j, len(row))
            other = np.flatnonzero(label != np.arange(len(row)))
            counted = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([row[counted], row[other]])), pa.array(np.concatenate([row[counted], row[label[other]]])),
                 pa.array(np.concatenate([count[counted], np.zeros(len(other), dtype=np.int64)]))], ["a", "b", "n"])
    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = 90, projections: int = 16, width: float = 2.0, seed: int = 7) -> DataFrame:
    """Groups of vectors with the same label that links of at least ``cosine`` connect.

    vectors needs ``vec_id`` (long), ``embedding`` (array of numbers) and ``label`` (integer); other columns are ignored.
    Returns one row for each input row: vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable) and kept (vec_id = component_id).  A vector that is null, empty or zero or holds null or non-finite
    numbers, and one without label, links with nothing; so do vectors of different lengths.  Repeated rows and ids
    are each a vector of their own.
    """
    store = RunTables(vectors.sparkSession, "near-vectors")
    rows = store.keep(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                                     F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label")))
    hashed = store.keep(rows.mapInArrow(_hash(tables, projections, width, seed), "row long, vector binary, keys array<long>"))
    dealt = hashed.select("row", F.explode("keys").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS)).drop("n")
    own = dealt.join(shared, "bucket").withColumn("i", F.pmod(F.xxhash64("row"), "blocks"))
    # A large bucket is cut into blocks; each pair of blocks is a task, (i, i) within a block.
    tasks = own.withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "row", "bucket", F.when(F.col("i") > F.col("j"), 1).otherwise(0).alias("side"),
        F.xxhash64("bucket", F.least("i", "j"), F.greatest("i", "j")).alias("task"))
    found = store.keep(tasks.join(hashed, "row").repartition("task").sortWithinPartitions("task").mapInArrow(_compare(cosine), "a long, b long, n long"))
    links = found.where("n > 0").groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("a <> b").select("a", "b"), store)
    placed = rows.select("row", "vec_id").join(links, "row", "left").join(groups.withColumnRenamed("id", "row"), "row", "left").withColumn("group", F.coalesce("component", "row"))
    names = placed.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "group").select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "component_id",
                                              F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))
