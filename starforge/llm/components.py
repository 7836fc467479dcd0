"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import RunTables


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 joined by links (a[i], b[i]): the smallest node each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by links from every node to the smallest one it reaches there."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.concatenate([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        ids, at = np.unique(ends, return_inverse=True)
        label = smallest_reachable(at[: batch.num_rows], at[batch.num_rows :], len(ids))
        other = label != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[label[other]])], ["id", "other"])


def connected_components(links: DataFrame, tables: RunTables) -> DataFrame:
    """(id, component) of every id that a link names; the component is its smallest id.

    ``links`` has two long columns; nulls and links to oneself are ignored.  In each round every id joins its smallest
    neighbour, and the links between what is then still apart go on to the next one, so they get fewer fast.  Both sides
    of the joins are read from written tables, so Spark may split the partition of an id with very many links.
    """
    a, b = links.columns[:2]
    pairs = links.select(F.col(a).cast("long").alias("id"), F.col(b).cast("long").alias("other")).where("id <> other")
    apart = tables.keep(pairs.mapInArrow(_stars, "id long, other long").distinct())
    found = None
    while True:
        ends = apart.union(apart.select("other", "id")).groupBy("id").agg(F.min("other").alias("other"))
        nearest = tables.keep(ends.select("id", F.least("id", "other").alias("component")))
        if found is None:
            joined = nearest
        else:
            further = nearest.select(F.col("id").alias("component"), F.col("component").alias("next"))
            joined = tables.keep(found.join(further, "component", "left").select("id", F.coalesce("next", "component").alias("component")))
        one = apart.join(nearest, "id").select("other", F.col("component").alias("a"))
        both = one.join(nearest.withColumnRenamed("id", "other"), "other").select("a", F.col("component").alias("b"))
        last, apart = apart, tables.keep(both.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("other")).distinct())
        tables.drop(last, *({id(t): t for t in (found, nearest) if t is not None and t is not joined}.values()))
        found = joined
        if not apart.head(1):
            tables.drop(apart)
            return found
