"""Surrogate keys: consecutive integers in natural-key order, never renumbered.

A global ``row_number`` would pull every row into one task.  Instead the
members are cut into ordered buckets by range partitioning, kept with a
checkpoint with each row's place in its bucket, and bucket sizes are prefix-summed over a
table with one row per bucket.  So the members are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root


def _bucket_count(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def number_rows(df: DataFrame, order: Sequence[str], out_col: str, start: int = 1) -> DataFrame:
    """Number rows in ``order`` (ascending, distinct keys expected) from ``start``.

    Rows are dealt into ranges of the order; each range is numbered by itself, after all rows of the ranges before it.
    """
    shared_root(df.sparkSession)
    # Within a partition these ids count up from the partition's number times 2^33.
    ranges = df.repartitionByRange(_bucket_count(df), *order).sortWithinPartitions(*order)
    bucketed = ranges.withColumn("_place", F.monotonically_increasing_id()).checkpoint().withColumn("_bucket", F.shiftright("_place", 33))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per bucket: the bucket count bounds the broadcast side.
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (within + F.col("_offset") + F.lit(start)).cast("long"))
        .drop("_bucket", "_offset", "_place")
    )


def assign_surrogate_keys(members: DataFrame, existing: DataFrame | None, natural_key: Sequence[str],
                          key_col: str) -> DataFrame:
    """Keys for all members: existing members keep theirs, new ones continue after the maximum.

    ``members`` holds one row per natural key; ``existing`` holds
    (natural key..., key_col) of the current dimension, or None when empty.
    Returns ``members`` with ``key_col`` and ``is_new``.
    """
    if existing is None:
        return number_rows(members, natural_key, key_col, 1).withColumn("is_new", F.lit(True))
    # The keys are a small part of a dimension's files, yet as many rows as it has: too many to send to every task.
    known = members.join(existing.select(*natural_key, key_col).hint("merge"), list(natural_key), "inner")
    fresh = members.join(existing.select(*natural_key).hint("merge"), list(natural_key), "left_anti")
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top")).first()["_top"]
    numbered = number_rows(fresh, natural_key, key_col, int(top) + 1)
    return known.withColumn("is_new", F.lit(False)).unionByName(numbered.withColumn("is_new", F.lit(True)))
