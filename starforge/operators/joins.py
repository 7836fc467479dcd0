"""Parent overlays, many-to-one enrichment and point-in-time (as-of) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlay_parents(batch: DataFrame, looked_up: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parents of this batch plus earlier looked-up parents; the batch row wins on the same key.

    Adds ``from_batch``.  Each side must already hold one row per key.
    """
    keep = looked_up.join(batch.select(*keys), list(keys), "left_anti")
    return batch.withColumn("from_batch", F.lit(True)).unionByName(keep.withColumn("from_batch", F.lit(False)))


def lookup(df: DataFrame, parent: DataFrame, left_key: str, parent_key: str,
           columns: dict[str, str], flag: str | None = None) -> DataFrame:
    """Many-to-one left join adding ``columns`` (parent name -> new name) from ``parent``.

    ``parent`` must hold one row per ``parent_key``, so the join never
    multiplies rows.  With ``flag``, a boolean column tells whether the parent
    was found.
    """
    cols = [F.col(src).alias(dst) for src, dst in columns.items()]
    if flag:
        cols.append(F.lit(True).alias(flag))
    right = parent.select(F.col(parent_key).alias("_pk"), *cols)
    out = df.join(right, df[left_key] == right["_pk"], "left").drop("_pk")
    if flag:
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, on_date: Column,
                       from_col: str = "effective_from", to_col: str = "effective_to",
                       columns: Sequence[str] = ("effective_from",), prefix: str = "v_") -> DataFrame:
    """Attach the version of ``key`` valid on ``on_date`` (both interval ends inclusive).

    An equi-join on the key with a residual range predicate, so Spark plans a
    hash or sort-merge join rather than a nested loop.  Versions of one key
    must not overlap, so at most one matches and no fact row multiplies.
    Facts without a matching version keep NULLs.
    """
    right = versions.select(
        F.col(key).alias("_vk"), F.col(from_col).alias("_vf"), F.col(to_col).alias("_vt"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    left = facts.withColumn("_on", on_date)
    cond = (left[key] == right["_vk"]) & (left["_on"] >= right["_vf"]) & (left["_on"] <= right["_vt"])
    return left.join(right, cond, "left").drop("_vk", "_vf", "_vt", "_on")
