"""Set-based merges of a batch into a keyed table.

Parquet has no MERGE, so a merge computes the new table as a DataFrame and
the caller writes it to a new location.  ``upsert`` also reports which batch
keys were inserted, updated or left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_differ(left_prefix: str, right_prefix: str, columns: Sequence[str]) -> Column:
    """True when any column differs between two prefixed copies, NULL-safely."""
    diff = F.lit(False)
    for c in columns:
        diff = diff | ~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
    return diff


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite every non-key column of existing ones, NULLs included.

    Nothing is deleted, and merging the same batch again gives the same
    table.  ``batch`` must hold one row per key.
    """
    batch = batch.select(*target.columns)
    return target.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)


def merge_outcomes(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per batch key: 'inserted', 'updated' (some value differs) or 'unchanged'."""
    values = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values], F.lit(True).alias("_in_target"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values])
    joined = b.join(t, list(keys), "left")
    outcome = (
        F.when(F.col("_in_target").isNull(), F.lit("inserted"))
        .when(rows_differ("_b_", "_t_", values), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*keys, outcome.alias("outcome"))


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row with inserted, updated and unchanged counts."""
    return outcomes.agg(
        F.count(F.when(F.col("outcome") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("outcome") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("outcome") == "unchanged", 1)).alias("unchanged"),
    )


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows of unseen keys and leave existing rows untouched.

    Repeated batch rows of one key collapse to one (the smallest row), so a
    repeated batch adds nothing.
    """
    batch = batch.select(*target.columns)
    others = [c for c in target.columns if c not in keys]
    if others:
        batch = batch.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_r")).select(
            *keys, *[F.col("_r")[c].alias(c) for c in others])
    else:
        batch = batch.distinct()
    fresh = batch.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh)


def upsert_tagged(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  outcome_col: str = "_outcome") -> DataFrame:
    """``upsert`` that also tags each row: 'inserted', 'updated', 'unchanged', or NULL when untouched.

    One full outer join on the keys yields the merged table and the
    outcome of every batch key in the same pass, so writing the table and
    counting outcomes (with ``observe``) needs a single job.
    """
    if target is None:
        return batch.withColumn(outcome_col, F.lit("inserted"))
    batch = batch.select(*target.columns)
    values = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in values], F.lit(True).alias("_in_t"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    joined = t.join(b, list(keys), "full_outer")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    outcome = (F.when(~in_b, F.lit(None).cast("string")).when(~in_t, F.lit("inserted"))
               .when(rows_differ("_b_", "_t_", values), F.lit("updated")).otherwise(F.lit("unchanged")))
    return joined.select(
        *keys, *[F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in values],
        outcome.alias(outcome_col)).select(*target.columns, outcome_col)
