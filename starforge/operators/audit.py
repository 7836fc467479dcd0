"""Constraint audits over raw or loaded tables: foreign keys, primary and unique keys, NOT NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import union_all


def foreign_key_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """One row: fk name, child rows whose non-NULL value has no parent, and distinct such values.

    The child is first reduced to (value, rows) with a partial aggregate, so
    the anti join shuffles one row per distinct value, not every child row.
    """
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_column).alias("_v")).distinct()
    orphans = values.join(parents, "_v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    ).select(F.lit(name).alias("fk"), "orphan_rows", "orphan_values")


def primary_key_violations(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Rows minus distinct keys."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return _one(table, "pk", ",".join(keys), per_key.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations")))


def unique_violations(df: DataFrame, id_col: str, column: str, table: str) -> DataFrame:
    """Over distinct (id, value) pairs with a non-NULL value: pairs minus distinct values."""
    pairs = df.filter(F.col(column).isNotNull()).select(id_col, column).distinct()
    per_value = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("_k"))
    return _one(table, "unique", column, per_value.agg(
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("violations")))


def not_null_violations(df: DataFrame, column: str, table: str) -> DataFrame:
    return _one(table, "not_null", column, df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("violations")))


def _one(table: str, kind: str, check: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(check).alias("check_name"),
                          F.col("violations").cast("long").alias("violations"))


def combine(frames: Sequence[DataFrame]) -> DataFrame:
    return union_all(frames)
