"""Places of rows within their groups, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tables import RunTables


def place_within(df: DataFrame, group: str, order: Sequence[str], tables: RunTables) -> DataFrame:
    """Add ``place`` (from 0, in ``order``) and ``total`` (rows) within each group; ``group`` must not be null.

    Rows are dealt into ranges of (group, order), so a group with most of all rows lies in many of them.  Each range
    counts its own rows, after those of the ranges before it.  Rows that are equal in ``order`` take places at random.
    """
    dealt = tables.keep(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy(group)).alias("total"))
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    return dealt.withColumn("_own", own).join(sizes, [group, "_range"]).withColumn("place", F.col("_before") + F.col("_own")).drop("_range", "_own", "_before")
