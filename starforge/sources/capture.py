"""Change capture over the raw extracts.

The extraction cursors here are plain values (an id or a timestamp) kept in
the loader's state table, not Spark event-time watermarks.  Each function
returns the rows to load and, where the contract has one, the proposed new
cursor as a one-row DataFrame, so nothing but a scalar ever reaches the
driver.  Filters on the cursor are simple comparisons on the scanned
columns and reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import number_rows
from ..operators.quality import latest_per_key, nulls_oldest, union_all

LOOKBACK = dt.timedelta(minutes=5)


def above(df: DataFrame, watermark: int | None, col: str = "id") -> DataFrame:
    """Rows with ``col`` above the watermark; no watermark means every row."""
    return df if watermark is None else df.filter(F.col(col) > F.lit(watermark))


def extract_new_rows(df: DataFrame, watermark: int | None, col: str = "id") -> tuple[DataFrame, DataFrame]:
    """All rows above the watermark, and the proposed watermark (highest id read, else unchanged)."""
    rows = above(df, watermark, col)
    return rows, proposed_watermark(rows.select(col), watermark, col)


def capped_ids(df: DataFrame, watermark: int | None, cap: int | None, col: str = "id") -> DataFrame:
    """The ``cap`` smallest distinct ids above the watermark (all of them without a cap).

    The cap is a top-k by id: Spark keeps the k smallest per partition and
    merges them, so no task sorts the whole backlog.
    """
    ids = above(df, watermark, col).select(col).distinct()
    return ids if cap is None else ids.orderBy(col).limit(cap)


def extract_capped_batch(df: DataFrame, watermark: int | None, cap: int | None,
                         col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Every row of the capped ids (copies included), and those ids."""
    ids = capped_ids(df, watermark, cap, col)
    return df.join(ids, col, "left_semi"), ids


def proposed_watermark(ids: DataFrame, watermark: int | None, col: str = "id") -> DataFrame:
    """One row: the largest id taken, or the old watermark when nothing was taken."""
    return ids.agg(F.coalesce(F.max(col), F.lit(watermark).cast("long")).alias("watermark"))


def extract_open_refresh(df: DataFrame, new_ids: DataFrame, open_ids: DataFrame, col: str = "id") -> DataFrame:
    """New-id rows plus re-read rows of open ids not already new; adds ``refreshed``."""
    extra = open_ids.select(col).distinct().join(new_ids, col, "left_anti")
    fresh = df.join(new_ids, col, "left_semi").withColumn("refreshed", F.lit(False))
    again = df.join(extra, col, "left_semi").withColumn("refreshed", F.lit(True))
    return fresh.unionByName(again)


def extract_lookback(df: DataFrame, watermark: dt.datetime | None, col: str = "added_at",
                     lookback: dt.timedelta = LOOKBACK) -> tuple[DataFrame, DataFrame]:
    """Rows since the watermark minus the look-back (every row without one), and the proposed watermark."""
    rows = df if watermark is None else df.filter(F.col(col) >= F.lit(watermark - lookback))
    proposed = rows.agg(F.coalesce(F.max(col), F.lit(watermark).cast("timestamp_ntz")).alias("watermark"))
    return rows, proposed


def row_text(*fields: Column) -> Column:
    """Fields joined with '|', NULL fields skipped."""
    return F.concat_ws("|", *fields)


def crc_of(c: Column) -> Column:
    """CRC-32 (IEEE) of the UTF-8 bytes of a text, as an unsigned number."""
    return F.crc32(c.cast("binary"))


def table_checksum(df: DataFrame, fields: Sequence[Column]) -> DataFrame:
    """One row: ``checksum`` = ``'<rows>:<sum of row CRC-32>'`` ('0:0' when empty) and ``rows``.

    The result does not depend on row order.

    The sum is taken as a wide decimal, so it cannot overflow however many
    rows the table holds.
    """
    crc = crc_of(row_text(*[f.cast("string") for f in fields])).cast("decimal(38,0)")
    agg = df.agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum(crc), F.lit(0)).cast("decimal(38,0)").alias("_s"))
    return agg.select(F.concat(F.col("_n").cast("string"), F.lit(":"), F.col("_s").cast("string")).alias("checksum"),
                      F.col("_n").alias("rows"))


def money_text(c: str) -> Column:
    """Money as text with exactly two decimals."""
    return F.col(c).cast("decimal(12,2)").cast("string")


def category_checksum_fields() -> list[Column]:
    return [F.col("id"), F.col("parent_category_id"), F.col("name")]


def product_checksum_fields() -> list[Column]:
    return [F.col("id"), F.col("category_id"), F.col("seller_id"), money_text("current_price"),
            F.col("stock_quantity"), F.col("version"), crc_of(F.col("name")), crc_of(F.col("description"))]


def product_tag_checksum_fields() -> list[Column]:
    return [F.col("product_id"), F.col("tag_id"), F.col("tag_name")]


def coupon_checksum_fields() -> list[Column]:
    return [F.col("coupon_id"), F.col("code"), F.col("discount_type"), money_text("discount_value")]


FINGERPRINT_FIELDS = ["category_id", "seller_id", "current_price", "stock_quantity", "version", "name", "description"]


def fingerprint(fields: Sequence[str] = FINGERPRINT_FIELDS) -> Column:
    """A NULL-safe fingerprint: each field's text prefixed with its length, NULL marked apart.

    Unlike a plain separator join, ``(1, NULL, 'a')`` and ``(1, 'a', NULL)``
    cannot collide, and neither can values containing the separator.
    """
    parts = []
    for f in fields:
        text = F.col(f).cast("string")
        parts.append(F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def poll_changes(products: DataFrame, key: str = "id", poll_col: str = "extracted_at") -> DataFrame:
    """Per (product, poll): 'new' for the first poll, 'changed' when the fingerprint moved, else 'same'.

    Polls are compared day by day; the first poll of a day gets the last fingerprint of the product's day before it
    from a table with a row per product and day, so a product polled very often does not land in one task.
    """
    polls = products.select(key, poll_col, fingerprint().alias("_fp")).distinct().withColumn("_day", F.to_date(poll_col))
    last = polls.groupBy(key, "_day").agg(F.max_by("_fp", poll_col).alias("_last"))
    before = last.select(key, "_day", F.lag("_last").over(Window.partitionBy(key).orderBy("_day")).alias("_before"))
    in_day = F.lag("_fp").over(Window.partitionBy(key, "_day").orderBy(poll_col))
    compared = polls.withColumn("_prev", in_day).join(before, [key, "_day"])
    prev = F.coalesce("_prev", "_before")
    return compared.select(
        F.col(key).alias("product_id"), poll_col,
        F.when(prev.isNull(), "new").when(prev != F.col("_fp"), "changed").otherwise("same").alias("change"))


def current_fingerprints(feed: DataFrame, key: str = "id", poll_col: str = "extracted_at") -> DataFrame:
    """(product_id, fp) of each product's latest row in the feed; texts are hashed before rows are compared."""
    polls = feed.select(F.col(key).alias("product_id"), poll_col, F.unhex(fingerprint()).alias("fp"))  # half as long as its text
    return latest_per_key(polls, ["product_id"], nulls_oldest(poll_col)).select("product_id", F.lower(F.hex("fp")).alias("fp"))


def changed_since(products: DataFrame, stored: DataFrame | None, key: str = "id") -> DataFrame:
    """Products whose current fingerprint differs from the stored one (key, fp), with their new fingerprint."""
    current = products.select(F.col(key).alias("product_id"), fingerprint().alias("fp")).distinct()
    if stored is None:
        return current
    return current.join(stored.select("product_id", "fp"), ["product_id", "fp"], "left_anti")


def snapshot_due(products: DataFrame, key: str = "id", poll_col: str = "extracted_at") -> DataFrame:
    """Per poll time: whether it is the day's first poll, and how many products need a stock snapshot.

    At a day's first poll every product seen so far is due: a running count
    of first appearances, computed with a distributed prefix sum over polls.
    Later polls snapshot only products that are new or changed at that poll.
    """
    changes = poll_changes(products, key, poll_col)
    polls = products.select(poll_col).distinct().filter(F.col(poll_col).isNotNull())
    firsts = changes.groupBy("product_id").agg(F.min(poll_col).alias(poll_col)).groupBy(poll_col).agg(
        F.count(F.lit(1)).alias("_new"))
    per_poll = polls.join(firsts, poll_col, "left").fillna(0, ["_new"])
    numbered = number_rows(per_poll, [poll_col], "_pos", 1)
    seen = running_total(numbered, "_pos", "_new", "_seen")
    moved = changes.filter(F.col("change") != "same").groupBy(poll_col).agg(
        F.count_distinct("product_id").alias("_moved"))
    day_first = polls.groupBy(F.to_date(poll_col).alias("_day")).agg(F.min(poll_col).alias("_first"))
    out = seen.join(moved, poll_col, "left").join(day_first, F.to_date(seen[poll_col]) == day_first["_day"], "left")
    is_first = F.col(poll_col) == F.col("_first")
    return out.select(F.col(poll_col).alias("poll_at"), is_first.alias("first_of_day"),
                      F.when(is_first, F.col("_seen")).otherwise(F.coalesce(F.col("_moved"), F.lit(0)))
                      .cast("long").alias("due"))


def running_total(df: DataFrame, pos_col: str, value_col: str, out_col: str, block: int = 4096) -> DataFrame:
    """Prefix sum of ``value_col`` in ``pos_col`` order (positions 1..n), computed block-wise.

    Rows are grouped into blocks of consecutive positions; block totals (one
    row per block) are prefix-summed, and each block adds its own running sum,
    so no task holds more than one block.
    """
    blocked = df.withColumn("_blk", ((F.col(pos_col) - 1) / block).cast("long"))
    totals = blocked.groupBy("_blk").agg(F.sum(value_col).alias("_bt"))
    offsets = totals.select("_blk", F.coalesce(F.sum("_bt").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_boff"))
    within = F.sum(value_col).over(Window.partitionBy("_blk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0))
    return blocked.join(offsets, "_blk").withColumn(out_col, within + F.col("_boff")).drop("_blk", "_boff")


def children_of(batch_ids: DataFrame, children: DataFrame, parent_col: str) -> DataFrame:
    """Every child row whose parent is in the batch (semi join, copies included)."""
    ids = batch_ids.select(F.col(batch_ids.columns[0]).alias(parent_col)).distinct()
    return children.join(ids, parent_col, "left_semi")


def missing_parents(needed: DataFrame, held: DataFrame | None, source: DataFrame, key: str = "id") -> DataFrame:
    """Ids the batch needs but does not hold, with whether the source has them (``found``)."""
    ids = needed.select(F.col(needed.columns[0]).alias(key)).filter(F.col(key).isNotNull()).distinct()
    if held is not None:
        ids = ids.join(held.select(key), key, "left_anti")
    have = source.select(key).distinct().withColumn("found", F.lit(True))
    return ids.join(have, key, "left").select(key, F.coalesce("found", F.lit(False)).alias("found"))


def manifest(tables: dict[str, DataFrame], watermarks: dict[str, int | None], col: str = "id") -> DataFrame:
    """Per table: rows pending above its watermark (copies counted) and the highest pending id (0 if none)."""
    return union_all([
        above(df, watermarks.get(name), col).agg(
            F.count(F.lit(1)).alias("pending_rows"), F.coalesce(F.max(col), F.lit(0)).cast("long").alias("max_id"),
        ).select(F.lit(name).alias("source_table"), "pending_rows", "max_id")
        for name, df in tables.items()
    ])
