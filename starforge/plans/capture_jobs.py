"""Change-capture jobs over the raw extracts under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import union_all
from ..sources import capture
from ..sources.tables import read_raw, scan_source
from .warehouse_jobs import open_ids
from .model import RetailModel

DEFAULT_CAP = 5000
# Tables whose new rows are found by an id watermark, as the manifest names them.
ID_TRACKED = ("shop_users", "shop_orders", "shop_payments", "shop_shipments", "shop_returns", "shop_reviews")


def scan_source_users(spark: SparkSession, root: str) -> DataFrame:
    """The user extract with its declared schema; the password hash is never read."""
    return scan_source(spark, root, "shop_users")


def extract_new_rows(spark: SparkSession, root: str, watermark: int | None = None) -> DataFrame:
    """User rows above the id watermark (all of them without one)."""
    rows, _ = capture.extract_new_rows(scan_source(spark, root, "shop_users"), watermark)
    return rows.select("id", "email", "full_name", "created_at", "extracted_at")


def extract_capped_batch(spark: SparkSession, root: str, watermark: int | None = None,
                         cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Every order row of the ``cap`` smallest order ids above the watermark."""
    rows, _ = capture.extract_capped_batch(read_raw(spark, root, "shop_orders"), watermark, cap)
    return rows


def extract_open_refresh(spark: SparkSession, root: str, watermark: int | None = None,
                         cap: int | None = DEFAULT_CAP) -> DataFrame:
    """A capped batch of new orders plus a re-read of orders the warehouse still holds as open."""
    m = RetailModel.from_path(spark, root)
    orders = scan_source(spark, root, "shop_orders", ["id", "status"])
    new_ids = capture.capped_ids(orders, watermark, cap)
    open_orders = open_ids(m.fact("fact_sales"), m.fact("fact_payment"), m.fact("fact_shipment"),
                           m.fact("fact_return")).filter(F.col("table_name") == "orders").select("id")
    rows = capture.extract_open_refresh(orders, new_ids, open_orders)
    return rows.groupBy("id").agg(F.min("status").alias("status"), F.max("refreshed").alias("refreshed"))


def extract_lookback(spark: SparkSession, root: str, watermark: dt.datetime | None = None) -> DataFrame:
    """Cart rows added since the watermark minus five minutes (all of them without one)."""
    rows, _ = capture.extract_lookback(scan_source(spark, root, "shop_cart_items"), watermark)
    return rows.select("cart_id", "product_id", "user_id", "quantity", "added_at")


def source_checksums(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Current checksum of each reference table, as one-row frames."""
    return {
        "shop_categories": capture.table_checksum(scan_source(spark, root, "shop_categories"),
                                                  capture.category_checksum_fields()),
        "shop_products": capture.table_checksum(scan_source(spark, root, "shop_products"),
                                                capture.product_checksum_fields()),
        "shop_product_tags": capture.table_checksum(scan_source(spark, root, "shop_product_tags"),
                                                    capture.product_tag_checksum_fields()),
        "shop_order_coupons": capture.table_checksum(scan_source(spark, root, "shop_order_coupons"),
                                                     capture.coupon_checksum_fields()),
    }


def table_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent checksums of the category and product extracts."""
    sums = source_checksums(spark, root)
    return union_all([sums[t].select(F.lit(t).alias("table_name"), "checksum")
                      for t in ("shop_categories", "shop_products")])


def reload_decisions(spark: SparkSession, root: str, stored: dict[str, str] | None = None,
                     products_changed: bool | None = None) -> DataFrame:
    """Which reference tables to reload: checksum moved or none stored; links also when products changed."""
    stored = stored or {}
    sums = source_checksums(spark, root)
    if products_changed is None:
        changes = capture.poll_changes(scan_source(spark, root, "shop_products"))
        products_changed = not changes.filter(F.col("change") != "same").isEmpty()
    parts = []
    for table in ("shop_categories", "shop_product_tags", "shop_order_coupons"):
        old = stored.get(table)
        moved = F.lit(True) if old is None else (F.col("checksum") != F.lit(old))
        reload = moved | F.lit(bool(products_changed) and table in ("shop_categories", "shop_product_tags"))
        parts.append(sums[table].select(
            F.lit(table).alias("table_name"), reload.alias("reloaded"),
            F.when(reload, F.col("rows")).otherwise(0).cast("long").alias("rows_read"), "checksum"))
    return union_all(parts)


def reload_if_changed(spark: SparkSession, root: str) -> DataFrame:
    """Reload decisions for the reference tables on a first run."""
    return reload_decisions(spark, root)


def fingerprint_diff(spark: SparkSession, root: str) -> DataFrame:
    """New, changed or same per product and poll of the catalogue feed."""
    return capture.poll_changes(scan_source(spark, root, "shop_products"))


def snapshot_due_rows(spark: SparkSession, root: str) -> DataFrame:
    """Products due for a stock snapshot at each poll of the catalogue feed."""
    return capture.snapshot_due(scan_source(spark, root, "shop_products"))


def extract_children(spark: SparkSession, root: str, watermark: int | None = None,
                     cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Order lines and coupon uses of the orders in a capped batch."""
    ids = capture.capped_ids(scan_source(spark, root, "shop_orders", ["id"]), watermark, cap)
    lines = capture.children_of(ids, scan_source(spark, root, "shop_order_items", ["id", "order_id"]), "order_id")
    uses = capture.children_of(ids, scan_source(spark, root, "shop_order_coupons", ["order_id", "coupon_id"]),
                               "order_id")
    return lines.select(F.lit("order_items").alias("table_name"), "order_id", F.col("id").alias("child_id")).unionByName(
        uses.select(F.lit("order_coupons").alias("table_name"), "order_id", F.col("coupon_id").alias("child_id")))


def fetch_missing_parents(spark: SparkSession, root: str, watermark: int | None = None,
                          cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Lines, orders and products a capped batch of returns needs, and whether the source has them."""
    returns = scan_source(spark, root, "shop_returns", ["id", "order_item_id"])
    batch, _ = capture.extract_capped_batch(returns, watermark, cap)
    items = scan_source(spark, root, "shop_order_items", ["id", "order_id", "product_id"])
    needed_lines = capture.missing_parents(batch.select("order_item_id"), None, items)
    found_lines = items.join(needed_lines.filter("found").select("id"), "id", "left_semi")
    needed_orders = capture.missing_parents(found_lines.select("order_id"), None,
                                            scan_source(spark, root, "shop_orders", ["id"]))
    needed_products = capture.missing_parents(found_lines.select("product_id"), None,
                                              scan_source(spark, root, "shop_products", ["id"]))
    return union_all([
        df.select(F.lit(name).alias("parent_table"), F.col("id").alias("parent_id"), "found")
        for name, df in (("order_items", needed_lines), ("orders", needed_orders), ("products", needed_products))
    ])


def backlog_manifest(spark: SparkSession, root: str, watermarks: dict[str, int | None] | None = None) -> DataFrame:
    """Pending rows and highest pending id per id-tracked table."""
    tables = {t: scan_source(spark, root, t, ["id"]) for t in ID_TRACKED}
    return capture.manifest(tables, watermarks or {})
