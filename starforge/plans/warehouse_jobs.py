"""Jobs that load dimensions and facts, merge batches, assign keys and audit constraints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit
from ..operators.keys import assign_surrogate_keys as _assign, number_rows
from ..operators.merge import insert_if_absent as _insert_if_absent
from ..operators.merge import upsert as _upsert
from ..operators.quality import union_all
from ..sources.tables import read_sources, scan_source
from . import retail, warehouse
from .model import RetailModel

DEFAULT_SPLIT = dt.datetime(2026, 1, 1)


def load_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: accepted lines with resolved dimensions and the product version of the order date."""
    return RetailModel.from_path(spark, root).fact("fact_sales")


def load_fact_order_coupon(spark: SparkSession, root: str) -> DataFrame:
    """Order-coupon fact: accepted coupon uses with customer and coupon."""
    return RetailModel.from_path(spark, root).fact("fact_order_coupon")


def load_fact_payment(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact, merged on payment id."""
    return RetailModel.from_path(spark, root).fact("fact_payment")


def load_fact_shipment(spark: SparkSession, root: str) -> DataFrame:
    """Shipment fact: one accumulating row per shipment."""
    return RetailModel.from_path(spark, root).fact("fact_shipment")


def load_fact_return(spark: SparkSession, root: str) -> DataFrame:
    """Return fact with the product version of the return date."""
    return RetailModel.from_path(spark, root).fact("fact_return")


def load_fact_review(spark: SparkSession, root: str) -> DataFrame:
    """Review fact with the product version of the review date."""
    return RetailModel.from_path(spark, root).fact("fact_review")


def load_fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory fact: month-end stock snapshots per product version and seller."""
    return RetailModel.from_path(spark, root).fact("fact_inventory_daily")


def load_fact_cart_item(spark: SparkSession, root: str) -> DataFrame:
    """Cart fact: latest state of each cart line with the product version of the added date."""
    return RetailModel.from_path(spark, root).fact("fact_cart_item")


def load_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product dimension replayed from the whole catalogue feed."""
    m = RetailModel.from_path(spark, root)
    return m.dims.product.select("product_id", "effective_from", "effective_to", "is_current",
                                 *warehouse.PRODUCT_TRACKED[:5], "current_price")


def load_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Links of each product's current version to its tags."""
    return RetailModel.from_path(spark, root).bridge[0]


def load_carrier_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Carrier members ignoring case and accents, with their accepted shipment counts."""
    s = {n: scan_source(spark, root, n) for n in ("shop_shipments", "shop_orders")}
    shipments, _ = retail.clean_shipments(s["shop_shipments"], s["shop_orders"])
    return warehouse.carrier_members(shipments)


def _split_users(users: DataFrame, split: dt.datetime):
    before = F.col("extracted_at") < F.lit(split)
    return users.filter(before), users.filter(~before | F.col("extracted_at").isNull())


def load_scd1(spark: SparkSession, root: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Customer dimension maintained as type 1 over two batches of the user extract."""
    users = scan_source(spark, root, "shop_users")
    first_batch, second_batch = _split_users(users, split)
    first, _ = retail.clean_customers(first_batch)
    second, _ = retail.clean_customers(second_batch)
    dim = _assign(first, None, ["user_id"], "customer_key").drop("is_new")
    keys = _assign(second, dim.select("user_id", "customer_key"), ["user_id"], "customer_key").drop("is_new")
    merged = _upsert(dim, keys.select(*dim.columns), ["user_id"])
    return merged.select("customer_key", "user_id", "email", "full_name", "registered_at")


def assign_surrogate_keys(spark: SparkSession, root: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Customer keys over two batches split by when each user's accepted row was extracted."""
    judged = retail.judge_users(scan_source(spark, root, "shop_users"))
    members = judged.filter(F.col("accepted") == 1).select(F.col("id").alias("user_id"), "extracted_at")
    first = members.filter(F.col("extracted_at") < F.lit(split)).select("user_id")
    second = members.filter(~(F.col("extracted_at") < F.lit(split))).select("user_id")
    dim = _assign(first, None, ["user_id"], "customer_key").drop("is_new")
    both = _assign(first.unionByName(second), dim, ["user_id"], "customer_key")
    return both.select("user_id", "customer_key",
                       F.when(F.col("is_new"), 2).otherwise(1).cast("int").alias("batch"))


def lookup_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Accepted payments with the surrogate keys of their customer, method and status."""
    s = {n: scan_source(spark, root, n) for n in ("shop_payments", "shop_orders")}
    payments, _ = retail.clean_payments(s["shop_payments"], s["shop_orders"])
    customers = load_scd1(spark, root).select(F.col("user_id").alias("_u"), "customer_key")
    labels = warehouse.label_dimensions(spark)
    methods = F.broadcast(labels["dim_payment_method"].withColumnRenamed("method_name", "_m"))
    statuses = F.broadcast(labels["dim_payment_status"].withColumnRenamed("status_name", "_s"))
    df = payments.join(customers, payments["customer_user_id"] == F.col("_u"), "left")
    df = df.join(methods, df["payment_method"] == F.col("_m"), "left")
    df = df.join(statuses, df["payment_status"] == F.col("_s"), "left")
    return df.select("payment_id", "customer_key", "payment_method_key", "payment_status_key")


def median_id(df: DataFrame, col: str) -> int:
    """The lower median of a column of distinct integers, found by distributed ranking."""
    n = df.count()
    ranked = number_rows(df.select(col), [col], "_rank", 1)
    return int(ranked.filter(F.col("_rank") == (n + 1) // 2).first()[col])


def upsert(spark: SparkSession, root: str, split_id: int | None = None) -> DataFrame:
    """A batch of accepted payments merged over a stale earlier load of them."""
    s = {n: scan_source(spark, root, n) for n in ("shop_payments", "shop_orders")}
    payments, _ = retail.clean_payments(s["shop_payments"], s["shop_orders"])
    p = payments.select("payment_id", "order_id", "payment_status", "amount")
    split = split_id if split_id is not None else median_id(p, "payment_id")
    target = p.filter(F.col("payment_id") <= split).withColumn("payment_status", F.lit("Pending")).withColumn(
        "amount", F.lit(None).cast("decimal(12,2)"))
    batch = p.filter(F.col("payment_id") > split // 2)
    merged = _upsert(target, batch, ["payment_id"])
    flags = batch.select("payment_id", F.lit(True).alias("from_batch"))
    return merged.join(flags, "payment_id", "left").select(
        "payment_id", "order_id", "payment_status", "amount",
        F.coalesce("from_batch", F.lit(False)).alias("from_batch"))


def insert_if_absent(spark: SparkSession, root: str, old_max_id: int = 100) -> DataFrame:
    """Clean tags added to an older tag table without touching its existing rows."""
    tags, _ = retail.clean_tags(scan_source(spark, root, "shop_product_tags"))
    target = tags.filter(F.col("tag_id") <= old_max_id).select(
        "tag_id", F.concat(F.lit("old-"), F.col("name")).alias("name"), F.lit(False).alias("from_batch"))
    batch = tags.unionByName(tags).withColumn("from_batch", F.lit(True))
    return _insert_if_absent(target, batch, ["tag_id"])


# The rules by which facts and tag links are rejected when they are loaded; cleaning has none of these names.
LOAD_RULES = ("orphan_key", "date_not_in_dim")


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load rejects per source table and rule when loading everything into an empty warehouse.

    Dimensions are written before facts, and all tables are committed together.
    """
    from .cycle_jobs import new_cycle  # load cycles use this module

    cycle = new_cycle(spark, root)
    cycle.run()
    rejects = cycle.wh.log("rejects").filter(F.col("rule_name").isin(*LOAD_RULES))
    return rejects.groupBy("source_table", "rule_name").agg(F.count(F.lit(1)).alias("rejects"))


def open_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose loaded status is not final yet, so the next cycle re-reads them."""
    m = RetailModel.from_path(spark, root)
    return open_ids(m.fact("fact_sales"), m.fact("fact_payment"), m.fact("fact_shipment"), m.fact("fact_return"))


# Statuses that can still change at the source, per re-read table.
OPEN_STATUSES = {
    "orders": ("Pending", "Processed", "Shipped"),
    "payments": ("Pending",),
    "shipment": ("Preparing", "In_Transit"),
    "returns": ("Requested", "Approved"),
}


def open_ids(sales: DataFrame | None, payments: DataFrame | None, shipments: DataFrame | None,
             returns: DataFrame | None) -> DataFrame | None:
    """(table_name, id) of loaded records whose status is open; a fact not loaded yet has none."""
    specs = [
        ("orders", sales, "order_id", "order_status"),
        ("payments", payments, "payment_id", "payment_status"),
        ("shipment", shipments, "shipment_id", "shipment_status"),
        ("returns", returns, "return_id", "return_status"),
    ]
    specs = [spec for spec in specs if spec[1] is not None]
    return None if not specs else union_all([
        df.filter(F.col(status).isin(*OPEN_STATUSES[name])).select(F.lit(name).alias("table_name"),
                                                                   F.col(id_col).alias("id")).distinct()
        for name, df, id_col, status in specs
    ])


# Foreign keys of the raw extracts: (child table, column, parent table, column).
FOREIGN_KEYS = [
    ("shop_orders", "user_id", "shop_users", "id"),
    ("shop_order_items", "order_id", "shop_orders", "id"),
    ("shop_order_items", "product_id", "shop_products", "id"),
    ("shop_payments", "order_id", "shop_orders", "id"),
    ("shop_shipments", "order_id", "shop_orders", "id"),
    ("shop_returns", "order_item_id", "shop_order_items", "id"),
    ("shop_reviews", "order_item_id", "shop_order_items", "id"),
    ("shop_reviews", "user_id", "shop_users", "id"),
    ("shop_reviews", "product_id", "shop_products", "id"),
    ("shop_products", "seller_id", "shop_users", "id"),
    ("shop_products", "category_id", "shop_categories", "id"),
    ("shop_categories", "parent_category_id", "shop_categories", "id"),
    ("shop_cart_items", "user_id", "shop_users", "id"),
    ("shop_cart_items", "product_id", "shop_products", "id"),
    ("shop_product_tags", "product_id", "shop_products", "id"),
    ("shop_order_coupons", "order_id", "shop_orders", "id"),
]


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and values per foreign key of the raw extracts."""
    raw = read_sources(spark, root)
    return union_all([
        audit.foreign_key_orphans(raw[c], cc, raw[p], pc, f"{c}.{cc}->{p}.{pc}") for c, cc, p, pc in FOREIGN_KEYS
    ])


PRIMARY_KEYS = [
    ("shop_orders", ["id"]), ("shop_order_items", ["id"]), ("shop_payments", ["id"]), ("shop_shipments", ["id"]),
    ("shop_returns", ["id"]), ("shop_reviews", ["id"]), ("shop_categories", ["id"]),
    ("shop_product_tags", ["product_id", "tag_id"]), ("shop_order_coupons", ["order_id", "coupon_id"]),
]
UNIQUE_KEYS = [("shop_payments", "id", "provider_transaction_id"), ("shop_reviews", "id", "order_item_id")]
NOT_NULL = [
    ("shop_orders", "status"), ("shop_order_items", "quantity"), ("shop_order_items", "unit_price"),
    ("shop_order_items", "subtotal"), ("shop_payments", "payment_method"), ("shop_payments", "amount"),
    ("shop_shipments", "carrier_name"), ("shop_returns", "reason"), ("shop_returns", "refund_amount"),
    ("shop_products", "current_price"), ("shop_products", "stock_quantity"),
]


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the declared primary-key, unique and NOT NULL constraints."""
    raw = read_sources(spark, root)
    return union_all(
        [audit.primary_key_violations(raw[t], k, t) for t, k in PRIMARY_KEYS]
        + [audit.unique_violations(raw[t], i, c, t) for t, i, c in UNIQUE_KEYS]
        + [audit.not_null_violations(raw[t], c, t) for t, c in NOT_NULL])
