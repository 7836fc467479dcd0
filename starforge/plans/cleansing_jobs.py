"""Jobs that run one cleaning or validation step over the raw extracts under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.allocate import allocate_discount as _allocate
from ..operators.allocate import order_discount_total as _discount_total
from ..operators.hierarchy import flatten_hierarchy as _flatten
from ..operators.joins import lookup, overlay_parents as _overlay
from ..operators.joins import point_in_time_join as _pit
from ..operators.quality import Rule, latest_per_key, nulls_oldest, union_all
from ..sources.tables import read_sources, scan_source
from . import retail, warehouse
from .retail import RETURN_COLUMNS, SALES_COLUMNS

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)


def _src(spark, root, *names):
    return {n: scan_source(spark, root, n) for n in names}


# ----------------------------------------------------------------------------- entity cleaning
def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers: first valid row per user id, lower-case e-mail, name or 'Unknown'."""
    return retail.clean_customers(scan_source(spark, root, "shop_users"))[0]


def derive_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers of the product feed from their latest user rows."""
    s = _src(spark, root, "shop_products", "shop_users")
    return retail.derive_sellers(s["shop_products"], s["shop_users"])[0]


def clean_geography(spark: SparkSession, root: str) -> DataFrame:
    """Ship-to addresses, one per address id, title-cased."""
    return retail.clean_geography(scan_source(spark, root, "shop_orders"))[0]


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Product polls with a valid price, normalised text and three category levels."""
    s = _src(spark, root, "shop_products", "shop_categories")
    return retail.clean_products(spark, s["shop_products"], s["shop_categories"])[0]


def clean_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Coupon definitions with a known type, non-negative value and sane window."""
    return retail.clean_coupons(scan_source(spark, root, "shop_order_coupons"))[0]


def clean_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags, one per tag id, lower-case normalised names."""
    return retail.clean_tags(scan_source(spark, root, "shop_product_tags"))[0]


def clean_product_tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product-tag pairs."""
    return retail.clean_product_tags(scan_source(spark, root, "shop_product_tags"))[0]


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Validated order lines with their allocated order discount."""
    s = _src(spark, root, "shop_order_items", "shop_orders", "shop_products", "shop_order_coupons")
    return retail.clean_sales(s["shop_order_items"], s["shop_orders"], s["shop_products"],
                              s["shop_order_coupons"])[0].select(*SALES_COLUMNS)


def clean_order_coupons(spark: SparkSession, root: str) -> DataFrame:
    """Validated coupon uses, one per order and coupon."""
    s = _src(spark, root, "shop_order_coupons", "shop_orders")
    return retail.clean_order_coupons(s["shop_order_coupons"], s["shop_orders"])[0]


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Validated payments."""
    s = _src(spark, root, "shop_payments", "shop_orders")
    return retail.clean_payments(s["shop_payments"], s["shop_orders"])[0]


def clean_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Validated shipments with carrier, milestone keys and lags."""
    s = _src(spark, root, "shop_shipments", "shop_orders")
    return retail.clean_shipments(s["shop_shipments"], s["shop_orders"])[0]


def clean_returns(spark: SparkSession, root: str) -> DataFrame:
    """Validated returns."""
    s = _src(spark, root, "shop_returns", "shop_order_items", "shop_orders", "shop_products")
    return retail.clean_returns(s["shop_returns"], s["shop_order_items"], s["shop_orders"],
                                s["shop_products"])[0].select(*RETURN_COLUMNS)


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Validated reviews."""
    return retail.clean_reviews(scan_source(spark, root, "shop_reviews"))[0].drop("review_day")


def clean_inventory(spark: SparkSession, root: str, run_date: dt.date = retail.DEFAULT_RUN_DATE) -> DataFrame:
    """Stock snapshot of every known product as of the run date."""
    return retail.clean_inventory(scan_source(spark, root, "shop_products"), run_date)[0]


def clean_cart_items(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of each cart line that has an owner, a date and a positive quantity."""
    return retail.clean_cart_items(scan_source(spark, root, "shop_cart_items"))[0].drop("added_day")


# ----------------------------------------------------------------------------- generic operators
def dedup_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Product-tag pairs with their copy counts and dedup rejects."""
    kept, _ = quality.dedup_first_seen(scan_source(spark, root, "shop_product_tags"), ["product_id", "tag_id"],
                                       "product_tags")
    return kept.select("product_id", "tag_id", "tag_name", "copies", (F.col("copies") - 1).alias("dedup_rejects"))


def dedup_first_valid(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per (user id, extraction) when the first valid e-mail claims the id."""
    judged = retail.judge_users(scan_source(spark, root, "shop_users"))
    return judged.select("id", "extracted_at", "accepted", F.col("invalid").alias("email_format"), "dedup")


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest row of each cart line."""
    return retail.latest_cart_lines(scan_source(spark, root, "shop_cart_items")).select(
        "cart_id", "product_id", "user_id", "quantity", "added_at")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every review id judged by the ordered review rules: accepted or its first failed rule."""
    reviews = retail.one_per_id(scan_source(spark, root, "shop_reviews", ["id", "rating", "created_at"]))
    rating = F.col("rating")
    rules = [
        Rule("rating_rule", rating.isNull() | (rating < 1) | (rating > 5),
             F.concat(F.lit("rating "), F.coalesce(rating.cast("string"), F.lit("None")), F.lit(" not in 1..5"))),
        Rule("type_cast", F.col("created_at").isNull(), "missing review date"),
    ]
    tagged = quality.first_failure(reviews, rules)
    return tagged.select("id", F.coalesce("_rule", F.lit("accepted")).alias("outcome"),
                         F.col("_reason").alias("reason"))


def reject_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Accepted reviews whose customer or product version does not resolve, naming what is missing."""
    s = _src(spark, root, "shop_reviews", "shop_users", "shop_products", "shop_categories")
    reviews, _ = retail.clean_reviews(s["shop_reviews"])
    customers, _ = retail.clean_customers(s["shop_users"])
    products, _ = retail.clean_products(spark, s["shop_products"], s["shop_categories"])
    versions = warehouse.product_versions(products)
    df = lookup(reviews, customers.select("user_id"), "customer_user_id", "user_id", {}, flag="_c")
    df = _pit(df, versions, "product_id", F.col("review_day"))
    _, rejects = quality.reject_orphan_keys(
        df, [("customer", F.when(F.col("_c"), 1)), ("product", F.col("v_effective_from"))],
        "product_reviews", F.col("review_id"))
    return rejects


def reject_outside_calendar(spark: SparkSession, root: str, first_key: int = 20200101,
                            last_key: int = 20301231) -> DataFrame:
    """Orders whose date key lies outside the calendar."""
    orders = retail.one_per_id(scan_source(spark, root, "shop_orders", ["id", "order_date"]))
    keyed = orders.select(F.col("id").alias("order_id"), warehouse.date_key("order_date").alias("date_key"))
    rule = quality.outside_calendar_rule(["date_key"], first_key, last_key)
    tagged = quality.first_failure(keyed, [rule])
    return tagged.filter(F.col("_rule").isNotNull()).select(
        "order_id", "date_key", F.col("_rule").alias("rule_name"), F.col("_reason").alias("reason"))


def overlay_parents(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Users of a batch (extracted at or after the cut-off) over users looked up from before it."""
    users = scan_source(spark, root, "shop_users", ["id", "email", "full_name", "extracted_at"])
    order = nulls_oldest("extracted_at")
    batch = latest_per_key(users.filter(F.col("extracted_at") >= F.lit(cutoff)), ["id"], order)
    earlier = latest_per_key(users.filter(~(F.col("extracted_at") >= F.lit(cutoff))
                                          | F.col("extracted_at").isNull()), ["id"], order)
    return _overlay(batch, earlier, ["id"]).select("id", "email", "full_name", "extracted_at", "from_batch")


def enrich_from_parents(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with customer, ship-to address, order date, raw status and seller."""
    s = _src(spark, root, "shop_order_items", "shop_orders", "shop_products")
    lines = retail.one_per_id(s["shop_order_items"].select("id", "order_id", "product_id"))
    df = lookup(lines, retail.order_parents(s["shop_orders"]), "order_id", "id",
                {"user_id": "customer_user_id", "shipping_address_id": "address_id", "order_date": "order_date",
                 "status": "order_status"}, flag="_o")
    df = lookup(df, retail.latest_feed_rows(s["shop_products"].select("id", "seller_id", "extracted_at")),
                "product_id", "id", {"seller_id": "seller_user_id"}, flag="_p")
    return df.select(F.col("id").alias("order_item_id"), "order_id", "product_id", "customer_user_id", "address_id",
                     "order_date", "order_status", "seller_user_id", (~(F.col("_o") & F.col("_p"))).alias("orphan"))


def flatten_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Top three level names and depth of every category."""
    return _flatten(spark, scan_source(spark, root, "shop_categories"))


def order_discount_total(spark: SparkSession, root: str) -> DataFrame:
    """Raw coupon discount total and use count per order."""
    return _discount_total(scan_source(spark, root, "shop_order_coupons", ["order_id", "discount_applied"]))


def allocate_discount(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted line's exact share of its order's coupon discount."""
    s = _src(spark, root, "shop_order_items", "shop_orders", "shop_products", "shop_order_coupons")
    lines, _ = retail.validate_sales(s["shop_order_items"], s["shop_orders"], s["shop_products"])
    allocated = _allocate(lines.select("order_item_id", "order_id", "subtotal"),
                          _discount_total(s["shop_order_coupons"]))
    return allocated.select("order_item_id", "order_id", "subtotal", "allocated_discount")


def point_in_time_join(spark: SparkSession, root: str) -> DataFrame:
    """For each accepted sale line, the product version valid on its order date."""
    s = _src(spark, root, "shop_order_items", "shop_orders", "shop_products", "shop_categories")
    lines, _ = retail.validate_sales(s["shop_order_items"], s["shop_orders"], s["shop_products"])
    products, _ = retail.clean_products(spark, s["shop_products"], s["shop_categories"])
    joined = _pit(lines.select("order_item_id", "product_id", "order_day"), warehouse.product_versions(products),
                  "product_id", F.col("order_day"))
    return joined.select("order_item_id", "product_id", "order_day", F.col("v_effective_from").alias("version_from"))


def transform_batch(spark: SparkSession, root: str, run_date: dt.date = retail.DEFAULT_RUN_DATE) -> DataFrame:
    """Rows in, accepted and rejected for every cleaning step over all rows of all extracts."""
    raw = read_sources(spark, root)
    return transform_report(spark, raw, retail.transform_all(spark, raw, run_date), run_date)


def transform_report(spark: SparkSession, raw, cleaned, run_date=retail.DEFAULT_RUN_DATE) -> DataFrame:
    """One row per dataset: rows in, accepted and rejected, computed in a single job."""
    ins = retail.input_counts(raw, run_date)
    parts = []
    for name in retail.DATASETS:
        accepted, rejects = cleaned[name]
        parts.append(ins[name].select(F.lit(name).alias("dataset"), F.lit("in").alias("kind"), "n"))
        parts.append(accepted.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("dataset"), F.lit("out").alias("kind"), "n"))
        parts.append(rejects.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("dataset"), F.lit("rejected").alias("kind"), "n"))
    counts = union_all(parts)

    def pick(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("n"))).cast("long")
    return counts.groupBy("dataset").agg(pick("in").alias("rows_in"), pick("out").alias("rows_out"),
                                         pick("rejected").alias("rows_rejected"))
