"""Dimensions and fact loads of the retail star schema.

Facts identify their dimension members by natural keys (user ids, address
ids, labels) and, for products, by the version's ``effective_from``
(``version_from``).  When the dimensions carry surrogate keys (the
warehouse's own tables in a load cycle), the same resolution joins also
store each member's surrogate key on the fact row.  Every fact load resolves its dimensions in a declared
order, rejects rows with unresolved members as ``orphan_key`` (naming every
missing dimension), then rejects dates outside the calendar as
``date_not_in_dim``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    RETURN_STATUSES,
    SHIPMENT_STATUSES,
    date_key,
)
from ..operators.joins import point_in_time_join
from ..operators.quality import (
    Outcome,
    Rule,
    first_failure,
    id_text,
    latest_per_key,
    nulls_oldest,
    orphan_key_rule,
    outside_calendar_rule,
    quarantine,
    settle,
)
from ..operators.scd import replay_history
from . import retail

CALENDAR_FIRST = dt.date(2020, 1, 1)
CALENDAR_LAST = dt.date(2030, 12, 31)
PRODUCT_TRACKED = ["name", "description", "category_level1", "category_level2", "category_level3",
                   "current_price"]

# Fixed label dimensions: table -> (key column, name column, labels in key order).
LABEL_DIMENSIONS = {
    "dim_order_status": ("order_status_key", "status_name", ORDER_STATUSES),
    "dim_payment_method": ("payment_method_key", "method_name", PAYMENT_METHODS),
    "dim_payment_status": ("payment_status_key", "status_name", PAYMENT_STATUSES),
    "dim_shipment_status": ("shipment_status_key", "status_name", SHIPMENT_STATUSES),
    "dim_return_status": ("return_status_key", "status_name", RETURN_STATUSES),
}


def month_ends(first_month: dt.date = dt.date(2025, 1, 1), last_month: dt.date = dt.date(2026, 12, 1)) -> list[dt.date]:
    """The last day of every month from ``first_month`` to ``last_month``."""
    out, y, m = [], first_month.year, first_month.month
    while (y, m) <= (last_month.year, last_month.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


DEFAULT_INVENTORY_DATES = tuple(month_ends())


def key_of(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


# ----------------------------------------------------------------------------- dimensions
def build_calendar(spark: SparkSession, first: dt.date = CALENDAR_FIRST, last: dt.date = CALENDAR_LAST) -> DataFrame:
    """One row per day: key, date, day, month number and name, quarter, year, weekday name, weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.dayofmonth("full_date").alias("day_of_month"), F.month("full_date").alias("month_num"),
        F.date_format("full_date", "MMMM").alias("month_name"), F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"), F.date_format("full_date", "EEEE").alias("weekday_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )


def label_dimension(spark: SparkSession, table: str) -> DataFrame:
    key_col, name_col, labels = LABEL_DIMENSIONS[table]
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(labels)], f"{key_col} int, {name_col} string")


def label_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: label_dimension(spark, t) for t in LABEL_DIMENSIONS}


CARRIER_COLLATION = "UNICODE_CI_AI"


def carrier_members(shipments: DataFrame) -> DataFrame:
    """One carrier per name ignoring case and accents, stored under its first spelling by code point."""
    return shipments.groupBy(F.collate("carrier_name", CARRIER_COLLATION).alias("_k")).agg(
        F.min("carrier_name").alias("carrier_name"), F.count(F.lit(1)).alias("shipments")
    ).select("carrier_name", "shipments")


def product_versions(products: DataFrame) -> DataFrame:
    """Type-2 product versions from accepted feed rows (clean_products), replayed poll by poll."""
    return replay_history(products, "product_id", "extracted_at", PRODUCT_TRACKED)


@dataclass
class Dimensions:
    """Members of every dimension a fact load resolves against, by natural key."""
    customer: DataFrame      # user_id, ...
    seller: DataFrame        # user_id, ...
    geography: DataFrame     # address_id, ...
    coupon: DataFrame        # coupon_id, ...
    tag: DataFrame           # tag_id, name
    carrier: DataFrame       # carrier_name
    product: DataFrame       # product_id, effective_from, effective_to, is_current, ...
    labels: dict[str, DataFrame]
    first_key: int = key_of(CALENDAR_FIRST)
    last_key: int = key_of(CALENDAR_LAST)


def build_dimensions(spark: SparkSession, cleaned: dict[str, tuple[DataFrame, DataFrame]]) -> Dimensions:
    return Dimensions(
        customer=cleaned["customer"][0], seller=cleaned["seller"][0], geography=cleaned["geography"][0],
        coupon=cleaned["coupon"][0], tag=cleaned["tag"][0],
        carrier=carrier_members(cleaned["shipment"][0]).select("carrier_name"),
        product=product_versions(cleaned["product"][0]), labels=label_dimensions(spark),
    )


# ----------------------------------------------------------------------------- resolution helpers
# Fact column -> the member that its order may have brought along.
HELD = {"customer_user_id": "customer_member", "address_id": "address_member"}


def _member(df: DataFrame, dim: DataFrame, left: str, right: str, flag: str, key_col: str | None = None) -> DataFrame:
    """Resolve ``left`` against ``dim`` (one row per ``right``).

    ``flag`` is NULL for a miss; it holds the member's surrogate key when
    the dimension has ``key_col``, else 1.  Rows that got the member with
    their order need no join.
    """
    if left in HELD and HELD[left] in df.columns:
        return df.withColumnRenamed(HELD[left], flag)
    value = F.col(key_col) if key_col and key_col in dim.columns else F.lit(1)
    keys = dim.select(F.col(right).alias("_mk"), value.alias(flag))
    return df.join(keys, df[left] == keys["_mk"], "left").drop("_mk")


def resolve_orders(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Orders as lines, payments and shipments look them up, with their customer and address already resolved.

    An order is resolved once and in few columns, rather than every fact row that belongs to it.  Copies of an
    order stay: every lookup leaves them out itself.
    """
    df = _member(orders.select("id", *retail.ORDER_PARENT_COLUMNS), dims.customer, "user_id", "user_id", "customer_member", "customer_key")
    return _member(df, dims.geography, "shipping_address_id", "address_id", "address_member", "geo_key")


def _label(df: DataFrame, dims: Dimensions, table: str, left: str, flag: str) -> DataFrame:
    key_col, name_col, _ = LABEL_DIMENSIONS[table]
    # Label dimensions hold a fixed handful of rows, so broadcasting them is bounded.
    labels = F.broadcast(dims.labels[table].select(F.col(name_col).alias("_ln"), F.col(key_col).alias(flag)))
    return df.join(labels, df[left] == labels["_ln"], "left").drop("_ln")


def _version(df: DataFrame, dims: Dimensions, on_day: str, carry: Sequence[str] = ()) -> DataFrame:
    carry = tuple(carry) + (("product_key",) if _keyed(dims) and "product_key" in dims.product.columns else ())
    out = point_in_time_join(df, dims.product, "product_id", F.col(on_day), columns=("effective_from", *carry))
    for c in carry:
        out = out.withColumnRenamed(f"v_{c}", c)
    return out.withColumnRenamed("v_effective_from", "version_from")


def _keyed(dims: Dimensions) -> bool:
    """Whether the dimensions are the warehouse's own, carrying surrogate keys."""
    customer = getattr(dims, "customer", None)
    return isinstance(customer, DataFrame) and "customer_key" in customer.columns


def _keys(df: DataFrame, dims: Dimensions, resolved: dict[str, str]) -> list:
    """Surrogate key columns to store on a fact ({resolution column: key name}), when dimensions carry keys."""
    if not _keyed(dims):
        return []
    out = [F.col(flag).cast("int" if name in LABEL_KEY_NAMES else "long").alias(name)
           for flag, name in resolved.items()]
    if "product_key" in df.columns:
        out.append(F.col("product_key"))
    return out


LABEL_KEY_NAMES = {v[0] for v in LABEL_DIMENSIONS.values()}


def _finish(df: DataFrame, columns: Sequence, resolved: Sequence[tuple[str, Column]], source_table: str, orphan_id: Column,
            date_keys: Sequence[str], dims: Dimensions, calendar_id: Column | None = None) -> Outcome:
    """Fact rows as ``columns``, and rejects: first those with unresolved members, then those outside the calendar."""
    outside = outside_calendar_rule(date_keys, dims.first_key, dims.last_key)
    source_id = orphan_id if calendar_id is None else F.when(F.col("_rule") == outside.name, calendar_id.cast("string")).otherwise(orphan_id)
    return settle(first_failure(df, [orphan_key_rule(resolved), outside]), columns, source_table, source_id)


# ----------------------------------------------------------------------------- facts
FACT_SALES_COLUMNS = ["order_item_id", "order_id", "date_key", "customer_user_id", "seller_user_id", "product_id",
                      "version_from", "address_id", "order_status", "quantity", "unit_price", "subtotal",
                      "allocated_discount"]


def load_fact_sales(sales: DataFrame, dims: Dimensions, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Sale lines with customer, seller, geography, order status and the product version of the order date.

    ``carry`` names product-version columns (such as ``category_level1``) to keep on each row, so a report
    needs no second join with the versions.
    """
    df = _member(sales, dims.customer, "customer_user_id", "user_id", "_c", "customer_key")
    df = _member(df, dims.seller, "seller_user_id", "user_id", "_s", "seller_key")
    df = _member(df, dims.geography, "address_id", "address_id", "_g", "geo_key")
    df = _label(df, dims, "dim_order_status", "order_status", "_o")
    df = _version(df, dims, "order_day", carry)
    keys = _keys(df, dims, {"_c": "customer_key", "_s": "seller_key", "_g": "geo_key", "_o": "order_status_key"})
    columns = [*FACT_SALES_COLUMNS[:9], F.col("quantity").cast("int").alias("quantity"),
               *FACT_SALES_COLUMNS[10:], *carry, *keys]
    return _finish(df, columns, [("customer", F.col("_c")), ("seller", F.col("_s")), ("geography", F.col("_g")),
                               ("order_status", F.col("_o")), ("product", F.col("version_from"))],
                   "order_items", F.col("order_item_id"), ["date_key"], dims)


def load_fact_order_coupon(uses: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Coupon uses with customer and coupon; a calendar reject names the order alone."""
    df = _member(uses, dims.customer, "customer_user_id", "user_id", "_c", "customer_key")
    df = _member(df, dims.coupon, "coupon_id", "coupon_id", "_q", "coupon_key")
    keys = _keys(df, dims, {"_c": "customer_key", "_q": "coupon_key"})
    columns = ["order_id", "coupon_id", "date_key", "customer_user_id", "discount_applied", *keys]
    return _finish(df, columns, [("customer", F.col("_c")), ("coupon", F.col("_q"))], "order_coupons",
                   id_text("order_id", "coupon_id"), ["date_key"], dims, calendar_id=F.col("order_id"))


def load_fact_payment(payments: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Payments with customer, method and status."""
    df = _member(payments, dims.customer, "customer_user_id", "user_id", "_c", "customer_key")
    df = _label(df, dims, "dim_payment_method", "payment_method", "_m")
    df = _label(df, dims, "dim_payment_status", "payment_status", "_s")
    keys = _keys(df, dims, {"_c": "customer_key", "_m": "payment_method_key", "_s": "payment_status_key"})
    columns = [*retail.PAYMENT_COLUMNS, *keys]
    return _finish(df, columns, [("customer", F.col("_c")), ("payment_method", F.col("_m")), ("payment_status", F.col("_s"))],
                   "payments", F.col("payment_id"), ["date_key"], dims)


def load_fact_shipment(shipments: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Shipments as an accumulating snapshot with three nullable date roles."""
    df = _member(shipments, dims.customer, "customer_user_id", "user_id", "_c", "customer_key")
    df = _member(df, dims.geography, "address_id", "address_id", "_g", "geo_key")
    carrier_key = F.col("carrier_key") if "carrier_key" in dims.carrier.columns else F.lit(1)
    carriers = dims.carrier.select(F.col("carrier_name").alias("_member"), carrier_key.alias("_ck"))
    # Names compared by collation must be sorted, which would gather all shipments of a carrier in one task.
    # So each spelling is resolved once; there are far fewer of them than shipments.
    spellings = df.select(F.col("carrier_name").alias("_spelling")).distinct().join(
        carriers, F.collate("_spelling", CARRIER_COLLATION) == F.collate("_member", CARRIER_COLLATION))
    df = df.join(F.broadcast(spellings), F.col("carrier_name") == F.col("_spelling"), "left").drop("_spelling")
    df = _label(df, dims, "dim_shipment_status", "shipment_status", "_st")
    df = df.withColumn("carrier_name", F.col("_member"))
    keys = _keys(df, dims, {"_c": "customer_key", "_g": "geo_key", "_ck": "carrier_key",
                            "_st": "shipment_status_key"})
    columns = [*retail.SHIPMENT_COLUMNS, *keys]
    return _finish(df, columns, [("customer", F.col("_c")), ("geography", F.col("_g")), ("carrier", F.col("_member")),
                               ("shipment_status", F.col("_st"))],
                   "shipment", F.col("shipment_id"),
                   ["shipped_date_key", "estimated_delivery_date_key", "actual_delivery_date_key"], dims)


FACT_RETURN_COLUMNS = ["return_id", "order_item_id", "date_key", "customer_user_id", "product_id", "version_from",
                       "seller_user_id", "return_status", "reason", "refund_amount"]


def load_fact_return(returns: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Returns with customer, seller, status and the product version of the return date."""
    df = _member(returns, dims.customer, "customer_user_id", "user_id", "_c", "customer_key")
    df = _member(df, dims.seller, "seller_user_id", "user_id", "_s", "seller_key")
    df = _label(df, dims, "dim_return_status", "return_status", "_r")
    df = _version(df, dims, "return_day")
    keys = _keys(df, dims, {"_c": "customer_key", "_s": "seller_key", "_r": "return_status_key"})
    columns = [*FACT_RETURN_COLUMNS, *keys]
    return _finish(df, columns, [("customer", F.col("_c")), ("seller", F.col("_s")), ("return_status", F.col("_r")),
                   ("product", F.col("version_from"))], "returns", F.col("return_id"), ["date_key"], dims)


FACT_REVIEW_COLUMNS = ["review_id", "order_item_id", "date_key", "customer_user_id", "product_id", "version_from",
                       "rating"]


def load_fact_review(reviews: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Reviews with customer and the product version of the review date."""
    df = _member(reviews, dims.customer, "customer_user_id", "user_id", "_c", "customer_key")
    df = _version(df, dims, "review_day")
    columns = [*FACT_REVIEW_COLUMNS, *_keys(df, dims, {"_c": "customer_key"})]
    return _finish(df, columns, [("customer", F.col("_c")), ("product", F.col("version_from"))],
                   "product_reviews", F.col("review_id"), ["date_key"], dims)


FACT_CART_COLUMNS = ["cart_id", "product_id", "version_from", "date_key", "customer_user_id", "quantity"]


def load_fact_cart_item(cart_lines: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Latest cart lines with customer and the product version of the added date."""
    df = _member(cart_lines, dims.customer, "customer_user_id", "user_id", "_c", "customer_key")
    df = _version(df, dims, "added_day")
    columns = [*FACT_CART_COLUMNS, *_keys(df, dims, {"_c": "customer_key"})]
    return _finish(df, columns, [("customer", F.col("_c")), ("product", F.col("version_from"))],
                   "cart_items", id_text("cart_id", "product_id"), ["date_key"], dims)


def inventory_snapshots(products: DataFrame, run_dates: Sequence[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Stock snapshots of every known product for each run date, as clean_inventory takes them.

    Each product's feed is reduced to its last row per day; a day's row is
    the snapshot for every run date up to the product's next feed day.  The
    run dates are a short parameter list, so matching them is an array
    filter inside each row rather than a join.
    """
    daily = products.select("id", "seller_id", "stock_quantity", "extracted_at",
                            F.to_date("extracted_at").alias("_day"))
    last_of_day = latest_per_key(daily, ["id", "_day"], nulls_oldest("extracted_at"))
    nxt = F.lead("_day").over(Window.partitionBy("id").orderBy("_day"))
    spans = last_of_day.filter(F.col("_day").isNotNull()).withColumn("_next", nxt)
    dates = F.array(*[F.lit(d) for d in sorted(set(run_dates))])
    matching = F.filter(dates, lambda r: (r >= F.col("_day")) & (F.col("_next").isNull() | (r < F.col("_next"))))
    snaps = spans.select("id", "seller_id", "stock_quantity", F.explode(matching).alias("snapshot_date"))
    rule = Rule("stock_rule", F.col("stock_quantity").isNull() | (F.col("stock_quantity") < 0), retail.stated("stock must be zero or more", "stock_quantity"))
    accepted, rejects = quarantine(snaps, [rule], "products", F.col("id"))
    return accepted.select(
        date_key("snapshot_date").alias("date_key"), "snapshot_date", F.col("id").alias("product_id"),
        F.col("seller_id").alias("seller_user_id"), F.col("stock_quantity").cast("int").alias("stock_quantity"),
    ), rejects


FACT_INVENTORY_COLUMNS = ["date_key", "product_id", "version_from", "seller_user_id", "stock_quantity"]


def load_fact_inventory(snapshots: DataFrame, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Daily stock per product version and seller; stock is semi-additive over dates."""
    df = _member(snapshots, dims.seller, "seller_user_id", "user_id", "_s", "seller_key")
    df = _version(df, dims, "snapshot_date")
    columns = [*FACT_INVENTORY_COLUMNS, *_keys(df, dims, {"_s": "seller_key"})]
    return _finish(df, columns, [("seller", F.col("_s")), ("product", F.col("version_from"))], "products",
                   F.col("product_id"), ["date_key"], dims)


def load_bridge(pairs: DataFrame, tags: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link each product's current version to its tags; unresolved pairs are orphan_key rejects."""
    current = versions.filter(F.col("is_current")).select("product_id", F.col("effective_from").alias("version_from"))
    df = pairs.join(current, "product_id", "left")
    df = _member(df, tags, "tag_id", "tag_id", "_t")
    rule = Rule("orphan_key", F.col("version_from").isNull() | F.col("_t").isNull(), "product or tag not in DW")
    loaded, rejects = quarantine(df, [rule], "product_tags", id_text("product_id", "tag_id"))
    return loaded.select("product_id", "version_from", "tag_id"), rejects


FACT_TABLES = ("fact_sales", "fact_order_coupon", "fact_payment", "fact_shipment", "fact_return", "fact_review",
               "fact_inventory_daily", "fact_cart_item")


def fact_loaders(cleaned: dict[str, tuple[DataFrame, DataFrame]], dims: Dimensions, raw_products: DataFrame,
                 inventory_dates: Sequence[dt.date] = DEFAULT_INVENTORY_DATES):
    """Fact table -> a function building its (fact rows, load rejects)."""
    return {
        "fact_sales": lambda: load_fact_sales(cleaned["sales"][0], dims),
        "fact_order_coupon": lambda: load_fact_order_coupon(cleaned["order_coupon"][0], dims),
        "fact_payment": lambda: load_fact_payment(cleaned["payment"][0], dims),
        "fact_shipment": lambda: load_fact_shipment(cleaned["shipment"][0], dims),
        "fact_return": lambda: load_fact_return(cleaned["return"][0], dims),
        "fact_review": lambda: load_fact_review(cleaned["review"][0], dims),
        "fact_inventory_daily": lambda: load_fact_inventory(inventory_snapshots(raw_products, inventory_dates)[0],
                                                            dims),
        "fact_cart_item": lambda: load_fact_cart_item(cleaned["cart_item"][0], dims),
    }


def load_facts(cleaned: dict[str, tuple[DataFrame, DataFrame]], dims: Dimensions, raw_products: DataFrame,
               inventory_dates: Sequence[dt.date] = DEFAULT_INVENTORY_DATES) -> dict[str, tuple[DataFrame, DataFrame]]:
    """All eight fact loads: table -> (fact rows, load rejects)."""
    return {t: build() for t, build in fact_loaders(cleaned, dims, raw_products, inventory_dates).items()}
