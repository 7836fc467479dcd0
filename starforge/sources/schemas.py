"""Declared schemas of the shop's raw extracts.

The loader reads every table with these types instead of inferring them, so a
drifting source fails loudly at the scan rather than deep inside a join.
Money is decimal(12,2); timestamps are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "shop_users": _schema(
        ("id", LongType()), ("email", StringType()), ("password_hash", StringType()),
        ("full_name", StringType()), ("created_at", TimestampNTZType()), ("extracted_at", TimestampNTZType()),
    ),
    "shop_categories": _schema(("id", LongType()), ("parent_category_id", LongType()), ("name", StringType())),
    "shop_products": _schema(
        ("id", LongType()), ("category_id", LongType()), ("seller_id", LongType()), ("name", StringType()),
        ("description", StringType()), ("current_price", MONEY), ("stock_quantity", LongType()),
        ("version", LongType()), ("extracted_at", TimestampNTZType()),
    ),
    "shop_product_tags": _schema(("product_id", LongType()), ("tag_id", LongType()), ("tag_name", StringType())),
    "shop_orders": _schema(
        ("id", LongType()), ("user_id", LongType()), ("shipping_address_id", LongType()),
        ("order_date", TimestampNTZType()), ("total_amount", MONEY), ("status", StringType()),
        ("ship_city", StringType()), ("ship_state", StringType()), ("ship_postal_code", StringType()),
        ("ship_country", StringType()),
    ),
    "shop_order_items": _schema(
        ("id", LongType()), ("order_id", LongType()), ("product_id", LongType()), ("quantity", LongType()),
        ("unit_price", MONEY), ("subtotal", MONEY),
    ),
    "shop_payments": _schema(
        ("id", LongType()), ("order_id", LongType()), ("payment_method", StringType()),
        ("provider_transaction_id", StringType()), ("amount", MONEY), ("payment_date", TimestampNTZType()),
        ("status", StringType()),
    ),
    "shop_shipments": _schema(
        ("id", LongType()), ("order_id", LongType()), ("carrier_name", StringType()),
        ("tracking_number", StringType()), ("shipped_date", TimestampNTZType()),
        ("estimated_delivery_date", TimestampNTZType()), ("actual_delivery_date", TimestampNTZType()),
        ("status", StringType()),
    ),
    "shop_returns": _schema(
        ("id", LongType()), ("order_item_id", LongType()), ("reason", StringType()),
        ("return_date", TimestampNTZType()), ("refund_amount", MONEY), ("status", StringType()),
    ),
    "shop_reviews": _schema(
        ("id", LongType()), ("user_id", LongType()), ("product_id", LongType()), ("order_item_id", LongType()),
        ("rating", IntegerType()), ("comment", StringType()), ("created_at", TimestampNTZType()),
    ),
    "shop_cart_items": _schema(
        ("cart_id", LongType()), ("user_id", LongType()), ("product_id", LongType()), ("quantity", LongType()),
        ("added_at", TimestampNTZType()),
    ),
    "shop_order_coupons": _schema(
        ("order_id", LongType()), ("coupon_id", LongType()), ("code", StringType()),
        ("discount_type", StringType()), ("discount_value", MONEY), ("valid_from", TimestampNTZType()),
        ("valid_until", TimestampNTZType()), ("discount_applied", StringType()),
    ),
}

# Columns the loader needs from each extract.  Secrets and fields no warehouse
# table holds (password hashes, order totals, review comments) are never read.
LOADER_COLUMNS: dict[str, list[str]] = {
    "shop_users": ["id", "email", "full_name", "created_at", "extracted_at"],
    "shop_categories": ["id", "parent_category_id", "name"],
    "shop_products": ["id", "category_id", "seller_id", "name", "description", "current_price",
                      "stock_quantity", "version", "extracted_at"],
    "shop_product_tags": ["product_id", "tag_id", "tag_name"],
    "shop_orders": ["id", "user_id", "shipping_address_id", "order_date", "status", "ship_city",
                    "ship_state", "ship_postal_code", "ship_country"],
    "shop_order_items": ["id", "order_id", "product_id", "quantity", "unit_price", "subtotal"],
    "shop_payments": ["id", "order_id", "payment_method", "provider_transaction_id", "amount",
                      "payment_date", "status"],
    "shop_shipments": ["id", "order_id", "carrier_name", "tracking_number", "shipped_date",
                       "estimated_delivery_date", "actual_delivery_date", "status"],
    "shop_returns": ["id", "order_item_id", "reason", "return_date", "refund_amount", "status"],
    "shop_reviews": ["id", "user_id", "product_id", "order_item_id", "rating", "created_at"],
    "shop_cart_items": ["cart_id", "user_id", "product_id", "quantity", "added_at"],
    "shop_order_coupons": ["order_id", "coupon_id", "code", "discount_type", "discount_value",
                           "valid_from", "valid_until", "discount_applied"],
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
