"""Continuous load of arriving orders, with their lines and coupon uses, into the sales fact.

Each micro-batch takes all lines and coupon uses of its orders from the
static extracts, so every order's lines are validated and allocated
together; the resulting fact rows are merged on the line id.  A repeated
order row in a later micro-batch recomputes identical rows, so the merge
leaves the fact as it was, and the result equals a batch load however the
orders are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.merge import upsert
from ..plans import retail, warehouse
from ..plans.cycle import write_outcome
from ..session import new_run_folder
from ..sources.sinks import Warehouse
from ..sources.tables import scan_source, table_path
from .common import append_rejects, materialise, run_stream


def sales_dimensions(spark: SparkSession, root: str, path: str) -> warehouse.Dimensions:
    """Static dimensions of the sales fact, materialised once below ``path``."""
    users = scan_source(spark, root, "shop_users")
    products = scan_source(spark, root, "shop_products")
    customers, _ = retail.clean_customers(users)
    sellers, _ = retail.derive_sellers(products, users)
    geography, _ = retail.clean_geography(scan_source(spark, root, "shop_orders"))
    polls, _ = retail.clean_products(spark, products, scan_source(spark, root, "shop_categories"))
    return warehouse.Dimensions(
        customer=materialise(spark, customers.select("user_id"), f"{path}/customers"),
        seller=materialise(spark, sellers.select("user_id"), f"{path}/sellers"),
        geography=materialise(spark, geography.select("address_id"), f"{path}/geography"),
        coupon=None, tag=None, carrier=None,
        product=materialise(spark, warehouse.product_versions(polls), f"{path}/versions"),
        labels=warehouse.label_dimensions(spark))


def load_sales_stream(spark: SparkSession, root: str, source_path: str, wh: Warehouse, dims: warehouse.Dimensions,
                      files_per_batch: int | None = None) -> DataFrame:
    """Run the order stream to the end and return the sales fact."""
    items = scan_source(spark, root, "shop_order_items")
    coupons = scan_source(spark, root, "shop_order_coupons")
    products = scan_source(spark, root, "shop_products")

    def apply(batch: DataFrame, run_id: int, paths: dict[str, str]) -> dict[str, str]:
        orders = batch.select("id", "user_id", "shipping_address_id", "order_date", "status")
        ids = orders.select("id").distinct()
        lines = items.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
        uses = coupons.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
        staging = new_run_folder(spark, f"sales-batch-{run_id}")
        sales = retail.clean_sales(lines, warehouse.resolve_orders(orders, dims), products, uses)
        accepted, rejects, _, _ = write_outcome(sales, f"{staging}/clean")
        rows, load_rejects, loaded, _ = write_outcome(warehouse.load_fact_sales(accepted, dims), f"{staging}/fact")
        old = wh.read("fact_sales", paths)
        if old is None and loaded:
            written = {"fact_sales": f"{staging}/fact/_kind=accepted"}
        else:
            written = {"fact_sales": wh.write(rows if old is None else upsert(old, rows, ["order_item_id"]), "fact_sales", run_id)}
        append_rejects(wh, rejects.unionByName(load_rejects), run_id)
        return written

    run_stream(spark, source_path, "shop_orders", wh, apply, files_per_batch)
    fact = wh.read("fact_sales")
    if fact is None:
        none = {t: scan_source(spark, root, t).limit(0) for t in ("shop_order_items", "shop_orders", "shop_products",
                                                                  "shop_order_coupons")}
        fact = warehouse.load_fact_sales(retail.clean_sales(*none.values())[0], dims)[0]
    return fact.select(*warehouse.FACT_SALES_COLUMNS)


def streaming_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order extract into a fresh sales fact; the result equals a batch load."""
    wh = Warehouse(spark, new_run_folder(spark, "sales-stream"))
    dims = sales_dimensions(spark, root, f"{wh.path}/static")
    return load_sales_stream(spark, root, table_path(root, "shop_orders"), wh, dims)
