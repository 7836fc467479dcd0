"""Continuous load of arriving cart lines into the cart fact.

State is the latest row seen per (cart, product).  Each micro-batch reduces
its rows to the latest per pair, merges them with the stored state of the
same pairs (so a late row never replaces a newer one), re-judges only those
pairs, and replaces their fact rows: a pair whose latest row is bad loses
its fact row even if an older good row was loaded before.  The result does
not depend on how rows are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import retail, warehouse
from ..session import new_run_folder
from ..sources.sinks import Warehouse
from ..sources.tables import scan_source, table_path
from .common import append_rejects, materialise, run_stream

PAIR = ["cart_id", "product_id"]


def cart_dimensions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Static inputs: accepted customers and type-2 product versions."""
    customers, _ = retail.clean_customers(scan_source(spark, root, "shop_users"))
    products, _ = retail.clean_products(spark, scan_source(spark, root, "shop_products"),
                                        scan_source(spark, root, "shop_categories"))
    return customers.select("user_id"), warehouse.product_versions(products)


def load_cart_stream(spark: SparkSession, source_path: str, wh: Warehouse, customers: DataFrame,
                     versions: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream to the end and return the cart fact."""
    dims = warehouse.Dimensions(customer=customers, seller=None, geography=None, coupon=None, tag=None,
                                carrier=None, product=versions, labels={})

    def apply(batch: DataFrame, run_id: int, paths: dict[str, str]) -> dict[str, str]:
        arrived = retail.latest_cart_lines(batch)
        old_state = wh.read("cart_state", paths)
        old_fact = wh.read("fact_cart_item", paths)
        if old_state is not None:
            known = old_state.join(arrived.select(*PAIR), PAIR, "left_semi")
            arrived = retail.latest_cart_lines(known.unionByName(arrived))
        accepted, rejects = retail.judge_cart_lines(arrived)
        rows, load_rejects = warehouse.load_fact_cart_item(accepted, dims)
        state = arrived if old_state is None else old_state.join(arrived.select(*PAIR), PAIR, "left_anti") \
            .unionByName(arrived)
        fact = rows if old_fact is None else old_fact.join(arrived.select(*PAIR), PAIR, "left_anti").unionByName(rows)
        written = {"cart_state": wh.write(state, "cart_state", run_id),
                   "fact_cart_item": wh.write(fact, "fact_cart_item", run_id)}
        append_rejects(wh, rejects.unionByName(load_rejects), run_id)
        return written

    run_stream(spark, source_path, "shop_cart_items", wh, apply, files_per_batch)
    fact = wh.read("fact_cart_item")
    if fact is None:
        return spark.createDataFrame([], "cart_id long, product_id long, version_from date, date_key int, "
                                         "customer_user_id long, quantity int")
    return fact.select(*warehouse.FACT_CART_COLUMNS)


def streaming_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the cart-line extract into a fresh cart fact; the result equals a batch load."""
    wh = Warehouse(spark, new_run_folder(spark, "cart-stream"))
    customers, versions = [materialise(spark, df, f"{wh.path}/static/{name}")
                           for name, df in zip(("customers", "versions"), cart_dimensions(spark, root))]
    return load_cart_stream(spark, table_path(root, "shop_cart_items"), wh, customers, versions)
