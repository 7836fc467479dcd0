"""Jobs over a shop of a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from starforge.operators.scd import revise_current
from starforge.plans import capture_jobs, cleansing_jobs, cycle_jobs, warehouse_jobs
from starforge.sources.schemas import SOURCE_SCHEMAS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


D, M = Decimal, at("2025-01-01 08:00")
SHOP = {
    "shop_users": [
        (1, "ann@shop.example", "x", "Ann", M, M), (2, "BOB@shop.example", "x", None, M, M), (2, "bob@new.example", "x", "Bob", M, at("2026-02-01")),
        (3, "no address", "x", "Cy", M, M), (4, "dee@shop.example", "x", "Dee", M, at("2026-03-01"))],
    "shop_categories": [(1, None, "Food"), (2, 1, "Tea")],
    "shop_products": [
        (1, 2, 1, "Green", "leaf", D("5.00"), 10, 1, M), (1, 2, 1, "Green", "leaf", D("6.00"), 10, 2, at("2025-01-01 09:00")),
        (2, 1, 3, "Rice", None, D("2.00"), -1, 1, M), (2, 1, 3, "Rice", None, D("2.00"), -1, 1, at("2025-01-02 08:00")),
        (3, 1, 9, "Salt", None, None, 5, 1, at("2025-01-02 08:00"))],
    "shop_product_tags": [(1, 1, "Hot"), (1, 1, "Hot"), (9, 1, "Hot")],
    "shop_orders": [
        (1, 1, 1, at("2025-02-01"), D("1.00"), "shipped", "ulm", "by", "1", "de"), (2, 3, 2, at("2025-02-02"), D("1.00"), "Delivered", "ulm", "by", "1", "de"),
        (3, 1, 1, at("2019-05-01"), D("1.00"), "Pending", "ULM", "by", "1", "de")],
    "shop_order_items": [
        (1, 1, 1, 2, D("6.00"), D("12.00")), (2, 2, 1, 1, D("6.00"), D("6.00")), (3, 3, 1, 1, D("6.00"), D("6.00")), (4, 1, 1, 1, D("5.00"), D("9.00"))],
    "shop_payments": [
        (1, 1, "wallet ", "t1", D("12.00"), at("2025-02-01"), "pending"), (2, 2, "Transfer", "t2", D("6.00"), at("2025-02-02"), "Success"),
        (3, 1, "barter", "t3", D("1.00"), at("2025-02-02"), "Success")],
    "shop_shipments": [(1, 1, "quick van", "n1", None, None, None, "Preparing"), (2, 2, None, "n2", at("2025-02-03"), None, at("2025-02-04"), "Delivered")],
    "shop_returns": [(1, 1, "broken", at("2025-02-05"), D("12.00"), "Requested"), (2, 1, "again", at("2025-02-05"), D("12.01"), "Requested")],
    "shop_reviews": [(1, 1, 1, 1, 5, None, at("2025-02-06")), (2, 3, 1, 2, 4, None, at("2025-02-06")), (3, 3, 3, 3, 3, None, at("2025-02-06")), (4, 1, 1, 1, 9, None, at("2025-02-06"))],
    "shop_cart_items": [(1, 1, 1, 1, at("2025-01-31 10:00")), (1, 1, 1, 3, at("2025-01-31 11:00")), (2, None, 1, 1, at("2025-01-31 12:00"))],
    "shop_order_coupons": [(1, 1, "abc", "percentage", D("10.00"), None, None, "1.20")],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("shop"))
    for name, rows in SHOP.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_open_records_are_those_loaded_without_a_final_status(spark, shop):
    assert rows(warehouse_jobs.open_record_ids(spark, shop)) == [("orders", 1), ("payments", 1), ("returns", 1), ("shipment", 1)]


def test_refresh_reads_open_orders_below_the_watermark_again(spark, shop):
    assert rows(capture_jobs.extract_open_refresh(spark, shop, watermark=1, cap=1)) == [(1, "shipped", True), (2, "Delivered", False)]


def test_reference_tables_reload_without_saved_checksums(spark, shop):
    found = {r["table_name"]: (r["reloaded"], r["rows_read"], r["checksum"].split(":")[0]) for r in capture_jobs.reload_if_changed(spark, shop).collect()}
    assert found == {"shop_categories": (True, 2, "2"), "shop_product_tags": (True, 3, "3"), "shop_order_coupons": (True, 1, "1")}


def test_first_poll_of_a_day_takes_stock_of_all_products(spark, shop):
    assert rows(capture_jobs.snapshot_due_rows(spark, shop)) == [
        (M, True, 2), (at("2025-01-01 09:00"), False, 1), (at("2025-01-02 08:00"), True, 3)]


def test_orphans_name_every_missing_dimension(spark, shop):
    assert [(r["source_id"], r["reason"].split(": ")[1]) for r in cleansing_jobs.reject_orphan_keys(spark, shop).orderBy("source_id").collect()] == [
        ("2", "customer"), ("3", "customer, product")]


def test_payments_find_the_keys_of_their_members(spark, shop):
    found = {r["payment_id"]: r for r in warehouse_jobs.lookup_surrogate_keys(spark, shop).collect()}
    assert set(found) == {1, 2} and found[1]["customer_key"] == 1 and found[2]["customer_key"] is None
    assert all(r["payment_method_key"] and r["payment_status_key"] for r in found.values())


def test_customers_keep_their_keys_over_batches(spark, shop):
    assert rows(warehouse_jobs.load_scd1(spark, shop).drop("registered_at")) == [
        (1, 1, "ann@shop.example", "Ann"), (2, 2, "bob@new.example", "Bob"), (3, 4, "dee@shop.example", "Dee")]


def test_every_dataset_counts_what_it_takes_and_rejects(spark, shop):
    assert {r["dataset"]: tuple(r)[1:] for r in cleansing_jobs.transform_batch(spark, shop).collect()} == {
        "customer": (5, 3, 2), "seller": (5, 2, 1), "geography": (2, 2, 0), "product": (5, 4, 1), "coupon": (1, 1, 0), "tag": (1, 1, 0),
        "product_tag": (3, 2, 1), "sales": (4, 3, 1), "order_coupon": (1, 1, 0), "payment": (3, 2, 1), "shipment": (2, 2, 0), "return": (2, 1, 1),
        "review": (4, 3, 1), "inventory": (3, 2, 1), "cart_item": (2, 1, 1)}


LOAD_REJECTS = {("order_items", "orphan_key"): 1, ("order_items", "date_not_in_dim"): 1, ("payments", "orphan_key"): 1, ("shipment", "orphan_key"): 1,
                ("product_reviews", "orphan_key"): 2, ("product_tags", "orphan_key"): 1}


def test_load_rejects_and_their_log(spark, shop):
    found = {tuple(r)[:2]: r["rejects"] for r in warehouse_jobs.load_warehouse(spark, shop).collect()}
    assert {k: n for k, n in found.items() if k[0] != "products"} == LOAD_REJECTS
    log = cycle_jobs.reject_log(spark, shop).filter("source_table <> 'products'").collect()
    assert {(r["source_table"], r["source_id"], r["rule_name"]) for r in log} == {
        ("users", "2", "dedup"), ("users", "3", "email_format"), ("product_tags", "1-1", "dedup"), ("product_tags", "9-1", "orphan_key"),
        ("order_items", "2", "orphan_key"), ("order_items", "3", "date_not_in_dim"), ("order_items", "4", "subtotal_rule"), ("payments", "2", "orphan_key"),
        ("payments", "3", "mapping"), ("shipment", "2", "orphan_key"), ("returns", "2", "refund_rule"), ("product_reviews", "2", "orphan_key"),
        ("product_reviews", "3", "orphan_key"), ("product_reviews", "4", "rating_rule"), ("cart_items", "2-1", "orphan")}
    assert all(r["run_id"] == 1 and r["reason"] for r in log)


def test_revised_values_close_and_open_versions(spark):
    ddl = "id long, effective_from date, effective_to date, is_current boolean, name string, seen string"
    day, old, far = dt.date(2025, 5, 2), dt.date(2025, 1, 1), dt.date(9999, 12, 31)
    versions = [(1, old, far, True, "a", "s"), (2, day, far, True, "a", "s"), (3, old, far, True, None, "s"), (4, old, far, True, "a", "s"), (1, dt.date(1900, 1, 1), dt.date(2024, 12, 31), False, "z", "s")]
    new = spark.createDataFrame([(1, "b"), (2, "b"), (3, None), (9, "b")], "id long, name string")
    assert rows(revise_current(spark.createDataFrame(versions, ddl), new, day, "id", ["name"])) == sorted([
        (1, old, dt.date(2025, 5, 1), False, "a", "s"), (1, day, far, True, "b", "s"), (2, day, far, True, "b", "s"), *versions[2:]], key=str)
