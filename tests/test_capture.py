"""Change capture: checksums against an independent CRC-32, cursors, capped batches."""

from __future__ import annotations

import datetime as dt
import zlib
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starforge.plans import capture_jobs
from starforge.sources import capture


def crc(text: str) -> int:
    return zlib.crc32(text.encode("utf-8"))


def expected_checksum(rows, fields) -> str:
    total = 0
    for r in rows:
        parts = [f(r) for f in fields]
        total += crc("|".join(p for p in parts if p is not None))
    return f"{len(rows)}:{total}"


def text(v):
    return None if v is None else str(v)


def money(v):
    return None if v is None else f"{Decimal(v):.2f}"


def test_checksums_match_zlib(spark, sf001):
    got = {r["table_name"]: r["checksum"] for r in capture_jobs.table_checksum(spark, sf001).collect()}
    cats = pq.read_table(f"{sf001}/shop_categories.parquet").to_pylist()
    assert got["shop_categories"] == expected_checksum(
        cats, [lambda r: text(r["id"]), lambda r: text(r["parent_category_id"]), lambda r: r["name"]])
    prods = pq.read_table(f"{sf001}/shop_products.parquet").to_pylist()
    assert got["shop_products"] == expected_checksum(prods, [
        lambda r: text(r["id"]), lambda r: text(r["category_id"]), lambda r: text(r["seller_id"]),
        lambda r: money(r["current_price"]), lambda r: text(r["stock_quantity"]), lambda r: text(r["version"]),
        lambda r: None if r["name"] is None else str(crc(r["name"])),
        lambda r: None if r["description"] is None else str(crc(r["description"]))])


def test_empty_table_checksum(spark):
    df = spark.createDataFrame([], "id long, name string")
    assert capture.table_checksum(df, [F.col("id"), F.col("name")]).first()["checksum"] == "0:0"


def test_capped_batches_read_every_id_once(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("id")
    distinct = {r["id"] for r in orders.distinct().collect()}
    seen, wm, runs = [], None, 0
    while True:
        rows, ids = capture.extract_capped_batch(orders, wm, 200)
        taken = [r["id"] for r in ids.collect()]
        if not taken:
            break
        runs += 1
        seen += taken
        wm = capture.proposed_watermark(ids, wm).first()["watermark"]
    assert sorted(seen) == sorted(distinct) and runs == -(-len(distinct) // 200)


def test_lookback_reads_row_exactly_five_minutes_old(spark):
    t = dt.datetime(2026, 5, 1, 12, 0)
    rows = [(1, t - dt.timedelta(minutes=5)), (2, t - dt.timedelta(minutes=5, seconds=1)), (3, None), (4, t)]
    df = spark.createDataFrame(rows, "cart_id long, added_at timestamp_ntz")
    batch, proposed = capture.extract_lookback(df, t)
    assert sorted(r["cart_id"] for r in batch.collect()) == [1, 4]
    assert proposed.first()["watermark"] == t
    everything, _ = capture.extract_lookback(df, None)
    assert everything.count() == 4


def test_fingerprint_is_null_safe(spark):
    rows = [(1, dt.datetime(2026, 1, 1), None, "a"), (1, dt.datetime(2026, 1, 2), "a", None),
            (1, dt.datetime(2026, 1, 3), "a", None), (2, dt.datetime(2026, 1, 1), "x", "y")]
    df = spark.createDataFrame(rows, "id long, extracted_at timestamp_ntz, name string, description string")
    for c in ("category_id", "seller_id", "current_price", "stock_quantity", "version"):
        df = df.withColumn(c, F.lit(1))
    got = {(r["product_id"], r["extracted_at"].day): r["change"] for r in capture.poll_changes(df).collect()}
    assert got == {(1, 1): "new", (1, 2): "changed", (1, 3): "same", (2, 1): "new"}
