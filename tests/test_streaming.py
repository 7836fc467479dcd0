"""Streaming loads split into several micro-batches equal the batch loads."""

from __future__ import annotations

import os
import tempfile

import pytest

from starforge.plans import warehouse_jobs
from starforge.sources.sinks import Warehouse
from starforge.sources.tables import read_raw
from starforge.streaming import cart_stream, sales_stream


def split_copy(spark, root, table, parts):
    """Copy a table into ``parts`` files in arrival order, the way a feed would deliver it."""
    folder = tempfile.mkdtemp(prefix=f"{table}-", dir="/tmp")
    df = read_raw(spark, root, table)
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=5)):
        piece.coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cart_stream_equals_batch(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    source = split_copy(spark, sf001, "shop_cart_items", 3)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="cart-wh-", dir="/tmp"))
    customers, versions = cart_stream.cart_dimensions(spark, sf001)
    got = cart_stream.load_cart_stream(spark, f"{source}/*", wh, customers, versions, files_per_batch=1)
    want = warehouse_jobs.load_fact_cart_item(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert len(wh.current_paths()) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_stream_equals_batch(spark, scale):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    source = split_copy(spark, sf001, "shop_orders", 3)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="sales-wh-", dir="/tmp"))
    dims = sales_stream.sales_dimensions(spark, sf001, f"{wh.path}/static")
    got = sales_stream.load_sales_stream(spark, sf001, f"{source}/*", wh, dims, files_per_batch=1)
    want = warehouse_jobs.load_fact_sales(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
