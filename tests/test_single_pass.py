"""Accepted rows and rejects leave a step together, and rows are shuffled no more often than needed."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import number_rows
from starforge.operators.scd import replay_history
from starforge.plans import cycle_jobs, warehouse, warehouse_jobs
from starforge.plans.model import RetailModel
from starforge.sources import capture


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_of(df: DataFrame) -> Counter:
    return Counter(map(str, df.collect()))


def test_numbering_shuffles_members_once(spark):
    numbered = number_rows(spark.range(1000).select((F.col("id") * 37 % 1000).alias("k")), ["k"], "n")
    assert [(r["k"], r["n"]) for r in numbered.orderBy("k").collect()] == [(k, k + 1) for k in range(1000)]
    assert "Window" not in plan_of(numbered.select("k", "n")).split("BroadcastExchange")[0]


def test_history_deals_polls_out_by_day_and_by_key_only(spark):
    polls = spark.createDataFrame([(1, "2025-01-01 10:00:00", "a"), (1, "2025-01-02 10:00:00", "b"), (1, "2025-01-02 12:00:00", "c")],
                                  "id long, at string, v string").withColumn("at", F.col("at").cast("timestamp"))
    versions = replay_history(polls, "id", "at", ["v"])
    assert [(r["v"], str(r["effective_from"]), r["is_current"]) for r in versions.orderBy("effective_from").collect()] == [
        ("a", "1900-01-01", False), ("c", "2025-01-02", True)]
    assert plan_of(versions).count("Exchange hashpartitioning") == 2


def shuffles(spark, build) -> int:
    """How often rows are dealt out by a key when no table is small enough to send to every task."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return plan_of(build()).count("Exchange hashpartitioning")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_orders_are_moved_only_to_their_customer_and_address(spark):
    orders = spark.createDataFrame([], "id long, user_id long, shipping_address_id long, order_date timestamp, status string")
    dims = SimpleNamespace(customer=spark.range(3).toDF("user_id"), geography=spark.range(3).toDF("address_id"))
    assert shuffles(spark, lambda: warehouse.resolve_orders(orders, dims)) == 4


def test_shipments_are_not_gathered_by_carrier(spark, sf001):
    m = RetailModel.from_path(spark, sf001)
    shipments = m.accepted("shipment")
    loaded = warehouse.load_fact_shipment(shipments, m.dims)
    assert "Exchange hashpartitioning(collate(carrier_name" not in plan_of(loaded.rows)
    # Whatever its spelling, a carrier is found.
    other = warehouse.load_fact_shipment(shipments.withColumn("carrier_name", F.upper("carrier_name")), m.dims)
    names = lambda outcome: Counter(r["carrier_name"] for r in outcome[0].select("carrier_name").collect())
    assert names(other) == names(loaded) and None not in names(loaded)


def test_fingerprints_are_shuffled_as_bytes(spark):
    feed = spark.createDataFrame([(1, "2025-01-01", 5), (1, "2025-01-02", 6)], "id long, extracted_at string, version int").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in capture.FINGERPRINT_FIELDS if c != "version"])
    found = capture.current_fingerprints(feed)
    assert found.collect() == feed.filter("version = 6").select(F.col("id").alias("product_id"), capture.fingerprint().alias("fp")).collect()
    assert "unhex" in plan_of(found)


def test_load_rejects_come_from_a_committed_warehouse(spark, sf001, monkeypatch):
    cycles, start = [], cycle_jobs.new_cycle
    monkeypatch.setattr(cycle_jobs, "new_cycle", lambda *args: cycles.append(start(*args)) or cycles[-1])
    found = warehouse_jobs.load_warehouse(spark, sf001)
    assert {r["rule_name"] for r in found.collect()} <= {"orphan_key", "date_not_in_dim"}
    assert cycles[0].wh.catalog().select("run_id").distinct().count() == 1
