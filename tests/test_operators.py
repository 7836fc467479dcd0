"""Operators on small hand-made rows: de-duplication, allocation, hierarchy, keys, merges, history."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from starforge.operators.allocate import allocate_discount
from starforge.operators.hierarchy import flatten_hierarchy
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.merge import insert_if_absent, upsert, upsert_tagged
from starforge.operators.quality import dedup_first_valid, latest_per_key, nulls_oldest
from starforge.operators.scd import EPOCH, FAR_FUTURE, continue_history, replay_history


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def test_first_valid_claims_key(spark):
    # One user three times: bad e-mail, good, bad (addresses made up for the test).
    rows = [(1, ts(1), "no-at-sign"), (1, ts(2), "a@x.example"), (1, ts(3), "bad"), (1, ts(3), "bad"),
            (2, ts(1), "bad"), (3, ts(1), "c@x.example"), (3, ts(1), "c@x.example")]
    df = spark.createDataFrame(rows, "id long, extracted_at timestamp_ntz, email string")
    judged = dedup_first_valid(df, "id", "extracted_at", lambda g: g["email"].contains("@"))
    got = {(r["id"], r["extracted_at"].day): (r["accepted"], r["invalid"], r["dedup"]) for r in judged.collect()}
    assert got == {(1, 1): (0, 1, 0), (1, 2): (1, 0, 0), (1, 3): (0, 0, 2), (2, 1): (0, 1, 0), (3, 1): (1, 0, 1)}


def allocate(spark, discount, subtotals, order_id=1):
    lines = spark.createDataFrame([(i + 1, order_id, Decimal(s)) for i, s in enumerate(subtotals)],
                                  "order_item_id long, order_id long, subtotal decimal(12,2)")
    disc = spark.createDataFrame([(order_id, Decimal(discount))], "order_id long, discount decimal(14,2)")
    out = allocate_discount(lines, disc).orderBy("order_item_id").collect()
    return [str(r["allocated_discount"]) for r in out]


def test_allocation_examples(spark):
    assert allocate(spark, "10.00", ["5.00"] * 3) == ["3.33", "3.33", "3.34"]
    assert allocate(spark, "0.05", ["1.00"] * 2) == ["0.02", "0.03"]
    assert allocate(spark, "0.03", ["1.00"] * 5) == ["0.01", "0.01", "0.01", "0.01", "-0.01"]
    assert allocate(spark, "0.01", ["10000.00", "9999.99"]) == ["0.01", "0.00"]
    assert allocate(spark, "0.00", ["1.00", "2.00"]) == ["0.00", "0.00"]
    assert allocate(spark, "5.00", ["0.00", "0.00"]) == ["0.00", "0.00"]


def test_allocation_matches_exact_arithmetic(spark):
    rng = random.Random(7)
    rows, discounts, expected = [], [], {}
    line = 0
    for order in range(300):
        subs = [Decimal(rng.randint(-500, 200000)) / 100 for _ in range(rng.randint(1, 6))]
        d = Decimal(rng.randint(-300, 5000)) / 100
        discounts.append((order, d))
        total = sum(subs)
        ids = []
        for s in subs:
            line += 1
            rows.append((line, order, s))
            ids.append(line)
        if d == 0 or total == 0:
            expected.update({i: Decimal("0.00") for i in ids})
            continue
        shares = [(d * s / total).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN) for s in subs[:-1]]
        for i, sh in zip(ids[:-1], shares):
            expected[i] = sh
        expected[ids[-1]] = d - sum(shares)
    lines = spark.createDataFrame(rows, "order_item_id long, order_id long, subtotal decimal(12,2)")
    disc = spark.createDataFrame(discounts, "order_id long, discount decimal(14,2)")
    got = {r["order_item_id"]: r["allocated_discount"] for r in allocate_discount(lines, disc).collect()}
    assert got == expected


def test_allocation_reads_its_lines_once(spark, tmp_path):
    spark.createDataFrame([(1, 1, Decimal("5.00"))], "order_item_id long, order_id long, subtotal decimal(12,2)").write.parquet(f"{tmp_path}/lines")
    disc = spark.createDataFrame([(1, Decimal("1.00"))], "order_id long, discount decimal(14,2)")
    out = allocate_discount(spark.read.parquet(f"{tmp_path}/lines"), disc)
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_hierarchy_paths_cycles_and_depth(spark):
    rows = [(1, None, "A"), (2, 1, " b  B "), (3, 2, "C"), (4, 3, "D"), (10, 11, "X"), (11, 10, "Y"),
            (20, 20, "Self"), (30, 99, "Orphan")]
    cats = spark.createDataFrame(rows, "id long, parent_category_id long, name string")
    got = {r["category_id"]: (r["level1"], r["level2"], r["level3"], r["depth"])
           for r in flatten_hierarchy(spark, cats).collect()}
    assert got[4] == ("A", "b B", "C", 4)
    assert got[1] == ("A", "N/A", "N/A", 1)
    assert got[10] == ("Y", "X", "N/A", 2)
    assert got[20] == ("Self", "N/A", "N/A", 1)
    assert got[30] == ("Orphan", "N/A", "N/A", 1)


def test_deep_hierarchy_needs_several_passes(spark):
    rows = [(i, i - 1 if i > 0 else None, f"n{i}") for i in range(40)]
    cats = spark.createDataFrame(rows, "id long, parent_category_id long, name string")
    got = {r["category_id"]: (r["level1"], r["level3"], r["depth"]) for r in flatten_hierarchy(spark, cats).collect()}
    assert got[39] == ("n0", "n2", 40)


def test_surrogate_keys_are_stable_and_consecutive(spark):
    first = spark.createDataFrame([(i,) for i in (50, 3, 17, 8)], "user_id long")
    keyed = assign_surrogate_keys(first, None, ["user_id"], "k")
    got = {r["user_id"]: r["k"] for r in keyed.collect()}
    assert got == {3: 1, 8: 2, 17: 3, 50: 4}
    second = spark.createDataFrame([(i,) for i in (1, 17, 60, 8, 2)], "user_id long")
    again = assign_surrogate_keys(second, keyed.select("user_id", "k"), ["user_id"], "k")
    got2 = {r["user_id"]: (r["k"], r["is_new"]) for r in again.collect()}
    assert got2 == {17: (3, False), 8: (2, False), 1: (5, True), 2: (6, True), 60: (7, True)}


def test_surrogate_keys_many_buckets(spark):
    ids = random.Random(3).sample(range(10**9), 5000)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = sorted((r["id"], r["k"]) for r in assign_surrogate_keys(df, None, ["id"], "k").collect())
    assert [k for _, k in got] == list(range(1, 5001))


def test_upsert_overwrites_with_nulls_and_replays(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k long, s string, v double")
    batch = spark.createDataFrame([(2, None, 3.0), (3, "c", None)], "k long, s string, v double")
    merged = upsert(target, batch, ["k"])
    assert sorted(map(tuple, merged.collect()), key=lambda r: r[0]) == [(1, "a", 1.0), (2, None, 3.0), (3, "c", None)]
    assert sorted(map(tuple, upsert(merged, batch, ["k"]).collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, merged.collect()), key=lambda r: r[0])
    tagged = upsert_tagged(merged, batch.unionByName(
        spark.createDataFrame([(1, "z", 1.0)], "k long, s string, v double")), ["k"])
    assert {r["k"]: r["_outcome"] for r in tagged.collect()} == {1: "updated", 2: "unchanged", 3: "unchanged"}


def test_insert_if_absent_keeps_existing(spark):
    target = spark.createDataFrame([(1, "old")], "k long, s string")
    batch = spark.createDataFrame([(1, "new"), (2, "x"), (2, "x")], "k long, s string")
    out = insert_if_absent(target, batch, ["k"])
    assert sorted(map(tuple, out.collect())) == [(1, "old"), (2, "x")]


def brute_force_history(polls):
    """Apply polls one by one, as the rules state them (the slow, obvious way)."""
    versions = {}
    for key, when, value in sorted(polls, key=lambda p: (p[0], p[1])):
        day = when.date()
        hist = versions.setdefault(key, [])
        cur = hist[-1] if hist else None
        if cur is None:
            hist.append([EPOCH, FAR_FUTURE, value])
        elif cur[2] == value:
            continue
        elif cur[0] == day:
            cur[2] = value
        else:
            cur[1] = day - dt.timedelta(days=1)
            hist.append([day, FAR_FUTURE, value])
    return {(k, f, t, v) for k, hist in versions.items() for f, t, v in hist}


def test_history_replay_matches_step_by_step(spark):
    rng = random.Random(11)
    polls = []
    for key in range(60):
        when = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randint(0, 100))
        for _ in range(rng.randint(1, 8)):
            when += dt.timedelta(hours=rng.choice([1, 2, 20, 30, 50]))
            polls.append((key, when, rng.choice(["a", "b", "c"])))
    df = spark.createDataFrame(polls, "k long, at timestamp_ntz, v string")
    got = {(r["k"], r["effective_from"], r["effective_to"], r["v"])
           for r in replay_history(df, "k", "at", ["v"]).collect()}
    assert got == brute_force_history(polls)
    # Continuing from the first half gives the same history as one replay of everything.
    cut = dt.datetime(2025, 1, 4)
    first = replay_history(df.filter(F.col("at") < cut), "k", "at", ["v"])
    continued = continue_history(first, df, "k", "at", ["v"])
    got2 = {(r["k"], r["effective_from"], r["effective_to"], r["v"]) for r in continued.collect()}
    assert got2 == got


def test_nulls_oldest_ordering(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, ts(1), "b"), (2, None, "c")], "k long, t timestamp_ntz, s string")
    got = {r["k"]: r["s"] for r in latest_per_key(df, ["k"], nulls_oldest("t")).collect()}
    assert got == {1: "b", 2: "c"}


def test_keys_of_a_dimension_are_not_sent_to_every_task(spark):
    members = spark.range(10).select(F.col("id").alias("user_id"))
    known = spark.range(6).select(F.col("id").alias("user_id"), (F.col("id") + 1).alias("customer_key"))
    keyed = assign_surrogate_keys(members, known, ["user_id"], "customer_key")
    assert "BroadcastHashJoin [user_id" not in keyed._jdf.queryExecution().toString()
    assert sorted(tuple(r) for r in keyed.collect()) == [(i, i + 1, i >= 6) for i in range(10)]
