"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import (
    ORDER_STATUSES,
    SHIPMENT_STATUSES,
    canonical_label,
    date_key,
    day_lag,
    normalize_text,
    parse_money,
    smart_title,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_text_unicode_white_space(spark):
    values = [" new   york ", None, "a　 b", "\tx\ny\x1c", "", "   ", "ab"]
    assert one_col(spark, values, normalize_text) == ["new york", "", "a b", "x y", "", "", "ab"]


def test_normalize_text_is_idempotent(spark):
    values = [" a  b ", " c d", None]
    once = one_col(spark, values, normalize_text)
    assert one_col(spark, once, normalize_text) == once


def test_smart_title_cases(spark):
    values = [" new   york ", "USA", "USPS", "FedEx", None, "o'vanmar", "SEL-KARO", "3rd ave", "Vik Tualo", "usa",
              "NRU", "ÖKO MARKT"]
    expected = ["New York", "USA", "Usps", "FedEx", "", "O'Vanmar", "Sel-Karo", "3Rd Ave", "Vik Tualo", "Usa",
                "NRU", "Öko Markt"]
    assert one_col(spark, values, smart_title) == expected


def test_parse_money_half_even_and_rejects(spark):
    values = ["0.125", "0.135", "abc", "12.345", " 7.5 ", "1e2", "-2.00", "1,50", "n/a", "", None, "NaN",
              "Infinity", "99999999999", "0.005", "0.015"]
    expected = [Decimal("0.12"), Decimal("0.14"), None, Decimal("12.34"), Decimal("7.50"), Decimal("100.00"),
                Decimal("-2.00"), None, None, None, None, None, None, None, Decimal("0.00"), Decimal("0.02")]
    assert one_col(spark, values, parse_money) == expected


def test_canonical_label_ignores_case_and_space(spark):
    values = ["  pending", "SHIPPED ", "in transit", None, "Lost"]
    assert one_col(spark, values, lambda c: canonical_label(c, ORDER_STATUSES)) == [
        "Pending", "Shipped", None, None, None]
    assert one_col(spark, ["in_transit", "in transit"], lambda c: canonical_label(c, SHIPMENT_STATUSES)) == [
        "In_Transit", None]


def test_date_key_and_lag(spark):
    rows = [(dt.datetime(2026, 3, 4, 23, 59, 59), dt.datetime(2026, 3, 4, 0, 0, 1)),
            (dt.datetime(2019, 12, 31, 1, 0), None), (None, None)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [tuple(r) for r in df.select(date_key("a"), day_lag("a", "b")).collect()]
    assert got == [(20260304, 0), (20191231, None), (None, None)]
