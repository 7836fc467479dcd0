"""Order discount totals and their exact proportional allocation over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import parse_money

WIDE = "decimal(38,0)"


def order_discount_total(coupon_uses: DataFrame, order_col: str = "order_id",
                         amount_col: str = "discount_applied") -> DataFrame:
    """Sum of raw coupon amounts per order; unparsable or NULL amounts count as 0.

    Every row counts, repeated and negative ones included.  Output: order_id,
    discount decimal(14,2), uses.
    """
    amount = F.coalesce(parse_money(amount_col), F.lit(0).cast("decimal(12,2)"))
    return coupon_uses.groupBy(F.col(order_col).alias("order_id")).agg(
        F.sum(amount).cast("decimal(14,2)").alias("discount"),
        F.count(F.lit(1)).alias("uses"),
    )


def _half_even_quotient(n, t):
    """round-half-even(n / t) for integral decimals, exactly, using magnitudes."""
    an, at = F.abs(n), F.abs(t)
    r = F.pmod(an, at).cast(WIDE)
    q = ((an - r) / at).cast(WIDE)
    twice = r * 2
    up = (twice > at) | ((twice == at) & (F.pmod(q, F.lit(2)) == 1))
    mag = F.when(up, q + 1).otherwise(q)
    negative = (n < 0) != (t < 0)
    return F.when(negative, -mag).otherwise(mag).cast(WIDE)


def cents(c: str):
    """A two-place money column as whole cents in a wide integral decimal."""
    return (F.col(c) * 100).cast(WIDE)


def allocate_discount(lines: DataFrame, discounts: DataFrame, line_col: str = "order_item_id",
                      order_col: str = "order_id", subtotal_col: str = "subtotal",
                      discount_col: str = "discount", out_col: str = "allocated_discount") -> DataFrame:
    """Split each order's discount over its lines in proportion to subtotal.

    Every line but the last (highest ``line_col``) gets discount x subtotal /
    total rounded once to the cent, ties to the even cent; the last line gets
    what is left, which can be negative.  All shares are 0.00 when the
    discount or the total is 0.

    The arithmetic runs in integer cents on wide decimals, so no intermediate
    rounding can move a cent.  Per-order figures (total, last line, sum of the
    rounded shares) are windows over the order, so the lines are made once and
    shuffled once, or not at all if they are already dealt by order.  An order
    has few lines, and a large one spills.
    """
    disc = discounts.select(F.col("order_id").alias(order_col), (F.col(discount_col) * 100).cast(WIDE).alias("_d"))
    order = Window.partitionBy(order_col)
    shared = lines.join(disc, order_col, "left").select(
        *lines.columns, F.coalesce(F.col("_d"), F.lit(0).cast(WIDE)).alias("_d"),
        F.sum(cents(subtotal_col)).over(order).cast(WIDE).alias("_total"), F.max(line_col).over(order).alias("_last"))
    live = (F.col("_d") != 0) & (F.col("_total") != 0)
    share = F.when(live, _half_even_quotient(F.col("_d") * cents(subtotal_col), F.col("_total")))
    with_share = shared.withColumn("_share", F.coalesce(share, F.lit(0).cast(WIDE)))
    others = F.sum(F.when(F.col(line_col) != F.col("_last"), F.col("_share"))).over(order).cast(WIDE)
    last_share = F.col("_d") - F.coalesce(F.col("_others"), F.lit(0).cast(WIDE))
    final = F.when(~live, F.lit(0)).when(F.col(line_col) == F.col("_last"), last_share).otherwise(F.col("_share"))
    return with_share.withColumn("_others", others).withColumn(out_col, (final.cast("decimal(38,0)") / 100).cast("decimal(12,2)")).drop(
        "_total", "_last", "_d", "_share", "_others"
    )
