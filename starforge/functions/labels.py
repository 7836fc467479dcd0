"""Canonical label sets and the mapping of raw spellings onto them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import normalize_text

# Allowed values of the shop's status and type columns, in their canonical spelling.
ORDER_STATUSES = ("Pending", "Processed", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Credit Card", "Wallet", "Transfer")
PAYMENT_STATUSES = ("Success", "Failed", "Pending")
SHIPMENT_STATUSES = ("Preparing", "In_Transit", "Delivered", "Returned")
RETURN_STATUSES = ("Requested", "Approved", "Rejected", "Refunded")
DISCOUNT_TYPES = ("Percentage", "Fixed")


def canonical_label(c, allowed) -> Column:
    """The allowed label equal to the value ignoring case and white space, else NULL.

    Underscores are not spaces: ``in transit`` does not match ``In_Transit``.
    """
    key = F.lower(normalize_text(c))
    expr = None
    for label in allowed:
        cond = key == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))
