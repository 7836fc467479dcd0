"""Column expressions used by the cleansing steps, built from Spark's own functions."""

from .dates import date_key, day_lag, to_day
from .labels import (
    DISCOUNT_TYPES,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    RETURN_STATUSES,
    SHIPMENT_STATUSES,
    canonical_label,
)
from .money import parse_money
from .text import normalize_text, or_unknown, smart_title

__all__ = [
    "DISCOUNT_TYPES", "ORDER_STATUSES", "PAYMENT_METHODS", "PAYMENT_STATUSES", "RETURN_STATUSES",
    "SHIPMENT_STATUSES", "day_lag",
    "or_unknown", "to_day",
]
