"""Parsing money texts into two-place decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with at most one decimal point, an optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_money(c, precision: int = 12) -> Column:
    """Text or number to decimal(precision, 2), rounded half to even; NULL if not a number.

    The value is first read exactly into a wide decimal and rounded once with
    ``bround``, so ``0.125`` gives 0.12 and ``0.135`` gives 0.14.  Values that
    do not fit the target type give NULL instead of failing the job.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col.cast("string"), r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")
    wide = text.try_cast("decimal(38,28)")
    rounded = F.bround(wide, 2).try_cast(f"decimal({precision},2)")
    return F.when(text.rlike(NUMBER_TEXT), rounded)
