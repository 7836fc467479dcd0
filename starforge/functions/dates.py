"""Calendar dates, yyyymmdd keys and day lags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c) -> Column:
    """The calendar date of a wall-clock timestamp (no zone shift); NULL stays NULL."""
    return F.to_date(_col(c))


def date_key(c) -> Column:
    """yyyymmdd integer key of a timestamp or date; NULL stays NULL."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")



def day_lag(later, earlier) -> Column:
    """Signed calendar days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier))).cast("int")
