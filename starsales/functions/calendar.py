"""Calendar attributes of a date, as plain column expressions.

The calendar dimension and every report that groups by month, quarter or
weekday use these, so a sales row never needs a join to the calendar to be
bucketed in time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(d: str | Column) -> Column:
    """The integer ``yyyyMMdd`` of a date."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def key_to_date(key: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _c(key)
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100).cast("int") % 100), (k % 100).cast("int")
    )


def sold_between(start=None, end=None) -> Column:
    """Whether a sales row lies within the given days; a null bound is no limit.

    Both the date and its key are compared: raw tables store the one and the gold fact
    the other, and a scan can only skip by what it stores.
    """
    within = F.lit(True)
    if start is not None:
        first = F.lit(start).cast("date")
        within = within & (F.col("order_date") >= first) & (F.col("date_key") >= date_key(first))
    if end is not None:
        last = F.lit(end).cast("date")
        within = within & (F.col("order_date") <= last) & (F.col("date_key") <= date_key(last))
    return within


def year_month(d: str | Column) -> Column:
    """The sortable month label ``yyyy-MM``."""
    return F.date_format(_c(d), "yyyy-MM")


def weekday_name(d: str | Column) -> Column:
    """The English weekday name, capitalized (``Monday``)."""
    return F.date_format(_c(d), "EEEE")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday (``dayofweek`` numbers Sunday 1, Saturday 7)."""
    return F.dayofweek(_c(d)).isin(1, 7)


def month_start(d: str | Column) -> Column:
    return F.trunc(_c(d), "month")
