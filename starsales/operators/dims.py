"""The three dimensions of the sales star: calendar, product and customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.operators.keys import with_dense_key
from starsales.schemas import DIM_CUSTOMER, DIM_DATE

# The calendar reaches this far before the first and after the last order.
MONTHS_BEFORE = 12
MONTHS_AFTER = 60


def _as_of_col(as_of: dt.date | str | None):
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def calendar_rows(days: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Calendar attributes for a column of dates, in the calendar's columns."""
    d = F.col(date_col)
    return days.select(
        cal.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        cal.year_month(d).alias("year_month"),
        cal.weekday_name(d).alias("day_of_week"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        cal.is_weekend(d).alias("is_weekend"),
    )


def dim_date(order_lines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Gap-free calendar from a year before the first order date to five years after the last.

    Every order row counts, including rows the fact later drops. Without any
    dated order the calendar is the single day ``as_of`` (today by default).
    The number of days depends on the span of dates, not on the number of
    orders, so the day list is generated in one task.
    """
    bounds = order_lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    one = _as_of_col(as_of)
    lo = F.coalesce(F.add_months(F.col("lo"), -MONTHS_BEFORE), one)
    hi = F.coalesce(F.add_months(F.col("hi"), MONTHS_AFTER), one)
    days = bounds.select(F.explode(F.sequence(lo, hi)).alias("full_date"))
    return calendar_rows(days).select([F.col(f.name).cast(f.dataType) for f in DIM_DATE.fields])


def dim_product(products: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """Products keyed 1..N in product id order; values copied as stored.

    A repeated product id fails the query rather than giving two keys.
    """
    keyed = with_dense_key(
        products.select("product_id", "name", "category", "price"),
        "product_id",
        "product_key",
        fail_on_repeat="dim_product: a product_id occurs more than once",
        cuts=cuts,
    )
    return keyed.select(
        "product_key", "product_id", "name", "category", F.col("price").cast("decimal(10,2)").alias("current_price")
    )


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id after exact copies collapse.

    Rows that share an id but differ elsewhere fail the query. Both checks run
    in one aggregation by id, which combines map-side before the shuffle.
    """
    attrs = F.struct("name", "email", "city", "created_at")
    grouped = customers.groupBy("customer_id").agg(F.min(attrs).alias("lo"), F.max(attrs).alias("hi"))
    # The check is part of the id column, so no query can prune it away.
    checked_id = F.when(
        ~F.col("lo").eqNullSafe(F.col("hi")),
        F.raise_error(F.lit("dim_customer: a customer_id is shared by rows that differ")).cast("bigint"),
    ).otherwise(F.col("customer_id"))
    return grouped.select(
        checked_id.alias("customer_id"), "lo.name", "lo.email", "lo.city", "lo.created_at"
    )


def customer_keys(customers: DataFrame, cuts: list[float] | None = None) -> DataFrame:
    """Distinct customers with their dense key, without order data."""
    return with_dense_key(unique_customers(customers), "customer_id", "customer_key", cuts=cuts)


def last_order_dates(order_lines: DataFrame) -> DataFrame:
    """Latest non-null order date per customer id over all order rows.

    Partial aggregation collapses a very active customer map-side, so a hot
    customer id does not overload one task.
    """
    return (
        order_lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )


def customer_recency(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Customers (copies collapsed) with their last order date, without surrogate keys.

    Enough for inactivity reports, which never need a key, so they skip the
    key assignment entirely.
    """
    return unique_customers(customers).join(last_order_dates(order_lines), "customer_id", "left")


def dim_customer(customers: DataFrame, order_lines: DataFrame, keyed: DataFrame | None = None) -> DataFrame:
    """Customers keyed 1..N in id order, with their last order date (null if none)."""
    keyed = keyed if keyed is not None else customer_keys(customers)
    out = keyed.join(last_order_dates(order_lines), "customer_id", "left")
    return out.select([F.col(f.name).cast(f.dataType) for f in DIM_CUSTOMER.fields])
