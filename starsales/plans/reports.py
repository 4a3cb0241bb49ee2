"""The four business questions of the sales star and the monthly series.

* :func:`top_customers` - the top spenders with order count and ticket.
* :func:`sales_by_category` - revenue, units and unit-weighted price.
* :func:`avg_ticket_by_city` - revenue per distinct order of each city.
* :func:`monthly_sales` - revenue, units and orders per calendar month.
* :func:`inactive_customers` - customers without a recent order.

"Ticket" is revenue per distinct order. Orders whose revenue is null still
count as orders. Each report aggregates by key first and looks names up
afterwards, so only the aggregated rows meet a dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions.money import money_ratio, sql_money_ratio, sum_money, sum_units
from starsales.plans.star import Star, over_star, with_period


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest spend; ties go to the lower id."""
    per_customer = star.sales.groupBy("customer_key", "customer_id").agg(
        sum_money("total_revenue").alias("total_spent"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    top = per_customer.orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id")).limit(n)
    # At most n rows: broadcasting them turns the name lookup into a scan of the customers.
    names = star.customers.select("customer_id", "name")
    return (
        F.broadcast(top).join(names, "customer_id")
        .select(
            "customer_id",
            "name",
            "total_spent",
            "total_orders",
            money_ratio(F.col("total_spent"), F.col("total_orders")).alias("avg_ticket"),
        )
        .orderBy(F.desc_nulls_last("total_spent"), F.asc("customer_id"))
    )


def sales_by_category(star: Star) -> DataFrame:
    """Revenue, units and revenue per unit of each category label as stored."""
    grouped = star.sales.groupBy("category").agg(
        sum_money("total_revenue").alias("total_revenue"),
        sum_units("quantity_sold").alias("total_quantity"),
    )
    return grouped.select(
        "category",
        "total_revenue",
        "total_quantity",
        money_ratio(F.col("total_revenue"), F.col("total_quantity")).alias("avg_price"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category"))


def avg_ticket_by_city(star: Star) -> DataFrame:
    """Revenue per distinct order of each customer city as stored."""
    grouped = star.sales.groupBy("city").agg(
        sum_money("total_revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return grouped.select(
        "city",
        "total_revenue",
        "total_orders",
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_ticket"),
    ).orderBy(F.desc_nulls_last("avg_ticket"), F.asc_nulls_last("city"))


def monthly_sales(star: Star) -> DataFrame:
    """Revenue, units and distinct orders of every month with sales."""
    grouped = with_period(star.sales).groupBy("year_month").agg(
        sum_money("total_revenue").alias("total_revenue"),
        sum_units("quantity_sold").alias("total_quantity"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return grouped.orderBy("year_month")


def inactivity_cutoff(as_of: dt.date | str | None, months: int = 3):
    """``as_of`` less ``months`` calendar months, clamped to the month's end."""
    base = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.add_months(base, -months)


def inactive_flag(as_of: dt.date | str | None, months: int = 3):
    """True when ``last_order_date`` is null or strictly before the cutoff."""
    last = F.col("last_order_date")
    return last.isNull() | (last < inactivity_cutoff(as_of, months))


def inactive_customers(dim_customer: DataFrame, as_of: dt.date | str | None = None, months: int = 3) -> DataFrame:
    """Customers with no order in the ``months`` before ``as_of``, or none at all.

    Reads only the customer dimension, whose last order date already covers
    every order row.
    """
    return (
        dim_customer.where(inactive_flag(as_of, months))
        .select("customer_id", "name", "email", "city", "last_order_date")
        .orderBy(F.desc_nulls_last("last_order_date"), F.asc("customer_id"))
    )


# SQL checks for DuckDB over the raw tables, one per report above.
TOP_CUSTOMERS_SQL = over_star(f"""
, per AS (
    SELECT customer_key, customer_id, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_spent,
           count(DISTINCT order_id) AS total_orders
    FROM sales GROUP BY customer_key, customer_id
)
SELECT per.customer_id, c.name, per.total_spent, per.total_orders,
       {sql_money_ratio("per.total_spent", "per.total_orders")} AS avg_ticket
FROM per JOIN dim_customer c ON per.customer_key = c.customer_key
ORDER BY per.total_spent DESC NULLS LAST, per.customer_id
LIMIT 10""")

SALES_BY_CATEGORY_SQL = over_star(f"""
, g AS (
    SELECT category, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(quantity_sold) AS BIGINT) AS total_quantity
    FROM sales GROUP BY category
)
SELECT category, total_revenue, total_quantity, {sql_money_ratio("total_revenue", "total_quantity")} AS avg_price
FROM g""")

AVG_TICKET_BY_CITY_SQL = over_star(f"""
, g AS (
    SELECT city, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders
    FROM sales GROUP BY city
)
SELECT city, total_revenue, total_orders, {sql_money_ratio("total_revenue", "total_orders")} AS avg_ticket FROM g""")

MONTHLY_SALES_SQL = over_star("""
SELECT year_month, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(quantity_sold) AS BIGINT) AS total_quantity, count(DISTINCT order_id) AS total_orders
FROM sales GROUP BY year_month""")

INACTIVE_CUSTOMERS_SQL = over_star("""
SELECT customer_id, name, email, city, last_order_date FROM dim_customer
WHERE last_order_date IS NULL OR last_order_date < CAST(DATE '2026-01-01' - INTERVAL 3 MONTH AS DATE)""")
