"""Customer-centred reports: spend summaries, rankings, activity and cohorts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.functions.money import money_ratio, round_ratio, sql_money_ratio, sql_ratio, sum_money, sum_units
from starsales.operators.topk import top_per_group
from starsales.plans.reports import inactive_flag
from starsales.plans.star import Star, over_star, with_period


def _per_customer(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id").agg(
        sum_money("total_revenue").alias("total_spent"),
        F.count_distinct("order_id").alias("total_orders"),
        sum_units("quantity_sold").alias("total_quantity"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )


def customer_spend_summary(star: Star) -> DataFrame:
    """Spend, orders, units, ticket and first and last sale of every customer, buyers or not."""
    c = star.customers.select("customer_id", "name", "city")
    j = c.join(_per_customer(star.sales), "customer_id", "left")
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return j.select(
        "customer_id",
        "name",
        "city",
        "total_spent",
        orders.alias("total_orders"),
        "total_quantity",
        money_ratio(F.col("total_spent"), orders).alias("avg_ticket"),
        "first_sale_date",
        "last_sale_date",
    )


def top_customers_by_city(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` highest-spending customers of each city (ties: lower id)."""
    per = star.sales.groupBy("customer_id", "city").agg(
        sum_money("total_revenue").alias("total_spent"), F.count_distinct("order_id").alias("total_orders")
    )
    top = top_per_group(per, ["city"], [F.desc_nulls_last("total_spent"), F.asc("customer_id")], n)
    names = star.customers.select("customer_id", "name")
    return top.join(names, "customer_id").select(
        "city", F.col("rank").cast("int").alias("rank"), "customer_id", "name", "total_spent", "total_orders"
    )


def monthly_active_customers(star: Star) -> DataFrame:
    """Buyers per month, split into first-time and returning buyers."""
    s = with_period(star.sales).select("customer_key", "year_month")
    active = s.groupBy("year_month").agg(F.count_distinct("customer_key").alias("active_customers"))
    first = s.groupBy("customer_key").agg(F.min("year_month").alias("year_month"))
    new = first.groupBy("year_month").agg(F.count(F.lit(1)).alias("new_customers"))
    j = active.join(new, "year_month", "left")
    new_col = F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint")
    return j.select(
        "year_month",
        F.col("active_customers").cast("bigint").alias("active_customers"),
        new_col.alias("new_customers"),
        (F.col("active_customers") - new_col).cast("bigint").alias("returning_customers"),
    ).orderBy("year_month")


def signup_cohorts(star: Star) -> DataFrame:
    """Sign-ups per month of ``created_at`` and how many of them ever bought."""
    buyers = star.sales.select("customer_id").distinct().withColumn("_bought", F.lit(1))
    c = star.customers.select("customer_id", cal.year_month("created_at").alias("year_month"))
    g = c.join(buyers, "customer_id", "left").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("signups"), F.count("_bought").alias("buyers")
    )
    return g.select(
        "year_month",
        F.col("signups").cast("bigint").alias("signups"),
        F.col("buyers").cast("bigint").alias("buyers"),
        round_ratio(F.col("buyers"), F.col("signups"), 4).cast("double").alias("buyer_share"),
    ).orderBy(F.asc_nulls_last("year_month"))


def inactive_customers_by_city(dim_customer: DataFrame, as_of: dt.date | str | None = None, months: int = 3) -> DataFrame:
    """Share of each city's customers that are inactive at ``as_of``."""
    g = dim_customer.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(inactive_flag(as_of, months), F.lit(1))).alias("inactive_customers"),
    )
    return g.select(
        "city",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("inactive_customers").cast("bigint").alias("inactive_customers"),
        round_ratio(F.col("inactive_customers"), F.col("customers"), 4).cast("double").alias("inactive_share"),
    ).orderBy(F.asc_nulls_last("city"))


# SQL checks for DuckDB over the raw tables.
CUSTOMER_SPEND_SUMMARY_SQL = over_star(f"""
, per AS (
    SELECT customer_key, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_spent, count(DISTINCT order_id) AS n,
           CAST(sum(quantity_sold) AS BIGINT) AS total_quantity, min(order_date) AS first_sale_date,
           max(order_date) AS last_sale_date
    FROM sales GROUP BY customer_key
)
SELECT c.customer_id, c.name, c.city, per.total_spent, coalesce(per.n, 0) AS total_orders, per.total_quantity,
       {sql_money_ratio("per.total_spent", "coalesce(per.n, 0)")} AS avg_ticket, per.first_sale_date, per.last_sale_date
FROM dim_customer c LEFT JOIN per ON c.customer_key = per.customer_key""")

TOP_CUSTOMERS_BY_CITY_SQL = over_star("""
, per AS (
    SELECT customer_key, customer_id, city, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_spent,
           count(DISTINCT order_id) AS total_orders
    FROM sales GROUP BY customer_key, customer_id, city
)
, r AS (
    SELECT per.*, row_number() OVER (PARTITION BY city ORDER BY total_spent DESC NULLS LAST, customer_id) AS rank
    FROM per
)
SELECT r.city, CAST(r.rank AS INTEGER) AS rank, r.customer_id, c.name, r.total_spent, r.total_orders
FROM r JOIN dim_customer c ON r.customer_key = c.customer_key WHERE r.rank <= 3""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = over_star("""
, a AS (SELECT year_month, count(DISTINCT customer_key) AS active_customers FROM sales GROUP BY year_month)
, f AS (SELECT customer_key, min(year_month) AS year_month FROM sales GROUP BY customer_key)
, n AS (SELECT year_month, count(*) AS new_customers FROM f GROUP BY year_month)
SELECT a.year_month, a.active_customers, coalesce(n.new_customers, 0) AS new_customers,
       a.active_customers - coalesce(n.new_customers, 0) AS returning_customers
FROM a LEFT JOIN n ON a.year_month = n.year_month""")

SIGNUP_COHORTS_SQL = over_star(f"""
, b AS (SELECT DISTINCT customer_key FROM sales)
, g AS (
    SELECT strftime(c.created_at, '%Y-%m') AS year_month, count(*) AS signups, count(b.customer_key) AS buyers
    FROM dim_customer c LEFT JOIN b ON c.customer_key = b.customer_key GROUP BY 1
)
SELECT year_month, signups, buyers, CAST({sql_ratio("buyers", "signups", 4)} AS DOUBLE) AS buyer_share FROM g""")

INACTIVE_CUSTOMERS_BY_CITY_SQL = over_star(f"""
, g AS (
    SELECT city, count(*) AS customers,
           count(*) FILTER (WHERE last_order_date IS NULL
                            OR last_order_date < CAST(DATE '2026-01-01' - INTERVAL 3 MONTH AS DATE)) AS inactive_customers
    FROM dim_customer GROUP BY city
)
SELECT city, customers, inactive_customers,
       CAST({sql_ratio("inactive_customers", "customers", 4)} AS DOUBLE) AS inactive_share
FROM g""")
