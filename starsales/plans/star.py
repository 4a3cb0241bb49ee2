"""The sales star as one bundle of lazy DataFrames.

A star is built either from the raw tables (all four tables stay lazy and
share one plan) or read back from a written gold folder. Reports take a star
and use ``sales``: the fact's rows with the order date, business ids, city
and category already attached, so grouping by an attribute needs no second
join against a dimension.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.operators import dims, fact
from starsales.operators.keys import cut_points
from starsales.sources.raw import Raw, read_raw


@dataclass(frozen=True)
class Star:
    """The gold tables plus two views reports use.

    ``sales`` is the fact with order date, business ids, city and category
    attached. ``customers`` and ``products`` are the dimensions' attributes
    by business id (``customer_id, name, email, city, created_at`` and
    ``product_id, name, category, current_price``); looking names up there
    needs no surrogate keys, so a report over raw tables does not rebuild
    the key assignment a second time.
    """

    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact: DataFrame
    sales: DataFrame
    customers: DataFrame
    products: DataFrame


def build_star(raw: Raw, as_of: dt.date | str | None = None) -> Star:
    """The four gold tables computed from the raw tables, lazily.

    Only the key ranges of both dimensions and the most active customers are looked up now.
    Cut points only balance the ranges (keys are exact whatever they are),
    so they are taken from the raw id columns, copies included.
    """
    customer_cuts, product_cuts = cut_points([(raw.customers, "customer_id"), (raw.products, "product_id")])
    product_dim = dims.dim_product(raw.products, cuts=product_cuts)
    keyed_customers = dims.customer_keys(raw.customers, cuts=customer_cuts)
    customer_dim = dims.dim_customer(raw.customers, raw.order_lines, keyed=keyed_customers)
    sales = fact.enriched_sales(raw.order_lines, keyed_customers, product_dim)
    return Star(
        dim_date=dims.dim_date(raw.order_lines, as_of),
        dim_product=product_dim,
        dim_customer=customer_dim,
        fact=fact.fact_rows(sales),
        sales=sales,
        customers=dims.unique_customers(raw.customers),
        products=product_dim.select("product_id", "name", "category", "current_price"),
    )


def star_from_tables(dim_date: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, fact_sales: DataFrame) -> Star:
    """A star over stored gold tables; ``sales`` joins the fact to its dimensions."""
    c = dim_customer.select("customer_key", "customer_id", "city")
    p = dim_product.select("product_key", "product_id", "category")
    sales = (
        fact_sales.join(c, "customer_key")
        .join(p, "product_key")
        .withColumn("order_date", cal.key_to_date("date_key"))
    )
    customers = dim_customer.select("customer_id", "name", "email", "city", "created_at")
    products = dim_product.select("product_id", "name", "category", "current_price")
    return Star(dim_date, dim_product, dim_customer, fact_sales, sales, customers, products)


def star_from_raw(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None) -> Star:
    return build_star(read_raw(spark, raw_dir), as_of)


def with_period(sales: DataFrame) -> DataFrame:
    """Sales rows with ``year_month``, ``year`` and ``quarter`` of the order date."""
    d = F.col("order_date")
    return sales.withColumn("year_month", cal.year_month(d)).withColumn("year", F.year(d).cast("bigint")).withColumn(
        "quarter", F.quarter(d).cast("bigint")
    )


# SQL for DuckDB over the raw tables (registered as views under their names)
# that builds the same star; the checks beside each report start from it.
STAR_SQL_CTES = """
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
           product_id, name, category, CAST(price AS DECIMAL(10,2)) AS current_price
    FROM products
),
unique_customers AS (
    SELECT DISTINCT customer_id, name, email, city, created_at FROM customers
),
last_orders AS (
    SELECT customer_id, max(order_date) AS last_order_date
    FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY u.customer_id) AS BIGINT) AS customer_key,
           u.customer_id, u.name, u.email, u.city, u.created_at, l.last_order_date
    FROM unique_customers u LEFT JOIN last_orders l ON u.customer_id = l.customer_id
),
sales AS (
    SELECT CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS BIGINT) AS date_key,
           c.customer_key, p.product_key, o.order_id, o.quantity AS quantity_sold,
           p.current_price AS unit_price,
           CAST(o.quantity * p.current_price AS DECIMAL(18,2)) AS total_revenue,
           o.order_date, o.customer_id, o.product_id, c.city, p.category,
           strftime(o.order_date, '%Y-%m') AS year_month,
           CAST(year(o.order_date) AS BIGINT) AS year, CAST(quarter(o.order_date) AS BIGINT) AS quarter
    FROM order_lines o
    JOIN dim_customer c ON o.customer_id = c.customer_id
    JOIN dim_product p ON o.product_id = p.product_id
    WHERE o.order_date IS NOT NULL
)"""


def over_star(body: str) -> str:
    """A full DuckDB statement: the star's CTEs followed by ``body``.

    ``body`` either starts with more CTEs (``, name AS (...)``) or is the
    final ``SELECT``.
    """
    sep = "" if body.lstrip().startswith(",") else "\n"
    return "WITH " + STAR_SQL_CTES + sep + body


DIM_PRODUCT_SQL = over_star("SELECT product_key, product_id, name, category, current_price FROM dim_product")
DIM_CUSTOMER_SQL = over_star(
    "SELECT customer_key, customer_id, name, email, city, created_at, last_order_date FROM dim_customer"
)
FACT_SALES_SQL = over_star(
    "SELECT date_key, customer_key, product_key, order_id, quantity_sold, unit_price, total_revenue FROM sales"
)
DIM_DATE_SQL = """
WITH bounds AS (
    SELECT coalesce(CAST(min(order_date) - INTERVAL 12 MONTH AS DATE), DATE '2026-01-01') AS lo,
           coalesce(CAST(max(order_date) + INTERVAL 60 MONTH AS DATE), DATE '2026-01-01') AS hi
    FROM order_lines
),
days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key, d AS full_date,
       CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter, CAST(month(d) AS BIGINT) AS month,
       strftime(d, '%Y-%m') AS year_month, dayname(d) AS day_of_week, CAST(day(d) AS BIGINT) AS day_of_month,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM days"""


def register_views(star: Star) -> None:
    """Expose the star to SQL users as temporary views: dim_date, dim_product, dim_customer, fact_sales."""
    star.dim_date.createOrReplaceTempView("dim_date")
    star.dim_product.createOrReplaceTempView("dim_product")
    star.dim_customer.createOrReplaceTempView("dim_customer")
    star.fact.createOrReplaceTempView("fact_sales")
