"""Product-centred reports: catalog-wide sales summary and best sellers per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions.money import sum_money, sum_units
from starsales.operators.topk import top_per_group
from starsales.plans.star import Star, over_star


def product_sales_summary(star: Star) -> DataFrame:
    """Revenue, units, orders and distinct buyers of every catalog product, sold or not."""
    per = star.sales.groupBy("product_id").agg(
        sum_money("total_revenue").alias("total_revenue"),
        sum_units("quantity_sold").alias("total_quantity"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_key").alias("buyers"),
    )
    p = star.products.select("product_id", "name", "category")
    j = p.join(per, "product_id", "left")
    return j.select(
        "product_id",
        "name",
        "category",
        "total_revenue",
        "total_quantity",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
    )


def top_products_by_category(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by revenue in each category (ties: lower id)."""
    per = star.sales.groupBy("product_key", "product_id", "category").agg(
        sum_money("total_revenue").alias("total_revenue"), sum_units("quantity_sold").alias("total_quantity")
    )
    top = top_per_group(per, ["category"], [F.desc_nulls_last("total_revenue"), F.asc("product_id")], n)
    names = star.products.select("product_id", "name")
    return top.join(names, "product_id").select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", "name", "total_revenue", "total_quantity"
    )


# SQL checks for DuckDB over the raw tables.
PRODUCT_SALES_SUMMARY_SQL = over_star("""
, per AS (
    SELECT product_key, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(quantity_sold) AS BIGINT) AS total_quantity, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_key) AS buyers
    FROM sales GROUP BY product_key
)
SELECT p.product_id, p.name, p.category, per.total_revenue, per.total_quantity,
       coalesce(per.total_orders, 0) AS total_orders, coalesce(per.buyers, 0) AS buyers
FROM dim_product p LEFT JOIN per ON p.product_key = per.product_key""")

TOP_PRODUCTS_BY_CATEGORY_SQL = over_star("""
, per AS (
    SELECT product_key, product_id, category, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(quantity_sold) AS BIGINT) AS total_quantity
    FROM sales GROUP BY product_key, product_id, category
)
, r AS (
    SELECT per.*, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST, product_id) AS rank
    FROM per
)
SELECT r.category, CAST(r.rank AS INTEGER) AS rank, r.product_id, p.name, r.total_revenue, r.total_quantity
FROM r JOIN dim_product p ON r.product_key = p.product_key WHERE r.rank <= 5""")
