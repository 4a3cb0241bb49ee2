"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.plans.star import Star


def products_bought_together(star: Star) -> DataFrame:
    """Each pair of products that share an order, with how often, and the lift over chance.

    Orders are the unit: a product counts once in each, whatever its lines. Pairs arise within one
    order only, so their number grows with the orders and not with the catalog.
    """
    baskets = star.sales.select("order_id", "product_id").distinct()
    singles = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.countDistinct("order_id").alias("_baskets"))
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    a = singles.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = singles.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    lift = F.col("orders_together") * F.col("_baskets").cast("double") / (F.col("orders_a") * F.col("orders_b").cast("double"))
    joined = pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total))
    return joined.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# DuckDB check of products_bought_together.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
             AND product_id IN (SELECT product_id FROM products)),
     n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM b) AS DOUBLE)
           / (any_value(na.orders) * CAST(any_value(nb.orders) AS DOUBLE)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n na ON na.product_id = x.product_id JOIN n nb ON nb.product_id = y.product_id GROUP BY 1, 2"""
