"""The sales fact and the order rows it leaves out.

The fact prices every order row at the product's current catalog price. An
order row enters when its date is known and both its customer and product
exist; everything else is kept aside with the reason it was dropped, so that
fact rows plus quarantined rows always equal the order rows.

The product catalog is small and adaptive execution broadcasts it when its
measured size allows. Customers are joined by a hash table of each partition's
customers, so that orders needn't be sorted, and the orders of a very active
customer are dealt over several tasks. Nothing here is broadcast on a guess.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.schemas import FACT_COLUMNS, LINE_REVENUE

# Order rows that a task takes comfortably, and the most customers whose orders are split.
ROWS_PER_PART = 1_000_000
MOST_SPLIT = 1_000

DROP_REASONS = ("null_date", "null_customer", "unknown_customer", "null_product", "unknown_product")


def join_customers(orders: DataFrame, customers: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``orders`` with the columns of their customer; those of unknown customers drop out.

    One pass over the customer ids counts the orders and finds customers with more than ``rows_per_part`` of them.
    Their orders are dealt over several parts by order id, and their customer row is copied to each part. A large table
    is joined in as many tasks as keep each at about twice as many orders, so what a task holds doesn't grow with it.
    """
    ids = orders.where(F.col("customer_id").isNotNull())
    most = F.expr(f"approx_top_k(customer_id, {MOST_SPLIT}, {10 * MOST_SPLIT})")
    found = ids.agg(F.count("*").alias("rows"), most.alias("most")).first()
    busy = [r for r in found["most"] or [] if r["count"] > rows_per_part]
    keys = ["customer_id"]
    if busy:
        parts = math.ceil(busy[0]["count"] / rows_per_part)
        split = F.col("customer_id").isin([r["item"] for r in busy])
        orders = orders.withColumn("_part", F.when(split, F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int")).otherwise(0))
        copies = F.when(split, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
        customers = customers.withColumn("_part", F.explode(copies))
        keys.append("_part")
    tasks = math.ceil(found["rows"] / (2 * rows_per_part))
    # Below that, adaptive execution deals the rows over all cores by itself.
    if tasks > orders.sparkSession.sparkContext.defaultParallelism:
        orders, customers = orders.repartition(tasks, *keys), customers.repartition(tasks, *keys)
    return orders.join(customers.hint("shuffle_hash"), keys).drop("_part")


def enriched_sales(
    orders: DataFrame, customers: DataFrame, products: DataFrame, extra_cols: list[str] | None = None
) -> DataFrame:
    """Order rows that reach the fact, priced and carrying key attributes.

    ``customers`` needs ``customer_id, customer_key, city``; ``products`` needs
    ``product_id, product_key, category, current_price``. The result has the
    fact's columns plus ``order_date, customer_id, product_id, city, category``
    so reports can group without joining the dimensions again. ``extra_cols``
    of ``orders`` are carried through unchanged.
    """
    o = orders.where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    )
    c = customers.select("customer_id", "customer_key", "city")
    p = products.select("product_id", "product_key", "category", "current_price")
    joined = join_customers(o, c).join(p, "product_id")
    price = F.col("current_price").cast("decimal(10,2)")
    return joined.select(
        cal.date_key("order_date").alias("date_key"),
        "customer_key",
        "product_key",
        "order_id",
        F.col("quantity").cast("bigint").alias("quantity_sold"),
        price.alias("unit_price"),
        (F.col("quantity").cast("decimal(20,0)") * price).cast(LINE_REVENUE).alias("total_revenue"),
        "order_date",
        "customer_id",
        "product_id",
        "city",
        "category",
        *(extra_cols or []),
    )


def fact_rows(sales: DataFrame) -> DataFrame:
    """Only the fact's seven columns of an enriched sales frame."""
    return sales.select(*FACT_COLUMNS)


def dropped_rows(orders: DataFrame, customer_ids: DataFrame, product_ids: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """Order rows the fact drops, each with the first reason that applies.

    ``customer_ids`` and ``product_ids`` hold each known id
    once. Each lookup is a left join that keeps every order row.
    """
    cols = ["order_id", "customer_id", "product_id", "quantity", "order_date", *(extra_cols or [])]
    known_c = customer_ids.select(F.col("customer_id").alias("_kc"))
    known_p = product_ids.select(F.col("product_id").alias("_kp"))
    o = orders.select(*cols)
    tagged = o.join(known_c, o["customer_id"] == known_c["_kc"], "left").join(
        known_p, o["product_id"] == known_p["_kp"], "left"
    )
    reason = (
        F.when(F.col("order_date").isNull(), "null_date")
        .when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("_kc").isNull(), "unknown_customer")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("_kp").isNull(), "unknown_product")
    )
    return tagged.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


# SQL check for DuckDB over the raw tables: the order rows the fact drops.
UNMATCHED_ORDER_LINES_SQL = """
SELECT * FROM (
    SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.order_date,
           CASE WHEN o.order_date IS NULL THEN 'null_date'
                WHEN o.customer_id IS NULL THEN 'null_customer'
                WHEN c.customer_id IS NULL THEN 'unknown_customer'
                WHEN o.product_id IS NULL THEN 'null_product'
                WHEN p.product_id IS NULL THEN 'unknown_product' END AS reason
    FROM order_lines o
    LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON o.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON o.product_id = p.product_id
) WHERE reason IS NOT NULL"""
