"""Repeat buying: cohort retention and basket size.

* :func:`cohort_retention` - of the customers whose first sale fell in a
  month, how many bought again 1, 2, ... months later.
* :func:`basket_size_by_month` - lines and units per order, per month.

Both group distinct (customer, month) or (order, month) pairs, so a very
active customer or a large order never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions.money import money_ratio, round_ratio, sql_ratio
from starsales.plans.star import Star, over_star, with_period


def _month_number(year_month) -> F.Column:
    return F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int")


def cohort_retention(star: Star) -> DataFrame:
    """Per first-purchase month and months since it: active buyers, cohort size and retention rate."""
    active = with_period(star.sales).select("customer_key", "year_month").distinct()
    first = active.groupBy("customer_key").agg(F.min("year_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    tagged = active.join(first, "customer_key").withColumn(
        "months_since_first", (_month_number(F.col("year_month")) - _month_number(F.col("cohort_month"))).cast("int")
    )
    counts = tagged.groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("customers"))
    return (
        counts.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since_first",
            F.col("customers").cast("bigint").alias("customers"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            round_ratio(F.col("customers"), F.col("cohort_size"), 4).cast("double").alias("retention_rate"),
        )
        .orderBy("cohort_month", "months_since_first")
    )


def basket_size_by_month(star: Star) -> DataFrame:
    """Per month: orders, lines, units, and lines and units per order (rounded to 2 places)."""
    g = with_period(star.sales).groupBy("year_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity_sold").cast("bigint").alias("units"),
    )
    return g.select(
        "year_month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("lines").cast("bigint").alias("lines"),
        "units",
        money_ratio(F.col("lines"), F.col("orders")).cast("double").alias("lines_per_order"),
        money_ratio(F.col("units"), F.col("orders")).cast("double").alias("units_per_order"),
    ).orderBy("year_month")


# SQL checks for DuckDB over the raw tables.
COHORT_RETENTION_SQL = over_star(f"""
, active AS (SELECT DISTINCT customer_key, year_month FROM sales)
, first AS (SELECT customer_key, min(year_month) AS cohort_month FROM active GROUP BY customer_key)
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
, counts AS (
    SELECT f.cohort_month,
           CAST((CAST(substr(a.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.year_month, 6, 2) AS INTEGER))
              - (CAST(substr(f.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort_month, 6, 2) AS INTEGER))
                AS INTEGER) AS months_since_first,
           count(*) AS customers
    FROM active a JOIN first f ON a.customer_key = f.customer_key GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since_first, c.customers, s.cohort_size,
       CAST({sql_ratio("c.customers", "s.cohort_size", 4)} AS DOUBLE) AS retention_rate
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month""")

BASKET_SIZE_BY_MONTH_SQL = over_star(f"""
, g AS (
    SELECT year_month, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(quantity_sold) AS BIGINT) AS units
    FROM sales GROUP BY year_month
)
SELECT year_month, orders, lines, units,
       CAST({sql_ratio("lines", "orders", 2)} AS DOUBLE) AS lines_per_order,
       CAST({sql_ratio("units", "orders", 2)} AS DOUBLE) AS units_per_order
FROM g""")
