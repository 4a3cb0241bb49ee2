"""How few customers and products bring in most of the revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsales.functions.money import sum_money
from starsales.plans.star import Star, over_star
from starsales.schemas import MONEY_TOTAL


def ranked_parts(star: Star) -> DataFrame:
    """Customers and products with revenue, dealt by rank into numbered parts; to be stored before it is used.

    All rows of a part rank before those of the next one, so ranks and running totals need no task that sees every customer.
    """
    sums = star.sales.groupingSets([["customer_id"], ["product_id"]], "customer_id", "product_id").agg(
        F.grouping("product_id").alias("by_customer"), sum_money("total_revenue").alias("revenue")
    )
    kind = F.when(F.col("by_customer") == 1, "customer").otherwise("product").alias("kind")
    listed = sums.where("revenue > 0").select(kind, F.coalesce("customer_id", "product_id").alias("id"), "revenue")
    return listed.repartitionByRange("kind", F.desc("revenue"), "id").withColumn("part", F.spark_partition_id())


def revenue_concentration(parts: DataFrame, limit_a: float = 0.8, limit_b: float = 0.95) -> DataFrame:
    """Rank, running share and class of each row of stored :func:`ranked_parts`.

    Class A are those before whom less than ``limit_a`` of the revenue is reached, B those before ``limit_b``.
    """
    sizes = parts.groupBy("kind", "part").agg(F.count("*").alias("rows"), F.sum("revenue").alias("sum"))
    kinds = Window.partitionBy("kind")
    earlier = kinds.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "kind",
        "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).cast(MONEY_TOTAL).alias("sum_before"),
        F.sum("sum").over(kinds).cast(MONEY_TOTAL).alias("total"),
    )
    within = Window.partitionBy("kind", "part").orderBy(F.desc("revenue"), "id")
    running = F.sum("revenue").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = parts.withColumn("row", F.row_number().over(within)).withColumn("running", running).join(offsets, ["kind", "part"])
    reached = (F.col("sum_before") + F.col("running")).cast(MONEY_TOTAL)
    before = reached - F.col("revenue")

    def under(limit: float):
        return before < F.col("total") * F.lit(Decimal(str(limit))).cast("decimal(7,6)")

    return ranked.select(
        "kind",
        "id",
        "revenue",
        (F.col("rows_before") + F.col("row")).cast("bigint").alias("revenue_rank"),
        (reached.cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(under(limit_a), "A").when(under(limit_b), "B").otherwise("C").alias("revenue_class"),
    )


# SQL for DuckDB over the raw tables.
REVENUE_CONCENTRATION_SQL = over_star("""
, sums AS (
    SELECT 'customer' AS kind, customer_id AS id, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue FROM sales GROUP BY 2
    UNION ALL
    SELECT 'product', product_id, CAST(sum(total_revenue) AS DECIMAL(28,2)) FROM sales GROUP BY 2),
ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS reached, sum(revenue) OVER (PARTITION BY kind) AS total
    FROM sums WHERE revenue > 0 WINDOW w AS (PARTITION BY kind ORDER BY revenue DESC, id))
SELECT kind, id, revenue, revenue_rank, CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN 100 * (reached - revenue) < 80 * total THEN 'A' WHEN 100 * (reached - revenue) < 95 * total THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked""")
