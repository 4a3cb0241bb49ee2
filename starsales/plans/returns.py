"""Returns: order rows with negative quantities, per category and month.

Sold and returned units come from the same sales rows (a positive quantity
is a sale, a negative one a return), so one grouped aggregate gives both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions.money import round_ratio, sql_ratio
from starsales.plans.star import Star, over_star, with_period
from starsales.schemas import MONEY_TOTAL


def returns_by_category(star: Star) -> DataFrame:
    """Per month and category as stored: units sold, units returned, revenue returned and the return rate.

    The return rate is returned units over sold units, rounded to four
    places halves away from zero, null when nothing was sold. Months and
    categories without any sale or return are absent.
    """
    q = F.col("quantity_sold")
    g = with_period(star.sales).groupBy("year_month", "category").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(F.when(q < 0, -F.col("total_revenue"))), F.lit(0)).cast(MONEY_TOTAL).alias("returned_revenue"),
    )
    return (
        g.where((F.col("sold_units") > 0) | (F.col("returned_units") > 0))
        .select(
            "year_month",
            "category",
            "sold_units",
            "returned_units",
            "returned_revenue",
            round_ratio(F.col("returned_units"), F.col("sold_units"), 4).cast("double").alias("return_rate"),
        )
        .orderBy("year_month", F.asc_nulls_last("category"))
    )


# SQL check for DuckDB over the raw tables.
RETURNS_BY_CATEGORY_SQL = over_star(f"""
, g AS (
    SELECT year_month, category,
           CAST(coalesce(sum(CASE WHEN quantity_sold > 0 THEN quantity_sold END), 0) AS BIGINT) AS sold_units,
           CAST(coalesce(sum(CASE WHEN quantity_sold < 0 THEN -quantity_sold END), 0) AS BIGINT) AS returned_units,
           CAST(coalesce(sum(CASE WHEN quantity_sold < 0 THEN -total_revenue END), 0) AS DECIMAL(28,2)) AS returned_revenue
    FROM sales GROUP BY year_month, category
)
SELECT year_month, category, sold_units, returned_units, returned_revenue,
       CAST({sql_ratio("returned_units", "sold_units", 4)} AS DOUBLE) AS return_rate
FROM g WHERE sold_units > 0 OR returned_units > 0""")
