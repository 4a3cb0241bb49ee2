"""Approximate aggregates for fast dashboard refreshes on very large facts.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are mergeable
sketches, so every map task summarises its rows and only sketches are
shuffled, however hot a month, day or category is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.plans.star import Star, with_period

# Relative standard deviation of the distinct-count sketch; three standard
# deviations stay inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(star: Star) -> DataFrame:
    return (
        with_period(star.sales)
        .groupBy("year_month")
        .agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("approx_customers"))
        .orderBy("year_month")
    )


def approx_daily_orders(star: Star) -> DataFrame:
    return (
        star.sales.groupBy("order_date")
        .agg(F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("approx_orders"))
        .orderBy("order_date")
    )


def ticket_quantiles_by_category(star: Star) -> DataFrame:
    """Approximate median and 90th percentile order ticket per category.

    A ticket is an order's revenue within the category; orders whose rows
    there all lack revenue have no ticket.
    """
    tickets = (
        star.sales.groupBy("category", "order_id")
        .agg(F.sum("total_revenue").alias("ticket"))
        .where(F.col("ticket").isNotNull())
    )
    q = tickets.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("ticket").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "category",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )
