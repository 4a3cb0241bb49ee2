"""Distinct orders per period, from bitmaps that add up.

Distinct counts of months don't add up to those of a quarter, since an order can have rows in several. Bitmaps of order ids do:
merged over months they give the exact count of any longer period, without reading the sales again. Order numbers grow with
time, so a month's ids lie close together and fill their bitmaps, which hold 32,768 ids each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.operators.tasks import tasks_for
from starsales.plans.star import Star, over_star, with_period

# Order rows whose ids a task sorts comfortably.
ROWS_PER_TASK = 2_000_000


def order_bitmaps(star: Star, order_lines: DataFrame) -> DataFrame:
    """The orders of each month as ``bits`` per ``block`` of order ids.

    A bitmap takes 4 KB however few orders it has, so the ids are brought together before any is made, in more
    tasks for more ``order_lines``, the stored rows behind the star.
    """
    block = F.bitmap_bucket_number("order_id").alias("block")
    ids = with_period(star.sales).select("year_month", "year", "quarter", block, F.bitmap_bit_position("order_id").alias("bit"))
    together = ids.repartition(tasks_for(order_lines, ROWS_PER_TASK), "year_month", "block")
    return together.groupBy("year_month", "year", "quarter", "block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def orders_by_period(bitmaps: DataFrame) -> DataFrame:
    """Distinct orders of each month, quarter and year: ``period_type``, ``period``, ``total_orders``."""
    year = F.col("year").cast("string")
    periods = {"month": F.col("year_month"), "quarter": F.concat(year, F.lit("-Q"), F.col("quarter")), "year": year}
    period = F.explode(F.array(*[F.struct(F.lit(kind).alias("period_type"), name.alias("period")) for kind, name in periods.items()]))
    merged = bitmaps.select(period.alias("of"), "block", "bits").groupBy("of", "block").agg(F.bitmap_or_agg("bits").alias("bits"))
    counted = merged.groupBy("of").agg(F.sum(F.bitmap_count("bits")).alias("total_orders"))
    return counted.select("of.period_type", "of.period", "total_orders")


# SQL for DuckDB over the raw tables.
ORDERS_BY_PERIOD_SQL = over_star("""
SELECT 'month' AS period_type, year_month AS period, count(DISTINCT order_id) AS total_orders FROM sales GROUP BY year_month
UNION ALL
SELECT 'quarter', year || '-Q' || quarter, count(DISTINCT order_id) FROM sales GROUP BY year, quarter
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), count(DISTINCT order_id) FROM sales GROUP BY year""")
