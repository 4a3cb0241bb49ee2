"""Why revenue changed from one month to the next: customers won, returned, spending more or less, and lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.functions.money import sum_money
from starsales.plans.star import Star, over_star
from starsales.schemas import MONEY_TOTAL

PARTS = ("previous_revenue", "new_revenue", "returned_revenue", "increase", "decrease", "lost_revenue", "revenue")


def _entry(month: Column, **amounts: Column) -> Column:
    """What one customer adds to the bridge of ``month``; parts not named are 0."""
    return F.struct(month.alias("month"), *[amounts.get(p, F.lit(0)).cast(MONEY_TOTAL).alias(p) for p in PARTS])


def revenue_bridge(star: Star) -> DataFrame:
    """One row per calendar month from the first to the last with sales; the parts add up to the change.

    A customer's month counts twice: as revenue of its own month, and as previous revenue of the next, where it is
    lost if the customer buys nothing then. So the sales are read once, and no month is joined to another.
    """
    spent = star.sales.groupBy("customer_id", cal.month_start("order_date").alias("month")).agg(
        F.coalesce(sum_money("total_revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("spent")
    )
    own = Window.partitionBy("customer_id").orderBy("month")
    spent = spent.select(
        "month", "spent", F.lag("month").over(own).alias("before"), F.lag("spent").over(own).alias("spent_before"), F.lead("month").over(own).alias("after")
    )
    month, amount, following = F.col("month"), F.col("spent"), F.add_months("month", 1)
    stayed = F.coalesce(F.add_months("before", 1) == month, F.lit(False))
    change = F.when(stayed, amount - F.col("spent_before")).otherwise(0)
    here = _entry(
        month,
        revenue=amount,
        new_revenue=F.when(F.col("before").isNull(), amount).otherwise(0),
        returned_revenue=F.when(F.col("before").isNotNull() & ~stayed, amount).otherwise(0),
        increase=F.greatest(change, F.lit(0)),
        decrease=F.least(change, F.lit(0)),
    )
    lost = F.when(F.col("after") == following, 0).otherwise(-amount)
    entries = spent.select(F.explode(F.array(here, _entry(following, previous_revenue=amount, lost_revenue=lost))).alias("e")).select("e.*")
    months = entries.groupBy("month").agg(*[F.sum(p).cast(MONEY_TOTAL).alias(p) for p in PARTS])
    # The last entry is the month after the last sale. Months without any sale are filled in up to the next entry.
    until = F.add_months(F.lead("month").over(Window.orderBy("month")), -1)
    filled = months.withColumn("until", until).where("until is not null")
    filled = filled.withColumn("day", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    parts = [F.when(F.col("day") == month, F.col(p)).otherwise(0).cast(MONEY_TOTAL).alias(p) for p in PARTS]
    return filled.select(cal.year_month("day").alias("year_month"), *parts)


# SQL for DuckDB over the raw tables.
REVENUE_BRIDGE_SQL = over_star("""
, spent AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, coalesce(sum(total_revenue), 0) AS r FROM sales GROUP BY 1, 2),
first_buy AS (SELECT customer_id, min(m) AS first_m FROM spent GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM spent), (SELECT max(m) FROM spent), INTERVAL 1 MONTH)) AS DATE) AS m),
now AS (
    SELECT s.m, sum(s.r) AS revenue,
           sum(CASE WHEN s.m = f.first_m THEN s.r END) AS new_revenue,
           sum(CASE WHEN s.m > f.first_m AND p.m IS NULL THEN s.r END) AS returned_revenue,
           sum(CASE WHEN s.r > p.r THEN s.r - p.r END) AS increase,
           sum(CASE WHEN s.r < p.r THEN s.r - p.r END) AS decrease
    FROM spent s JOIN first_buy f USING (customer_id)
    LEFT JOIN spent p ON p.customer_id = s.customer_id AND p.m = s.m - INTERVAL 1 MONTH GROUP BY 1),
earlier AS (
    SELECT CAST(p.m + INTERVAL 1 MONTH AS DATE) AS m, sum(p.r) AS previous_revenue, -sum(CASE WHEN s.m IS NULL THEN p.r END) AS lost_revenue
    FROM spent p LEFT JOIN spent s ON p.customer_id = s.customer_id AND p.m = s.m - INTERVAL 1 MONTH GROUP BY 1)
SELECT strftime(m, '%Y-%m') AS year_month,
       """ + ", ".join(f"CAST(coalesce({p}, 0) AS DECIMAL(28,2)) AS {p}" for p in PARTS) + """
FROM months LEFT JOIN now USING (m) LEFT JOIN earlier USING (m)""")
