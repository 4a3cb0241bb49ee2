"""How late the order stream's rows arrive, per month of arrival.

Late rows are the reason published months get restated; this report shows
how many there are and how far back they reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions.money import round_ratio, sql_ratio

# A row is late when it arrives more than this many days after its order date.
LATE_AFTER_DAYS = 7


def feed_arrival_lag(order_feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per arrival month (UTC): rows, distinct orders, dated rows, mean and max lag in days, late rows and their share."""
    # Arrival days and months are taken on the UTC clock, whatever the session's time zone.
    session_tz = order_feed.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_clock = F.to_utc_timestamp("arrived_at", session_tz)
    lag = F.datediff(F.to_date(utc_clock), F.col("order_date"))
    rows = order_feed.select(F.date_format(utc_clock, "yyyy-MM").alias("arrival_month"), "order_id", lag.alias("lag_days"))
    g = rows.groupBy("arrival_month").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.count("lag_days").alias("dated_rows"),
        F.sum("lag_days").alias("_lag_sum"),
        F.max("lag_days").alias("max_lag_days"),
        F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("late_rows"),
    )
    return g.select(
        "arrival_month",
        F.col("feed_rows").cast("bigint").alias("feed_rows"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("dated_rows").cast("bigint").alias("dated_rows"),
        round_ratio(F.col("_lag_sum"), F.col("dated_rows"), 2).cast("double").alias("avg_lag_days"),
        F.col("max_lag_days").cast("bigint").alias("max_lag_days"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        round_ratio(F.col("late_rows"), F.col("dated_rows"), 4).cast("double").alias("late_share"),
    ).orderBy("arrival_month")


# SQL check for DuckDB over the raw tables.
FEED_ARRIVAL_LAG_SQL = f"""
WITH r AS (
    SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month, order_id,
           CAST(CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) - order_date AS BIGINT) AS lag_days
    FROM order_feed
), g AS (
    SELECT arrival_month, count(*) AS feed_rows, count(DISTINCT order_id) AS orders, count(lag_days) AS dated_rows,
           sum(lag_days) AS lag_sum, max(lag_days) AS max_lag_days,
           count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS}) AS late_rows
    FROM r GROUP BY arrival_month
)
SELECT arrival_month, feed_rows, orders, dated_rows,
       CAST({sql_ratio("lag_sum", "dated_rows", 2)} AS DOUBLE) AS avg_lag_days, max_lag_days, late_rows,
       CAST({sql_ratio("late_rows", "dated_rows", 4)} AS DOUBLE) AS late_share
FROM g"""
