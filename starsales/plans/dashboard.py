"""Datasets behind the sales dashboard: headline figures, shares, trends and filters.

Shares divide a group's revenue by the revenue of all sales rows. That total is
the sum of the groups' own revenues, so that a report reads the sales once.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.functions.money import (
    money_ratio,
    round_ratio_decimals,
    share,
    sql_money_ratio,
    sql_ratio,
    sql_share,
    sum_money,
    sum_units,
)
from starsales.operators.topk import top_per_group
from starsales.plans.star import Star, over_star, with_period
from starsales.schemas import FACT_COLUMNS, MONEY_TOTAL


def _totals() -> list:
    return [
        sum_money("total_revenue").alias("total_revenue"),
        sum_units("quantity_sold").alias("total_quantity"),
        F.count_distinct("order_id").alias("total_orders"),
    ]


def _over_groups(aggregate: Column) -> Column:
    """``aggregate`` over all groups of a report: one row a label, so a single task can hold them."""
    return aggregate.over(Window.partitionBy())


def _grand_total() -> Column:
    """The revenue of all sales rows, from the groups' own sums, so that the sales are read once."""
    return _over_groups(F.sum("total_revenue")).cast(MONEY_TOTAL)


def kpis(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders, units and ticket of a set of sales rows; always one row."""
    g = sales.agg(
        sum_money("total_revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        sum_units("quantity_sold").alias("total_quantity"),
    )
    return g.select(
        "total_revenue",
        "total_orders",
        "total_quantity",
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_ticket"),
    )


def sales_kpis(star: Star) -> DataFrame:
    return kpis(star.sales)


def category_profile(star: Star) -> DataFrame:
    """Ticket, revenue share and revenue as a multiple of the smallest category."""
    grouped = star.sales.groupBy("category").agg(
        sum_money("total_revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    return grouped.select(
        "category",
        "total_revenue",
        "total_orders",
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_ticket"),
        share(F.col("total_revenue"), _grand_total()).alias("revenue_share"),
        share(F.col("total_revenue"), _over_groups(F.min("total_revenue"))).alias("revenue_multiple"),
    ).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category"))


def city_revenue_share(star: Star) -> DataFrame:
    grouped = star.sales.groupBy("city").agg(sum_money("total_revenue").alias("total_revenue"))
    shares = grouped.select("city", "total_revenue", share(F.col("total_revenue"), _grand_total()).alias("revenue_share"))
    return shares.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("city"))


def filter_sales(
    star: Star,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    categories: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Sales rows (fact columns) inside a date range, categories and cities.

    A null bound or list means no filter; list matching is exact, and a null
    category or city matches no list. The date bounds are literals, so they
    reach the scan of a stored fact.
    """
    cond = cal.sold_between(start, end)
    if categories is not None:
        cond = cond & F.coalesce(F.col("category").isin(list(categories)), F.lit(False))
    if cities is not None:
        cond = cond & F.coalesce(F.col("city").isin(list(cities)), F.lit(False))
    return star.sales.where(cond)


def filter_star(star: Star, **filters) -> Star:
    """The same star with only the sales rows that pass ``filter_sales``; dimensions unchanged.

    Every report accepts the result, which is how a dashboard applies its
    filters to all charts at once.
    """
    rows = filter_sales(star, **filters)
    return dataclasses.replace(star, sales=rows, fact=rows.select(*FACT_COLUMNS))


def filtered_sales_kpis(star: Star, **filters) -> DataFrame:
    return kpis(filter_sales(star, **filters))


def fact_columns(sales: DataFrame) -> DataFrame:
    return sales.select(*FACT_COLUMNS)


def monthly_category_sales(star: Star) -> DataFrame:
    return (
        with_period(star.sales)
        .groupBy("year_month", "category")
        .agg(*_totals())
        .select("year_month", "category", "total_revenue", "total_quantity", "total_orders")
        .orderBy("year_month", F.asc_nulls_last("category"))
    )


def monthly_city_sales(star: Star) -> DataFrame:
    g = with_period(star.sales).groupBy("year_month", "city").agg(
        sum_money("total_revenue").alias("total_revenue"), F.count_distinct("order_id").alias("total_orders")
    )
    return g.select(
        "year_month",
        "city",
        "total_revenue",
        "total_orders",
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_ticket"),
    ).orderBy("year_month", F.asc_nulls_last("city"))


def category_city_revenue(star: Star) -> DataFrame:
    g = star.sales.groupBy("category", "city").agg(
        sum_money("total_revenue").alias("total_revenue"), F.count_distinct("order_id").alias("total_orders")
    )
    return g.select(
        "category",
        "city",
        "total_revenue",
        "total_orders",
        share(F.col("total_revenue"), _grand_total()).alias("revenue_share"),
    )


def sales_by_weekday(star: Star) -> DataFrame:
    s = star.sales.withColumn("day_of_week", cal.weekday_name("order_date")).withColumn(
        "is_weekend", cal.is_weekend("order_date")
    )
    return s.groupBy("day_of_week", "is_weekend").agg(
        sum_money("total_revenue").alias("total_revenue"),
        sum_units("quantity_sold").alias("total_quantity"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("order_date").alias("sales_days"),
    )


def _growth_vs_previous(g: DataFrame, period_index, key_cols: list[str]) -> DataFrame:
    """Revenue change against the previous period, by joining each period to its predecessor.

    Periods are aggregated rows, so the self-join is small and needs no
    single-partition window.
    """
    cur = g.withColumn("_idx", period_index)
    prev = cur.select((F.col("_idx") + 1).alias("_idx"), F.col("total_revenue").alias("_prev"))
    j = cur.join(prev, "_idx", "left")
    diff = F.col("total_revenue") - F.col("_prev")
    pct = F.when(F.col("_prev") != 0, round_ratio_decimals(diff, F.col("_prev"), 4).cast("double"))
    return j.select(*key_cols, "total_revenue", "total_quantity", "total_orders", pct.alias("revenue_growth_pct"))


def quarterly_sales(star: Star) -> DataFrame:
    g = with_period(star.sales).groupBy("year", "quarter").agg(*_totals())
    idx = F.col("year") * 4 + F.col("quarter") - 1
    return _growth_vs_previous(g, idx, ["year", "quarter"]).orderBy("year", "quarter")


def yearly_sales_growth(star: Star) -> DataFrame:
    g = with_period(star.sales).groupBy("year").agg(*_totals())
    return _growth_vs_previous(g, F.col("year"), ["year"]).orderBy("year")


def daily_sales(star: Star, days: int = 7) -> DataFrame:
    """Daily totals with the revenue of the trailing ``days`` calendar days.

    Each day's revenue is sent to the ``days`` days whose trailing window it
    falls in and summed there, so the rolling sum is an ordinary grouped
    aggregate instead of a window over one partition.
    """
    daily = star.sales.groupBy("order_date").agg(
        sum_money("total_revenue").alias("total_revenue"),
        sum_units("quantity_sold").alias("total_quantity"),
        F.count_distinct("order_id").alias("total_orders"),
    )
    spread = daily.select(
        "order_date", "total_revenue", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_lag")
    ).select(F.date_add("order_date", F.col("_lag")).alias("order_date"), "total_revenue")
    rolling = spread.groupBy("order_date").agg(F.sum("total_revenue").cast(MONEY_TOTAL).alias("revenue_7d"))
    return daily.join(rolling, "order_date", "left").orderBy("order_date")


def top_category_by_month(star: Star) -> DataFrame:
    """The leading category of each month and its share of the month's revenue."""
    g = with_period(star.sales).groupBy("year_month", "category").agg(sum_money("total_revenue").alias("total_revenue"))
    month_total = g.groupBy("year_month").agg(F.sum("total_revenue").cast(MONEY_TOTAL).alias("month_total"))
    top = top_per_group(
        g, ["year_month"], [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")], 1, rank_col="_rn"
    )
    return (
        top.join(month_total, "year_month")
        .select(
            "year_month",
            "category",
            "total_revenue",
            share(F.col("total_revenue"), F.col("month_total")).alias("revenue_share"),
        )
        .orderBy("year_month")
    )


BREAKDOWNS = ("category", "city", "year_month", "customer", "product")


def revenue_reconciliation(star: Star) -> DataFrame:
    """Per breakdown, the sum of its group revenues beside the fact's total.

    All five breakdowns and the total come from one scan: each sales row is tagged with its
    group keys and once for the fact as a whole, summed per group with map-side combining, then summed
    per breakdown.
    """
    s = with_period(star.sales)
    tagged = s.select(
        "total_revenue",
        F.explode(
            F.array(
                F.struct(F.lit("fact").alias("b"), F.lit(None).cast("string").alias("k")),
                F.struct(F.lit("category").alias("b"), F.col("category").alias("k")),
                F.struct(F.lit("city").alias("b"), F.col("city").alias("k")),
                F.struct(F.lit("year_month").alias("b"), F.col("year_month").alias("k")),
                F.struct(F.lit("customer").alias("b"), F.col("customer_key").cast("string").alias("k")),
                F.struct(F.lit("product").alias("b"), F.col("product_key").cast("string").alias("k")),
            )
        ).alias("t"),
    )
    groups = tagged.groupBy(F.col("t.b").alias("breakdown"), F.col("t.k").alias("k")).agg(
        sum_money("total_revenue").alias("group_total")
    )
    per_breakdown = groups.groupBy("breakdown").agg(F.sum("group_total").cast(MONEY_TOTAL).alias("breakdown_total"))
    of_fact = _over_groups(F.max(F.when(F.col("breakdown") == "fact", F.col("breakdown_total"))))
    per_breakdown = per_breakdown.withColumn("fact_total", of_fact)
    names = star.sales.sparkSession.createDataFrame([(b,) for b in BREAKDOWNS], "breakdown string")
    return names.join(per_breakdown, "breakdown", "left").select(
        "breakdown",
        "breakdown_total",
        "fact_total",
        (F.col("breakdown_total") == F.col("fact_total")).alias("matches"),
    )


# SQL checks for DuckDB over the raw tables.
_SUMS = """CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(quantity_sold) AS BIGINT) AS total_quantity, count(DISTINCT order_id) AS total_orders"""

_KPI_SELECT = f"""
SELECT total_revenue, total_orders, total_quantity, {sql_money_ratio("total_revenue", "total_orders")} AS avg_ticket
FROM g"""

SALES_KPIS_SQL = over_star(f", g AS (SELECT {_SUMS} FROM sales)" + _KPI_SELECT)

FILTERED_SALES_KPIS_SQL = over_star(
    f""", g AS (SELECT {_SUMS} FROM sales
    WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND category IN ('Informática', 'Celulares'))"""
    + _KPI_SELECT
)

FILTER_SALES_SQL = over_star("""
SELECT date_key, customer_key, product_key, order_id, quantity_sold, unit_price, total_revenue FROM sales
WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND category IN ('Informática', 'Celulares')""")

CATEGORY_PROFILE_SQL = over_star(f"""
, g AS (
    SELECT category, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders
    FROM sales GROUP BY category
)
, t AS (SELECT CAST(sum(total_revenue) AS DECIMAL(28,2)) AS grand_total FROM sales)
, s AS (SELECT min(total_revenue) AS smallest FROM g)
SELECT category, total_revenue, total_orders, {sql_money_ratio("total_revenue", "total_orders")} AS avg_ticket,
       {sql_share("total_revenue", "grand_total")} AS revenue_share,
       {sql_share("total_revenue", "smallest")} AS revenue_multiple
FROM g, t, s""")

CITY_REVENUE_SHARE_SQL = over_star(f"""
, g AS (SELECT city, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue FROM sales GROUP BY city)
, t AS (SELECT CAST(sum(total_revenue) AS DECIMAL(28,2)) AS grand_total FROM sales)
SELECT city, total_revenue, {sql_share("total_revenue", "grand_total")} AS revenue_share FROM g, t""")

MONTHLY_CATEGORY_SALES_SQL = over_star(f"""
SELECT year_month, category, {_SUMS} FROM sales GROUP BY year_month, category""")

MONTHLY_CITY_SALES_SQL = over_star(f"""
, g AS (
    SELECT year_month, city, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
           count(DISTINCT order_id) AS total_orders
    FROM sales GROUP BY year_month, city
)
SELECT year_month, city, total_revenue, total_orders, {sql_money_ratio("total_revenue", "total_orders")} AS avg_ticket
FROM g""")

CATEGORY_CITY_REVENUE_SQL = over_star(f"""
, g AS (
    SELECT category, city, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue,
           count(DISTINCT order_id) AS total_orders
    FROM sales GROUP BY category, city
)
, t AS (SELECT CAST(sum(total_revenue) AS DECIMAL(28,2)) AS grand_total FROM sales)
SELECT category, city, total_revenue, total_orders, {sql_share("total_revenue", "grand_total")} AS revenue_share
FROM g, t""")

SALES_BY_WEEKDAY_SQL = over_star(f"""
SELECT dayname(order_date) AS day_of_week, dayofweek(order_date) IN (0, 6) AS is_weekend, {_SUMS},
       count(DISTINCT order_date) AS sales_days
FROM sales GROUP BY 1, 2""")


def _period_growth_sql(keys: str, index: str) -> str:
    growth = sql_ratio("g.total_revenue - p.total_revenue", "p.total_revenue", 4, den_scale=2)
    return over_star(f"""
, g AS (SELECT {keys}, {index} AS idx, {_SUMS} FROM sales GROUP BY {keys})
SELECT {", ".join("g." + k.strip() for k in keys.split(","))}, g.total_revenue, g.total_quantity, g.total_orders,
       CAST({growth} AS DOUBLE) AS revenue_growth_pct
FROM g LEFT JOIN g p ON p.idx = g.idx - 1""")


QUARTERLY_SALES_SQL = _period_growth_sql("year, quarter", "year * 4 + quarter - 1")
YEARLY_SALES_GROWTH_SQL = _period_growth_sql("year", "year")

DAILY_SALES_SQL = over_star(f"""
, d AS (SELECT order_date, {_SUMS} FROM sales GROUP BY order_date)
SELECT d.order_date, d.total_revenue, d.total_quantity, d.total_orders,
       CAST(sum(x.total_revenue) AS DECIMAL(28,2)) AS revenue_7d
FROM d JOIN d x ON x.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY d.order_date, d.total_revenue, d.total_quantity, d.total_orders""")

TOP_CATEGORY_BY_MONTH_SQL = over_star(f"""
, g AS (
    SELECT year_month, category, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
    FROM sales GROUP BY year_month, category
)
, m AS (SELECT year_month, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS month_total FROM g GROUP BY year_month)
, r AS (
    SELECT g.*, row_number() OVER (PARTITION BY year_month
                                   ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST) AS rn
    FROM g
)
SELECT r.year_month, r.category, r.total_revenue, {sql_share("r.total_revenue", "m.month_total")} AS revenue_share
FROM r JOIN m ON r.year_month = m.year_month WHERE rn = 1""")


def _breakdown_sql(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS breakdown, CAST(sum(s) AS DECIMAL(28,2)) AS breakdown_total FROM
        (SELECT sum(total_revenue) AS s FROM sales GROUP BY {key})"""


REVENUE_RECONCILIATION_SQL = over_star(f"""
, b AS (
    {_breakdown_sql("category", "category")} UNION ALL
    {_breakdown_sql("city", "city")} UNION ALL
    {_breakdown_sql("year_month", "year_month")} UNION ALL
    {_breakdown_sql("customer", "customer_key")} UNION ALL
    {_breakdown_sql("product", "product_key")}
)
, t AS (SELECT CAST(sum(total_revenue) AS DECIMAL(28,2)) AS fact_total FROM sales)
SELECT breakdown, breakdown_total, fact_total, breakdown_total = fact_total AS matches FROM b, t""")
