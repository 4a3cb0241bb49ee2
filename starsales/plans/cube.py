"""Every total the dashboard can ask for, in one small table.

Distinct orders and customers don't add up over categories, cities or months. So each order, and each
customer, is paired once with every subtotal it lies in. Subtotals are numbered, so that a pair is two numbers.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.functions.money import money_ratio, sql_money_ratio
from starsales.plans.star import Star, over_star, with_period
from starsales.schemas import MONEY_TOTAL

# Rows of orders whose totals a task holds comfortably.
ROWS_PER_TASK = 250_000
# An order or customer with more rows than this is cut to one row a cell before a task takes it; at most so many are looked for.
BUSY_ROWS = 10_000
MOST_BUSY = 1_000
CELL = ("year_month", "year", "quarter", "category", "city")


def order_cells(star: Star) -> DataFrame:
    """Revenue and units of each sale with its month, category and city; to be stored, since the cube reads it several times.

    Rows of one order in one cell aren't added up: that would move every sale with its labels, and the cube counts an order once anyway.
    """
    return with_period(star.sales).select(
        "order_id", "customer_id", *CELL, F.col("total_revenue").alias("revenue"), F.col("quantity_sold").alias("quantity")
    )


def _totals_over(cell: Column) -> Column:
    """The sixteen totals that a month, category and city count towards."""
    year = cell["year"].cast("string")
    periods = {"month": cell["year_month"], "quarter": F.concat(year, F.lit("-Q"), cell["quarter"]), "year": year, "all": F.lit("all")}
    return F.array(
        *[
            F.struct(
                F.lit(kind).alias("period_type"),
                period.alias("period"),
                F.lit(all_categories).alias("all_categories"),
                (F.lit(None).cast("string") if all_categories else cell["category"]).alias("category"),
                F.lit(all_cities).alias("all_cities"),
                (F.lit(None).cast("string") if all_cities else cell["city"]).alias("city"),
            )
            for kind, period in periods.items()
            for all_categories in (False, True)
            for all_cities in (False, True)
        ]
    )


def cell_totals(cells: DataFrame) -> DataFrame:
    """Each total (``of``) that a cell counts towards, both numbered, with the cell's revenue and units; to be stored.

    There is a row for each month, category and city and each of its sixteen totals, so a single task can number them.
    """
    sums = cells.groupBy(F.struct(*CELL).alias("cell")).agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"), F.sum("quantity").alias("quantity"))
    totals = sums.select("cell", "revenue", "quantity", F.explode(_totals_over(F.col("cell"))).alias("of"))
    return totals.withColumn("total", F.dense_rank().over(Window.orderBy("of"))).withColumn("number", F.dense_rank().over(Window.orderBy("cell")))


def sales_cube(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Totals by period, category and city with all subtotals, from stored :func:`order_cells` and :func:`cell_totals`."""
    # Rows for each month, category and city: few beside the orders, however many there are.
    numbers = F.broadcast(totals.select("number", *[F.col("cell")[name].alias(f"_{name}") for name in CELL]).distinct())
    totals_of = F.broadcast(totals.groupBy("number").agg(F.collect_list("total").alias("totals")))
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in CELL])
    numbered = cells.join(numbers, same).select("order_id", "customer_id", "number")
    most = [F.expr(f"approx_top_k({key}, {MOST_BUSY}, {10 * MOST_BUSY})").alias(key) for key in ("order_id", "customer_id")]
    seen = cells.agg(F.count("*").alias("rows"), *most).first()
    tasks = max(math.ceil(seen["rows"] / ROWS_PER_TASK), cells.sparkSession.sparkContext.defaultParallelism)

    def members(key: str, name: str) -> DataFrame:
        own = numbered.select(key, "number")
        busy = [r["item"] for r in seen[key] or [] if r["count"] > BUSY_ROWS]
        if busy:
            is_busy = F.coalesce(F.col(key).isin(busy), F.lit(False))
            own = own.where(~is_busy).unionByName(own.where(is_busy).distinct())
        # All cells of an order or customer meet in one task before they multiply into totals, which then needn't be moved.
        own = own.repartition(tasks, key).join(totals_of, "number").select(key, F.explode("totals").alias("total")).distinct()
        return own.groupBy("total").agg(F.count("*").alias(name))

    sums = totals.groupBy("total", "of").agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"), F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    found = sums.join(members("order_id", "total_orders"), "total").join(members("customer_id", "total_customers"), "total")
    return found.select("of.*", "total_revenue", "total_quantity", "total_orders", "total_customers").withColumn(
        "avg_ticket", money_ratio(F.col("total_revenue"), F.col("total_orders"))
    )


# SQL for DuckDB over the raw tables.
SALES_CUBE_SQL = over_star(f"""
, dated AS (SELECT *, year || '-Q' || quarter AS yq, CAST(year AS VARCHAR) AS y FROM sales),
cube AS (
    SELECT grouping(year_month) AS gm, grouping(yq) AS gq, grouping(y) AS gy, grouping(category) AS gc, grouping(city) AS gt,
           year_month, yq, y, category, city, sum(total_revenue) AS revenue, sum(quantity_sold) AS quantity,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
    FROM dated GROUP BY GROUPING SETS ((year_month), (yq), (y), ()), CUBE (category, city))
SELECT CASE WHEN gm = 0 THEN 'month' WHEN gq = 0 THEN 'quarter' WHEN gy = 0 THEN 'year' ELSE 'all' END AS period_type,
       CASE WHEN gm = 0 THEN year_month WHEN gq = 0 THEN yq WHEN gy = 0 THEN y ELSE 'all' END AS period,
       gc = 1 AS all_categories, category, gt = 1 AS all_cities, city,
       CAST(revenue AS DECIMAL(28,2)) AS total_revenue, CAST(quantity AS BIGINT) AS total_quantity,
       orders AS total_orders, buyers AS total_customers, {sql_money_ratio("revenue", "orders")} AS avg_ticket
FROM cube WHERE orders > 0""")
