"""Sales at the list prices of their own day, and what prices alone did to revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.functions.money import round_ratio_decimals
from starsales.schemas import FACT_COLUMNS, LINE_REVENUE
from starsales.plans.star import Star, over_star


def _price_ranges(history: DataFrame) -> DataFrame:
    """Each price with its first day and the day on which the next one follows, null for the last."""
    once = history.select("product_id", "valid_from", "price").distinct()
    until = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return once.withColumn("until", until)


def _with_price_at(sales: DataFrame, ranges: DataFrame, day: Column, price: str, found: str) -> DataFrame:
    """``sales`` with the price in force on ``day`` and whether there is one.

    Prices are looked up once for each product and day sold, so a product with many prices never multiplies sales.
    """
    days = sales.select("product_id", day.alias("_day")).distinct()
    own = ranges.select(F.col("product_id").alias("_id"), "valid_from", "until", F.col("price").alias(price))
    inside = (own["_id"] == days["product_id"]) & (F.col("valid_from") <= F.col("_day"))
    inside &= F.col("until").isNull() | (F.col("until") > F.col("_day"))
    at = days.join(own, inside).select("product_id", "_day", price, F.lit(True).alias(found))
    return sales.withColumn("_day", day).join(at, ["product_id", "_day"], "left").drop("_day")


def sales_at_sale_date(star: Star, history: DataFrame) -> DataFrame:
    """The star's sales, each at its product's list price of the order date; without one, at the catalog price."""
    priced = _with_price_at(star.sales, _price_ranges(history), F.col("order_date"), "_price", "_found")
    priced = priced.withColumn("unit_price", F.when(F.col("_found"), F.col("_price")).otherwise(F.col("unit_price")))
    revenue = (F.col("quantity_sold").cast("decimal(20,0)") * F.col("unit_price")).cast(LINE_REVENUE)
    return priced.withColumn("total_revenue", revenue).drop("_price", "_found")


def price_fact_at_sale_date(star: Star, history: DataFrame) -> DataFrame:
    """The sales fact with the prices of its own days, so that a new catalog does not reprice history."""
    return sales_at_sale_date(star, history).select(*FACT_COLUMNS)


def price_effect_by_category(star: Star, history: DataFrame) -> DataFrame:
    """Each month's revenue per category beside the same units at the list prices of twelve months earlier.

    Only sales with a quantity, a price and a list price back then are compared.
    """
    sales = sales_at_sale_date(star, history)
    sales = _with_price_at(sales, _price_ranges(history), F.add_months("order_date", -12), "old_price", "_found")
    compared = sales.where("quantity_sold is not null and unit_price is not null and old_price is not null")
    old = (F.col("quantity_sold").cast("decimal(20,0)") * F.col("old_price")).cast(LINE_REVENUE)
    sums = compared.groupBy(cal.year_month("order_date").alias("year_month"), "category").agg(
        F.sum("total_revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum(old).cast("decimal(28,2)").alias("revenue_at_old_prices"),
    )
    index = F.when(F.col("revenue_at_old_prices") > 0, round_ratio_decimals(F.col("revenue"), F.col("revenue_at_old_prices"), 4))
    effect = (F.col("revenue") - F.col("revenue_at_old_prices")).cast("decimal(28,2)")
    return sums.withColumn("price_effect", effect).withColumn("price_index", index.cast("double"))


def _units_before(sales: DataFrame, days: DataFrame) -> DataFrame:
    """For each of ``days``, the units of all products sold before it (one row a day, so one task can hold them)."""
    sold = sales.groupBy(F.col("order_date").alias("day")).agg(F.sum("quantity_sold").alias("units"))
    units = sold.unionByName(days.withColumn("units", F.lit(0).cast("bigint"))).groupBy("day").agg(F.sum("units").alias("units"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return units.select("day", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before"), F.sum("units").over(Window.partitionBy()).alias("total"))


def sales_by_price_period(star: Star, history: DataFrame) -> DataFrame:
    """How each product sold while each of its list prices held, beside the price before.

    ``unit_share`` compares with everything sold in the same days, so that seasons cancel out. The units of any
    period are the difference of two running totals, however many periods overlap.
    """
    periods = _price_ranges(history.join(star.products.select("product_id"), "product_id", "left_semi"))
    days = star.sales.groupBy(F.col("product_id").alias("_id"), "order_date").agg(
        F.sum("quantity_sold").alias("units"), F.sum("total_revenue").alias("revenue")
    )
    inside = (F.col("_id") == F.col("product_id")) & (F.col("order_date") >= F.col("valid_from"))
    inside &= F.col("until").isNull() | (F.col("order_date") < F.col("until"))
    own = periods.join(days, inside, "left").groupBy("product_id", "valid_from", "until", "price").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
    )
    # Every end of a period is the start of another one.
    marks = _units_before(star.sales, periods.select(F.col("valid_from").alias("day")).distinct())
    starts = marks.select(F.col("day").alias("valid_from"), F.col("before").alias("at_start"), "total")
    ends = marks.select(F.col("day").alias("until"), F.col("before").alias("at_end"))
    units = F.coalesce("at_end", "total") - F.col("at_start")
    shared = own.join(starts, "valid_from").join(ends, "until", "left")
    shared = shared.withColumn("unit_share", F.when(units > 0, F.col("total_quantity") / units))
    order = Window.partitionBy("product_id").orderBy("valid_from")

    def ratio(name: str) -> Column:
        before = F.lag(name).over(order).cast("double")
        return F.when(before > 0, F.col(name).cast("double") / before)

    return shared.select(
        "product_id", "valid_from", "price", "total_quantity", "total_revenue", "unit_share",
        ratio("price").alias("price_ratio"), ratio("unit_share").alias("share_ratio"),
    )


_PRICED = """
WITH h AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS until
           FROM (SELECT DISTINCT product_id, price, valid_from FROM price_history)),
     c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM (SELECT DISTINCT customer_id FROM customers)),
     p AS (SELECT *, row_number() OVER (ORDER BY product_id) AS product_key FROM products),
     s AS (SELECT o.*, c.customer_key, p.product_key, p.category,
                  CASE WHEN h.product_id IS NULL THEN p.price ELSE h.price END AS unit_price
           FROM order_lines o JOIN c USING (customer_id) JOIN p ON o.product_id = p.product_id
           LEFT JOIN h ON h.product_id = o.product_id AND h.valid_from <= o.order_date AND (h.until IS NULL OR h.until > o.order_date)
           WHERE o.order_date IS NOT NULL)
"""

# DuckDB check of price_fact_at_sale_date.
PRICE_FACT_AT_SALE_DATE_SQL = _PRICED + """
SELECT CAST(strftime(order_date, '%Y%m%d') AS BIGINT) AS date_key, customer_key, product_key, order_id,
       quantity AS quantity_sold, unit_price, CAST(quantity * unit_price AS DECIMAL(18,2)) AS total_revenue
FROM s"""

# DuckDB check of price_effect_by_category; both sums are positive wherever the index is not null.
PRICE_EFFECT_BY_CATEGORY_SQL = _PRICED + """
, g AS (SELECT strftime(order_date, '%Y-%m') AS year_month, category,
               CAST(sum(quantity * unit_price) AS DECIMAL(28,2)) AS revenue, CAST(sum(quantity * h.price) AS DECIMAL(28,2)) AS old
        FROM s JOIN h ON h.product_id = s.product_id AND h.valid_from <= order_date - INTERVAL 12 MONTH
                     AND (h.until IS NULL OR h.until > order_date - INTERVAL 12 MONTH)
        WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND h.price IS NOT NULL GROUP BY 1, 2)
SELECT year_month, category, revenue, old AS revenue_at_old_prices, revenue - old AS price_effect,
       CASE WHEN old > 0 THEN round(CAST(revenue AS DOUBLE) / CAST(old AS DOUBLE), 4) END AS price_index
FROM g"""

# DuckDB check of sales_by_price_period.
SALES_BY_PRICE_PERIOD_SQL = over_star("""
, h AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS until
        FROM (SELECT DISTINCT product_id, price, valid_from FROM price_history) WHERE product_id IN (SELECT product_id FROM products)),
own AS (SELECT h.product_id, h.valid_from, h.until, h.price, coalesce(sum(s.quantity_sold), 0) AS q, coalesce(sum(s.total_revenue), 0) AS r
        FROM h LEFT JOIN sales s ON s.product_id = h.product_id AND s.order_date >= h.valid_from AND (h.until IS NULL OR s.order_date < h.until)
        GROUP BY ALL),
spans AS (SELECT DISTINCT valid_from, until FROM h),
days AS (SELECT order_date, sum(quantity_sold) AS q FROM sales GROUP BY 1),
whole AS (SELECT p.valid_from, p.until, sum(d.q) AS q
          FROM spans p LEFT JOIN days d ON d.order_date >= p.valid_from AND (p.until IS NULL OR d.order_date < p.until) GROUP BY ALL),
shares AS (SELECT own.*, CASE WHEN whole.q > 0 THEN CAST(own.q AS DOUBLE) / CAST(whole.q AS DOUBLE) END AS unit_share
           FROM own JOIN whole ON whole.valid_from = own.valid_from AND whole.until IS NOT DISTINCT FROM own.until),
earlier AS (SELECT *, lag(price) OVER w AS old_price, lag(unit_share) OVER w AS old_share FROM shares
            WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
SELECT product_id, valid_from, price, CAST(q AS BIGINT) AS total_quantity, CAST(r AS DECIMAL(28,2)) AS total_revenue, unit_share,
       CASE WHEN old_price > 0 THEN CAST(price AS DOUBLE) / CAST(old_price AS DOUBLE) END AS price_ratio,
       CASE WHEN old_share > 0 THEN unit_share / old_share END AS share_ratio
FROM earlier""")
