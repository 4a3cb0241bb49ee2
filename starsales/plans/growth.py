"""Month-over-month unit growth of products and categories.

The growth window holds seven closed months that end before the month of the
latest sale; the latest month is always left out, even when complete. Each
month is compared with the same product's (or category's) latest earlier
month that has sales inside the window: gaps are skipped, not filled with
zeros, and a first month in the window gives no comparison. Growth is
measured in units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.functions import calendar as cal
from starsales.functions.money import round_ratio, sql_ratio, sum_units
from starsales.operators.topk import top_per_group
from starsales.plans.star import Star, over_star

WINDOW_MONTHS = 6


def growth_window(star: Star, months: int = WINDOW_MONTHS) -> DataFrame:
    """One row: ``window_start`` and ``window_end`` (null when there are no sales)."""
    latest = star.sales.agg(F.max("order_date").alias("latest"))
    end = F.last_day(F.add_months(F.col("latest"), -1))
    return latest.select(
        F.trunc(F.add_months(end, -months), "month").alias("window_start"),
        end.alias("window_end"),
    )


def _window_bounds(star: Star, months: int):
    """The window's two dates, fetched as one driver-side row.

    Using literals lets the date filter reach the scan (and prune month
    partitions of a stored fact), which a join against the window row cannot.
    """
    row = growth_window(star, months).first()
    return row["window_start"], row["window_end"]


def sales_in_window(star: Star, months: int = WINDOW_MONTHS) -> DataFrame:
    start, end = _window_bounds(star, months)
    if start is None:
        return star.sales.where(F.lit(False))
    return star.sales.where(cal.sold_between(start, end))


def _pct(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def monthly_growth(rows: DataFrame, key_col: str) -> DataFrame:
    """Units per ``key_col`` and month, each compared with the previous month with rows.

    The window partitions by the key, and each key has at most one row per
    month of the growth window, so no task holds more than a few rows per key.
    """
    per_month = rows.groupBy(key_col, cal.year_month("order_date").alias("year_month")).agg(
        sum_units("quantity_sold").alias("qty")
    )
    w = Window.partitionBy(key_col).orderBy("year_month")
    lagged = per_month.select(
        key_col,
        F.lag("year_month").over(w).alias("month_from"),
        F.col("year_month").alias("month_to"),
        F.lag("qty").over(w).alias("prev_qty"),
        F.col("qty").alias("qty_to"),
    ).where(F.col("month_from").isNotNull())
    return lagged.select(
        key_col,
        "month_from",
        "month_to",
        F.coalesce(F.col("prev_qty"), F.lit(0)).cast("bigint").alias("qty_from"),
        F.col("qty_to").cast("bigint").alias("qty_to"),
        (F.col("qty_to") - F.coalesce(F.col("prev_qty"), F.lit(0))).cast("bigint").alias("growth_absolute"),
        _pct(F.col("qty_to") - F.coalesce(F.col("prev_qty"), F.lit(0)), F.col("prev_qty")).alias("growth_pct"),
    )


def product_monthly_growth(star: Star, months: int = WINDOW_MONTHS) -> DataFrame:
    """Unit change of every product against its previous month with sales."""
    return monthly_growth(sales_in_window(star, months), "product_key")


def category_monthly_growth(star: Star, months: int = WINDOW_MONTHS) -> DataFrame:
    """Unit change of every category label (null included) against its previous month with sales."""
    return monthly_growth(sales_in_window(star, months), "category")


def _with_product(growth: DataFrame, star: Star) -> DataFrame:
    names = star.dim_product.select("product_key", "product_id", "name")
    return growth.join(names, "product_key")


def _rounded_pct() -> Column:
    """``growth_pct`` rounded to four places, from the exact integer ratio."""
    exact = round_ratio(F.col("growth_absolute"), F.col("qty_from"), 4).cast("double")
    return F.when(F.col("growth_pct").isNotNull(), exact)


def top_growth_products(star: Star, months: int = WINDOW_MONTHS, n: int = 1) -> DataFrame:
    """Per month, the product with the largest positive unit growth (ties: lower id)."""
    growth = _with_product(product_monthly_growth(star, months), star).where(F.col("growth_absolute") > 0)
    ranked = top_per_group(
        growth, ["month_to"], [F.desc("growth_absolute"), F.asc("product_id")], n, rank_col="rn"
    )
    return ranked.select(
        "product_id",
        "name",
        "month_from",
        "month_to",
        "qty_from",
        "qty_to",
        "growth_absolute",
        _rounded_pct().alias("growth_pct"),
        F.col("rn").cast("int").alias("rn"),
    ).orderBy(F.desc("month_to"), "rn")


def top_growth_by_pct(star: Star, min_base: int = 10, months: int = WINDOW_MONTHS) -> DataFrame:
    """Per month, the product with the highest relative growth from a base of at least ``min_base`` units."""
    growth = _with_product(product_monthly_growth(star, months), star).where(
        (F.col("qty_from") >= min_base) & (F.col("growth_pct") > 0)
    )
    ranked = top_per_group(
        growth,
        ["month_to"],
        [F.desc("growth_pct"), F.desc("growth_absolute"), F.asc("product_id")],
        1,
        rank_col="rn",
    )
    return ranked.select(
        "product_id",
        "name",
        "month_from",
        "month_to",
        "qty_from",
        "qty_to",
        "growth_absolute",
        _rounded_pct().alias("growth_pct"),
    ).orderBy(F.desc("month_to"))


def growth_vs_category(star: Star, months: int = WINDOW_MONTHS) -> DataFrame:
    """Each product's growth beside its category's growth over the same two months.

    Category units per month are aggregated once (categories times months
    rows) and looked up twice; a null category matches only itself.
    """
    rows = sales_in_window(star, months)
    growth = monthly_growth(rows, "product_key")
    products = star.dim_product.select("product_key", "product_id", "category")
    cat_month = rows.groupBy("category", cal.year_month("order_date").alias("ym")).agg(
        sum_units("quantity_sold").alias("units")
    )
    g = growth.join(products, "product_key")
    frm = cat_month.select(F.col("category").alias("c1"), F.col("ym").alias("m1"), F.col("units").alias("u1"))
    to = cat_month.select(F.col("category").alias("c2"), F.col("ym").alias("m2"), F.col("units").alias("u2"))
    j = g.join(frm, g["category"].eqNullSafe(frm["c1"]) & (g["month_from"] == frm["m1"]), "left").join(
        to, g["category"].eqNullSafe(to["c2"]) & (g["month_to"] == to["m2"]), "left"
    )
    qf = F.coalesce(F.col("u1"), F.lit(0)).cast("bigint")
    qt = F.coalesce(F.col("u2"), F.lit(0)).cast("bigint")
    cat_pct = _pct(qt - qf, qf)
    return j.select(
        "product_id",
        "category",
        "month_from",
        "month_to",
        "growth_pct",
        qf.alias("category_qty_from"),
        qt.alias("category_qty_to"),
        cat_pct.alias("category_growth_pct"),
        (F.col("growth_pct") - cat_pct).alias("pct_gap"),
    )


# SQL checks for DuckDB over the raw tables.
_WINDOW_CTE = """
, latest AS (SELECT max(order_date) AS latest FROM sales)
, growth_window AS (
    SELECT CAST(date_trunc('month', last_day(CAST(latest - INTERVAL 1 MONTH AS DATE)) - INTERVAL 6 MONTH) AS DATE)
               AS window_start,
           last_day(CAST(latest - INTERVAL 1 MONTH AS DATE)) AS window_end
    FROM latest
)"""


def _growth_cte(key: str) -> str:
    return _WINDOW_CTE + f"""
, per_month AS (
    SELECT {key}, year_month, sum(quantity_sold) AS qty
    FROM sales, growth_window WHERE order_date BETWEEN window_start AND window_end
    GROUP BY {key}, year_month
)
, lagged AS (
    SELECT {key}, lag(year_month) OVER (PARTITION BY {key} ORDER BY year_month) AS month_from,
           year_month AS month_to, lag(qty) OVER (PARTITION BY {key} ORDER BY year_month) AS prev_qty, qty AS qty_to
    FROM per_month
)
, growth AS (
    SELECT {key}, month_from, month_to, CAST(coalesce(prev_qty, 0) AS BIGINT) AS qty_from, CAST(qty_to AS BIGINT) AS qty_to,
           CAST(qty_to - coalesce(prev_qty, 0) AS BIGINT) AS growth_absolute,
           CASE WHEN prev_qty <> 0 THEN CAST(qty_to - coalesce(prev_qty, 0) AS DOUBLE) / CAST(prev_qty AS DOUBLE) END
               AS growth_pct
    FROM lagged WHERE month_from IS NOT NULL
)"""


_ROUNDED_PCT_SQL = f"CASE WHEN growth_pct IS NOT NULL THEN CAST({sql_ratio('growth_absolute', 'qty_from', 4)} AS DOUBLE) END"

GROWTH_WINDOW_SQL = over_star(_WINDOW_CTE + "\nSELECT window_start, window_end FROM growth_window")

PRODUCT_MONTHLY_GROWTH_SQL = over_star(
    _growth_cte("product_key")
    + "\nSELECT product_key, month_from, month_to, qty_from, qty_to, growth_absolute, growth_pct FROM growth"
)

CATEGORY_MONTHLY_GROWTH_SQL = over_star(
    _growth_cte("category")
    + "\nSELECT category, month_from, month_to, qty_from, qty_to, growth_absolute, growth_pct FROM growth"
)

TOP_GROWTH_PRODUCTS_SQL = over_star(_growth_cte("product_key") + f"""
, ranked AS (
    SELECT p.product_id, p.name, g.*,
           row_number() OVER (PARTITION BY g.month_to ORDER BY g.growth_absolute DESC, p.product_id) AS rn
    FROM growth g JOIN dim_product p ON g.product_key = p.product_key
    WHERE g.growth_absolute > 0
)
SELECT product_id, name, month_from, month_to, qty_from, qty_to, growth_absolute,
       {_ROUNDED_PCT_SQL} AS growth_pct, CAST(rn AS INTEGER) AS rn
FROM ranked WHERE rn = 1""")

TOP_GROWTH_BY_PCT_SQL = over_star(_growth_cte("product_key") + f"""
, ranked AS (
    SELECT p.product_id, p.name, g.*,
           row_number() OVER (PARTITION BY g.month_to
                              ORDER BY g.growth_pct DESC, g.growth_absolute DESC, p.product_id) AS rn
    FROM growth g JOIN dim_product p ON g.product_key = p.product_key
    WHERE g.qty_from >= 10 AND g.growth_pct > 0
)
SELECT product_id, name, month_from, month_to, qty_from, qty_to, growth_absolute, {_ROUNDED_PCT_SQL} AS growth_pct
FROM ranked WHERE rn = 1""")

GROWTH_VS_CATEGORY_SQL = over_star(_growth_cte("product_key") + """
, cat_month AS (SELECT category, year_month, sum(quantity_sold) AS units FROM sales GROUP BY category, year_month)
, j AS (
    SELECT p.product_id, p.category, g.month_from, g.month_to, g.growth_pct,
           CAST(coalesce(f.units, 0) AS BIGINT) AS qf, CAST(coalesce(t.units, 0) AS BIGINT) AS qt
    FROM growth g JOIN dim_product p ON g.product_key = p.product_key
    LEFT JOIN cat_month f ON f.category IS NOT DISTINCT FROM p.category AND f.year_month = g.month_from
    LEFT JOIN cat_month t ON t.category IS NOT DISTINCT FROM p.category AND t.year_month = g.month_to
)
SELECT product_id, category, month_from, month_to, growth_pct, qf AS category_qty_from, qt AS category_qty_to,
       CASE WHEN qf <> 0 THEN CAST(qt - qf AS DOUBLE) / CAST(qf AS DOUBLE) END AS category_growth_pct,
       growth_pct - CASE WHEN qf <> 0 THEN CAST(qt - qf AS DOUBLE) / CAST(qf AS DOUBLE) END AS pct_gap
FROM j""")
