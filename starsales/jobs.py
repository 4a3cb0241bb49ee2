"""Runnable jobs: each reads the raw tables from a folder and returns its result.

Every function takes ``(spark, raw_dir)`` plus keyword parameters with the
defaults of the standard reporting run. ``raw_dir`` holds ``customers``,
``products``, ``order_lines``, ``order_feed`` and ``landing_lines`` as
Parquet. Results are DataFrames; keys, growth windows and models run small jobs while a query is built.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.plans import (
    approx,
    baskets,
    bridge,
    concentration,
    cube,
    customers,
    dashboard,
    feed_quality,
    growth,
    labels,
    models,
    order_counts,
    pricing,
    products,
    recommendations,
    reports,
    retention,
    returns,
)
from starsales.plans.star import Star, build_star, star_from_raw
from starsales.operators import dims, fact, quality
from starsales.session import new_work_dir
from starsales.sources import bronze, gold, landed_loads, landing
from starsales.sources.raw import read_raw, read_table
from starsales.streaming import feed

# Reporting date of the standard run: the first day after the bulk order
# history, which ends on 2025-12-31.
REPORT_DATE = dt.date(2026, 1, 1)
# Reporting date after the order stream, whose arrivals end on 2026-03-31.
STREAM_REPORT_DATE = dt.date(2026, 4, 1)
# The dashboard's standard slice: first half of 2025, computing categories.
SLICE_START = dt.date(2025, 1, 1)
SLICE_END = dt.date(2025, 6, 30)
SLICE_CATEGORIES = ("Informática", "Celulares")


# --- star -------------------------------------------------------------------


def build_dim_date(spark: SparkSession, raw_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return dims.dim_date(read_raw(spark, raw_dir).order_lines, as_of)


def build_dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dims.dim_product(read_raw(spark, raw_dir).products)


def build_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return dims.dim_customer(raw.customers, raw.order_lines)


def build_fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return star_from_raw(spark, raw_dir).fact


def unmatched_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return fact.dropped_rows(raw.order_lines, dims.unique_customers(raw.customers), raw.products)


def bronze_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return quality.bronze_quality_report(raw.customers, raw.products, raw.order_lines)


# --- questions --------------------------------------------------------------


def top_customers(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    return reports.top_customers(star_from_raw(spark, raw_dir), n)


def sales_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.sales_by_category(star_from_raw(spark, raw_dir))


def avg_ticket_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.avg_ticket_by_city(star_from_raw(spark, raw_dir))


def monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_sales(star_from_raw(spark, raw_dir))


def inactive_customers(spark: SparkSession, raw_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return reports.inactive_customers(dims.customer_recency(raw.customers, raw.order_lines), as_of)


def growth_window(spark: SparkSession, raw_dir: str) -> DataFrame:
    return growth.growth_window(star_from_raw(spark, raw_dir))


def product_monthly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return growth.product_monthly_growth(star_from_raw(spark, raw_dir))


def top_growth_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return growth.top_growth_products(star_from_raw(spark, raw_dir))


def top_growth_by_pct(spark: SparkSession, raw_dir: str, min_base: int = 10) -> DataFrame:
    return growth.top_growth_by_pct(star_from_raw(spark, raw_dir), min_base)


def growth_vs_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return growth.growth_vs_category(star_from_raw(spark, raw_dir))


def category_monthly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return growth.category_monthly_growth(star_from_raw(spark, raw_dir))


# --- dashboard --------------------------------------------------------------


def sales_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.sales_kpis(star_from_raw(spark, raw_dir))


def category_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.category_profile(star_from_raw(spark, raw_dir))


def city_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.city_revenue_share(star_from_raw(spark, raw_dir))


def filter_sales(
    spark: SparkSession,
    raw_dir: str,
    start: dt.date | None = SLICE_START,
    end: dt.date | None = SLICE_END,
    categories: Sequence[str] | None = SLICE_CATEGORIES,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    star = star_from_raw(spark, raw_dir)
    rows = dashboard.filter_sales(star, start=start, end=end, categories=categories, cities=cities)
    return dashboard.fact_columns(rows)


def filtered_sales_kpis(
    spark: SparkSession,
    raw_dir: str,
    start: dt.date | None = SLICE_START,
    end: dt.date | None = SLICE_END,
    categories: Sequence[str] | None = SLICE_CATEGORIES,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    star = star_from_raw(spark, raw_dir)
    return dashboard.filtered_sales_kpis(star, start=start, end=end, categories=categories, cities=cities)


def monthly_category_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.monthly_category_sales(star_from_raw(spark, raw_dir))


def monthly_city_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.monthly_city_sales(star_from_raw(spark, raw_dir))


def category_city_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.category_city_revenue(star_from_raw(spark, raw_dir))


def sales_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.sales_by_weekday(star_from_raw(spark, raw_dir))


def quarterly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.quarterly_sales(star_from_raw(spark, raw_dir))


def yearly_sales_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.yearly_sales_growth(star_from_raw(spark, raw_dir))


def daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.daily_sales(star_from_raw(spark, raw_dir))


def top_category_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.top_category_by_month(star_from_raw(spark, raw_dir))


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboard.revenue_reconciliation(star_from_raw(spark, raw_dir))


# --- customers and products -------------------------------------------------


def customer_spend_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.customer_spend_summary(star_from_raw(spark, raw_dir))


def top_customers_by_city(spark: SparkSession, raw_dir: str, n: int = 3) -> DataFrame:
    return customers.top_customers_by_city(star_from_raw(spark, raw_dir), n)


def monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.monthly_active_customers(star_from_raw(spark, raw_dir))


def signup_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.signup_cohorts(star_from_raw(spark, raw_dir))


def inactive_customers_by_city(spark: SparkSession, raw_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return customers.inactive_customers_by_city(dims.customer_recency(raw.customers, raw.order_lines), as_of)


def product_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return products.product_sales_summary(star_from_raw(spark, raw_dir))


def top_products_by_category(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    return products.top_products_by_category(star_from_raw(spark, raw_dir), n)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return retention.cohort_retention(star_from_raw(spark, raw_dir))


def basket_size_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return retention.basket_size_by_month(star_from_raw(spark, raw_dir))


def returns_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return returns.returns_by_category(star_from_raw(spark, raw_dir))


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return baskets.products_bought_together(star_from_raw(spark, raw_dir))


def recommend_products(spark: SparkSession, raw_dir: str, per_customer: int = 5, work_dir: str | None = None) -> DataFrame:
    """Store who bought what and the products' shelves (in a new folder), and recommend from there."""
    target = work_dir or new_work_dir(spark, "recommendations")
    recommendations.purchases(star_from_raw(spark, raw_dir)).write.parquet(f"{target}/purchases")
    bought = spark.read.parquet(f"{target}/purchases")
    recommendations.shelves(bought).write.parquet(f"{target}/shelves")
    return recommendations.recommend_products(bought, spark.read.parquet(f"{target}/shelves"), per_customer)


def price_fact_at_sale_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pricing.price_fact_at_sale_date(star_from_raw(spark, raw_dir), read_table(spark, raw_dir, "price_history"))


def price_effect_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pricing.price_effect_by_category(star_from_raw(spark, raw_dir), read_table(spark, raw_dir, "price_history"))


def sales_by_price_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pricing.sales_by_price_period(star_from_raw(spark, raw_dir), read_table(spark, raw_dir, "price_history"))


def revenue_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bridge.revenue_bridge(star_from_raw(spark, raw_dir))


def revenue_concentration(
    spark: SparkSession, raw_dir: str, limit_a: float = 0.8, limit_b: float = 0.95, work_dir: str | None = None
) -> DataFrame:
    """Store customers and products in parts by revenue (in a new folder), and rank and class them from there."""
    target = f"{work_dir or new_work_dir(spark, 'concentration')}/parts"
    concentration.ranked_parts(star_from_raw(spark, raw_dir)).write.parquet(target)
    return concentration.revenue_concentration(spark.read.parquet(target), limit_a, limit_b)


def build_sales_cube(spark: SparkSession, raw_dir: str, cube_dir: str | None = None) -> DataFrame:
    """Store the dashboard's totals with all subtotals in a new folder, and return what was stored."""
    target = cube_dir or new_work_dir(spark, "cube")
    cube.order_cells(star_from_raw(spark, raw_dir)).write.parquet(f"{target}/order_cells")
    cells = spark.read.parquet(f"{target}/order_cells")
    cube.cell_totals(cells).write.parquet(f"{target}/cell_totals")
    cube.sales_cube(cells, spark.read.parquet(f"{target}/cell_totals")).write.parquet(f"{target}/totals")
    return spark.read.parquet(f"{target}/totals")


def feed_arrival_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed_quality.feed_arrival_lag(read_table(spark, raw_dir, "order_feed"))


# --- approximate and modelled -----------------------------------------------


def approx_monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(star_from_raw(spark, raw_dir))


def approx_daily_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_daily_orders(star_from_raw(spark, raw_dir))


def ticket_quantiles_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.ticket_quantiles_by_category(star_from_raw(spark, raw_dir))


def _after_last_sale(star: Star) -> dt.date:
    """The day after the latest sale, so that a report leaves none out."""
    last = star.sales.agg(F.max("order_date").alias("d")).first()["d"]
    return last + dt.timedelta(days=1) if last else REPORT_DATE


def customer_segments(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    star = star_from_raw(spark, raw_dir)
    return models.customer_segments(star, as_of or _after_last_sale(star))


def customer_segment_migration(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    star = star_from_raw(spark, raw_dir)
    return models.customer_segment_migration(star, as_of or _after_last_sale(star))


def revenue_forecast(spark: SparkSession, raw_dir: str, horizon: int = 3) -> DataFrame:
    return models.revenue_forecast(star_from_raw(spark, raw_dir), horizon)


def category_forecast_accuracy(spark: SparkSession, raw_dir: str, horizon: int = 3) -> DataFrame:
    return models.category_forecast_accuracy(star_from_raw(spark, raw_dir), horizon)


def churn_risk(spark: SparkSession, raw_dir: str, as_of: dt.date | None = None) -> DataFrame:
    star = star_from_raw(spark, raw_dir)
    return models.churn_risk(star, as_of or _after_last_sale(star))


# --- landed CSV files ---------------------------------------------------------


# Each job loads into a fresh bronze folder unless one is given, and returns what is stored there.


def _landed(spark: SparkSession, raw_dir: str, bronze_dir: str | None, *tables: str) -> str:
    target = bronze_dir or new_work_dir(spark, "bronze")
    landed_loads.load_landed_files(read_table(spark, raw_dir, "landing_lines"), target, tables or tuple(landing.HEADERS))
    return target


def ingest_order_csv(spark: SparkSession, raw_dir: str, bronze_dir: str | None = None) -> DataFrame:
    return landed_loads.landed_rows(spark, _landed(spark, raw_dir, bronze_dir, "orders"), "orders")


def ingest_product_csv(spark: SparkSession, raw_dir: str, bronze_dir: str | None = None) -> DataFrame:
    return landed_loads.landed_rows(spark, _landed(spark, raw_dir, bronze_dir, "products"), "products")


def ingest_customer_csv(spark: SparkSession, raw_dir: str, bronze_dir: str | None = None) -> DataFrame:
    return landed_loads.landed_rows(spark, _landed(spark, raw_dir, bronze_dir, "customers"), "customers")


def landing_rejects(spark: SparkSession, raw_dir: str, bronze_dir: str | None = None) -> DataFrame:
    return landed_loads.quarantined_lines(spark, _landed(spark, raw_dir, bronze_dir))


def load_landed_files(spark: SparkSession, raw_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """Load every landed file into bronze once, with an account of each file's lines."""
    return landed_loads.load_landed_files(read_table(spark, raw_dir, "landing_lines"), bronze_dir or new_work_dir(spark, "bronze"))


# --- order stream -------------------------------------------------------------
# Each job applies the feed in a fresh folder under the cluster's checkpoint
# folder (or resumes ``work_dir``) and reads its result.


def incremental_fact_load(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    return feed.appended_fact(feed.run_from_raw(spark, raw_dir, work_dir))


def skipped_feed_rows(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    return feed.skipped_rows(feed.run_from_raw(spark, raw_dir, work_dir))


def unmatched_feed_rows(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    return feed.unmatched_rows(feed.run_from_raw(spark, raw_dir, work_dir))


def customer_recency_merge(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    return feed.merged_customers(feed.run_from_raw(spark, raw_dir, work_dir), read_raw(spark, raw_dir))


def live_monthly_sales(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    return feed.live_monthly(feed.run_from_raw(spark, raw_dir, work_dir), read_raw(spark, raw_dir))


def live_sales_kpis(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    return feed.live_kpis(feed.run_from_raw(spark, raw_dir, work_dir), read_raw(spark, raw_dir))


def live_inactive_customers(
    spark: SparkSession, raw_dir: str, as_of: dt.date = STREAM_REPORT_DATE, work_dir: str | None = None
) -> DataFrame:
    merged = customer_recency_merge(spark, raw_dir, work_dir)
    return reports.inactive_customers(merged, as_of)


def late_row_restatements(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    return feed.late_row_restatements(feed.run_from_raw(spark, raw_dir, work_dir), read_raw(spark, raw_dir))


def update_gold_from_feed(spark: SparkSession, raw_dir: str, gold_dir: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Apply the order stream to the stored star (built first if ``gold_dir`` holds none)."""
    target = gold_dir or new_work_dir(spark, "gold")
    return gold.update_from_feed(spark, read_raw(spark, raw_dir), f"{raw_dir.rstrip('/')}/order_feed.parquet", target, as_of)


# --- loads --------------------------------------------------------------------


def load_bronze(spark: SparkSession, raw_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """Write the bronze tables (into a fresh folder under the checkpoint folder by default)."""
    target = bronze_dir or new_work_dir(spark, "bronze")
    return bronze.load_bronze(spark, read_raw(spark, raw_dir), target)


def refresh_gold(spark: SparkSession, raw_dir: str, gold_dir: str | None = None, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Reload the gold star (into a fresh folder under the checkpoint folder by default)."""
    target = gold_dir or new_work_dir(spark, "gold")
    return gold.refresh_gold(spark, read_raw(spark, raw_dir), target, as_of)


def refresh_gold_with_landed_files(
    spark: SparkSession, raw_dir: str, gold_dir: str | None = None, bronze_dir: str | None = None, as_of: dt.date = REPORT_DATE
) -> DataFrame:
    """Reload the gold star from the raw tables and all landed files together; the stored fact."""
    loaded = _landed(spark, raw_dir, bronze_dir)
    rows = {table: landed_loads.landed_rows(spark, loaded, table) for table in landing.HEADERS}
    target = gold_dir or new_work_dir(spark, "gold")
    gold.refresh_gold(spark, landed_loads.with_landed_rows(read_raw(spark, raw_dir), rows), target, as_of)
    return gold.read_star(spark, target).fact


def standardize_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return labels.standardize_labels(dims.unique_customers(raw.customers), raw.products)


def build_silver_sales(spark: SparkSession, raw_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Store sales without repeats and with standard spellings in a new folder, and return what was stored."""
    target = f"{silver_dir or new_work_dir(spark, 'silver')}/sales"
    cleaned = labels.cleaned_sales(star_from_raw(spark, raw_dir).sales, standardize_labels(spark, raw_dir))
    cleaned.write.parquet(target)
    return spark.read.parquet(target)


def orders_by_period(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the bitmaps of each month's orders in a new folder, and count months, quarters and years from them."""
    target = f"{work_dir or new_work_dir(spark, 'order_counts')}/months"
    raw = read_raw(spark, raw_dir)
    order_counts.order_bitmaps(build_star(raw), raw.order_lines).write.parquet(target)
    return order_counts.orders_by_period(spark.read.parquet(target))
