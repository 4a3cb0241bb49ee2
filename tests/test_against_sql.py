"""Each report equals its independent DuckDB statement over the same raw tables."""

from __future__ import annotations

import pytest

from starsales import jobs
from starsales.operators import fact, quality
from starsales.plans import baskets, bridge, concentration, cube, customers, dashboard, feed_quality, growth, labels, order_counts, pricing, products, reports, retention, returns, star
from tests.helpers import assert_same

CASES = [
    (jobs.build_dim_date, star.DIM_DATE_SQL),
    (jobs.build_dim_product, star.DIM_PRODUCT_SQL),
    (jobs.build_dim_customer, star.DIM_CUSTOMER_SQL),
    (jobs.build_fact_sales, star.FACT_SALES_SQL),
    (jobs.unmatched_order_lines, fact.UNMATCHED_ORDER_LINES_SQL),
    (jobs.bronze_quality_report, quality.BRONZE_QUALITY_REPORT_SQL),
    (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    (jobs.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    (jobs.avg_ticket_by_city, reports.AVG_TICKET_BY_CITY_SQL),
    (jobs.monthly_sales, reports.MONTHLY_SALES_SQL),
    (jobs.inactive_customers, reports.INACTIVE_CUSTOMERS_SQL),
    (jobs.growth_window, growth.GROWTH_WINDOW_SQL),
    (jobs.product_monthly_growth, growth.PRODUCT_MONTHLY_GROWTH_SQL),
    (jobs.category_monthly_growth, growth.CATEGORY_MONTHLY_GROWTH_SQL),
    (jobs.top_growth_products, growth.TOP_GROWTH_PRODUCTS_SQL),
    (jobs.top_growth_by_pct, growth.TOP_GROWTH_BY_PCT_SQL),
    (jobs.growth_vs_category, growth.GROWTH_VS_CATEGORY_SQL),
    (jobs.sales_kpis, dashboard.SALES_KPIS_SQL),
    (jobs.filtered_sales_kpis, dashboard.FILTERED_SALES_KPIS_SQL),
    (jobs.filter_sales, dashboard.FILTER_SALES_SQL),
    (jobs.category_profile, dashboard.CATEGORY_PROFILE_SQL),
    (jobs.city_revenue_share, dashboard.CITY_REVENUE_SHARE_SQL),
    (jobs.monthly_category_sales, dashboard.MONTHLY_CATEGORY_SALES_SQL),
    (jobs.monthly_city_sales, dashboard.MONTHLY_CITY_SALES_SQL),
    (jobs.category_city_revenue, dashboard.CATEGORY_CITY_REVENUE_SQL),
    (jobs.sales_by_weekday, dashboard.SALES_BY_WEEKDAY_SQL),
    (jobs.quarterly_sales, dashboard.QUARTERLY_SALES_SQL),
    (jobs.yearly_sales_growth, dashboard.YEARLY_SALES_GROWTH_SQL),
    (jobs.daily_sales, dashboard.DAILY_SALES_SQL),
    (jobs.top_category_by_month, dashboard.TOP_CATEGORY_BY_MONTH_SQL),
    (jobs.revenue_reconciliation, dashboard.REVENUE_RECONCILIATION_SQL),
    (jobs.customer_spend_summary, customers.CUSTOMER_SPEND_SUMMARY_SQL),
    (jobs.top_customers_by_city, customers.TOP_CUSTOMERS_BY_CITY_SQL),
    (jobs.monthly_active_customers, customers.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (jobs.signup_cohorts, customers.SIGNUP_COHORTS_SQL),
    (jobs.inactive_customers_by_city, customers.INACTIVE_CUSTOMERS_BY_CITY_SQL),
    (jobs.product_sales_summary, products.PRODUCT_SALES_SUMMARY_SQL),
    (jobs.top_products_by_category, products.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (jobs.cohort_retention, retention.COHORT_RETENTION_SQL),
    (jobs.basket_size_by_month, retention.BASKET_SIZE_BY_MONTH_SQL),
    (jobs.feed_arrival_lag, feed_quality.FEED_ARRIVAL_LAG_SQL),
    (jobs.returns_by_category, returns.RETURNS_BY_CATEGORY_SQL),
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.price_fact_at_sale_date, pricing.PRICE_FACT_AT_SALE_DATE_SQL),
    (jobs.price_effect_by_category, pricing.PRICE_EFFECT_BY_CATEGORY_SQL),
    (jobs.sales_by_price_period, pricing.SALES_BY_PRICE_PERIOD_SQL),
    (jobs.revenue_bridge, bridge.REVENUE_BRIDGE_SQL),
    (jobs.revenue_concentration, concentration.REVENUE_CONCENTRATION_SQL),
    (jobs.build_sales_cube, cube.SALES_CUBE_SQL),
    (jobs.orders_by_period, order_counts.ORDERS_BY_PERIOD_SQL),
    (jobs.standardize_labels, labels.STANDARDIZE_LABELS_SQL),
    (jobs.build_silver_sales, labels.CLEANED_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)
