"""Golden values on a tiny hand-written star.

The rows are made up for the test: namesakes, a customer without orders, an
unsold product, a null price, a null category and city, zero quantities, an
unknown product and customer, a null order date, a tie for a growth winner
and orders exactly on the inactivity cutoff and on the growth window's edges.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from starsales.plans import dashboard, growth, reports
from starsales.plans.star import build_star
from starsales.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS
from starsales.sources.raw import Raw

d = dt.date.fromisoformat
AS_OF = d("2025-08-31")

CUSTOMER_ROWS = [
    (10, "Ana", "ana@example.com", "São Paulo", d("2024-01-10")),
    (20, "Bia", "bia@example.com", "São Paulo", d("2024-02-29")),
    (30, "Ana", "ana2@example.com", "Curitiba", d("2025-06-01")),
    (40, "Davi", None, None, d("2024-03-01")),
    (50, "Eva", "eva@example.com", "Outra", d("2024-04-01")),
    (60, "Gil", "gil@example.com", "Curitiba", d("2024-05-01")),
]
PRODUCT_ROWS = [
    (5, "Produto 5", "Eletrônicos", D("1000.00")),
    (7, "Produto 7", "Casa", D("100.01")),
    (8, "Produto 8", "Alimentos", None),
    (9, "Produto 9", None, D("10.00")),
    (11, "Produto 11", "Roupas", D("50.00")),
    (14, "Produto 14", "Esportes", D("80.00")),
]
ORDER_ROWS = [
    (1, 10, 5, 9, d("2024-12-31")),
    (2, 10, 5, 2, d("2025-01-01")),
    (2, 10, 7, 1, d("2025-01-01")),
    (3, 20, 5, 5, d("2025-02-10")),
    (4, 20, 7, 4, d("2025-02-11")),
    (5, 30, 7, 9, d("2025-05-30")),
    (6, 40, 9, 0, d("2025-03-05")),
    (7, 40, 9, 6, d("2025-04-05")),
    (8, 40, 8, 3, d("2025-05-31")),
    (9, 10, 5, 3, d("2025-06-15")),
    (10, 10, 5, 5, d("2025-07-31")),
    (11, 20, 5, 20, d("2025-08-31")),
    (12, 30, 11, 0, d("2025-03-01")),
    (13, 60, 999, 1, d("2025-08-01")),
    (14, 99, 5, 1, d("2025-03-03")),
    (15, 10, 5, 1, None),
]


@pytest.fixture(scope="module")
def star(spark):
    raw = Raw(
        spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        spark.createDataFrame(PRODUCT_ROWS, PRODUCTS),
        spark.createDataFrame(ORDER_ROWS, ORDER_LINES),
    )
    return build_star(raw, AS_OF)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_calendar_and_fact_totals(star):
    days = star.dim_date.agg({"full_date": "min"}).first()[0], star.dim_date.agg({"full_date": "max"}).first()[0]
    assert star.dim_date.count() == 2436 and days == (d("2023-12-31"), d("2030-08-31"))
    assert _rows(dashboard.sales_kpis(star)) == [(D("45460.14"), 12, 67, D("3788.35"))]
    assert star.fact.count() == 13


def test_questions(star):
    assert _rows(reports.top_customers(star)) == [
        (20, "Bia", D("25400.04"), 3, D("8466.68")),
        (10, "Ana", D("19100.01"), 4, D("4775.00")),
        (30, "Ana", D("900.09"), 2, D("450.05")),
        (40, "Davi", D("60.00"), 3, D("20.00")),
    ]
    assert _rows(reports.sales_by_category(star)) == [
        ("Eletrônicos", D("44000.00"), 44, D("1000.00")),
        ("Casa", D("1400.14"), 14, D("100.01")),
        (None, D("60.00"), 6, D("10.00")),
        ("Roupas", D("0.00"), 0, None),
        ("Alimentos", None, 3, None),
    ]
    assert _rows(reports.avg_ticket_by_city(star)) == [
        ("São Paulo", D("44500.05"), 7, D("6357.15")),
        ("Curitiba", D("900.09"), 2, D("450.05")),
        (None, D("60.00"), 3, D("20.00")),
    ]
    revenue = [r.total_revenue for r in reports.monthly_sales(star).collect()]
    assert revenue == [D(x) for x in ("9000.00", "2100.01", "5400.04", "0.00", "60.00", "900.09", "3000.00", "5000.00", "20000.00")]
    inactive = [(r.customer_id, r.last_order_date) for r in reports.inactive_customers(star.dim_customer, AS_OF).collect()]
    assert inactive == [(30, d("2025-05-30")), (50, None)]


def test_growth(star):
    assert _rows(growth.growth_window(star)) == [(d("2025-01-01"), d("2025-07-31"))]
    assert _rows(growth.top_growth_products(star)) == [
        (5, "Produto 5", "2025-06", "2025-07", 3, 5, 2, 0.6667, 1),
        (7, "Produto 7", "2025-02", "2025-05", 4, 9, 5, 1.25, 1),
        (9, "Produto 9", "2025-03", "2025-04", 0, 6, 6, None, 1),
        (5, "Produto 5", "2025-01", "2025-02", 2, 5, 3, 1.5, 1),
    ]
