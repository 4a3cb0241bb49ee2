"""Orders and customers count once in every subtotal of the cube, however the work is dealt over tasks."""

from __future__ import annotations

from decimal import Decimal

from starsales.plans import cube
from starsales.plans.star import star_from_raw

SCHEMA = "order_id long, customer_id long, year_month string, year long, quarter long, category string, city string, revenue decimal(28,2), quantity long"


def test_an_order_in_several_cells_counts_once_in_each_subtotal(spark, monkeypatch):
    # Made up for the test: order 1 spans two months and categories, one of them null; customer 7 has both orders.
    rows = [
        (1, 7, "2025-03", 2025, 1, "a", "x", Decimal(10), 1),
        (1, 7, "2025-04", 2025, 2, None, "x", Decimal(20), 2),
        (2, 7, "2025-04", 2025, 2, "a", "x", Decimal(30), 3),
    ]
    cells = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(cube, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(cube, "BUSY_ROWS", 1)
    found = cube.sales_cube(cells, cube.cell_totals(cells)).collect()
    totals = {(r.period, r.all_categories, r.category, r.all_cities): (r.total_revenue, r.total_orders, r.total_customers) for r in found}
    assert len(found) == len(totals)
    assert totals["all", True, None, True] == (60, 2, 1)
    assert totals["all", False, "a", True] == (40, 2, 1)
    assert totals["all", False, None, False] == (20, 1, 1)
    assert totals["2025-Q2", True, None, True] == (50, 2, 1)
    assert totals["2025-03", True, None, False] == (10, 1, 1)


def test_sales_of_one_order_in_one_cell_add_up_and_count_once(spark, monkeypatch):
    # Made up for the test: order 1 has the same row twice and one without a price, all in one cell.
    cell = ("2025-03", 2025, 1, None, None)
    rows = [(1, 7, *cell, Decimal(10), 1), (1, 7, *cell, Decimal(10), 1), (1, 7, *cell, None, 3), (2, 8, *cell, Decimal(5), None)]
    cells = spark.createDataFrame(rows, SCHEMA)
    for busy_rows in (1, 100):
        monkeypatch.setattr(cube, "BUSY_ROWS", busy_rows)
        found = cube.sales_cube(cells, cube.cell_totals(cells)).collect()
        assert len(found) == 16
        assert {(r.total_revenue, r.total_quantity, r.total_orders, r.total_customers, r.avg_ticket) for r in found} == {(25, 5, 2, 2, Decimal("12.50"))}


def _nodes(df, name: str) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count(name)


def test_sales_are_stored_as_joined_and_move_once_for_orders_and_once_for_customers(spark, sf001):
    star = star_from_raw(spark, sf001)
    stored = cube.order_cells(star)
    assert _nodes(stored, "Aggregate") == _nodes(star.sales.select("order_id", "category", "city"), "Aggregate")
    cells = spark.createDataFrame([(1, 7, "2025-03", 2025, 1, "a", "x", Decimal(10), 1)], SCHEMA)
    assert _nodes(cube.sales_cube(cells, cube.cell_totals(cells)), "RepartitionByExpression") == 2
