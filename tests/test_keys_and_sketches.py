"""Dense keys, approximate aggregates and the behavioural models."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starsales.operators import keys
from starsales.plans import approx, customers, dashboard
from starsales.plans.star import Star, star_from_raw


@pytest.fixture(scope="module")
def star(spark, sf001) -> Star:
    return star_from_raw(spark, sf001)


def test_dense_keys_equal_global_rank_whatever_the_ranges(spark, monkeypatch):
    # Skewed made-up ids: a dense low block, a sparse high tail and negatives.
    ids = spark.range(0, 20_000).select(
        F.when(F.col("id") % 7 == 0, F.col("id") * 1_000_003).when(F.col("id") % 11 == 0, -F.col("id")).otherwise(F.col("id")).alias("k")
    ).distinct()
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 1_500)
    want = ids.select("k", F.row_number().over(Window.orderBy("k")).cast("bigint").alias("key"))
    for parts in (1, 7):
        got = keys.with_dense_key(ids.repartition(parts), "k", "key").select("k", "key")
        assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("ranges", [2, 3, 350, 5000])
def test_no_key_range_exceeds_twice_the_mean(spark, monkeypatch, ranges):
    rows = 100_000
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", rows // ranges)
    cuts = keys.cut_points([(spark.range(rows), "id")])[0]
    bounds = [-1, *map(int, cuts), rows - 1]
    assert len(cuts) >= ranges - 1
    assert max(b - a for a, b in zip(bounds, bounds[1:])) <= 2 * rows / ranges


def test_a_task_numbers_one_range_of_ids(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_RANGE", 1_000)
    keyed = keys.with_dense_key(spark.range(40_000).withColumnRenamed("id", "k"), "k", "key")
    tasks = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 40_000
    assert max(tasks) <= 2_000


def test_repeated_id_fails_the_key_build(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "k long")
    with pytest.raises(Exception):
        keys.with_dense_key(df, "k", "key", fail_on_repeat="repeated").collect()


def test_distinct_count_sketches_stay_within_five_percent(star):
    exact_m = {r.year_month: r.active_customers for r in customers.monthly_active_customers(star).collect()}
    approx_m = {r.year_month: r.approx_customers for r in approx.approx_monthly_active_customers(star).collect()}
    assert set(exact_m) == set(approx_m)
    assert all(abs(approx_m[k] - v) <= 0.05 * v for k, v in exact_m.items())
    exact_d = {r.order_date: r.total_orders for r in dashboard.daily_sales(star).collect()}
    approx_d = {r.order_date: r.approx_orders for r in approx.approx_daily_orders(star).collect()}
    assert set(exact_d) == set(approx_d)
    assert all(abs(approx_d[k] - v) <= 0.05 * v for k, v in exact_d.items())


def test_ticket_quantiles_land_within_one_percent_of_rank(star):
    tickets = (
        star.sales.groupBy("category", "order_id").agg(F.sum("total_revenue").alias("t")).where("t IS NOT NULL").toPandas()
    )
    got = approx.ticket_quantiles_by_category(star).toPandas()
    for _, row in got.iterrows():
        group = tickets[tickets["category"].isna()] if row["category"] is None else tickets[tickets["category"] == row["category"]]
        values = sorted(float(v) for v in group["t"])
        n = len(values)
        assert row["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert positions and any(abs(p - q * n) <= slack + 1 for p in positions)


def test_filtered_star_feeds_every_report(spark, star):
    from starsales.plans import reports
    from starsales.plans.star import register_views

    sliced = dashboard.filter_star(star, start=dt.date(2025, 1, 1), end=dt.date(2025, 6, 30), cities=None, categories=None)
    months = [r.year_month for r in reports.monthly_sales(sliced).collect()]
    assert months == [f"2025-0{m}" for m in range(1, 7)]
    kpi = dashboard.kpis(sliced.sales).first()
    assert kpi.total_revenue == sum(r.total_revenue for r in reports.monthly_sales(sliced).collect())
    register_views(star)
    assert spark.sql("SELECT count(*) AS n FROM fact_sales").first().n == star.fact.count()
