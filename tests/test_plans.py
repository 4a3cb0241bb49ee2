"""Plan shape: no Python in any report, and date filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import dataclasses
import io

import pytest

from starsales import jobs
from starsales.plans import customers, dashboard, growth, order_counts, reports
from starsales.plans.star import build_star
from starsales.sources import gold
from starsales.sources.raw import read_raw
from tests.test_against_sql import CASES


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Spark composes no accents, so distinct labels are composed in Python.
JVM_JOBS = [job for job, _ in CASES if job is not jobs.standardize_labels]


@pytest.mark.parametrize("job", JVM_JOBS, ids=[job.__name__ for job in JVM_JOBS])
def test_no_python_in_report_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert marker not in plan


def test_ids_of_a_month_meet_before_they_become_bitmaps(spark, sf001, monkeypatch):
    monkeypatch.setattr(order_counts, "ROWS_PER_TASK", 1_000)
    raw = read_raw(spark, sf001)
    plan = order_counts.order_bitmaps(build_star(raw), raw.order_lines)._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.partition("Exchange hashpartitioning(")
    assert "partial_bitmap_construct_agg" in above and "bitmap_construct_agg" not in below
    assert int(below.split("),")[0].split(", ")[-1].rstrip(")")) == -(-raw.order_lines.count() // 1_000)


def test_dashboard_date_slice_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.filter_sales(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "order_lines" in block]
    assert scans and all("GreaterThanOrEqual(order_date" in s and "LessThanOrEqual(order_date" in s for s in scans)
    assert all("ReadSchema: struct<order_id:bigint,customer_id:bigint,product_id:bigint,quantity:bigint,order_date:date>" in s for s in scans)


def test_growth_window_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.product_monthly_growth(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "order_lines" in block]
    assert any("GreaterThanOrEqual(order_date" in s for s in scans)


def test_date_filters_reach_the_scan_of_a_stored_fact(spark, sf001, tmp_path):
    jobs.refresh_gold(spark, sf001, gold_dir=str(tmp_path)).collect()
    stored = gold.read_star(spark, str(tmp_path))
    sliced = dashboard.filter_sales(stored, start="2025-01-01", end="2025-06-30")
    for rows in (sliced, growth.sales_in_window(stored)):
        scans = [block for block in _plan(rows).split("\n\n") if "Scan parquet" in block and "fact_sales" in block]
        assert scans and all("GreaterThanOrEqual(date_key" in s and "LessThanOrEqual(date_key" in s for s in scans)


@pytest.mark.parametrize("job", ["category_profile", "city_revenue_share", "category_city_revenue", "revenue_reconciliation"])
def test_reports_with_totals_read_the_sales_once(spark, sf001, job):
    plan = _plan(getattr(jobs, job)(spark, sf001))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "order_lines" in block]
    assert len(scans) == 1


# Sizes at which the sample's most active customer stands out as one with a tenth of a large table does.
SMALL_CLUSTER = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "60k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "4m",
}


@pytest.mark.parametrize("report", [reports.top_customers, customers.customer_spend_summary], ids=["top", "summary"])
def test_a_hot_customer_is_split_in_reports_by_customer(spark, sf001, tmp_path, report):
    raw = read_raw(spark, sf001)
    raw.order_lines.repartition(12).write.parquet(f"{tmp_path}/orders")
    before = {key: spark.conf.get(key) for key in SMALL_CLUSTER}
    try:
        for key, value in SMALL_CLUSTER.items():
            spark.conf.set(key, value)
        result = report(build_star(dataclasses.replace(raw, order_lines=spark.read.parquet(f"{tmp_path}/orders"))))
        result.collect()
        assert "skew=true" in _plan(result)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
