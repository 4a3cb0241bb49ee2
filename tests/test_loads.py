"""Bronze and gold loads: exact round trips, repeatability and refusals before writing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starsales.plans import reports
from starsales.plans.star import build_star
from starsales.schemas import FACT_COLUMNS
from starsales.sources import bronze, gold
from starsales.sources.raw import Raw, read_raw


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_gold_writes_the_built_star_and_repeats_exactly(spark, sf001):
    raw = read_raw(spark, sf001)
    target = tempfile.mkdtemp(prefix="gold-")
    counts = dict((r.table_name, r.row_count) for r in gold.refresh_gold(spark, raw, target, dt.date(2026, 1, 1)).collect())
    built = build_star(raw, dt.date(2026, 1, 1))
    stored = gold.read_star(spark, target)
    for name in ("dim_product", "dim_customer", "fact"):
        assert _rows(getattr(stored, name)) == _rows(getattr(built, name))
    assert counts["fact_sales"] == built.fact.count()
    again = dict((r.table_name, r.row_count) for r in gold.refresh_gold(spark, raw, target, dt.date(2026, 1, 1)).collect())
    assert again == counts
    stored = gold.read_star(spark, target)
    assert _rows(reports.top_customers(stored)) == _rows(reports.top_customers(built))
    assert _rows(reports.monthly_sales(stored)) == _rows(reports.monthly_sales(built))
    keys = stored.fact.join(stored.dim_customer, "customer_key", "left_anti").count()
    assert keys == 0


def test_refresh_gold_refuses_a_repeated_product_before_writing(spark, sf001):
    raw = read_raw(spark, sf001)
    target = tempfile.mkdtemp(prefix="gold-")
    gold.refresh_gold(spark, raw, target, dt.date(2026, 1, 1))
    before = _rows(gold.read_star(spark, target).dim_product)
    doubled = Raw(raw.customers, raw.products.unionByName(raw.products.limit(1)), raw.order_lines)
    with pytest.raises(Exception):
        gold.refresh_gold(spark, doubled, target, dt.date(2026, 1, 1))
    assert _rows(gold.read_star(spark, target).dim_product) == before


def test_a_load_that_breaks_at_the_fact_leaves_the_old_star_whole(spark, odd, monkeypatch):
    raw = read_raw(spark, odd)
    target = tempfile.mkdtemp(prefix="gold-")
    gold.refresh_gold(spark, raw, target, dt.date(2026, 1, 1))
    before = _rows(gold.read_star(spark, target).fact)

    def broken(sales):
        return sales.select(*FACT_COLUMNS).where(F.raise_error(F.lit("broken for the test")).isNull())

    monkeypatch.setattr(gold.fact, "fact_rows", broken)
    fewer = Raw(raw.customers.where("customer_id > 100"), raw.products, raw.order_lines)
    with pytest.raises(Exception, match="broken for the test"):
        gold.refresh_gold(spark, fewer, target, dt.date(2026, 1, 1))
    stored = gold.read_star(spark, target)
    assert _rows(stored.fact) == before
    assert stored.fact.join(stored.dim_customer, "customer_key", "left_anti").count() == 0


def test_load_bronze_round_trip_and_refusals(spark, odd):
    raw = read_raw(spark, odd)
    target = tempfile.mkdtemp(prefix="bronze-") + "/b"
    counts = dict((r.table_name, r.row_count) for r in bronze.load_bronze(spark, raw, target).collect())
    assert counts == {"customers": raw.customers.count(), "products": raw.products.count(), "orders": raw.order_lines.count()}
    assert _rows(spark.read.parquet(f"{target}/orders")) == _rows(raw.order_lines)
    with pytest.raises(FileExistsError):
        bronze.load_bronze(spark, raw, target)
    # A customer row with a null id, made up for the test.
    bad = raw.customers.unionByName(spark.createDataFrame([(None, "x", None, None, None)], raw.customers.schema))
    other = tempfile.mkdtemp(prefix="bronze-") + "/b"
    with pytest.raises(ValueError):
        bronze.load_bronze(spark, Raw(bad, raw.products, raw.order_lines), other)
    assert not bronze.table_exists(spark, f"{other}/customers")


def test_reports_fail_on_repeated_ids_even_without_keys(spark, sf001):
    from starsales.plans.star import build_star

    raw = read_raw(spark, sf001)
    doubled = Raw(raw.customers, raw.products.unionByName(raw.products.limit(1)), raw.order_lines)
    with pytest.raises(Exception):
        reports.top_customers(build_star(doubled)).collect()
    # A second, different row for an existing customer id, made up for the test.
    first = raw.customers.limit(1).withColumn("name", raw.customers["name"].substr(1, 1))
    conflicting = Raw(raw.customers.unionByName(first), raw.products, raw.order_lines)
    with pytest.raises(Exception):
        reports.sales_by_category(build_star(conflicting)).collect()


def test_the_calendar_of_a_load_takes_order_dates_read_once(spark, data_root, tmp_path, monkeypatch):
    raw, day = read_raw(spark, str(data_root / "sf0.001")), dt.date(2026, 1, 1)
    want = _rows(build_star(raw, day).dim_date)
    dim_date, given = gold.dims.dim_date, []
    monkeypatch.setattr(gold.dims, "dim_date", lambda dates, as_of: given.append(dates) or dim_date(dates, as_of))
    gold.refresh_gold(spark, raw, str(tmp_path / "dated"), day)
    assert "FileScan" not in given[0]._jdf.queryExecution().executedPlan().toString()
    assert _rows(gold.stored_tables(spark, str(tmp_path / "dated"))["dim_date"]) == want
    undated = Raw(raw.customers, raw.products, raw.order_lines.withColumn("order_date", F.lit(None).cast("date")))
    gold.refresh_gold(spark, undated, str(tmp_path / "undated"), day)
    assert [r.full_date for r in gold.stored_tables(spark, str(tmp_path / "undated"))["dim_date"].collect()] == [day]
