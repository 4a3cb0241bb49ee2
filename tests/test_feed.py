"""The order-feed stream against a plain pandas reading of its rules, under any batching."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsales.operators import dims
from starsales.plans import reports
from starsales.plans.star import build_star
from starsales.sources import gold
from starsales.sources.raw import read_raw, read_table
from starsales.streaming import feed
from tests.helpers import assert_same


def _frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _expected_reasons(feed_rows: pd.DataFrame, bulk_ids: set) -> pd.Series:
    first = feed_rows.groupby("order_id")["arrived_at"].transform("min")
    cols = list(feed_rows.columns)
    copy_no = feed_rows.fillna({"customer_id": -1, "product_id": -1, "quantity": -(10**12)}).groupby(
        cols, dropna=False
    ).cumcount()
    reason = pd.Series([None] * len(feed_rows), index=feed_rows.index, dtype=object)
    reason[copy_no > 0] = "duplicate_row"
    reason[feed_rows["arrived_at"] > first] = "later_delivery"
    reason[feed_rows["order_id"].isin(bulk_ids)] = "already_loaded"
    return reason


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def one_batch(spark, small):
    return feed.run_from_raw(spark, small, tempfile.mkdtemp(prefix="feed-one-"))


def test_skipped_and_kept_match_plain_rules(spark, small, one_batch):
    rows = _frame(read_table(spark, small, "order_feed"))
    bulk = set(_frame(read_table(spark, small, "order_lines"))["order_id"])
    want = _expected_reasons(rows, bulk).value_counts(dropna=False).to_dict()
    got = _frame(feed.skipped_rows(one_batch))["reason"].value_counts().to_dict()
    kept = one_batch.current("judged").where("reason is null").count()
    assert got == {k: v for k, v in want.items() if k is not None and not pd.isna(k)}
    assert kept + sum(got.values()) == len(rows)
    assert feed.appended_fact(one_batch).count() + feed.unmatched_rows(one_batch).count() == kept


def test_recency_merge_takes_every_feed_row(spark, small, one_batch):
    merged = _frame(feed.merged_customers(one_batch, read_raw(spark, small))).set_index("customer_id")["last_order_date"]
    rows = _frame(read_table(spark, small, "order_feed"))
    bulk = _frame(read_table(spark, small, "order_lines"))
    both = pd.concat([rows[["customer_id", "order_date"]], bulk[["customer_id", "order_date"]]]).dropna()
    latest = both.groupby("customer_id")["order_date"].max()
    for cid, value in merged.items():
        assert (pd.isna(value) and cid not in latest.index) or latest.get(cid) == value


def _split_feed(spark, small, folder: str, parts: int, reverse: bool) -> None:
    rows = read_table(spark, small, "order_feed").orderBy("arrived_at", "order_id", "product_id").collect()
    schema = read_table(spark, small, "order_feed").schema
    size = len(rows) // parts + 1
    chunks = [rows[i : i + size] for i in range(0, len(rows), size)]
    if reverse:
        chunks = chunks[::-1]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _results(state, raw):
    def key(df):
        return sorted(tuple(r) for r in df.collect())

    return (
        key(feed.skipped_rows(state)),
        key(feed.unmatched_rows(state)),
        key(feed.appended_fact(state)),
        key(feed.merged_customers(state, raw)),
        key(feed.live_monthly(state, raw)),
        key(feed.live_kpis(state, raw)),
        key(feed.late_row_restatements(state, raw)),
    )


@pytest.mark.parametrize("reverse", [False, True])
def test_batching_order_and_restart_do_not_change_results(spark, small, one_batch, reverse):
    src = tempfile.mkdtemp(prefix="feed-src-")
    _split_feed(spark, small, src, parts=4, reverse=reverse)
    raw = read_raw(spark, small)
    work = tempfile.mkdtemp(prefix="feed-many-")
    # Stop after two files, then resume with the same folder and checkpoint.
    first = feed.run_feed(spark, raw, f"{src}/part00[01]", work, files_per_batch=1)
    assert first.current("judged").count() > 0
    again = feed.run_feed(spark, raw, f"{src}/part*", work, files_per_batch=1)
    assert _results(again, raw) == _results(one_batch, raw)


def test_split_deliveries_and_a_late_earlier_delivery(spark, small):
    raw = read_raw(spark, small)
    cust = raw.customers.orderBy("customer_id").first().customer_id
    prod = raw.products.orderBy("product_id").first().product_id
    t1, t2, t5, t6 = (dt.datetime(2026, 1, d, 12) for d in (1, 2, 5, 6))
    day = dt.date(2025, 12, 30)
    # Deliveries made up for the test: order 900000001's first delivery (t2) is split over
    # two files with copies in each, and an earlier delivery (t1) lands last.
    files = [
        [(900000001, cust, prod, 1, day, t2), (900000001, cust, prod, 1, day, t2), (900000002, cust, prod, 3, day, t5)],
        [(900000001, cust, prod, 1, day, t2), (900000001, cust, prod, 2, day, t2), (900000002, cust, prod, 3, day, t5),
         (900000002, cust, prod, 3, day, t6)],
        [(900000001, cust, prod, 1, day, t1)],
    ]
    schema = read_table(spark, small, "order_feed").schema
    src = tempfile.mkdtemp(prefix="feed-made-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/part{i:03d}")
    state = feed.run_feed(spark, raw, f"{src}/part*", tempfile.mkdtemp(prefix="feed-made-"), files_per_batch=1)
    reasons = sorted((r.order_id, r.arrived_at.day, r.reason) for r in feed.skipped_rows(state).collect())
    assert reasons == [
        (900000001, 2, "later_delivery"),
        (900000001, 2, "later_delivery"),
        (900000001, 2, "later_delivery"),
        (900000001, 2, "later_delivery"),
        (900000002, 5, "duplicate_row"),
        (900000002, 6, "later_delivery"),
    ]
    assert sorted((r.order_id, r.quantity_sold) for r in feed.appended_fact(state).collect()) == [
        (900000001, 1),
        (900000002, 3),
    ]
    bulk_orders = raw.order_lines.join(state.customers, "customer_id").join(raw.products, "product_id").where("order_date IS NOT NULL").select("order_id").distinct().count()
    assert feed.live_kpis(state, raw).first().total_orders == bulk_orders + 2


@pytest.fixture()
def narrow_ranges(monkeypatch):
    """Ranges of a few orders, so that batches touch some of many."""
    monkeypatch.setattr(feed, "ORDERS_A_RANGE", 300)


def _stored(spark, folder):
    return {name: sorted(map(repr, t.collect())) for name, t in gold.stored_tables(spark, folder).items()}


def test_stored_star_takes_each_feed_row_once_through_stops_and_reruns(spark, small, tmp_path, one_batch, narrow_ranges, monkeypatch):
    raw, day = read_raw(spark, small), dt.date(2026, 1, 1)
    src, target = str(tmp_path / "src"), str(tmp_path / "gold")
    _split_feed(spark, small, src, parts=4, reverse=True)
    gold.refresh_gold(spark, raw, target, day)
    bulk = {name: t.count() for name, t in gold.stored_tables(spark, target).items()}

    # The third batch stops after most of its tables are written.
    totals, calls = feed._totals, []

    def stops(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")
        return totals(*args)

    monkeypatch.setattr(feed, "_totals", stops)
    with pytest.raises(Exception, match="stopped for the test"):
        gold.update_from_feed(spark, raw, f"{src}/part*", target, day, files_per_batch=1)
    assert {name: t.count() for name, t in gold.stored_tables(spark, target).items()} == bulk

    counts = {r.table_name: (r.rows_before, r.rows_after) for r in gold.update_from_feed(spark, raw, f"{src}/part*", target, day, files_per_batch=1).collect()}
    stored = _stored(spark, target)
    assert counts == {name: (bulk[name], len(rows)) for name, rows in stored.items()}
    fed = read_table(spark, small, "order_feed")
    added = sum(after - before for name, (before, after) in counts.items() if not name.startswith("dim"))
    assert added == fed.count() and counts["dim_product"][0] == counts["dim_product"][1]

    bulk_fact = build_star(raw).fact
    assert stored["fact_sales"] == sorted(map(repr, bulk_fact.unionByName(feed.appended_fact(one_batch)).collect()))
    assert stored["dim_customer"] == sorted(map(repr, feed.merged_customers(one_batch, raw).collect()))
    assert stored["skipped_feed_rows"] == sorted(map(repr, feed.skipped_rows(one_batch).collect()))
    assert stored["unmatched_feed_rows"] == sorted(map(repr, feed.unmatched_rows(one_batch).collect()))
    dates = fed.select("order_date").union(raw.order_lines.select("order_date"))
    assert stored["dim_date"] == sorted(map(repr, dims.dim_date(dates, day).collect()))

    again = gold.update_from_feed(spark, raw, f"{src}/part*", target, day)
    assert all(r.rows_before == r.rows_after for r in again.collect())
    assert _stored(spark, target) == stored
    monthly = reports.monthly_sales(gold.read_star(spark, target))
    assert monthly.collect() == feed.live_monthly(one_batch, raw).collect()


def test_a_batch_reads_only_the_order_ranges_it_touches(spark, small, tmp_path, narrow_ranges):
    raw = read_raw(spark, small)
    state = feed.run_feed(spark, raw, f"{small}/order_feed.parquet", str(tmp_path / "work"))
    assert len(state.newest) > 3
    least = min(state.newest)
    row = state.log("rows").where(F.col("order_range") == least).drop("order_range", "batch_id").limit(1)
    row.write.parquet(str(tmp_path / "more"))
    after = feed.apply_feed(state, raw.order_lines, str(tmp_path / "more") + "/*.parquet")
    assert {k for k, batch in after.newest.items() if batch != state.newest[k]} == {least}
    assert state.log("judged").where("batch_id = 1").select("order_range").distinct().count() == 1


def test_restatements_match_their_sql(spark, small, odd):
    for folder in (small, odd):
        raw = read_raw(spark, folder)
        state = feed.run_from_raw(spark, folder, tempfile.mkdtemp(prefix="feed-late-"))
        late = feed.late_row_restatements(state, raw)
        assert_same(late, folder, feed.LATE_ROW_RESTATEMENTS_SQL)


def test_an_empty_feed_leaves_the_star_as_it_is(spark, small, tmp_path):
    read_table(spark, small, "order_feed").limit(0).write.parquet(str(tmp_path / "none"))
    counts = gold.update_from_feed(spark, read_raw(spark, small), str(tmp_path / "none"), str(tmp_path / "gold"), dt.date(2026, 1, 1))
    assert all(r.rows_before == r.rows_after for r in counts.collect())


def test_totals_of_months_and_of_all_months_come_from_one_reading(spark, tmp_path):
    # Made up for the test: order 1 has rows in two months, one of them late, order 2 has no revenue, order 3 the same row twice.
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    rows = [(1, march, False, 10, 1), (1, april, True, 20, None), (2, march, False, None, 2), (3, april, False, 5, 1), (3, april, False, 5, 1)]
    sales = spark.createDataFrame(rows, "order_id long, order_date date, late boolean, total_revenue long, quantity_sold long")
    sales = sales.withColumn("total_revenue", F.col("total_revenue").cast("decimal(18,2)"))
    sales.write.parquet(str(tmp_path / "sales"))
    totals = feed._totals(spark.read.parquet(str(tmp_path / "sales")), [])
    assert totals._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(tuple(r) for r in totals.fillna("", ["year_month"]).fillna(False, ["late"]).collect()) == [
        ("", False, 40, 4, 5, 4, 3, 5),
        ("2025-03", False, 10, 1, 3, 2, 2, 2),
        ("2025-04", False, 10, 2, 2, 2, 1, 2),
        ("2025-04", True, 20, 1, 0, 0, 1, 1),
    ]
    assert feed._totals(sales.limit(0), []).where("year_month is not null").isEmpty()
