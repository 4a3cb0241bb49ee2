"""Recommendations against a plain scorer, and their worth on months held out."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starsales import jobs
from starsales.plans import recommendations
from starsales.plans.star import star_from_raw

SCHEMA = "customer_id long, product_id long, category string"


def _recommend(bought, k=5):
    return recommendations.recommend_products(bought, recommendations.shelves(bought), k)


def _plain(rows, loyalty, k):
    """Scores every customer against every product."""
    buyers, category, owned = collections.Counter(), {}, collections.defaultdict(set)
    for customer, product, label in rows:
        buyers[product] += 1
        category[product] = label
        owned[customer].add(product)
    size = collections.Counter(category[p] for _, p, _ in rows)
    best = {}
    for customer, have in owned.items():
        known = collections.Counter(category[p] for p in have)
        score = {p: buyers[p] * (1 + loyalty * known[c] * len(rows) / size[c]) for p, c in category.items() if p not in have}
        best[customer] = sorted(score.values(), reverse=True)[:k]
    return best


def _made_up_purchases(seed: int, favourites: bool) -> list[tuple]:
    """Purchases made up for the test: 60 customers, one of whom owns all but two products."""
    r = random.Random(seed)
    labels = ["a", "b", "A", None]
    rows = {(0, p) for p in range(38)}
    for customer in range(1, 60):
        for _ in range(r.randint(1, 9)):
            shelf = customer % 4 if favourites and r.random() < 0.9 else r.randrange(4)
            rows.add((customer, min(int(r.expovariate(0.4)), 9) * 4 + shelf))
    return [(c, p, labels[p % 4]) for c, p in sorted(rows | {(1, 38), (2, 39)})]


@pytest.mark.parametrize(("seed", "favourites"), [(1, True), (2, True), (3, False)])
def test_scores_equal_those_of_a_search_through_the_whole_catalog(spark, seed, favourites):
    rows = _made_up_purchases(seed, favourites)
    bought = spark.createDataFrame(rows, SCHEMA)
    loyalty = recommendations.category_loyalty(bought).first().loyalty
    assert loyalty > 0.5 if favourites else loyalty < 0.2
    got = collections.defaultdict(list)
    for row in _recommend(bought).orderBy("customer_id", "rank").collect():
        got[row.customer_id].append(row)
    want = _plain(rows, loyalty, 5)
    assert set(got) == set(want)
    for customer, offers in got.items():
        assert [o.rank for o in offers] == list(range(1, len(want[customer]) + 1))
        assert [o.score for o in offers] == pytest.approx(want[customer])
        assert len({o.product_id for o in offers}) == len(offers)
        assert not {(customer, o.product_id) for o in offers} & {(c, p) for c, p, _ in rows}
    assert len(got[0]) == 2


@pytest.mark.parametrize("rows", [[], [(1, 1, "a")], [(1, 1, None), (1, 2, None)]], ids=["none", "one", "all bought"])
def test_nothing_left_to_recommend(spark, rows):
    assert _recommend(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_every_buyer_gets_five_new_products(spark, odd, tmp_path):
    got = jobs.recommend_products(spark, odd, work_dir=str(tmp_path)).toPandas()
    bought = spark.read.parquet(f"{tmp_path}/purchases").toPandas()
    catalog = bought["product_id"].nunique()
    left = (catalog - bought.groupby("customer_id").size()).clip(upper=5)
    assert got.groupby("customer_id").size().to_dict() == left[left > 0].to_dict()
    assert not set(zip(got["customer_id"], got["product_id"])) & set(zip(bought["customer_id"], bought["product_id"]))


def test_held_out_purchases_are_found_as_often_as_by_popularity(spark, sf001, tmp_path):
    sales = star_from_raw(spark, sf001).sales.select("customer_id", "product_id", "category", "order_date")
    cutoff = F.lit(dt.date(2025, 10, 1))
    sales.where(F.col("order_date") < cutoff).select("customer_id", "product_id", "category").distinct().write.parquet(f"{tmp_path}/bought")
    bought = spark.read.parquet(f"{tmp_path}/bought")
    later = {tuple(r) for r in sales.where(F.col("order_date") >= cutoff).select("customer_id", "product_id").distinct().collect()}
    found = len(later & {(r.customer_id, r.product_id) for r in _recommend(bought).collect()})

    owned = collections.defaultdict(set)
    for row in bought.collect():
        owned[row.customer_id].add(row.product_id)
    buyers = collections.Counter(p for have in owned.values() for p in have)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    plain = sum((c, p) in later for c, have in owned.items() for p in [p for p in popular if p not in have][:5])
    assert found >= 0.95 * plain > 0


def test_a_task_serves_no_more_customers_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PURCHASES_PER_TASK", 500)
    # Made up for the test: 5,000 customers with four of 40 products each.
    customer, product = (F.col("id") / 4).cast("long"), (F.col("id") * 7) % 40
    bought = spark.range(20_000).select(customer.alias("customer_id"), product.alias("product_id"), F.lit("a").alias("category"))
    tasks = [r["count"] for r in _recommend(bought).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 25_000
    assert max(tasks) < 2_000
