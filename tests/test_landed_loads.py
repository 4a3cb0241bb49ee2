"""Landed files reach bronze and the star once, whatever stops and repeats come between."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales import jobs
from starsales.operators import dims
from starsales.plans import labels
from starsales.plans.star import build_star
from starsales.sources import bronze, landed_loads, landing
from starsales.sources.raw import Raw, read_raw, read_table

LINES = "file_name string, line_no long, line string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stored(spark, folder):
    tables = {t: _rows(landed_loads.read_bronze(spark, folder, t)) for t in bronze.BRONZE}
    return tables | {"quarantine": _rows(landed_loads.quarantined_lines(spark, folder))}


def test_files_are_loaded_once_through_stops_and_repeats(spark, odd, tmp_path, monkeypatch):
    lines, target = read_table(spark, odd, "landing_lines"), str(tmp_path / "bronze")
    raw = read_raw(spark, odd)
    bronze.load_bronze(spark, raw, target)
    bulk = _stored(spark, target)

    classify = landing.classify

    def breaks(lines, table):
        if table == "customers":
            raise RuntimeError("stopped for the test")
        return classify(lines, table)

    monkeypatch.setattr(landed_loads, "classify", breaks)
    with pytest.raises(RuntimeError):
        landed_loads.load_landed_files(lines, target)
    assert _stored(spark, target) == bulk
    monkeypatch.undo()

    # Half of the files first, then all.
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landed_loads.load_landed_files(lines.where(F.col("file_name").isin(names[::2])), target)
    account = landed_loads.load_landed_files(lines, target).collect()
    known = [n for n in names if n.split("_")[0] in landing.HEADERS]
    assert sorted(r.file_name for r in account) == known
    assert all(r.loaded_rows + r.rejected_lines + r.skipped_lines == r.total_lines for r in account)
    assert sum(r.total_lines for r in account) == lines.where(F.col("file_name").isin(known)).count()

    stored = _stored(spark, target)
    for table in bronze.BRONZE:
        valid = landing.ingest(lines, table).drop("file_name", "line_no")
        source = {"customers": raw.customers, "products": raw.products, "orders": raw.order_lines}[table]
        assert stored[table] == _rows(source.unionByName(valid))
        assert sum(r.loaded_rows for r in account if r.table_name == table) == valid.count()
    assert stored["quarantine"] == _rows(landing.rejects(lines))

    again = landed_loads.load_landed_files(lines, target)
    assert _rows(again) == sorted(map(tuple, account), key=repr)
    assert _stored(spark, target) == stored


def test_the_last_landed_version_wins_as_a_whole(spark):
    # Customers, products and orders made up for the test.
    day = dt.date(2025, 1, 1)
    raw = Raw(
        spark.createDataFrame([(1, "a", "a@x", "A", day), (2, "b", "b@x", "B", day)], bronze.BRONZE["customers"]),
        spark.createDataFrame([(1, "p", "c", None)], bronze.BRONZE["products"]),
        spark.createDataFrame([(1, 1, 1, 1, day)], bronze.BRONZE["orders"]),
    )
    rows = [
        ("customers_2.csv", 2, "1,old,,,"), ("customers_2.csv", 10, "1,new,,,"), ("customers_10.csv", 99, "1,earlier,,,"), ("customers_2.csv", 3, "7,added,,,"),
        ("products_a.csv", 2, "1,q,,2.5"), ("orders_a.csv", 2, "1,1,1,1,2025-01-01"), ("orders_a.csv", 3, "9,7,1,2,2025-01-02"),
    ]
    lines = spark.createDataFrame(rows, LINES)
    both = landed_loads.with_landed_rows(raw, {t: landing.ingest(lines, t) for t in bronze.BRONZE})
    assert _rows(both.customers) == [(1, "new", None, None, None), (2, "b", "b@x", "B", day), (7, "added", None, None, None)]
    assert [(r[:3], str(r[3])) for r in _rows(both.products)] == [((1, "q", None), "2.50")]
    assert len(_rows(both.order_lines)) == 3
    none = landed_loads.with_landed_rows(raw, {t: landing.ingest(lines.limit(0), t) for t in bronze.BRONZE})
    assert [_rows(t) for t in vars(none).values()] == [_rows(t) for t in vars(raw).values()]


def test_star_of_raw_and_landed_rows(spark, data_root):
    folder = str(data_root / "sf0.001")
    lines = read_table(spark, folder, "landing_lines")
    both = landed_loads.with_landed_rows(read_raw(spark, folder), {t: landing.ingest(lines, t) for t in bronze.BRONZE})
    assert _rows(jobs.refresh_gold_with_landed_files(spark, folder)) == _rows(build_star(both).fact)
    assert dims.unique_customers(both.customers).count() > 0


def test_spellings_meet_whatever_their_case_spaces_and_accents(spark):
    # Spellings made up for the test: composed and decomposed accents, mixed case and outer white space.
    spellings = ["São Paulo", "São Paulo", " SÃO PAULO\t", "são paulo\r\n", "Sao Paulo", "São  Paulo", None]
    uses = [3, 2, 6, 1, 4, 1, 5]
    rows = reduce(DataFrame.union, [spark.range(n).select(F.lit("city").alias("attribute"), F.lit(s).alias("label")) for s, n in zip(spellings, uses)])
    found = {r.label: (r.standard_label, r.row_count) for r in labels.standard_labels(rows).collect()}
    # Six uses of SÃO PAULO beat five of São Paulo in both forms.
    assert [found[s] for s in spellings[:4]] == [("SÃO PAULO", n) for n in uses[:4]]
    assert found["Sao Paulo"][0] == "Sao Paulo" and found["São  Paulo"][0] == "São  Paulo" and None not in found
