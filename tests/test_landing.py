"""The CSV line parser against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import Row

from starsales import jobs
from starsales.sources import landing
from starsales.sources.raw import read_table

HEADERS = {
    "orders": "order_id,customer_id,product_id,quantity,order_date",
    "products": "product_id,name,category,price",
    "customers": "customer_id,name,email,city,created_at",
}


def _split(text: str):
    """Fields of a line, or None when a quoted field is not closed before a comma or the end."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            value, i = "".join(buf), j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = text.find(",", i)
            j = n if j < 0 else j
            value, i = text[i:j].strip(" "), j
        fields.append(value if value != "" else None)
        if i >= n:
            return fields
        i += 1


def _int_ok(v):
    return v is None or (re.fullmatch(r"-?[0-9]+", v) is not None and -(2**63) <= int(v) < 2**63)


def _date_ok(v):
    if v is None:
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _status(kind, line_no, line):
    text = line[1:] if line_no == 1 and line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    if text.strip(" ") == "" or text == HEADERS[kind]:
        return "skipped"
    f = _split(text)
    if f is None or len(f) != HEADERS[kind].count(",") + 1 or f[0] is None or not _int_ok(f[0]):
        return "rejected"
    if kind == "orders":
        ok = all(_int_ok(v) for v in f[1:4]) and _date_ok(f[4])
    elif kind == "products":
        ok = f[3] is None or re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", f[3]) is not None
    else:
        ok = _date_ok(f[4])
    return "valid" if ok else "rejected"


@pytest.mark.parametrize("kind", list(HEADERS))
def test_status_matches_plain_python(spark, sf001, kind):
    lines = read_table(spark, sf001, "landing_lines")
    got = {(r.file_name, r.line_no): r.status for r in landing.classify(lines, kind).collect()}
    rows = lines.where(lines.file_name.startswith(kind + "_")).collect()
    want = {(r.file_name, r.line_no): _status(kind, r.line_no, r.line) for r in rows}
    assert got == want


def test_fields_of_odd_lines(spark):
    # Lines made up for the test: quoting, padding, a byte-order mark and bad values.
    rows = [
        ("orders_t.csv", 1, "﻿order_id,customer_id,product_id,quantity,order_date\r"),
        ("orders_t.csv", 2, ' 5 ,"7",,"",2024-02-29'),
        ("orders_t.csv", 3, "5,7,,1,2026-02-30"),
        ("orders_t.csv", 4, '5,"7,1,1,2026-02-01'),
        ("orders_t.csv", 5, "99999999999999999999,7,1,1,2026-02-01"),
        ("products_t.csv", 2, '1,"Caneca ""grande"", azul", Casa ,12.5'),
        ("products_t.csv", 3, "2,x,y,1.234,50"),
        ("products_t.csv", 4, "3,x,y,13"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    orders = [tuple(r) for r in landing.ingest(lines, "orders").collect()]
    assert orders == [("orders_t.csv", 2, 5, 7, None, None, dt.date(2024, 2, 29))]
    prods = sorted(tuple(r) for r in landing.ingest(lines, "products").collect())
    assert [p[2:4] for p in prods] == [(1, 'Caneca "grande", azul'), (3, "x")]
    assert str(prods[0][5]) == "12.50" and prods[0][4] == "Casa"
    rejected = sorted((r.file_name, r.line_no) for r in landing.rejects(lines).collect())
    assert rejected == [("orders_t.csv", 3), ("orders_t.csv", 4), ("orders_t.csv", 5), ("products_t.csv", 3)]


def test_every_line_is_counted_once(spark, odd):
    lines = read_table(spark, odd, "landing_lines")
    total = lines.where(lines.file_name.rlike("^(orders|products|customers)_")).count()
    valid = sum(jobs.__dict__[f"ingest_{k}_csv"](spark, odd).count() for k in ("order", "product", "customer"))
    skipped = sum(landing.classify(lines, k).where("status = 'skipped'").count() for k in HEADERS)
    assert valid + skipped + jobs.landing_rejects(spark, odd).count() == total


@pytest.mark.parametrize("block", ["128m", "300"])
def test_landed_files_round_trip_to_lines(spark, data_root, tmp_path, block):
    from starsales.sources.csv_files import read_landed_lines

    lines = read_table(spark, str(data_root / "sf0.001"), "landing_lines").collect()
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in by_file.items():
        text = "\n".join(line for _, line in sorted(rows)) + "\n"
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    # Line ends made up for the test: none after the last line, and none at all.
    for name, text, numbered in (("orders_end.csv", "\ufeffa\n\nb" * 90, True), ("orders_empty.csv", "", False)):
        (tmp_path / name).write_bytes(text.encode("utf-8"))
        lines += [Row(file_name=name, line_no=i, line=line) for i, line in enumerate(text.split("\n"), 1) if numbered]
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, block)
    try:
        back = read_landed_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(tuple(r) for r in back) == sorted((r.file_name, r.line_no, r.line) for r in lines)


def test_clean_csv_reads_typed_and_fails_fast(spark, tmp_path):
    from starsales.sources.csv_files import read_csv_table

    # Catalog rows made up for the test, with accents, quotes and a dropped trailing zero.
    (tmp_path / "ok.csv").write_text('product_id,name,category,price\n1,"Caneca, azul",Casa,12.5\n2,Pão,Mercearia,\n', "utf-8")
    rows = sorted(tuple(r) for r in read_csv_table(spark, str(tmp_path / "ok.csv"), "products").collect())
    assert [(r[0], r[1], str(r[3])) for r in rows] == [(1, "Caneca, azul", "12.50"), (2, "Pão", "None")]
    (tmp_path / "bad.csv").write_text("product_id,name,category,price\nx1,a,b,1.00\n", "utf-8")
    with pytest.raises(Exception):
        read_csv_table(spark, str(tmp_path / "bad.csv"), "products").collect()


def test_quoted_text_keeps_line_separators(spark):
    # A line made up for the test: a name with U+2028, U+0085 and a carriage return inside.
    name = "A\u2028B\u0085C\rD"
    lines = spark.createDataFrame([("customers_x.csv", 2, f'7,"{name}",,,')], "file_name string, line_no long, line string")
    assert landing.ingest(lines, "customers").first()["name"] == name
