"""Parsing CSV files as they land, one stored row per physical line.

Input is a table of ``file_name, line_no, line``. Each line is cleaned (one
byte-order mark on line 1, one trailing carriage return), skipped when blank
or a header, and otherwise split into fields: a field that starts with a
double quote must close it right before a comma or the line end, ``""``
inside it stands for ``"``; other fields lose surrounding spaces; an empty
field is null. A line is valid when it has the table's field count and every
typed field parses; anything else is rejected and kept for quarantine.

All of it is column expressions (Java regular expressions and casts), so a
line is parsed inside the scan's stage: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header text of each file kind, which is also the column order of its rows.
HEADERS = {
    "orders": "order_id,customer_id,product_id,quantity,order_date",
    "products": "product_id,name,category,price",
    "customers": "customer_id,name,email,city,created_at",
}

_FIELD = r'("(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_INTEGER = r"\A-?[0-9]+\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PRICE = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def line_pattern(n_fields: int) -> str:
    """A whole line of exactly ``n_fields`` fields; group i captures field i as written."""
    return r"\A" + ",".join([_FIELD] * n_fields) + r"\z"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one leading U+FEFF on line 1 and one trailing carriage return."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, r"\A\x{FEFF}", "")).otherwise(line)
    return F.regexp_replace(no_bom, r"\r\z", "")


def field_value(raw: Column) -> Column:
    """A field as written to its value: quotes removed, spaces trimmed, empty as null."""
    quoted = F.regexp_replace(F.regexp_extract(raw, r'(?s)\A"(.*)"\z', 1), '""', '"')
    plain = F.regexp_replace(raw, r"\A +| +\z", "")
    value = F.when(raw.startswith('"'), quoted).otherwise(plain)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def _int_ok(s: Column) -> Column:
    """Null, or an optional minus and digits that fit in 64 bits."""
    return s.isNull() | (s.rlike(_INTEGER) & s.try_cast("bigint").isNotNull())


def _date_ok(s: Column) -> Column:
    return s.isNull() | (s.rlike(_ISO_DATE) & F.try_to_date(s, "yyyy-MM-dd").isNotNull())


def _date(s: Column) -> Column:
    return F.try_to_date(s, "yyyy-MM-dd")


def _price_ok(s: Column) -> Column:
    return s.isNull() | s.rlike(_PRICE)


def classify(lines: DataFrame, kind: str) -> DataFrame:
    """Every line of one file kind with ``status`` (skipped, valid, rejected) and its fields."""
    header = HEADERS[kind]
    n_fields = header.count(",") + 1
    own = lines.where(F.col("file_name").startswith(f"{kind}_"))
    cleaned = own.withColumn("_clean", clean_line(F.col("line"), F.col("line_no")))
    skipped = F.col("_clean").rlike(r"\A *\z") | (F.col("_clean") == header)
    pattern = line_pattern(n_fields)
    shape_ok = F.col("_clean").rlike(pattern)
    f = [field_value(F.regexp_extract(F.col("_clean"), pattern, i + 1)) for i in range(n_fields)]

    if kind == "orders":
        types_ok = f[0].isNotNull() & _int_ok(f[0]) & _int_ok(f[1]) & _int_ok(f[2]) & _int_ok(f[3]) & _date_ok(f[4])
        typed = [f[0].try_cast("bigint"), f[1].try_cast("bigint"), f[2].try_cast("bigint"), f[3].try_cast("bigint"), _date(f[4])]
    elif kind == "products":
        types_ok = f[0].isNotNull() & _int_ok(f[0]) & _price_ok(f[3])
        typed = [f[0].try_cast("bigint"), f[1], f[2], f[3].try_cast("decimal(10,2)")]
    else:
        types_ok = f[0].isNotNull() & _int_ok(f[0]) & _date_ok(f[4])
        typed = [f[0].try_cast("bigint"), f[1], f[2], f[3], _date(f[4])]

    status = F.when(skipped, "skipped").when(shape_ok & F.coalesce(types_ok, F.lit(False)), "valid").otherwise("rejected")
    names = _typed_names(kind)
    parsed = F.struct(status.alias("status"), *[c.alias(n) for c, n in zip(typed, names)])
    return cleaned.select("file_name", "line_no", "line", parsed.alias("_p")).select(
        "file_name", "line_no", "line", "_p.status", *[F.when(F.col("_p.status") == "valid", F.col(f"_p.{n}")).alias(n) for n in names]
    )


def _only(df: DataFrame, status: str, cols: list[str]) -> DataFrame:
    """Rows of ``classify`` output with one status.

    The rows are chosen by exploding a zero-or-one element array rather than
    by a filter, so the optimizer keeps the line parse in one projection
    instead of copying it into a pushed-down filter.
    """
    row = F.struct(*[F.col(c) for c in cols])
    keep = F.when(F.col("status") == status, F.array(row))
    return df.select(F.explode(keep).alias("_r")).select("_r.*")


def _typed_names(kind: str) -> list[str]:
    return HEADERS[kind].split(",")


def ingest(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the valid lines of one file kind, keyed by file and line number."""
    return _only(classify(lines, kind), "valid", ["file_name", "line_no", *_typed_names(kind)])


def rejects(lines: DataFrame) -> DataFrame:
    """Every line of every known file kind that is neither skippable nor valid."""
    out = None
    for kind in HEADERS:
        r = _only(classify(lines, kind), "rejected", ["file_name", "line_no", "line"])
        out = r if out is None else out.unionByName(r)
    return out
