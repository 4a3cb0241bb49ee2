"""Rule checks on the raw sales tables, counted before a gold load.

Each table is scanned by a few aggregations: null and range checks are
conditional counts in one pass, repeated and conflicting rows come from a
grouping by all columns (combined map-side), and unknown references are
counted per id before the ids are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _repeats(df: DataFrame) -> DataFrame:
    """One row: ``repeated_row``, the rows minus the distinct rows (nulls equal)."""
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return variants.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))


def _repeats_and_conflicts(df: DataFrame, id_col: str) -> DataFrame:
    """One row: ``repeated_row`` (rows minus distinct rows) and ``conflicting_id``.

    A conflicting row is one whose id also occurs in a row that differs
    elsewhere. Nulls compare equal in both checks, as grouping does.
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy(id_col).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows"))
    repeated = variants.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"))
    conflicting = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("_variants") > 1, F.col("_rows"))), F.lit(0)).alias("conflicting_id")
    )
    return repeated.crossJoin(conflicting)


def _unknown(order_lines: DataFrame, known: DataFrame, id_col: str, name: str) -> DataFrame:
    """One row: how many order rows name an id that ``known`` lacks.

    Rows are counted per id first, so a very active customer is one row in the lookup.
    """
    per_id = order_lines.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_id.join(known.select(id_col), id_col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(name))


def _as_rows(table: str, stats: DataFrame, checks: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failing_rows")) for c in checks])
    return stats.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("r")).select(
        "table_name", "r.check_name", "r.failing_rows"
    )


def bronze_quality_report(customers: DataFrame, products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Sixteen rows of ``table_name, check_name, failing_rows``, zero counts included."""
    c_stats = customers.agg(_count_if(F.col("customer_id").isNull()).alias("null_id")).crossJoin(
        _repeats_and_conflicts(customers, "customer_id")
    )
    p_stats = (
        products.agg(
            _count_if(F.col("product_id").isNull()).alias("null_id"),
            _count_if(F.col("price").isNull()).alias("null_price"),
        )
        .crossJoin(_repeats_and_conflicts(products, "product_id"))
    )

    o_stats = (
        order_lines.agg(
            _count_if(F.col("order_id").isNull()).alias("null_id"),
            _count_if(F.col("customer_id").isNull()).alias("null_customer"),
            _count_if(F.col("product_id").isNull()).alias("null_product"),
            _count_if(F.col("order_date").isNull()).alias("null_date"),
            _count_if(F.col("quantity").isNull()).alias("null_quantity"),
            _count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
        )
        .crossJoin(_unknown(order_lines, customers, "customer_id", "unknown_customer"))
        .crossJoin(_unknown(order_lines, products, "product_id", "unknown_product"))
        .crossJoin(_repeats(order_lines))
    )

    return (
        _as_rows("customers", c_stats, ["null_id", "repeated_row", "conflicting_id"])
        .unionByName(_as_rows("products", p_stats, ["null_id", "repeated_row", "conflicting_id", "null_price"]))
        .unionByName(
            _as_rows(
                "order_lines",
                o_stats,
                [
                    "null_id",
                    "repeated_row",
                    "null_customer",
                    "unknown_customer",
                    "null_product",
                    "unknown_product",
                    "null_date",
                    "null_quantity",
                    "nonpositive_quantity",
                ],
            )
        )
    )


def _sql_conflicts(table: str, id_col: str) -> str:
    return f"""(SELECT count(*) FROM {table} t JOIN (
        SELECT {id_col} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {id_col} HAVING count(*) > 1
    ) k ON t.{id_col} IS NOT DISTINCT FROM k.{id_col})"""


def _sql_repeats(table: str) -> str:
    return f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))"


# SQL check for DuckDB over the raw tables: the sixteen rule counts.
BRONZE_QUALITY_REPORT_SQL = f"""
WITH kc AS (SELECT DISTINCT customer_id FROM customers),
     kp AS (SELECT DISTINCT product_id FROM products),
     o AS (
        SELECT o.*, kc.customer_id AS kc, kp.product_id AS kp FROM order_lines o
        LEFT JOIN kc ON o.customer_id = kc.customer_id LEFT JOIN kp ON o.product_id = kp.product_id
     )
SELECT 'customers' AS table_name, 'null_id' AS check_name,
       (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS failing_rows
UNION ALL SELECT 'customers', 'repeated_row', {_sql_repeats("customers")}
UNION ALL SELECT 'customers', 'conflicting_id', {_sql_conflicts("customers", "customer_id")}
UNION ALL SELECT 'products', 'null_id', (SELECT count(*) FROM products WHERE product_id IS NULL)
UNION ALL SELECT 'products', 'repeated_row', {_sql_repeats("products")}
UNION ALL SELECT 'products', 'conflicting_id', {_sql_conflicts("products", "product_id")}
UNION ALL SELECT 'products', 'null_price', (SELECT count(*) FROM products WHERE price IS NULL)
UNION ALL SELECT 'order_lines', 'null_id', (SELECT count(*) FROM order_lines WHERE order_id IS NULL)
UNION ALL SELECT 'order_lines', 'repeated_row', {_sql_repeats("order_lines")}
UNION ALL SELECT 'order_lines', 'null_customer', (SELECT count(*) FROM o WHERE customer_id IS NULL)
UNION ALL SELECT 'order_lines', 'unknown_customer', (SELECT count(*) FROM o WHERE customer_id IS NOT NULL AND kc IS NULL)
UNION ALL SELECT 'order_lines', 'null_product', (SELECT count(*) FROM o WHERE product_id IS NULL)
UNION ALL SELECT 'order_lines', 'unknown_product', (SELECT count(*) FROM o WHERE product_id IS NOT NULL AND kp IS NULL)
UNION ALL SELECT 'order_lines', 'null_date', (SELECT count(*) FROM o WHERE order_date IS NULL)
UNION ALL SELECT 'order_lines', 'null_quantity', (SELECT count(*) FROM o WHERE quantity IS NULL)
UNION ALL SELECT 'order_lines', 'nonpositive_quantity', (SELECT count(*) FROM o WHERE quantity <= 0)"""
