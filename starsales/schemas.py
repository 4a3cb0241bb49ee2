"""Declared schemas of the raw, bronze and gold tables.

Every table is read and written with one of these schemas; nothing is inferred.
Money is exact: prices are ``decimal(10,2)`` and line revenue ``decimal(18,2)``,
so a sum of revenue is ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
LINE_REVENUE = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)


def table_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = table_schema(
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("created_at", T.DateType()),
)

PRODUCTS = table_schema(
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("category", T.StringType()),
    ("price", PRICE),
)

PRICE_HISTORY = table_schema(
    ("product_id", T.LongType()),
    ("price", PRICE),
    ("valid_from", T.DateType()),
)

ORDER_LINES = table_schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("order_date", T.DateType()),
)

ORDER_FEED = table_schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("quantity", T.LongType()),
    ("order_date", T.DateType()),
    ("arrived_at", T.TimestampType()),
)

LANDING_LINES = table_schema(
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)

RAW_TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "price_history": PRICE_HISTORY,
    "order_lines": ORDER_LINES,
    "order_feed": ORDER_FEED,
    "landing_lines": LANDING_LINES,
}

DIM_DATE = table_schema(
    ("date_key", T.LongType()),
    ("full_date", T.DateType()),
    ("year", T.LongType()),
    ("quarter", T.LongType()),
    ("month", T.LongType()),
    ("year_month", T.StringType()),
    ("day_of_week", T.StringType()),
    ("day_of_month", T.LongType()),
    ("is_weekend", T.BooleanType()),
)

DIM_PRODUCT = table_schema(
    ("product_key", T.LongType()),
    ("product_id", T.LongType()),
    ("name", T.StringType()),
    ("category", T.StringType()),
    ("current_price", PRICE),
)

DIM_CUSTOMER = table_schema(
    ("customer_key", T.LongType()),
    ("customer_id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("city", T.StringType()),
    ("created_at", T.DateType()),
    ("last_order_date", T.DateType()),
)

FACT_SALES = table_schema(
    ("date_key", T.LongType()),
    ("customer_key", T.LongType()),
    ("product_key", T.LongType()),
    ("order_id", T.LongType()),
    ("quantity_sold", T.LongType()),
    ("unit_price", PRICE),
    ("total_revenue", LINE_REVENUE),
)

GOLD_TABLES: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "fact_sales": FACT_SALES,
}

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
ORDER_COLUMNS = [f.name for f in ORDER_LINES.fields]
FEED_COLUMNS = [f.name for f in ORDER_FEED.fields]
