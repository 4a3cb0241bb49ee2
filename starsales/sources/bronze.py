"""Writing the three typed bronze tables from the raw extracts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS
from starsales.sources.raw import Raw

BRONZE = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDER_LINES}
_ID = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE[table].fields])


def load_bronze(spark: SparkSession, raw: Raw, bronze_dir: str) -> DataFrame:
    """Write customers, products and orders as given; fail before writing on bad ids or existing tables.

    Ids must be non-null and prices must fit ``decimal(10,2)``; all checks run
    in one aggregation per table before the first write. The returned counts
    are read back from the written tables.
    """
    sources = {"customers": raw.customers, "products": raw.products, "orders": raw.order_lines}
    paths = {t: f"{bronze_dir.rstrip('/')}/{t}" for t in BRONZE}
    existing = [t for t, p in paths.items() if table_exists(spark, p)]
    if existing:
        raise FileExistsError(f"bronze tables already exist: {', '.join(existing)}")
    for table, df in sources.items():
        checks = [F.count(F.when(F.col(_ID[table]).isNull(), 1)).alias("null_ids")]
        if table == "products":
            checks.append(F.count(F.when(F.col("price").isNotNull() & F.col("price").try_cast("decimal(10,2)").isNull(), 1)).alias("bad_prices"))
        row = df.agg(*checks).first()
        if any(v for v in row):
            raise ValueError(f"bronze {table}: {row.asDict()}")
    for table, df in sources.items():
        _typed(df, table).write.mode("error").parquet(paths[table])
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t, p in paths.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
