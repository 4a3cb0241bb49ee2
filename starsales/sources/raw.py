"""Reading the raw sales tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starsales.schemas import RAW_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, ``<folder>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Raw:
    """The three raw tables a gold load reads."""

    customers: DataFrame
    products: DataFrame
    order_lines: DataFrame


def read_raw(spark: SparkSession, folder: str) -> Raw:
    return Raw(
        customers=read_table(spark, folder, "customers"),
        products=read_table(spark, folder, "products"),
        order_lines=read_table(spark, folder, "order_lines"),
    )
