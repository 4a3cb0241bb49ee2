"""Loading landed CSV files into the bronze tables, each file once.

A load parses the lines of files it hasn't seen into a folder of its own, apart by table and by whether a line is valid,
rejected or skipped. Its last step adds the files to a manifest, and only loads named there count: a load that stops
half-way has no effect, and the next one takes its files up again. Nothing that is stored already is rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsales.schemas import LANDING_LINES, table_schema
from starsales.sources.bronze import BRONZE
from starsales.sources.landing import HEADERS, classify
from starsales.sources.raw import Raw, read_or_empty

COUNTS = ["total_lines", "loaded_rows", "rejected_lines", "skipped_lines"]
MANIFEST = table_schema(
    ("file_name", T.StringType()), ("table_name", T.StringType()), *[(name, T.LongType()) for name in COUNTS], ("folder", T.StringType())
)
STATUS = "valid", "rejected", "skipped"
NEWEST = {"customers": "customer_id", "products": "product_id"}


def _manifest(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{bronze_dir.rstrip('/')}/landed_files", MANIFEST)


def _parsed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """What one load stored for a table, all lines."""
    schema = T.StructType([*LANDING_LINES.fields, *BRONZE[table].fields, T.StructField("status", T.StringType())])
    return read_or_empty(spark, f"{folder}/{table}", schema)


def load_landed_files(lines: DataFrame, bronze_dir: str, tables: Sequence[str] = tuple(HEADERS)) -> DataFrame:
    """Adds the valid rows of landed files to bronze and sets their invalid lines aside.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. A file belongs to the table its name starts with; others are left
    alone. One row per file: ``table_name`` and its number of lines in all, loaded, rejected and skipped. Files that were loaded before
    are known by name and not read again. One load runs at a time.
    """
    spark, root = lines.sparkSession, bronze_dir.rstrip("/")
    lines = lines.where(reduce(lambda a, b: a | b, [F.col("file_name").startswith(f"{t}_") for t in tables]))
    fresh = lines.join(_manifest(spark, root).select("file_name"), "file_name", "left_anti")
    folder = f"{root}/landed/{uuid.uuid4().hex}"
    accounts = []
    for table in tables:
        # The text of a line is kept only where nothing else tells what it said.
        stored = classify(fresh, table).withColumn("line", F.when(F.col("status") == "rejected", F.col("line")))
        stored.write.partitionBy("status").parquet(f"{folder}/{table}")
        of_status = [F.count(F.when(F.col("status") == status, 1)) for status in STATUS]
        counts = [c.alias(name) for c, name in zip([F.count("*"), *of_status], COUNTS)]
        accounts.append(_parsed(spark, folder, table).groupBy("file_name", F.lit(table).alias("table_name")).agg(*counts))
    # One file, so that the load counts as a whole or not at all.
    account = reduce(DataFrame.unionByName, accounts).withColumn("folder", F.lit(folder))
    account.coalesce(1).write.mode("append").parquet(f"{root}/landed_files")
    return _manifest(spark, root).join(lines.select("file_name"), "file_name", "left_semi").drop("folder")


def landed_lines(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """Every stored line of a table's files, with its ``status`` and, if valid, its typed fields."""
    loads = _manifest(spark, bronze_dir).where(F.col("table_name") == table).select("folder").distinct().collect()
    # A load without files has no rows, but a schema.
    return reduce(DataFrame.unionByName, [_parsed(spark, r["folder"], table) for r in loads] or [_parsed(spark, f"{bronze_dir}/none", table)])


def landed_rows(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """The valid rows that landed files added to a table, with their file and line."""
    return landed_lines(spark, bronze_dir, table).where("status = 'valid'").select("file_name", "line_no", *BRONZE[table].names)


def quarantined_lines(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The invalid lines of all landed files, as they were."""
    of_tables = [landed_lines(spark, bronze_dir, table).where("status = 'rejected'") for table in HEADERS]
    return reduce(DataFrame.unionByName, [lines.select(*LANDING_LINES.names) for lines in of_tables])


def read_bronze(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    """A bronze table: the rows loaded in bulk and those of landed files."""
    bulk = read_or_empty(spark, f"{bronze_dir.rstrip('/')}/{table}", BRONZE[table])
    return bulk.unionByName(landed_rows(spark, bronze_dir, table).select(*BRONZE[table].names))


def with_landed_rows(raw: Raw, landed: dict[str, DataFrame]) -> Raw:
    """The raw tables with landed rows added.

    All order rows stay. Of a customer or product one version stays: the landed row of the last file by name, there of the highest
    line, as a whole, nulls included; the raw row if no file has one.
    """

    def newest(table: str, rows: DataFrame) -> DataFrame:
        key, columns = NEWEST[table], BRONZE[table].names
        last = landed[table].groupBy(key).agg(F.max_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("last"))
        last = last.select("last.*")
        return rows.select(*columns).join(last.select(key), key, "left_anti").unionByName(last)

    orders = raw.order_lines.unionByName(landed["orders"].select(*BRONZE["orders"].names))
    return Raw(newest("customers", raw.customers), newest("products", raw.products), orders)
