"""Reading CSV files from a landing folder.

Two readers:

* :func:`read_landed_lines` turns every file into ``file_name, line_no,
  line`` rows (the form :mod:`starsales.sources.landing` parses), keeping
  byte-order marks, carriage returns and malformed lines for the parser to
  assess. Several tasks can share a large file.
* :func:`read_csv_table` reads clean, headed CSV files straight into a typed
  bronze table with the declared schema and fails on the first bad line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS

CSV_SCHEMAS = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDER_LINES}


def read_landed_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """One row per physical line of every matching file: ``file_name, line_no, line``.

    Lines end at line feeds only; a final empty piece after a trailing line feed is not a line. Large files are read in blocks
    by several tasks. Each block's lines are counted, and a line's number is its place in the block after the lines of all
    earlier blocks. The reader drops a byte-order mark; it is put back where a file is longer than its lines.
    """
    text = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/{pattern}")
    # Rows of a block are read in order by one task, so these numbers follow each other within it.
    read = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    blocks = read.groupBy("path", "block").agg(
        F.min("place").alias("first"), F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("size").alias("size")
    )
    of_file = Window.partitionBy("path")
    earlier = F.sum("lines").over(of_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    # Without a final line feed a file is one byte shorter than its lines with theirs; a mark takes three.
    marked = F.max("size").over(of_file) - F.sum("bytes").over(of_file) >= 2
    blocks = blocks.select("path", "block", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"), marked.alias("marked"))
    numbered = read.join(blocks, ["path", "block"]).withColumn("line_no", F.col("place") + F.col("shift"))
    line = F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return numbered.select("file_name", "line_no", line.alias("line"))


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A headed UTF-8 CSV file or folder as a typed bronze table; any malformed line fails the read."""
    return (
        spark.read.schema(CSV_SCHEMAS[table])
        .option("header", "true")
        .option("enforceSchema", "false")  # columns in another order fail instead of being swapped
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )
