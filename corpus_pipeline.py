"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the raw tables, and works on what the stage
before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.decontamination import find_benchmark_leaks
from starsales.llm.packing import pack_documents
from starsales.llm.quality_classifier import unfit_score
from starsales.llm.secret_scan import redact_secrets
from starsales.llm.simhash import near_duplicates
from starsales.llm.staging import staged
from starsales.session import ship_package


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written with a number for each row, since ids may repeat or be missing, and that column's name."""
    row = "row"
    while row in docs.columns:
        row += "_"
    return staged(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither of low quality nor toxic."""
    ship_package(spark)
    return docs.where(unfit_score(docs, _read(spark, folder, "labels")) <= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that of the smallest id, or any one if none has an id."""
    ship_package(spark)
    rows, row = _numbered(docs)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", row))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(kept, row, "left_semi").select(docs.columns)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark item."""
    ship_package(spark)
    rows, row = _numbered(docs)
    leaks = find_benchmark_leaks(rows.select(F.col(row).alias("doc_id"), "text"), _read(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    ship_package(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen_by_benchmarks),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one starts."""
    docs = _read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
