"""Jobs over a folder of raw tables: ``job(spark, folder)`` returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.decontamination import find_benchmark_leaks
from starsales.llm.exact_copies import exact_copies
from starsales.llm.packing import pack_documents
from starsales.llm.perspectives import rotate_perspectives
from starsales.llm.phrases import collocations
from starsales.llm.quality_classifier import classify_quality
from starsales.llm.quality_rules import judge_quality
from starsales.llm.repeated_strings import remove_repeats
from starsales.llm.secret_scan import BASE_KINDS, scan_with_stored_ledger, span_text
from starsales.llm.simhash import near_duplicates
from starsales.llm.token_counts import count_tokens
from starsales.llm.url_trust import judge_urls
from starsales.session import new_work_dir, ship_package

# Parts of the web to take or leave, whatever their hosts' links say.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word SimHash fingerprints differ in at most 4 bits."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that also start earlier."""
    return remove_repeats(_table(spark, folder, "documents"), length=100).drop("kept")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by fixed quality rules and an isolation forest."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.drop("n_capitals", "n_distinct_words")


def classified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of low quality or toxicity, and whether it is kept."""
    docs = classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return docs.select("doc_id", "unfit", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least four fifths of a benchmark item."""
    return find_benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_findings(spark: SparkSession, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in each document: counts of the base kinds, their digest, and all spans.

    With the same ``ledger_dir`` a later run scans only contents and rules that are new since.
    """
    found = scan_with_stored_ledger(_table(spark, folder, "documents"), "doc_id", ledger_dir or new_work_dir(spark, "llm/secret-ledger"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    digest = F.sha2(span_text(base), 256).alias("base_sha256")
    return found.select(F.col("path").alias("doc_id"), *counts, digest, span_text(F.col("found")).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's links."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Each conversation rendered from every participant's point of view."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens a unigram tokenizer makes of each document."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of documents that are equal but for the case of A-Z."""
    copies = exact_copies(_table(spark, folder, "documents"), hash_all=True)
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that stick together most."""
    return collocations(_table(spark, folder, "documents"))
