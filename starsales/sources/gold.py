"""Writing and reading the four gold star tables."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsales.operators import dims, fact
from starsales.operators.keys import cut_points
from starsales.plans.star import Star, star_from_tables
from starsales.schemas import table_schema
from starsales.sources.raw import Raw, read_or_empty
from starsales.streaming import feed

GOLD = ("dim_date", "dim_product", "dim_customer", "fact_sales")
# A table of the complete versions and where their tables lie.
POINTER = "versions"
VERSION = table_schema(("version", T.IntegerType()), ("folder", T.StringType()), ("bulk", T.StringType()), ("batch", T.IntegerType()))


@dataclass(frozen=True)
class Version:
    """One state of the stored star.

    ``folder`` holds the calendar and the customers. ``bulk`` is the folder of the last full load, with the products, the
    bulk fact and what the order feed has added since, of which micro-batches up to ``batch`` count.
    """

    version: int
    folder: str
    bulk: str
    batch: int = -1


def _validate(name: str, df: DataFrame, id_col: str, key_cols: list[str]) -> None:
    """Fail when a business id repeats or a key column is null (one aggregation)."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct(id_col).alias("ids")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in key_cols]
    row = df.agg(*aggs).first()
    nulls = {k: v for k, v in row.asDict().items() if k.startswith("null_") and v}
    if row["rows"] != row["ids"] or nulls:
        raise ValueError(f"{name}: {row['rows']} rows, {row['ids']} distinct ids, nulls {nulls}")


def _current(spark: SparkSession, gold_dir: str) -> Version | None:
    """The latest complete version, or none."""
    stored = read_or_empty(spark, f"{gold_dir.rstrip('/')}/{POINTER}", VERSION)
    last = stored.orderBy(F.desc("version"), "folder").first()
    return last and Version(**last.asDict())


def _commit(spark: SparkSession, gold_dir: str, version: Version) -> None:
    """Moves readers to ``version``, by a single file."""
    pointer = spark.createDataFrame([tuple(vars(version).values())], VERSION)
    pointer.coalesce(1).write.mode("append").parquet(f"{gold_dir.rstrip('/')}/{POINTER}")


def _new_folder(gold_dir: str, number: int) -> str:
    return f"{gold_dir.rstrip('/')}/version_{number}_{uuid.uuid4().hex}"


def refresh_gold(spark: SparkSession, raw: Raw, gold_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Replace the four gold tables from the raw tables.

    Each load writes a version of its own; readers move to it once all four tables are
    complete, so a load that fails anywhere leaves the previous star whole. The fact is built
    from the written dimensions, which fixes its keys and cuts the plan's lineage, and is
    sorted by date within each file so date filters skip row groups.
    """
    before = _current(spark, gold_dir)
    number = before.version + 1 if before else 1
    root = _new_folder(gold_dir, number)
    # Dimensions are computed to be validated and again to be written, so what can be found once is found here.
    ends = raw.order_lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
    date_dim = dims.dim_date(spark.createDataFrame([(ends["lo"],), (ends["hi"],)], "order_date date"), as_of)
    customer_cuts, product_cuts = cut_points([(raw.customers, "customer_id"), (raw.products, "product_id")])
    product_dim = dims.dim_product(raw.products, cuts=product_cuts)
    keys = dims.customer_keys(raw.customers, cuts=customer_cuts)
    customer_dim = dims.dim_customer(raw.customers, raw.order_lines, keyed=keys)
    _validate("dim_date", date_dim, "date_key", ["date_key", "full_date"])
    _validate("dim_product", product_dim, "product_id", ["product_key", "product_id"])
    _validate("dim_customer", customer_dim, "customer_id", ["customer_key", "customer_id"])

    date_dim.write.mode("overwrite").parquet(f"{root}/dim_date")
    product_dim.write.mode("overwrite").parquet(f"{root}/dim_product")
    customer_dim.write.mode("overwrite").parquet(f"{root}/dim_customer")
    stored_products = spark.read.parquet(f"{root}/dim_product")
    stored_customers = spark.read.parquet(f"{root}/dim_customer")
    sales = fact.enriched_sales(raw.order_lines, stored_customers, stored_products)
    fact.fact_rows(sales).sortWithinPartitions("date_key").write.mode("overwrite").parquet(f"{root}/fact_sales")

    _commit(spark, gold_dir, Version(number, root, root))
    return _row_counts({name: spark.read.parquet(f"{root}/{name}") for name in GOLD})


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [t.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def _feed_state(spark: SparkSession, at: Version) -> feed.FeedState:
    """The order feed's tables of a version. They lie with the full load whose keys they use."""
    dimensions = [spark.read.parquet(f"{at.bulk}/{name}") for name in ("dim_customer", "dim_product")]
    return feed.FeedState(spark, f"{at.bulk}/feed", *dimensions).up_to(at.batch)


def stored_tables(spark: SparkSession, gold_dir: str) -> dict[str, DataFrame]:
    """The latest version's tables: the four of the star, and the feed's skipped and unmatched rows."""
    at = _current(spark, gold_dir)
    state = _feed_state(spark, at)
    return {
        "dim_date": spark.read.parquet(f"{at.folder}/dim_date"),
        "dim_product": spark.read.parquet(f"{at.bulk}/dim_product"),
        "dim_customer": spark.read.parquet(f"{at.folder}/dim_customer"),
        "fact_sales": spark.read.parquet(f"{at.bulk}/fact_sales").unionByName(feed.appended_fact(state)),
        "skipped_feed_rows": feed.skipped_rows(state),
        "unmatched_feed_rows": feed.unmatched_rows(state),
    }


def update_from_feed(
    spark: SparkSession, raw: Raw, feed_path: str, gold_dir: str, as_of: dt.date | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Brings the stored star up to date with the order feed; ``table_name``, ``rows_before``, ``rows_after``.

    New orders' rows are added to the fact, the calendar is widened to the feed's dates and customers' last order dates are
    raised. The bulk fact is neither read nor written. Feed files count once, however often this runs and
    wherever it was stopped; readers see the old star until the new version is complete. ``raw`` holds the tables of the last full load,
    which is made first if there is none.
    """
    if _current(spark, gold_dir) is None:
        refresh_gold(spark, raw, gold_dir, as_of)
    at = _current(spark, gold_dir)
    # Counted now, since these are the tables of the old version.
    before = {r["table_name"]: r["row_count"] for r in _row_counts(stored_tables(spark, gold_dir)).collect()}
    state = feed.apply_feed(_feed_state(spark, at), raw.order_lines, feed_path, files_per_batch)
    if state.last_batch > at.batch:
        folder = _new_folder(gold_dir, at.version + 1)
        customers = spark.read.parquet(f"{at.folder}/dim_customer")
        feed.merge_recency(state, customers, at.batch).write.parquet(f"{folder}/dim_customer")
        dims.dim_date(feed.order_dates(state), as_of).write.parquet(f"{folder}/dim_date")
        _commit(spark, gold_dir, Version(at.version + 1, folder, at.bulk, state.last_batch))
    after = _row_counts(stored_tables(spark, gold_dir))
    earlier = spark.createDataFrame(list(before.items()), "table_name string, rows_before long")
    return earlier.join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def read_star(spark: SparkSession, gold_dir: str) -> Star:
    """A star over written gold tables, for reports that should not rebuild it."""
    t = stored_tables(spark, gold_dir)
    return star_from_tables(*[t[name] for name in GOLD])
