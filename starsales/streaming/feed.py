"""Orders arriving after the bulk load, applied as a stream.

Tables of the feed are cut by ranges of order ids. A micro-batch adds its rows to a log, reads back the rows of the
ranges it touches, judges each of their orders anew and writes what follows from it: repeats, rows that can't
enter the fact, fact rows and monthly totals. Order numbers grow with time, so a batch touches few ranges,
and neither the bulk orders nor older feed rows outside them are read.

Every table has a folder per micro-batch and range, and the newest batch of a range counts. A batch lists its ranges
after all else is written. One that is stopped half-way thus changes nothing, and when it runs again it
writes the same folders. Since an order is always judged from all of its rows, results don't depend on how rows were
batched or in which order they came. No row is dropped for arriving late.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsales.functions import calendar as cal
from starsales.functions.money import money_ratio, share, sql_share
from starsales.operators import dims, fact
from starsales.plans.star import over_star
from starsales.schemas import FACT_COLUMNS, FACT_SALES, FEED_COLUMNS, MONEY_TOTAL, ORDER_FEED, table_schema
from starsales.session import new_work_dir
from starsales.sources.raw import Raw, read_or_empty, read_raw

# Bulk orders of one range, and the number of the last range, which takes all higher ids.
ORDERS_A_RANGE = 2_000_000
LAST_RANGE = 10_000

_PARTS = [("rev_sum", T.DecimalType(38, 2)), *[(name, T.LongType()) for name in ("rev_n", "qty_sum", "qty_n", "orders", "lines")]]
_PART_COLUMNS = [name for name, _ in _PARTS]
_PLACE = table_schema(("order_range", T.IntegerType()), ("batch_id", T.IntegerType()))
_RANGES = table_schema(("first", T.DoubleType()), ("width", T.DoubleType()), ("lo", T.DateType()), ("hi", T.DateType()))
_ORDER_IDS = table_schema(("order_id", T.LongType()), ("order_range", T.IntegerType()))


def _with(schema: T.StructType, *more: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([*schema.fields, *table_schema(*more).fields])


TABLES = {
    "rows": ORDER_FEED,
    "judged": _with(ORDER_FEED, ("reason", T.StringType())),
    "unmatched": _with(ORDER_FEED, ("reason", T.StringType())),
    "fact_sales": _with(FACT_SALES, ("arrived_at", T.TimestampType())),
    "totals": table_schema(("year_month", T.StringType()), ("late", T.BooleanType()), *_PARTS),
}


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob of itself."""
    if path.endswith("/") or os.path.isdir(path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


@dataclass(frozen=True)
class FeedState:
    """What the feed has stored under ``work_dir``, as of the batches in ``newest`` (range to batch)."""

    spark: SparkSession
    work_dir: str
    customers: DataFrame
    products: DataFrame
    newest: dict[int, int] = field(default_factory=dict)

    @property
    def last_batch(self) -> int:
        return max(self.newest.values(), default=-1)

    def log(self, name: str) -> DataFrame:
        """Everything ever written to a table."""
        return read_or_empty(self.spark, f"{self.work_dir}/{name}", T.StructType([*TABLES[name].fields, *_PLACE.fields]))

    def current(self, name: str) -> DataFrame:
        """A table's rows by the newest batch of each range. Only their folders are read."""
        folders = [batch * (1 << 20) + order_range for order_range, batch in self.newest.items()]
        return self.log(name).where((F.col("batch_id").cast("long") * (1 << 20) + F.col("order_range")).isin(folders)).drop("batch_id", "order_range")

    def up_to(self, last_batch: int | None = None) -> FeedState:
        """The state after ``last_batch``, or after all complete ones."""
        done = read_or_empty(self.spark, f"{self.work_dir}/batches", _PLACE)
        done = done if last_batch is None else done.where(F.col("batch_id") <= last_batch)
        newest = {r["order_range"]: r["batch"] for r in done.groupBy("order_range").agg(F.max("batch_id").alias("batch")).collect()}
        return FeedState(self.spark, self.work_dir, self.customers, self.products, newest)


def _bulk_ranges(state: FeedState, order_lines: DataFrame) -> tuple[float, float]:
    """Where ranges begin and how wide they are; cut once, with the bulk order ids stored by range."""
    path = f"{state.work_dir}/ranges"
    found = read_or_empty(state.spark, path, _RANGES).first()
    if not found:
        ends = F.percentile_approx(F.col("order_id").cast("double"), [0.01, 0.99], 1000)
        seen = order_lines.agg(ends.alias("ends"), F.count("*").alias("n"), F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
        first, last = seen["ends"] or (0.0, 0.0)
        width = max(1.0, (last - first) / math.ceil(max(seen["n"], 1) / ORDERS_A_RANGE))
        ids = order_lines.select("order_id").distinct().withColumn("order_range", _order_range(first, width))
        ids.hint("rebalance", "order_range").write.mode("overwrite").partitionBy("order_range").parquet(f"{state.work_dir}/order_ids")
        state.spark.createDataFrame([(first, width, seen["lo"], seen["hi"])], _RANGES).coalesce(1).write.mode("overwrite").parquet(path)
        found = state.spark.read.schema(_RANGES).parquet(path).first()
    return found["first"], found["width"]


def _order_range(first: float, width: float) -> Column:
    """The range of an order id, from -1 (below the bulk's ids) to a last one for all ids far above them."""
    place = F.floor((F.col("order_id").cast("double") - first) / width)
    return F.greatest(F.lit(-1), F.least(place, F.lit(LAST_RANGE))).cast("int")


def judge_rows(rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Feed rows with the ``reason`` they are ignored as repeats, null for those kept.

    ``already_loaded`` when ``loaded`` holds the order, ``later_delivery`` when the order arrived earlier too,
    ``duplicate_row`` for all copies but one of a row. One shuffle by order id serves the join and both windows.
    """
    known = loaded.select("order_id", F.lit(True).alias("_loaded"))
    order = Window.partitionBy("order_id")
    row = F.struct(*FEED_COLUMNS)
    copy = F.lag(row).over(order.orderBy(*FEED_COLUMNS[1:])).eqNullSafe(row)
    reason = (
        F.when(F.col("_loaded"), "already_loaded")
        .when(F.col("arrived_at") > F.min("arrived_at").over(order), "later_delivery")
        .when(copy, "duplicate_row")
    )
    return rows.join(known, "order_id", "left").withColumn("reason", reason).drop("_loaded")


def _late() -> Column:
    """Whether a row arrived after the month of its order date was over, by the UTC clock."""
    next_month = F.unix_date(F.add_months(F.trunc("order_date", "month"), 1)).cast("long")
    return F.unix_micros("arrived_at") >= next_month * 86_400_000_000


def _totals(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Pieces of the monthly series (null month: of all months) that can be added up.

    Sums carry the number of their non-null terms, so that a total is null exactly if every term was. Order counts
    add up because an order lies in one range, and either in the bulk or in the feed.
    """
    sales = sales.withColumn("year_month", cal.year_month("order_date"))
    # The sales are read and joined once: first to a row for each order and month, then to both kinds of totals.
    orders = sales.groupBy(*keys, "order_id", "year_month", "late").agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("rev_sum"),
        F.count("total_revenue").alias("rev_n"),
        F.coalesce(F.sum("quantity_sold"), F.lit(0)).alias("qty_sum"),
        F.count("quantity_sold").alias("qty_n"),
        F.count("*").alias("lines"),
    )
    # An order with several months counts in each of them, and once over all months.
    place = F.row_number().over(Window.partitionBy(*keys, "order_id").orderBy("year_month", "late"))
    sums = [F.sum(name).cast(kind).alias(name) for name, kind in _PARTS if name != "orders"]
    counts = [F.count("order_id").alias("in_month"), F.count(F.when(F.col("place") == 1, F.col("order_id"))).alias("in_all")]
    months = [*keys, "year_month", "late"]
    totals = orders.withColumn("place", place).groupingSets([months, keys], *months).agg(*sums, *counts)
    return totals.withColumn("orders", F.when(F.col("year_month").isNull(), F.col("in_all")).otherwise(F.col("in_month"))).select(*months, *_PART_COLUMNS)


def _apply(state: FeedState, rows: DataFrame, batch_id: int, order_range: Column) -> None:
    """Writes what follows from one micro-batch for every order range it touches."""

    def write(name: str, table: DataFrame) -> DataFrame:
        by_range = table.hint("rebalance", "order_range")
        by_range.write.mode("overwrite").partitionBy("order_range").parquet(f"{state.work_dir}/{name}/batch_id={batch_id}")
        return state.log(name).where(F.col("batch_id") == batch_id).drop("batch_id")

    touched = write("rows", rows.withColumn("order_range", order_range)).select("order_range").distinct().collect()
    own = F.col("order_range").isin([r["order_range"] for r in touched])
    so_far = state.log("rows").where(own & (F.col("batch_id") <= batch_id)).drop("batch_id")
    loaded = read_or_empty(state.spark, f"{state.work_dir}/order_ids", _ORDER_IDS).where(own)
    kept = write("judged", judge_rows(so_far, loaded)).where("reason is null").drop("reason")
    write("unmatched", fact.dropped_rows(kept, state.customers, state.products, extra_cols=["arrived_at", "order_range"]))
    sales = fact.enriched_sales(kept, state.customers, state.products, extra_cols=["arrived_at", "order_range"])
    sales = write("fact_sales", sales.select(*FACT_COLUMNS, "arrived_at", "order_range"))
    sales = sales.withColumn("order_date", cal.key_to_date("date_key")).withColumn("late", _late())
    write("totals", _totals(sales, ["order_range"]))
    # Last, for it makes the batch count.
    listed = state.spark.createDataFrame(touched, "order_range int").coalesce(1)
    listed.write.mode("overwrite").parquet(f"{state.work_dir}/batches/batch_id={batch_id}")


def apply_feed(state: FeedState, order_lines: DataFrame, feed_path: str, files_per_batch: int | None = None) -> FeedState:
    """Applies every feed file that ``state`` has not seen yet, and returns the new state.

    The checkpoint beside the tables remembers the files. ``order_lines`` are the bulk orders the state began with.
    """
    first, width = _bulk_ranges(state, order_lines)
    reader = state.spark.readStream.schema(ORDER_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(stream_path(feed_path))
        .writeStream.foreachBatch(lambda rows, batch_id: _apply(state, rows, batch_id, _order_range(first, width)))
        .option("checkpointLocation", f"{state.work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.up_to()


def run_feed(spark: SparkSession, raw: Raw, feed_path: str, work_dir: str | None = None, files_per_batch: int | None = None) -> FeedState:
    """Applies the feed to the raw tables in a folder of its own, without a stored star.

    The customers' and products' keys are written once, so that they stay the same whenever the folder is used again.
    """
    work_dir = work_dir or new_work_dir(spark, "order_feed")
    for name, make in (("customers", lambda: dims.customer_keys(raw.customers)), ("products", lambda: dims.dim_product(raw.products))):
        try:
            spark.read.parquet(f"{work_dir}/{name}")
        except AnalysisException:
            make().write.mode("overwrite").parquet(f"{work_dir}/{name}")
    state = FeedState(spark, work_dir, spark.read.parquet(f"{work_dir}/customers"), spark.read.parquet(f"{work_dir}/products"))
    return apply_feed(state, raw.order_lines, feed_path, files_per_batch)


def run_from_raw(spark: SparkSession, raw_dir: str, work_dir: str | None = None) -> FeedState:
    return run_feed(spark, read_raw(spark, raw_dir), f"{raw_dir.rstrip('/')}/order_feed.parquet", work_dir)


# --- what a state holds ------------------------------------------------------------


def skipped_rows(state: FeedState) -> DataFrame:
    """Feed rows ignored as repeats, with the reason."""
    return state.current("judged").where("reason is not null")


def unmatched_rows(state: FeedState) -> DataFrame:
    """Rows of new orders that can't enter the fact, with the reason."""
    return state.current("unmatched")


def appended_fact(state: FeedState) -> DataFrame:
    """The fact rows the feed adds."""
    return state.current("fact_sales").select(*FACT_COLUMNS)


def order_dates(state: FeedState) -> DataFrame:
    """The first and last order date of the bulk rows and of the feed's, as ``order_date``."""
    bulk = state.spark.read.parquet(f"{state.work_dir}/ranges").select("lo", "hi")
    fed = state.log("rows").agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return bulk.union(fed).select(F.explode(F.array("lo", "hi")).alias("order_date"))


def merge_recency(state: FeedState, dim_customer: DataFrame, after_batch: int = -1) -> DataFrame:
    """``dim_customer`` with last order dates raised by every feed row of batches after ``after_batch``."""
    fed = dims.last_order_dates(state.log("rows").where((F.col("batch_id") > after_batch) & (F.col("batch_id") <= state.last_batch)))
    both = dim_customer.join(fed.withColumnRenamed("last_order_date", "_fed"), "customer_id", "left")
    return both.withColumn("last_order_date", F.greatest("last_order_date", "_fed")).select(dim_customer.columns)


def merged_customers(state: FeedState, raw: Raw) -> DataFrame:
    """The customer dimension after the feed."""
    return merge_recency(state, dims.dim_customer(raw.customers, raw.order_lines, keyed=state.customers))


def _live_totals(state: FeedState, raw: Raw) -> DataFrame:
    """The totals of the bulk fact, computed once and stored, and those of the feed."""
    path = f"{state.work_dir}/bulk_totals"
    if read_or_empty(state.spark, path, TABLES["totals"]).isEmpty():
        bulk = fact.enriched_sales(raw.order_lines, state.customers, state.products)
        _totals(bulk.withColumn("late", F.lit(False)), []).write.mode("overwrite").parquet(path)
    return read_or_empty(state.spark, path, TABLES["totals"]).unionByName(state.current("totals"))


def _sums(wanted: Column) -> dict[str, Column]:
    of = {c: F.coalesce(F.sum(F.when(wanted, F.col(c))), F.lit(0)) for c in _PART_COLUMNS}
    return {
        "total_revenue": F.when(of["rev_n"] > 0, of["rev_sum"]).cast(MONEY_TOTAL),
        "total_quantity": F.when(of["qty_n"] > 0, of["qty_sum"]).cast("long"),
        "total_orders": of["orders"].cast("long"),
    }


def live_monthly(state: FeedState, raw: Raw) -> DataFrame:
    """The monthly sales series including the feed."""
    months = _live_totals(state, raw).where("year_month is not null").groupBy("year_month")
    return months.agg(*[c.alias(name) for name, c in _sums(F.lit(True)).items()]).orderBy("year_month")


def live_kpis(state: FeedState, raw: Raw) -> DataFrame:
    """The headline figures including the feed; one row."""
    one = _live_totals(state, raw).where("year_month is null").agg(*[c.alias(name) for name, c in _sums(F.lit(True)).items()])
    ticket = money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_ticket")
    return one.select("total_revenue", "total_orders", "total_quantity", ticket)


def late_row_restatements(state: FeedState, raw: Raw) -> DataFrame:
    """What rows that arrived after their month was over added to each month.

    A month is published from 00:00 UTC on the first day of the next one. Bulk rows are never late. ``restated_share``
    is late over published revenue, null unless the latter is above 0.
    """
    months = _live_totals(state, raw).where("year_month is not null").groupBy("year_month")
    columns = []
    for name, condition in (("published", ~F.col("late")), ("late", F.col("late"))):
        sums = _sums(condition)
        columns.append(F.coalesce(sums["total_revenue"], F.lit(0)).cast(MONEY_TOTAL).alias(f"{name}_revenue"))
        columns.append(sums["total_orders"].alias(f"{name}_orders"))
    restated = share(F.col("late_revenue"), F.col("published_revenue")).alias("restated_share")
    return months.agg(*columns).select("*", restated).orderBy("year_month")


# SQL for DuckDB over the raw tables: the restatements, with the feed read as one table.
LATE_ROW_RESTATEMENTS_SQL = over_star(f"""
, first AS (
    SELECT order_id, min(arrived_at) AS arrived_at FROM order_feed
    WHERE order_id NOT IN (SELECT order_id FROM order_lines) GROUP BY order_id
),
kept AS (SELECT DISTINCT f.* FROM order_feed f JOIN first USING (order_id, arrived_at)),
every_row AS (
    SELECT year_month, order_id, total_revenue, false AS late FROM sales
    UNION ALL
    SELECT strftime(k.order_date, '%Y-%m'), k.order_id, CAST(k.quantity * p.current_price AS DECIMAL(18,2)),
           k.arrived_at >= date_trunc('month', k.order_date) + INTERVAL 1 MONTH
    FROM kept k JOIN dim_customer c ON k.customer_id = c.customer_id JOIN dim_product p ON k.product_id = p.product_id
    WHERE k.order_date IS NOT NULL
),
months AS (
    SELECT year_month,
           CAST(coalesce(sum(total_revenue) FILTER (NOT late), 0) AS DECIMAL(28,2)) AS published_revenue,
           count(DISTINCT order_id) FILTER (NOT late) AS published_orders,
           CAST(coalesce(sum(total_revenue) FILTER (late), 0) AS DECIMAL(28,2)) AS late_revenue,
           count(DISTINCT order_id) FILTER (late) AS late_orders
    FROM every_row GROUP BY year_month
)
SELECT *, {sql_share("late_revenue", "published_revenue")} AS restated_share FROM months""")
