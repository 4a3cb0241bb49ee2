"""Orders of a very active customer are joined in several parts, with the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from starsales.operators.fact import join_customers

COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


def test_orders_of_a_busy_customer_are_dealt_over_tasks(spark):
    # Made up for the test: customer 1 has half of all orders, every tenth other order has none, 97 is unknown.
    order = F.col("order_id")
    customer = F.when(order % 2 == 0, 1).when(order % 10 == 1, None).otherwise(order % 100)
    orders = spark.range(4_000).select(F.col("id").alias("order_id")).withColumn("customer_id", customer.cast("long"))
    customers = spark.range(97).select(F.col("id").alias("customer_id"), F.lit("x").alias("city"))
    want = sorted(map(tuple, orders.join(customers, "customer_id").select("order_id", "customer_id", "city").collect()))
    usual = spark.conf.get(COALESCE)
    spark.conf.set(COALESCE, "false")
    try:
        joined = join_customers(orders, customers, rows_per_part=200).withColumn("task", F.spark_partition_id())
        rows = joined.select("order_id", "customer_id", "city", "task").collect()
    finally:
        spark.conf.set(COALESCE, usual)
    assert sorted(tuple(r)[:3] for r in rows) == want
    assert len({r.task for r in rows if r.customer_id == 1}) > 1


def test_no_orders_give_no_rows(spark):
    none = spark.createDataFrame([], "order_id long, customer_id long")
    assert join_customers(none, spark.range(3).withColumnRenamed("id", "customer_id")).count() == 0


def test_a_task_joins_no_more_orders_however_large_the_table(spark):
    orders = spark.range(40_000).select(F.col("id").alias("order_id"), (F.col("id") % 1_000).alias("customer_id"))
    customers = spark.range(1_000).select(F.col("id").alias("customer_id"), F.lit("x").alias("city"))
    joined = join_customers(orders, customers, rows_per_part=1_000)
    tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 40_000
    assert max(tasks) < 4_000
