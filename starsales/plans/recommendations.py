"""Products to offer each customer next.

Every product stands on two shelves, one that holds all products and one for its category, each
ordered by number of buyers. A customer's best new products are then the first free places on the
shelves they know, so no customer is ever paired with the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.operators.tasks import tasks_for
from starsales.operators.topk import top_per_group
from starsales.plans.star import Star

ALL_PRODUCTS = "all products"
# Purchases whose customers a task serves comfortably.
PURCHASES_PER_TASK = 300_000


def purchases(star: Star) -> DataFrame:
    """Which customer bought which product, once each; to be stored before it is used."""
    return star.sales.select("customer_id", "product_id", "category").distinct()


def _shelf() -> Column:
    return F.coalesce(F.concat(F.lit("category "), F.col("category")), F.lit("no category"))


def category_loyalty(bought: DataFrame) -> DataFrame:
    """One row: ``loyalty``, how much a purchase tells about the category of the customer's next product.

    Two products of one customer share a category more often than two products of different customers
    if customers have favourite categories. The excess is 0 when they have none and grows without bound
    as customers keep to a single one. Each customer with two products or more counts the same.
    """
    n = F.col("n")
    by_customer = bought.select("customer_id", _shelf().alias("shelf")).repartition(tasks_for(bought, PURCHASES_PER_TASK), "customer_id")
    per_category = by_customer.groupBy("customer_id", "shelf").agg(F.count("*").alias("n"))
    per_customer = per_category.groupBy("customer_id").agg(F.sum(n * (n - 1)).alias("same"), F.sum(n).alias("n"))
    within = per_customer.where(n > 1).agg(F.avg(F.col("same") / (n * (n - 1))).alias("within"))
    shares = per_category.groupBy("shelf").agg(F.sum(n).cast("double").alias("n"))
    chance = shares.agg((F.sum(n * n) / F.pow(F.sum(n), F.lit(2))).alias("chance"))
    excess = (F.col("within") - F.col("chance")) / F.greatest(1 - F.col("within"), F.lit(1e-6))
    return within.crossJoin(F.broadcast(chance)).select(F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(0.0)).alias("loyalty"))


def shelves(bought: DataFrame) -> DataFrame:
    """Each bought product's place on its two shelves, with ``pull``: what one purchase there adds to its score.

    Two rows for each product of the catalog, however many orders there are.
    """
    buyers = bought.groupBy("product_id", _shelf().alias("own")).agg(F.count("*").alias("buyers"))
    placed = buyers.select("product_id", "buyers", F.explode(F.array(F.lit(ALL_PRODUCTS), F.col("own"))).alias("shelf"))
    shelf = Window.partitionBy("shelf")
    everything = F.sum(F.when(F.col("shelf") == ALL_PRODUCTS, F.col("buyers"))).over(Window.partitionBy())
    share = F.sum("buyers").over(shelf) / everything
    pull = F.when(F.col("shelf") == ALL_PRODUCTS, 0.0).otherwise(F.col("loyalty") / share)
    return placed.crossJoin(F.broadcast(category_loyalty(bought))).select(
        "shelf",
        "product_id",
        "buyers",
        F.row_number().over(shelf.orderBy(F.desc("buyers"), "product_id")).cast("bigint").alias("place"),
        F.count("*").over(shelf).alias("places"),
        pull.alias("pull"),
    )


def _no_places() -> Column:
    return F.array().cast("array<bigint>")


def _first_free(after: Column, before: Column, free_earlier: Column, k: int) -> Column:
    """The places between two taken ones that are among the shelf's first ``k`` free places."""
    last = F.least(before - 1, after + k - free_earlier)
    return F.when(last > after, F.sequence(after + 1, last)).otherwise(_no_places())


def recommend_products(bought: DataFrame, placed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best products that each customer hasn't bought, from stored :func:`purchases` and :func:`shelves`.

    A product scores its number of buyers, raised by ``pull`` for each of the customer's purchases in its
    category. Without favourite categories in the data this is the order of popularity. Customers who have
    bought nearly everything get the few products that are left; ties go to the smaller product id.

    The first ``k`` free places of the common shelf and of each shelf the customer bought from hold the best
    ``k`` products, because scores fall along a shelf. A customer has at most two rows for each
    product of the catalog, so all of them fit one task.
    """
    taken = bought.join(placed, "product_id").select("customer_id", "shelf", "place", "places", "pull")
    shelf = Window.partitionBy("customer_id", "shelf")
    in_order = shelf.orderBy("place")
    place, nth = F.col("place"), F.col("nth")
    following = F.coalesce(F.lead("place").over(in_order), F.col("places") + 1)
    seen = taken.repartition(tasks_for(bought, PURCHASES_PER_TASK), "customer_id").select(
        "customer_id",
        "shelf",
        "place",
        F.row_number().over(in_order).cast("bigint").alias("nth"),
        following.alias("following"),
        (1 + F.col("pull") * F.count("*").over(shelf)).alias("raised"),
    )
    start = F.when(nth == 1, _first_free(F.lit(0).cast("bigint"), place, F.lit(0), k)).otherwise(_no_places())
    free = F.explode(F.concat(start, _first_free(place, F.col("following"), place - nth, k)))
    offers = seen.select("customer_id", "shelf", "raised", free.alias("place")).join(placed, ["shelf", "place"])
    # A product found on both shelves counts with its category's score, the higher one.
    scored = offers.groupBy("customer_id", "product_id").agg(F.max(F.col("buyers") * F.col("raised")).alias("score"))
    best = top_per_group(scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], k)
    return best.select("customer_id", F.col("rank").cast("bigint").alias("rank"), "product_id", "score")
