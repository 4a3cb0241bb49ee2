"""Dense surrogate keys 1..N in business-id order, without a global sort task.

``row_number() over (order by id)`` moves every row into one task. Instead the
ids are cut into ranges at approximate quantiles (a cut point for about two million ids
is the only thing collected to the driver), rows are numbered within their
range, and each range adds the row count of all earlier ranges. The keys are
the exact ranks of the ids and do not depend on where the cuts fall, on row
order or on partitioning.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that sort comfortably in one task.
ROWS_PER_RANGE = 2_000_000


def cut_points(tables: list[tuple[DataFrame, str]]) -> list[list[float]]:
    """Range cut points for several (table, id column) pairs, about ``ROWS_PER_RANGE`` ids apart.

    One job counts the ids of every table, another finds the quantiles at the cuts. The
    driver receives one number per range.
    """

    def union_of(frames: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, frames)

    counts = union_of(
        [df.agg(F.lit(i).alias("i"), F.count(F.col(c)).alias("n")) for i, (df, c) in enumerate(tables)]
    ).collect()
    ranges = {r["i"]: max(1, math.ceil(r["n"] / ROWS_PER_RANGE)) for r in counts}
    probes = [
        tables[i][0].agg(
            F.lit(i).alias("i"),
            # An error of a twentieth of a range at most.
            F.percentile_approx(F.col(tables[i][1]).cast("double"), [k / n for k in range(1, n)], 20 * n).alias("q"),
        )
        for i, n in ranges.items()
        if n > 1
    ]
    found = {r["i"]: sorted(set(r["q"])) for r in union_of(probes).collect()} if probes else {}
    return [found.get(i, []) for i in range(len(tables))]


def _checked_id(id_col: str, w, message: str):
    """The id, or a failure when the previous row in id order has the same id."""
    repeated = F.lag(F.col(id_col)).over(w) == F.col(id_col)
    return F.when(repeated, F.raise_error(F.lit(message)).cast("bigint")).otherwise(F.col(id_col))


def with_dense_key(
    df: DataFrame, id_col: str, key_col: str, fail_on_repeat: str | None = None, cuts: list[float] | None = None
) -> DataFrame:
    """Add ``key_col``, the 1-based rank of ``id_col`` (non-null, unique ids).

    With ``fail_on_repeat`` set, a repeated id makes the query fail with that
    message when it runs, instead of silently giving two keys. The check is
    attached to the id column itself, so it runs in every query that uses
    the ids, even one that never reads the key. ``cuts`` from
    :func:`cut_points` may be passed in to share one job among tables.
    """
    if cuts is None:
        cuts = cut_points([(df, id_col)])[0]
    # Monotone in the id, so equal ids share a range and ranges keep id order.
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_id_double", outputCol="_range")
    ranged = bucketizer.transform(df.withColumn("_id_double", F.col(id_col).cast("double")))
    ranged = ranged.withColumn("_range", F.col("_range").cast("int")).drop("_id_double")

    w = Window.partitionBy("_range").orderBy(F.col(id_col))
    # A task of its own for each range: dealt by hash, several ranges would be sorted in one task.
    numbered = ranged.repartitionById(len(splits) - 1, "_range").withColumn("_rn", F.row_number().over(w))
    if fail_on_repeat:
        numbered = numbered.withColumn(id_col, _checked_id(id_col, w, fail_on_repeat))

    # One row for about ROWS_PER_RANGE ids: broadcast, since a shuffled join would deal the ranges by hash again.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    keyed = numbered.join(F.broadcast(offsets), "_range")
    return keyed.withColumn(key_col, (F.col("_offset") + F.col("_rn")).cast("bigint")).drop("_range", "_rn", "_offset")
