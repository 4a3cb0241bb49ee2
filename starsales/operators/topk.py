"""Top-k rows per group.

``row_number`` filtered to ``<= k`` lets Spark trim each partition to k rows
per group before the shuffle, so a group holding a third of all rows still
sends only k rows per map task to the task that ranks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
