"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsales.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts lineage: what follows never recomputes ``df``, also when an executor is lost.
    """
    folder = new_work_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
