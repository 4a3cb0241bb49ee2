"""How many tasks a step needs so that what each holds doesn't grow with its table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def tasks_for(table: DataFrame, rows_per_task: int) -> int:
    """As many tasks as keep each at about ``rows_per_task`` rows of a stored ``table``, and at least one a core."""
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / rows_per_task))
