"""Bounded samples that don't depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 40


def hash_sample(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """About ``most`` of ``rows`` and never more, drawn by a hash of ``keys``; all of them if there are clearly fewer.

    Each row is judged alone, so no task or driver sees more than the sample. The share is set four standard
    deviations low; the limit acts only where very many rows have equal keys.
    """
    share = (most - 4 * most**0.5) / max(rows.count(), 1)
    drawn = F.pmod(F.xxhash64(*keys), F.lit(STEPS)) < int(min(1.0, max(share, 0.0)) * STEPS)
    return rows.where(drawn).limit(most)
