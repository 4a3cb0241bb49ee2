"""Reading the sorted rows of a partition in whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_starts(rows: np.ndarray, keys: int) -> np.ndarray:
    """True at each row whose first ``keys`` columns differ from the row before."""
    return np.concatenate([np.ones(min(1, len(rows)), bool), (rows[1:, :keys] != rows[:-1, :keys]).any(axis=1)])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[np.ndarray]:
    """The rows of integer columns, in blocks that cut no group of equal first ``keys`` columns."""
    kept: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns], axis=1)
        if not len(rows):
            continue
        joined = np.concatenate([kept[-1][-1:], rows]) if kept else rows
        starts = np.flatnonzero(group_starts(joined, keys)[1:]) + 1 - bool(kept)
        if len(starts):
            yield np.concatenate([*kept, rows[: starts[-1]]])
            kept = [rows[starts[-1] :]]
        else:
            kept.append(rows)
    if kept:
        yield np.concatenate(kept)
