"""Counts over a whole text that quality rules are made of."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for at, window in enumerate(windows):
        before = first.setdefault(window, at)
        if before != at:
            for start in (before, at):
                covered[start] += 1
                covered[start + WINDOW] -= 1 if start + WINDOW <= len(words) else 0
    return int((np.cumsum(covered[:-1]) > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text. Words are separated by ASCII white space only."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data) - len(data.translate(None, CAPITALS)),
        len(set(words)),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([count_text(text.as_py()) for text in batch.column(1)], np.int64)
            columns = [pa.array(c) for c in counts.reshape(-1, len(COUNTS)).T]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", *COUNTS])

    schema = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)


def rule_shares(counts: np.ndarray) -> np.ndarray:
    """The counts as figures that don't grow with the text, one row a document."""
    words, chars, symbols, lines, repeated, capitals, distinct = counts.astype(float).T
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack(
        [
            np.log1p(words),
            chars / per_word,
            symbols / per_char,
            lines / per_word,
            repeated / per_word,
            capitals / per_char,
            distinct / per_word**0.8,
        ],
        axis=1,
    )
