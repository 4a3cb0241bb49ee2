"""Stretches of words that repeat with a period, found in tiles sized by the period.

Periods are taken by octave: 1 to 7, 8 to 15, 16 to 31 and so on. For each octave a text is cut into
overlapping tiles around boundaries half an octave's end apart or closer, so that every run crosses a boundary with a whole
period on its right. Two Z-functions from the boundary say how far each period reaches to both sides. A tile
may see a part of a run only; the parts are shuffled by document and period and stitched where they overlap by a period.

Tiles are solved by the task that reads the text, since sending them would move every word many times. Boundaries without a
six-word string that comes back at a distance of the octave are left out: no run crosses them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsales.llm.staging import staged
from starsales.llm.word_keys import hash_words, joined, slices

BLANKS = b" \t\n\x0b\x0c\r"
LEAST_WORDS = 12
# Any run repeats this many words one period on.
GRAM = 6
FIRST_OCTAVE = 8
BYTES_AT_ONCE = 1 << 21

PART = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
RUNS = "array<struct<start: long, period: long, length: long>>"


def z_function(row: list[int], count: int) -> list[int]:
    """For each of the first ``count`` places of ``row``, how many items from there equal those from its start."""
    n, left, right = len(row), 0, 0
    out = [n] + [0] * (count - 1)
    for i in range(1, count):
        size = min(right - i, out[i - left]) if i < right else 0
        while i + size < n and row[size] == row[i + size]:
            size += 1
        if i + size > right:
            left, right = i, i + size
        out[i] = size
    return out


def _prime_factors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] * (n > 1)


def solve_tile(words: list[int], boundary: int, low: int, high: int) -> Iterator[tuple[int, int, int]]:
    """``(period, start, end)`` of each run, or part of one, across ``boundary`` with a smallest period from ``low`` to below ``high``."""
    begin = max(boundary - 2 * high, 0)
    ahead = z_function(words[boundary : boundary + 3 * high], min(high, len(words) - boundary))
    before = words[begin:boundary][::-1]
    reach = min(high - 1, len(words) - boundary)
    behind = z_function([*before, -1, *words[begin : boundary + reach][::-1]], len(before) + 2 + max(reach - low, 0))
    for period in range(low, len(ahead)):
        back = behind[len(before) + 1 + reach - period]
        if back + ahead[period] < max(period, LEAST_WORDS - period):
            continue
        # A shorter period that divides this one shows in the first words after the boundary.
        if not any(period // p + ahead[period // p] >= period for p in _prime_factors(period)):
            yield period, boundary - back, boundary + period + ahead[period]


def run_parts(words: np.ndarray, grams: np.ndarray) -> set[tuple[int, int, int]]:
    """All parts of the runs of one text. ``grams`` are keys of its six-word strings."""
    ids = np.unique(words, return_inverse=True)[1].tolist()
    places, group = np.arange(len(grams)), np.unique(grams, return_inverse=True)[1]
    # Places ordered by string; strings lie further apart than any distance looked for.
    spread = group * (4 * len(words) + 4 * FIRST_OCTAVE) + places
    in_order = np.append(np.sort(spread), np.iinfo(np.int64).max)
    found: set[tuple[int, int, int]] = set()
    low, high = 1, FIRST_OCTAVE
    while 2 * low <= len(words):
        returns = in_order[np.searchsorted(in_order, spread + low)] - spread < high
        step = max(low, GRAM)
        boundaries = np.arange(0, len(words), step)
        seen = np.concatenate([[0], np.cumsum(returns)])
        around = seen[np.clip(boundaries + step, 0, len(grams))] - seen[np.clip(boundaries - step, 0, len(grams))]
        for boundary in boundaries[around > 0].tolist():
            found.update(solve_tile(ids, boundary, low, high))
        low, high = high, 2 * high
    return found


def _parts_of_texts(texts: list[bytes]) -> list[list[dict]]:
    words = hash_words(texts, BLANKS)
    counts = np.bincount(words.text, minlength=len(texts))
    ends = np.cumsum(counts)
    key = words.key
    grams = key[: max(len(key) - GRAM + 1, 0)]
    for i in range(1, GRAM):
        grams = joined(grams, key[i : i + len(grams)])
    # Strings that run into the next text don't count; equal ones are looked for within a text.
    text_of = words.text[: len(grams)]
    whole = text_of == words.text[GRAM - 1 :][: len(grams)]
    own, text_of = joined(grams, text_of.astype(np.uint64))[whole], text_of[whole]
    order = np.argsort(own)
    again = order[1:][own[order[1:]] == own[order[:-1]]]
    found: list[list[dict]] = [[] for _ in texts]
    for text in np.unique(text_of[again]).tolist():
        begin, end = ends[text] - counts[text], ends[text]
        parts = run_parts(key[begin:end], grams[begin : end - GRAM + 1])
        found[text] = [{"period": q, "start": s, "end": e} for q, s, e in sorted(parts)]
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        for a, b in slices(sizes, BYTES_AT_ONCE):
            words = [(text or "").encode().split() for text in batch.column(1)[a:b].to_pylist()]
            texts = [b" ".join(row) for row in words]
            columns = [
                batch.column(0)[a:b],
                pa.array(map(len, words), pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array(_parts_of_texts(texts), pa.list_(PART)),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "words", "parts"])


def _stitched(parts: DataFrame) -> DataFrame:
    """Whole runs from their parts: parts of one run share at least a period, neighbouring runs less."""
    in_order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int")
    runs = parts.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    runs = runs.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select("row", F.struct("start", "period", (F.col("end") - F.col("start")).alias("length")).alias("run"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words after the first period of any run."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("words").to_pylist(), batch.column("runs").to_pylist()):
            words = text.split(" ")
            kept = np.ones(len(words), bool)
            for run in runs:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            texts.append(" ".join([words[i] for i in np.flatnonzero(kept)]))
        yield pa.record_batch([*batch.columns[:3], pa.array(texts, pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text of ``docs`` (``doc_id``, ``text``), and the text with each run cut to its first period.

    A run is a longest stretch of at least 12 words and two periods in which words a period apart are equal; ``period``
    is its smallest. ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0, ``period``, ``length``, in this
    order) and ``collapsed`` (the words left, joined by a space). Words are separated by ASCII white space. A null or
    blank text has no words; repeated rows each have a result.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_words long, words string, parts array<struct<period: long, start: long, end: long>>"
    scanned = staged(read.mapInArrow(_scan, schema).withColumn("row", F.monotonically_increasing_id()), "run-parts")

    parts = scanned.select("row", F.inline("parts"))
    runs = _stitched(parts).groupBy("row").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    repeating = scanned.where(F.size("parts") > 0).join(runs, "row").select("doc_id", "n_words", "runs", "words")
    collapsed = repeating.mapInArrow(_collapse, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
    plain = scanned.where(F.size("parts") == 0).select("doc_id", "n_words", F.array().cast(RUNS).alias("runs"), F.col("words").alias("collapsed"))
    return collapsed.union(plain)


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each document (ties: first start, then least period), and digests of all runs and of the words left."""
    by_length = lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", by_length))
    length, period = longest["length"], -longest["period"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["start"]).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
