"""Removing byte strings that already occur earlier in the corpus.

Suffixes are ordered only through the threshold length, most significant digits
first, and each pass keeps only suffixes whose digits so far repeat. Equal groups after
the last pass are exactly the repeated strings.

Sorting every suffix would move many times the text. But equal strings also agree
on where their smallest 32-byte digit lies, so one suffix for each such digit stands for all
strings around it, and a pass moves about one row for 35 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.llm.sorted_groups import group_starts
from starsales.llm.staging import staged

DIGIT = 32
BROADCAST_IDS = 1_000_000
SIDE_BITS = 24
CHUNK = 1 << 20
BATCH = 1 << 25  # bytes of text whose rows are sent together
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def _digits(data: np.ndarray) -> np.ndarray:
    """A hash of the ``DIGIT`` bytes from each position."""
    hashes, size, factor = BYTE_VALUES[data], 1, int(MULTIPLIER)
    while size < DIGIT:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    return _mixed(hashes)


def _string_hashes(digits: np.ndarray, start: np.ndarray, stop: np.ndarray, longest: int) -> np.ndarray:
    """A hash of the bytes from ``start`` to ``stop``, which are at most ``longest`` apart."""
    out = (stop - start).astype(np.uint64)
    for skip in range(0, longest, DIGIT):
        out = _mixed(out * MULTIPLIER + digits[np.minimum(start + skip, stop - DIGIT)])
    return out


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _landmarks(data: np.ndarray, length: int) -> np.ndarray:
    """One row for each position that is the smallest digit of some ``length``-byte string.

    Columns: the digit's hash, the hash of all bytes of the strings that share it, where the
    first starts, where the last stops, and short hashes of the digit with what stands before and
    behind it. Every string around the digit holds one of those two sides whole.
    """
    digits = _digits(data)
    ranked = (digits & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(digits), dtype=np.uint64)
    least = (_sliding_least(ranked, length - DIGIT + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    stop = np.append(first[1:], len(least)) - 1 + length
    place = least[first]
    whole = _mixed(_string_hashes(digits, first, stop, 2 * length - DIGIT) + (place - first).astype(np.uint64))
    half = (length - DIGIT) // 2
    sides = np.zeros(len(place), np.uint64)
    for begin in (place - half, place):
        inside = (begin >= 0) & (begin + DIGIT + half <= len(data))
        at = np.where(inside, begin, 0)
        side = np.where(inside, _string_hashes(digits, at, at + DIGIT + half, DIGIT + half), digits[place] + first.astype(np.uint64))
        sides = sides << np.uint64(SIDE_BITS) | _mixed(side) >> np.uint64(64 - SIDE_BITS)
    return np.stack([digits[place].view(np.int64), whole.view(np.int64), first, stop, sides.view(np.int64)], axis=1)


def _parts(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A long text in overlapping chunks, so that each string of ``length`` lies in one."""
    for at in range(0, max(1, len(data) - length + 1), CHUNK):
        yield at, data[at : at + CHUNK + length - 1]


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


# Suffixes to compare; strings that are found already have ``sides`` -1 and group by document.
SUFFIXES = "digit long, whole long, doc_id long, start long, stop long, sides long"
# ``open`` spans have strings left to compare: those with the bytes before the digit, behind it, or both.
SPANS = "doc_id long, start long, stop long, open int"
BEFORE, BEHIND = 1, 2


def _first_of_equals(rows: np.ndarray) -> np.ndarray:
    """For sorted rows, the first row that has the same digit and ``whole``."""
    new = group_starts(rows, 2)
    return rows[new][np.cumsum(new) - 1]


def _suffix_rows(held: list[np.ndarray]) -> pa.RecordBatch:
    """Of equal rows only the earliest is left to compare, so that a very common string costs a row a batch."""
    rows = np.concatenate(held)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    later = (rows[:, 2:4] != _first_of_equals(rows)[:, 2:4]).any(axis=1)
    spans = rows[later][:, 2:5]
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    if len(spans):  # join those that touch
        new = np.concatenate([[True], (spans[1:, 0] != spans[:-1, 0]) | (spans[1:, 1] > spans[:-1, 2])])
        at = np.flatnonzero(new)
        spans = np.stack([spans[at, 0], spans[at, 1], np.maximum.reduceat(spans[:, 2], at)], axis=1)
    blank = np.zeros(len(spans), np.int64)
    known = np.stack([spans[:, 0], blank, *spans.T, blank - 1], axis=1)
    names = ["digit", "whole", "doc_id", "start", "stop", "sides"]
    return pa.record_batch([pa.array(c) for c in np.concatenate([rows[~later], known]).T], names=names)


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The first pass's rows, one for each landmark of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = _bytes(text)
                for at, part in _parts(data, length) if len(data) >= length else ():
                    digit, whole, start, stop, sides = _landmarks(part, length).T
                    ids = np.full(len(digit), doc_id)
                    held.append(np.stack([digit, whole, ids, start + at, stop + at, sides], axis=1))
                    size += len(part)
                    if size >= BATCH:
                        yield _suffix_rows(held)
                        held, size = [], 0
        if held:
            yield _suffix_rows(held)

    return docs.where("doc_id is not null").mapInArrow(scan, SUFFIXES)


def _with_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents without and with ``spans``, the latter with arrays of their starts and stops.

    While the ids are few enough to broadcast, only texts with spans are shuffled.
    """
    lists = staged(spans.groupBy("doc_id").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("start", "stop", "open")]), "spans")
    ids = lists.select("doc_id")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti"), docs.join(ids, "doc_id", "left_semi").join(lists, "doc_id")


def _strings(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """The last pass's rows: every string of the open spans, with hashes of all its bytes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text, *spans in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                data = _bytes(text)
                for start, stop, sides in zip(*(column.as_py() for column in spans)):
                    own = data[start:stop]
                    if len(own) < length:
                        continue
                    digits = _digits(own)
                    middle = int(np.argmin(digits >> np.uint64(32))) - (length - DIGIT) // 2
                    first = np.arange(len(own) - length + 1)
                    first = first[(first <= middle) & bool(sides & BEFORE) | (first >= middle) & bool(sides & BEHIND)]
                    # Two hashes, since one of 64 bits would take different strings for equal in a large corpus.
                    hashes = [_string_hashes(d, first, first + length, length).view(np.int64) for d in (digits, _mixed(digits))]
                    ids, blank = np.full(len(first), doc_id), np.zeros(len(first), np.int64)
                    held.append(np.stack([*hashes, ids, first + start, first + start + length, blank], axis=1))
                    size += len(first)
                    if size >= BATCH // DIGIT:
                        yield _suffix_rows(held)
                        held, size = [], 0
        if held:
            yield _suffix_rows(held)

    _, listed = _with_spans(docs, spans.where("open > 0"))
    return listed.mapInArrow(scan, SUFFIXES)


def _shared_sides(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which sides each ``first`` row has in common with one of the same digit and other bytes."""
    digit = np.cumsum(group_starts(rows, 1))
    kinds = group_starts(rows, 2)
    shared = np.zeros(len(rows), np.int32)
    for which, shift in ((BEHIND, 0), (BEFORE, SIDE_BITS)):
        side = (digit << SIDE_BITS) | (rows[:, 5] >> shift & ((1 << SIDE_BITS) - 1))
        _, same, count = np.unique(side[kinds], return_inverse=True, return_counts=True)
        shared[kinds] |= np.where(count[same] > 1, which, 0).astype(np.int32)
    return np.where(first, shared[np.flatnonzero(kinds)[np.cumsum(kinds) - 1]], 0)


def _compared(suffixes: DataFrame) -> DataFrame:
    """Spans that repeat an earlier string as a whole, and ``open`` ones that may do so in part.

    A span stays open if its digit also occurs among other bytes, but with the same bytes on one side:
    the next pass looks at its strings. Rows are compared batch by batch, with the first row of the last
    string carried on, so a digit of very many rows needs no more memory. Where a batch may cut
    a digit's rows apart, all of them stay open.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.empty((0, 6), np.int64)
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            known, fresh = rows[rows[:, 5] == -1], rows[rows[:, 5] != -1]
            rows = np.concatenate([carried, fresh])
            earliest = _first_of_equals(rows)
            later = (rows[:, 2:4] != earliest[:, 2:4]).any(axis=1)
            sides = _shared_sides(rows, ~later)
            sides[~later & np.isin(rows[:, 0], [*carried[:, 0], *rows[-1:, 0]])] = BEFORE | BEHIND
            keep = later | (sides > 0)
            keep[: len(carried)] = False
            carried = earliest[-1:]
            columns = np.concatenate([known[:, 2:5], rows[keep, 2:5]]).T
            still_open = np.concatenate([np.zeros(len(known), np.int32), sides[keep]]).astype(np.int32)
            yield pa.record_batch([*map(pa.array, columns), pa.array(still_open)], names=["doc_id", "start", "stop", "open"])

    dealt = suffixes.repartition("digit").sortWithinPartitions("digit", "whole", "doc_id", "start")
    return dealt.mapInArrow(compare, SPANS)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, out = batch.slice(at, 500), []
            for doc_id, text, starts, stops in zip(part.column(0).to_pylist(), *part.columns[1:]):
                data, removed, runs = _bytes(text), 0, 0
                if starts.is_valid and len(starts):
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, np.minimum(starts.values.to_numpy(), len(data)), 1)
                    np.add.at(change, np.minimum(stops.values.to_numpy(), len(data)), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed = int(gone.sum())
                    runs = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
                    data = data[~gone]
                kept = data.tobytes()
                out.append((doc_id, len(data) + removed, removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Each text without the bytes of ``length``-byte strings that also start earlier.

    Earlier means in a document of smaller id, or before in the same one; overlaps count. Strings are
    judged on the input, and matches never cross documents. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept``, the remaining bytes.

    A null text counts as empty. A row with a null id is kept whole and is no earlier place for others.
    Rows that share an id share what is removed, and don't count as repeats of one another.
    ``length`` is at least 64.
    """
    if length < 2 * DIGIT:
        raise ValueError(f"length must be at least {2 * DIGIT}")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spans = staged(_compared(_suffixes(docs, length)), "spans")
    found = spans.union(_compared(_strings(docs, spans, length))).where("open = 0")
    whole, listed = _with_spans(docs, found)
    none = F.lit(None).cast("array<long>")
    return whole.select("*", none.alias("starts"), none.alias("stops")).union(listed.drop("opens")).mapInArrow(_cut, KEPT)
