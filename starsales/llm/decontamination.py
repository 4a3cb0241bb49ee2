"""Finding benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.llm.word_cache import WordCache, kept_reader

WINDOW = 5
LINE_END = 1
FILTER_BITS = 22
# Names and signs of common units; they count as a unit only after a number.
UNITS = frozenset(
    "% $ € £ km m cm mm mi miles mile ft feet foot inch inches yd yards kg g mg lb lbs oz pounds grams l ml liters litres "
    "gallons s sec seconds min minutes h hr hours days weeks months years kmh mph km/h dollars euros cents c f °c °f".split()
)
NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(?:st|nd|rd|th)?%?")
EDGES = re.compile(r"^[^\w$€£%°+-]+|[^\w$€£%°]+$")
PLAIN, NAME, NUMERIC, UNIT = range(4)
PLACEHOLDERS = np.array([0, 0x1F3D5B79A2C4E6F1, 0x2E4C6A88B3D5F701, 0x3D5B7997C4E6082F], np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)

PLACE_BITS = 1 << np.arange(WINDOW)[::-1]
# For each set of places in a window, as bits, its subsets that are not empty.
SUBSETS = np.array([[0 < part == part & whole for part in range(1 << WINDOW)] for whole in range(1 << WINDOW)])

WINDOWS = "id long, template boolean, window long, place int, slots array<string>, guessed boolean"


def _word_code(word: str) -> int:
    """A hash of the word with its kind in the low bits, and whether a sentence ends after it. 0: no word, ``LINE_END``: a line break."""
    if word == "\n":
        return LINE_END
    bare = EDGES.sub("", word)
    if not bare:
        return 0
    low = bare.lower()
    if NUMBER.fullmatch(bare):
        kind = NUMERIC
    elif low in UNITS:
        kind = UNIT
    else:
        kind = NAME if bare[0].isupper() and not bare.isupper() else PLAIN
    return xxhash.xxh64_intdigest(low) >> 4 << 3 | kind << 1 | (word[-1] in ".!?:") | 1 << 63


class Windows:
    """Hashes a text's word windows, as written and with typed placeholders.

    A capital at the start of a sentence or line may belong to a name or not, so windows over one are hashed in
    both readings.
    """

    def __init__(self):
        self.codes = WordCache()

    def read(self, text: str) -> tuple[list[str], np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]:
        """The text's words, where its real words stand among them, and its number of windows.

        Then each window's place, hash and placeholders, as bits: all windows as written, all as templates, and
        those with sentence starts read as names.
        """
        words = text.replace("\n", " \n ").split(" ")
        codes = self.codes
        codes.update([(word, _word_code(word)) for word in codes.missing(set(words))])
        code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        there = np.flatnonzero(code > LINE_END)
        line_ends = code == LINE_END if "\n" in text else None
        code = code[there]
        plain = code >> np.uint64(3)
        kind = (code >> np.uint64(1) & np.uint64(3)).astype(int)
        first = np.concatenate([[True], (code[:-1] & np.uint64(1)) == 1])[: len(code)]
        if line_ends is not None:
            first |= np.diff(np.cumsum(line_ends)[there], prepend=-1) > 0
        after_number = np.concatenate([[False], kind[:-1] == NUMERIC])[: len(code)]
        maybe = (kind == NAME) & first
        kind[maybe | (kind == UNIT) & ~after_number] = PLAIN
        template = np.where(kind == PLAIN, plain, PLACEHOLDERS[kind])
        n = max(0, len(code) - WINDOW + 1)
        if not n:
            return words, there, 0, *[np.zeros(0, t) for t in (int, np.uint64, int)]
        slots, open_slots = np.convolve(kind != PLAIN, PLACE_BITS, "valid"), np.convolve(maybe, PLACE_BITS, "valid")
        at = np.flatnonzero(open_slots)
        which, names = np.nonzero(SUBSETS[open_slots[at]])
        at = at[which]
        hashes = np.zeros(2 * n + len(at), np.uint64)
        for i in range(WINDOW):
            guessed = np.where(names & 1 << i, PLACEHOLDERS[NAME], template[at + i])
            hashes = (hashes ^ np.concatenate([plain[i : i + n], template[i : i + n], guessed])) * FACTOR
            hashes ^= hashes >> np.uint64(31)
        every = np.arange(n)
        return words, there, n, np.concatenate([every, every, at]), hashes, np.concatenate([0 * every, slots, slots[at] | names])


def _windows(texts: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """A row for each window of ``texts`` (id, text); with ``wanted``, only if its hash prefix is among them.

    Template rows stand only where a window has placeholders, but not nothing else. ``guessed`` ones read a
    sentence start as a name.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = kept_reader(Windows)
        shift = np.uint64(64 - FILTER_BITS)
        if wanted is not None:
            open_prefixes = np.zeros(1 << FILTER_BITS, bool)
            open_prefixes[wanted] = True
        for batch in batches:
            rows = []
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, there, n, places, hashes, slots = windows.read(text.as_py() or "")
                hits = np.arange(len(hashes)) if wanted is None else np.flatnonzero(open_prefixes[hashes >> shift])
                hits = hits[(hits < n) | (slots[hits] > 0) & (slots[hits] < (1 << WINDOW) - 1)]
                kept = (hits, places[hits], hashes[hits].view(np.int64), slots[hits])
                for hit, at, window, filled in zip(*(column.tolist() for column in kept)):
                    own = [words[there[at + i]].lower().strip(".,;:!?") for i in range(WINDOW) if filled >> i & 1]
                    rows.append((text_id, hit >= n, window, at, own, hit >= 2 * n))
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.list_(pa.string()), pa.bool_()]
            columns = zip(*rows) if rows else [[]] * 6
            names = ["id", "template", "window", "place", "slots", "guessed"]
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    return texts.mapInArrow(scan, WINDOWS)


def best_passage(runs: list[dict], length: int) -> tuple[int, int]:
    """The most windows of an item found in one passage of a document, and how many of them as written.

    A run holds matches at one distance (``shift``) between document and item; each added or dropped word begins another.
    Runs make a passage if they lie within half the item's length of each other. The larger ones go first, and one that fills
    a slot with another value than they do is left out.
    """
    best = (0, 0)
    for names in (False, True):
        own = sorted((run for run in runs if not run["template"] or run["names"] == names), key=lambda run: run["shift"])
        end = 0
        for begin, first in enumerate(own):
            while end < len(own) and own[end]["shift"] - first["shift"] <= length // 2 + WINDOW:
                end += 1
            passage = own[begin:end]
            if sum(len(run["places"]) for run in passage) <= best[0]:
                continue
            filled: dict[str, str] = {}
            found, written = set(), set()
            for run in sorted(passage, key=lambda run: -len(run["places"])):
                fills = [(fill["asked"], fill["slots"]) for fill in run["fills"]]
                agreed = filled | dict(fills)
                if all(agreed[asked] == value and filled.get(asked, value) == value for asked, value in fills):
                    filled = agreed
                    found.update(run["places"])
                    written.update([] if run["template"] else run["places"])
            best = max(best, (len(found), len(written)))
    return best


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, as written or re-parameterised.

    One row per document and item: ``doc_id``, ``item_id``, ``share`` of the item's five-word windows found
    (``least_share`` or more) and ``changed``, whether numbers, names or units had to be replaced.

    Case and punctuation around words don't matter. Windows that match only as templates must fill the
    item's slots consistently within the passage: one value for each value of the item. Words may be added or left out in between. A capitalised word that starts a
    sentence counts as a word and as a name. Null texts and null ids match
    nothing, nor do items under five words. Repeated items are each reported, repeated documents once per id.

    Every document is read whole. A bit per hash prefix, of fixed size, tells which windows can match; the
    join that follows compares full hashes.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    asked = _windows(items, None).select(F.col("id").alias("item_id"), "template", "window", F.col("place").alias("at"), F.col("slots").alias("asked"), F.col("guessed").alias("also"))
    prefix = F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int")
    wanted = asked.select(prefix.alias("prefix")).distinct().toPandas()["prefix"].to_numpy()
    length = asked.where("not template").groupBy("item_id").agg(F.countDistinct("at").alias("length"))

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = _windows(docs, wanted).withColumnRenamed("id", "doc_id").join(asked, ["template", "window"])
    found = found.withColumn("shift", F.col("place") - F.col("at"))
    # A passage is judged without guessed names and with them: other words that start sentences need not be consistent.
    levels = F.when(~F.col("template"), F.array(F.lit(False))).when(F.col("guessed") | F.col("also"), F.array(F.lit(True)))
    found = found.withColumn("names", F.explode(levels.otherwise(F.array(F.lit(False), F.lit(True)))))
    aligned = found.select("doc_id", "item_id", "shift", "template", "names", "at", F.explode_outer(F.arrays_zip("asked", "slots")).alias("fill"))
    aligned = aligned.groupBy("doc_id", "item_id", "shift", "template", "names").agg(
        F.collect_set("at").alias("places"), F.collect_set(F.when(F.col("fill").isNotNull(), F.col("fill"))).alias("fills")
    )
    runs = F.collect_list(F.struct("shift", "template", "names", "places", "fills")).alias("runs")
    items = aligned.groupBy("doc_id", "item_id").agg(runs, F.sum(F.size("places")).alias("most")).join(length, "item_id")
    possible = items.where(F.col("most") >= least_share * F.col("length")).select("doc_id", "item_id", "length", "runs")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("runs").to_pylist(), batch.column("length").to_pylist())
            best = [best_passage(runs, length) for runs, length in pairs]
            columns = [*batch.columns[:3], *[pa.array([row[i] for row in best], pa.int64()) for i in (0, 1)]]
            yield pa.record_batch(columns, names=["doc_id", "item_id", "length", "found", "as_written"])

    judged = possible.mapInArrow(judge, "doc_id long, item_id long, length long, found long, as_written long")
    judged = judged.withColumn("share", F.col("found") / F.col("length")).where(F.col("share") >= least_share)
    return judged.select("doc_id", "item_id", "share", (F.col("as_written") < F.col("found")).alias("changed"))
