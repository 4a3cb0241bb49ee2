"""Phrases of two and three words that occur together more often than their parts suggest.

Words and phrases are counted by 64-bit keys in array arithmetic. The most frequent ones have ranks, so a pair of
ranks is a cell of a table. That table is cut into tiles; a tile that many pairs fall into is counted by direct address, all
other pairs are sorted and counted as coordinates. A phrase is at most as frequent as its parts, so only
pairs of frequent words are counted. Frequent pairs are then ranked in turn and paired with the word after them.

What tells tasks the frequent keys is a bitmap of a fixed size. Where other keys share its bits, more
is counted than needed, and exact counts drop it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsales.llm.staging import staged
from starsales.llm.word_keys import Words, hash_words, joined, mixed, slices

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
BYTES_AT_ONCE = 1 << 22
PAIRS_AT_ONCE = 1 << 21
# Ranked keys a side, and the side of a tile.
RANKED, TILE = 1 << 14, 1 << 10
# A tile is counted by direct address from one pair for so many of its cells.
CELLS_A_PAIR = 32
FILTER_BITS = 27


class Ranks:
    """Frequent keys by rank, and the rank of each key (-1 without one)."""

    def __init__(self, keys: list[int]):
        self.keys = np.array(keys, np.int64).view(np.uint64)
        self.order = np.argsort(self.keys)
        self.sorted = self.keys[self.order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.keys) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], -1)


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _frequent(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key may be a frequent one."""
    slots = _slots(keys)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def key_bits(table: DataFrame) -> np.ndarray:
    """A bitmap of the first ``FILTER_BITS`` bits of all ``key``s, 16 MB however many there are."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    maps = table.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for row in maps.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["at"] - 1) * len(part) :][: len(part)] = part
    return bits


def sorted_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs and their counts, by sorting."""
    order = np.argsort(joined(left, right))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(left)), bool), (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    return left[first], right[first], np.diff(first, append=len(left))


def tiled_counts(left: np.ndarray, right: np.ndarray, lefts: Ranks, rights: Ranks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Counts of all pairs: full tiles of ranked ones by direct address, the rest by sorting."""
    a, b = lefts.of(left), rights.of(right)
    side = RANKED // TILE
    tile = np.where((a >= 0) & (b >= 0), a // TILE * side + b // TILE, side * side)
    sizes = np.bincount(tile, minlength=side * side + 1)
    dense = np.flatnonzero(sizes[:-1] * CELLS_A_PAIR >= TILE * TILE)
    order, ends = np.argsort(tile.astype(np.uint16), kind="stable"), np.cumsum(sizes)
    for t in dense.tolist():
        inside = order[ends[t] - sizes[t] : ends[t]]
        counts = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        yield lefts.keys[t // side * TILE + cells // TILE], rights.keys[t % side * TILE + cells % TILE], counts[cells]
    sparse = ~np.isin(tile, dense)
    yield sorted_counts(left[sparse], right[sparse])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    """Words of some texts at a time, with keys that tell languages apart, and each text's language."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        for a, b in slices(sizes, BYTES_AT_ONCE):
            langs = batch.column("lang")[a:b].to_pylist()
            salts = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)
            words = hash_words([(text or "").encode().lower() for text in batch.column("text")[a:b].to_pylist()], BLANKS, BREAKS)
            yield words, mixed(words.key + salts[words.text]), langs


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n``, its number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, keys, langs in _blocks(batches):
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            spans = zip(words.start[first].tolist(), words.end[first].tolist())
            columns = [
                pa.array([langs[text] for text in words.text[first].tolist()], pa.string()),
                pa.array([words.data[i:j] for i, j in spans], pa.binary()).cast(pa.string()),
                pa.array(found.view(np.int64)),
                pa.array(n),
            ]
            yield pa.record_batch(columns, names=["lang", "word", "key", "n"])

    counted = docs.mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _top_keys(table: DataFrame) -> Ranks:
    return Ranks([row["key"] for row in table.orderBy(F.desc("n"), "key").select("key").limit(RANKED).collect()])


def pair_counts(docs: DataFrame, words: DataFrame, pairs: DataFrame | None, least: int) -> DataFrame:
    """Neighbours that occur ``least`` times or more in a piece of text: ``left``, ``right``, their joint ``key`` and ``n``.

    Without ``pairs`` these are two words; with them, a frequent pair (its key) and the word after it.
    """
    triples = pairs is not None
    lefts = pairs if triples else words
    shared = docs.sparkSession.sparkContext.broadcast((key_bits(lefts), _top_keys(lefts), _top_keys(words)))

    def neighbours(words: Words, keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        together = words.piece[1:] == words.piece[:-1]
        if not triples:
            wanted = _frequent(keys, bits)
            wanted = together & wanted[1:] & wanted[:-1]
            return keys[:-1][wanted], keys[1:][wanted]
        both = joined(keys[:-1], keys[1:])
        wanted = together & _frequent(both, bits)
        wanted = wanted[1:] & wanted[:-1]
        return both[:-1][wanted], keys[2:][wanted]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, lefts, rights = shared.value
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            for left, right, n in tiled_counts(*map(np.concatenate, zip(*waiting)), lefts, rights):
                columns = [pa.array(c.view(np.int64)) for c in (left, right, joined(left, right), n)]
                yield pa.record_batch(columns, names=["left", "right", "key", "n"])

        for words, keys, _ in _blocks(batches):
            waiting.append(neighbours(words, keys, bits))
            if sum(len(left) for left, _ in waiting) >= PAIRS_AT_ONCE:
                yield from counted()
                waiting = []
        if waiting:
            yield from counted()

    counts = docs.mapInArrow(count, "left long, right long, key long, n long")
    return counts.groupBy("left", "right", "key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 * a * a / (left * right)) in exact decimals."""
    wide = "cast({} as decimal(15, 0))".format
    return F.expr(f"({wide(a)} * {wide(a)} * cast(1000000 as decimal(7, 0))) div ({wide(left)} * {wide(right)})")


def collocations(docs: DataFrame, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language that stick together most.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); A-Z count as lower case, and phrases don't cross ``.,;:!?`` or line ends.
    A phrase occurs ``a`` times, ``least`` or more. Cut in two parts that occur ``l`` and ``r`` times, it scores
    floor(1,000,000 * a * a / (l * r)); its lowest-scoring cut counts, the first of equal ones. A pair is left out if a longer phrase
    around it occurs ``covered_percent`` of its times or more.

    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``. Ties go by ``a``, then
    by the phrase's bytes. Null and blank texts hold no words; repeated rows each count.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    counts = staged(word_counts(docs), "words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = staged(counts.where(F.col("n") >= least), "frequent-words")
    pairs = staged(pair_counts(docs, words, None, least), "frequent-pairs")
    triples = staged(pair_counts(docs, words, pairs, least), "frequent-triples")

    first = words.select(F.col("key").alias("left"), "lang", F.col("word").alias("w1"), F.col("n").alias("n1"))
    second = words.select(F.col("key").alias("right"), F.col("word").alias("w2"), F.col("n").alias("n2"))
    pairs = staged(pairs.join(first, "left").join(second, "right"), "pairs")

    begins = pairs.select(F.col("key").alias("left"), "lang", "w1", "w2", "n1", F.col("n").alias("n12"), F.col("right").alias("middle"))
    ends = pairs.select(F.col("left").alias("middle"), "right", F.col("key").alias("end"), F.col("w2").alias("w3"), F.col("n").alias("n23"), F.col("n2").alias("n3"))
    triples = staged(triples.join(begins, "left").join(ends, ["middle", "right"]), "triples")

    around = triples.select(F.col("left").alias("key"), "n").union(triples.select("end", "n")).groupBy("key").agg(F.max("n").alias("longer"))
    open_pairs = pairs.join(around, "key", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
    scored = open_pairs.select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"), F.col("n2").alias("r"), _score("n", "n1", "n2").alias("score")
    )
    cuts = triples.withColumn("after_one", _score("n", "n1", "n23")).withColumn("after_two", _score("n", "n12", "n3"))
    one = F.col("after_one") <= F.col("after_two")
    scored = scored.union(
        cuts.select(
            "lang",
            F.concat_ws(" ", "w1", "w2", "w3"),
            "n",
            F.when(one, F.col("n1")).otherwise(F.col("n12")),
            F.when(one, F.col("n23")).otherwise(F.col("n3")),
            F.least("after_one", "after_two"),
        )
    )
    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(in_order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
