"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsales.llm.bin_completion import Packing, pack_lengths
from starsales.llm.staging import staged
from starsales.llm.word_cache import kept_reader

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_OF_DOCUMENT = b"\0\0\0\0"
SALTS = 256
RANK_BITS = 48


def _tokens(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    from starsales.llm.word_tokens import WordTokens

    return kept_reader(WordTokens, tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Each document's token ids and a closing 0, cut after every ``capacity`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), tokens.encode(texts)):
                    ids += END_OF_DOCUMENT
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def _places(packing: Packing) -> np.ndarray:
    """Where the items of each length go: rows of key, items a bin, first bin, offset, length.

    The key holds the length and the rank, among items of that length, from which the row applies.
    """
    rows, placed, first = [], {}, 0
    for filling, bins in packing:
        offset = 0
        for length, n in filling:
            rank = placed.get(length, 0)
            rows.append(((length << RANK_BITS) + rank, n, first, offset, length))
            placed[length] = rank + n * bins
            offset += n * length
        first += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """All documents in few sequences of at most ``capacity`` tokens; only longer documents are cut.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence, without gaps. A document
    without tokens still has its closing 0. Rows that repeat are each packed; a null id stays null.

    Only the histogram of piece lengths, at most ``capacity`` numbers, reaches the driver, where bin
    completion finds the fillings. Each piece then looks up its place by its rank among equal lengths.
    Ranks are counted within salted groups, so that a very common length is spread over tasks.
    """
    pieces = staged(token_pieces(docs, tokenizer_file, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(pack_lengths(counts, capacity)))

    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("length", "salt").count()
    groups = groups.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(within) - 1).join(groups, ["length", "salt"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("earlier")).alias("rank"))

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, each, first, offset, length = places.value.T
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            key = (batch.column("length").to_numpy() << RANK_BITS) + rank
            row = np.searchsorted(keys, key, side="right") - 1
            nth = key - keys[row]
            columns = [batch.column(c) for c in names]
            sequence = pa.array(first[row] + nth // each[row])
            yield pa.record_batch(
                [*columns, sequence, pa.array(offset[row] + nth % each[row] * length[row])],
                names=[*names, "sequence_id", "offset"],
            )

    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")
