"""SimHash near-duplicates: documents whose fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.llm.components import connected_components
from starsales.llm.sorted_groups import group_starts, whole_groups
from starsales.llm.staging import staged
from starsales.llm.vantage_tree import linked_groups

SEED = 42
HASHES_AT_ONCE = 100_000
# For each value of a byte, its eight bits, lowest first.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half the shingles' XXH64 hashes.

    Words are separated by ASCII white space, A-Z count as a-z, repeated shingles
    count each time. A shorter text is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    begin, end = starts[: len(words) - last], ends[last:]
    votes = np.zeros((8, 8), np.int64)
    hashed = xxhash.xxh64_intdigest
    for at in range(0, len(begin), HASHES_AT_ONCE):
        spans = zip(begin[at : at + HASHES_AT_ONCE].tolist(), end[at : at + HASHES_AT_ONCE].tolist())
        hashes = np.array([hashed(joined[i:j], SEED) for i, j in spans], "<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
        votes += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int(np.packbits((2 * votes > len(begin)).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            signed = np.array(bits, np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(signed)], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        make, "doc_id long, bits long"
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` agree fully on at least one.

    The 64 bits are cut into ``max_distance + 2`` blocks; differences leave two blocks untouched.
    """
    blocks = np.array_split(np.arange(64), max_distance + 2)
    masks = [sum(1 << int(i) for i in block) for block in blocks]
    return [x | y for x, y in combinations(masks, 2)]


def near_links(points: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node``s whose ``bits`` differ in at most ``max_distance`` places.

    Close fingerprints meet in a shard, where all agree on two blocks of bits. A task reads its
    sorted shards one after another and searches each through a vantage-point tree. Every node
    gets at most one link a shard, to the smallest node connected with it there, so that a
    large group of copies costs no more than its size.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in _shard_masks(max_distance)]
    shards = F.explode(
        F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    )
    dealt = points.select("node", "bits", shards.alias("shard")).select("shard.mask", "shard.part", "bits", "node")
    dealt = dealt.repartition("mask", "part").sortWithinPartitions("mask", "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 2):
            bits, nodes = rows[:, 2].copy().view(np.uint64), rows[:, 3]
            a, b = linked_groups(bits, nodes, np.flatnonzero(group_starts(rows, 2)), max_distance)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest ``doc_id``
    reachable over links between fingerprints that differ in at most ``max_distance`` bits. Equal
    fingerprints are linked too, also the zeros of texts without words. Rows with a null id
    are fingerprinted and take the group's id, but name no group; a group of such rows only has a null one.
    """
    made = staged(fingerprints(docs, shingle_words), "fingerprints")
    points = staged(made.groupBy("bits").agg(F.min("doc_id").alias("node")), "points")
    found = connected_components(near_links(points.where("node is not null"), max_distance))
    groups = points.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return made.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
