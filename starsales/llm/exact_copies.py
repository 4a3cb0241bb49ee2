"""Texts that are equal but for the case of A-Z, found by length, then by their beginning, then in full.

Texts are never moved. The first two steps read each text's length and first characters and leave the
groups that two or more texts share in a bitmap of a fixed size. The last step tests each row against it where its
text is read, and only texts of shared groups are hashed in full. Two groups can share a bit, which costs a
hash but changes no result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsales.llm.staging import staged

PREFIX_CHARS = 64
# 2**27 bits are 16 MB, sent to every executor.
SLOTS = 1 << 27


def same_case(text: Column | str) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _slot() -> Column:
    """The bit, from 1, for a text's length and beginning."""
    return F.pmod(F.xxhash64("n_bytes", "beginning"), F.lit(SLOTS)) + 1


def _shared_beginnings(texts: DataFrame) -> DataFrame:
    """Bitmaps of the slots of lengths and beginnings that two or more texts have."""
    groups = texts.groupBy("n_bytes", "beginning").agg(F.count("*").alias("n"))
    lengths = groups.groupBy("n_bytes").agg(F.sum("n").alias("of_length")).where("of_length > 1")
    shared = groups.where("n > 1").join(lengths, "n_bytes", "left_semi").select(_slot().alias("slot"))
    return shared.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def _has_bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def exact_copies(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) with the row that stays of its group of equal texts.

    ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``, ``kept`` and ``text_sha256``,
    which is null for texts that no other can equal, unless ``hash_all``. A null text counts as empty. If rows repeat
    the largest id, one of them stays; a row without an id stays only where no row of its group has one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    beginning = F.xxhash64(same_case(F.substring(text, 1, PREFIX_CHARS)))
    read = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).alias("n_bytes"), beginning.alias("beginning"))
    bitmaps = staged(_shared_beginnings(read.select("n_bytes", "beginning")), "beginnings")

    tested = read.withColumn("slot", _slot()).withColumn("bucket", F.bitmap_bucket_number("slot"))
    tested = tested.join(F.broadcast(bitmaps), "bucket", "left")
    shared = _has_bit(F.col("bits"), F.bitmap_bit_position("slot"))
    digest = F.when(shared | F.lit(hash_all), F.sha2(same_case("text"), 256))
    rows = staged(
        tested.select("doc_id", F.monotonically_increasing_id().alias("row"), shared.alias("shared"), digest.alias("text_sha256")), "digests"
    )

    groups = rows.where("shared").groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    # Written first, so that the join knows its size and can split the rows of a large group.
    groups = staged(groups, "groups")
    copies = rows.where("shared").join(groups, "text_sha256").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("keep.row") == F.col("row")).alias("kept"), "text_sha256"
    )
    alone = rows.where("not shared").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return copies.union(alone)
