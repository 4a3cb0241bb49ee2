"""Multi-party dialogues as training texts, once from each participant's point of view."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
CHUNKS = 1024
RENDERED = "conv_id long, speaker string, part long, text string, mask array<struct<start:int,end:int>>"


def render(messages: list[dict], speaker: str, narrators: tuple[str, ...]) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue with ``speaker`` as the assistant, and where the assistant's words stand in it.

    Others are users under their names; narrators keep their role. A span ends after its closing mark, which
    is learned too. Marks inside a message are broken up, so that no text can open or close a message.
    """
    out, mask, at = [], [], 0
    for message in messages:
        role = message["role"]
        own = role == speaker
        head = "assistant" if own else role if role in narrators else f"user name={_one_line(role)}" if _named(role) else "user"
        opening = f"{OPEN}{head}\n"
        body = _plain(message["text"] or "") + CLOSE
        if own:
            mask.append((at + len(opening), at + len(opening) + len(body)))
        out += [opening, body, "\n"]
        at += len(opening) + len(body) + 1
    return "".join(out), mask


def _one_line(name: str) -> str:
    """A name that can't end its line or open a message."""
    return _plain(" ".join(name.split()))


def _named(role: str | None) -> bool:
    return bool(role and role.strip())


def _plain(text: str) -> str:
    return text.replace("<|", "< |")


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = 512) -> DataFrame:
    """Each dialogue rendered once for every participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Returns ``conv_id``, ``speaker``, ``part``,
    ``text`` and ``mask``, the character spans to learn from (end exclusive). Turns go in order, those of one number by role
    and text. Identical rows with a turn number are one message. Those without a number are each a message; they come first,
    in an order that depends on their words alone. A message without a role is by a user without a name. A null text is an empty message.
    Messages without ``conv_id`` belong to no dialogue and are left out, and a dialogue of narrators alone has no rows.

    Dialogues of more than ``part_turns`` messages continue in further parts, so that no dialogue has to fit in one row.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    rows = rows.where("conv_id is not null")
    rows = rows.where("turn is not null").distinct().union(rows.where("turn is null"))
    # Messages are numbered within chunks, then after all earlier chunks. Those without a turn are dealt by a hash.
    chunk = F.when(F.col("turn").isNull(), F.pmod(F.xxhash64("role", "text"), F.lit(CHUNKS)) - CHUNKS)
    rows = rows.withColumn("chunk", F.coalesce(chunk, F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0))))
    sizes = rows.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("conv_id", "chunk", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    in_chunk = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "text"))
    placed = rows.withColumn("place", in_chunk).join(sizes, ["conv_id", "chunk"]).withColumn("place", F.col("place") + F.col("earlier") - 1)
    message = F.struct("place", "role", "text")
    parts = placed.groupBy("conv_id", F.floor(F.col("place") / part_turns).alias("part")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    speakers = rows.where(F.col("role").rlike(r"\S") & ~F.col("role").isin(*narrators)).select("conv_id", F.col("role").alias("speaker")).distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                own = batch.slice(at, 1000)
                keys = [own.column(name) for name in ("conv_id", "speaker", "part")]
                made = [render(m.as_py(), s.as_py(), narrators) for s, m in zip(keys[1], own.column("messages"))]
                spans = [[{"start": a, "end": b} for a, b in mask] for _, mask in made]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                columns = [*keys, pa.array([text for text, _ in made], pa.string()), pa.array(spans, kind)]
                yield pa.record_batch(columns, names=["conv_id", "speaker", "part", "text", "mask"])

    both = parts.join(speakers, "conv_id").select("conv_id", "speaker", "part", "messages")
    return both.mapInArrow(write, RENDERED)
