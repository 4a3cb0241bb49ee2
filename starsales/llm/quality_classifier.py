"""A quality classifier trained on labels that overlapping heuristics vote for."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsales.llm.staging import staged
from starsales.llm.text_statistics import COUNTS, count_text, rule_shares

# The first five letters of each word.
STEMS = re.compile(r"([^\W\d_]{1,5})[^\W\d_]*")
TEXTS_AT_ONCE = 500
BUCKETS = 1 << 18
MARGIN_STEPS = 1000
UNFIT, FIT, ABSTAIN = 1, 0, 2
# A labeller votes unfit from the first limit on, fit up to the second, and abstains between them.
# The number is a column of rule_shares; a negative sign turns the order round.
QUALITY_RULES = [(1, 1, 7.5, 6.0), (2, 1, 0.02, 0.002), (3, 1, 0.05, 0.01), (4, 1, 0.2, 0.02), (5, 1, 0.3, 0.08), (6, -1, -0.8, -1.5)]
# The same for the columns that count toxic word stems: share of words, distinct stems, occurrences.
TOXIC_RULES = [(7, 1, 0.01, 0.003), (8, 1, 2, 0), (9, 1, 3, 1)]
RULES = [*QUALITY_RULES, *TOXIC_RULES]
# The labellers of low quality and those of toxicity.
ASPECTS = [slice(0, len(QUALITY_RULES)), slice(len(QUALITY_RULES), None)]
# Where those columns are cut into bins for the linear scorer.
BIN_EDGES = np.array([0.001, 0.003, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.8, 1.5, 2, 3, 4, 5, 6, 7, 8, 10])
FIGURES = 10
BIN_BUCKETS = np.array([[xxhash.xxh32_intdigest(f"{i}:{at}") % BUCKETS for at in range(len(BIN_EDGES) + 1)] for i in range(FIGURES)])
DESCRIBED = "shares array<double>, buckets array<int>, uses array<int>"


def describe(texts: list[str | None]) -> list[pa.Array]:
    """The ``DESCRIBED`` columns: each text's shares by ``rule_shares``, its word stems as hashed buckets, and their uses.

    Stems take many times the room of the text, so callers pass ``TEXTS_AT_ONCE``.
    """
    stems = [Counter(STEMS.findall((text or "").lower())) for text in texts]
    shares = rule_shares(np.array([count_text(text) for text in texts], np.int64).reshape(-1, len(COUNTS)))
    ends = np.cumsum([0, *map(len, stems)]).astype(np.int32)
    buckets = np.array([xxhash.xxh32_intdigest(stem) for own in stems for stem in own], np.int64) % BUCKETS
    uses = np.array([n for own in stems for n in own.values()], np.int32)
    columns = [pa.ListArray.from_arrays(ends, pa.array(flat)) for flat in (buckets.astype(np.int32), uses)]
    return [pa.array(list(shares), pa.list_(pa.float64())), *columns]


def read_stems(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, bucket and uses of each stem of described ``rows``."""
    buckets = rows.column("buckets")
    row = np.repeat(np.arange(rows.num_rows), np.diff(buckets.offsets.to_numpy()))
    return row, buckets.flatten().to_numpy(), rows.column("uses").flatten().to_numpy()


def toxic_buckets(labelled: DataFrame, least_share: float = 0.02, ratio: float = 8) -> np.ndarray:
    """Which buckets of word stems toxic texts use ``ratio`` times as often as the others.

    ``labelled`` are described texts with ``toxic``, 0 or 1. Only buckets in at least ``least_share`` of the toxic texts count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, BUCKETS))
        for batch in in_slices(batches):
            row, bucket, uses = read_stems(batch)
            toxic = batch.column("toxic").to_numpy()[row]
            for i, weight in enumerate((toxic, toxic * uses, (1 - toxic) * uses)):
                np.add.at(counts[i], bucket, weight)
        at = np.flatnonzero(counts.any(axis=0))
        columns = [pa.array(c[at].astype(np.int64)) for c in counts]
        yield pa.record_batch([pa.array(at), *columns], names=["bucket", "texts", "toxic", "clean"])

    used = labelled.select("buckets", "uses", "toxic").mapInArrow(count, "bucket long, texts long, toxic long, clean long")
    used = used.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("texts", "toxic", "clean")]).toPandas()
    least = max(3, least_share * labelled.where("toxic = 1").count())
    often = used["toxic"] * float(used["clean"].sum()) > ratio * (used["clean"] + 1) * float(used["toxic"].sum())
    found = np.zeros(BUCKETS, bool)
    found[used["bucket"][often & (used["texts"] >= least)].to_numpy(np.int64)] = True
    return found


def votes(figures: np.ndarray) -> np.ndarray:
    """Each heuristic's vote on each document."""
    columns = [(sign * figures[:, i], bad, good) for i, sign, bad, good in RULES]
    return np.stack([np.where(x >= bad, UNFIT, np.where(x <= good, FIT, ABSTAIN)) for x, bad, good in columns], axis=1)


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of being unfit for each pattern of votes, by expectation-maximisation.

    ``counts`` documents share each pattern; ``known`` is their label (1 unfit, 0 fit) or -1. Known
    labels are kept; they and the agreement between labellers set each labeller's accuracy per class.
    """
    against = (patterns == UNFIT).sum(axis=1)
    unfit = np.where(known >= 0, known, np.clip(against / 2, 0.05, 0.95)).astype(float)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for sign, weight in ((1, unfit * counts), (-1, (1 - unfit) * counts)):
            log_odds += sign * np.log(weight.sum() + 1)
            for votes_of_one in patterns.T:
                seen = np.bincount(votes_of_one, weight, minlength=3) + 0.5
                log_odds += sign * np.log(seen / seen.sum())[votes_of_one]
        unfit = np.where(known >= 0, known, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
    return unfit


def features(rows: pa.RecordBatch, toxic: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What labellers and scorer see of described ``rows``: the figures of each, and row number, bucket and value of each feature.

    Features are the binned figures at 1 and the word stems by their share. The last bucket, which every text has, is the intercept.
    """
    n, (row, bucket, uses) = rows.num_rows, read_stems(rows)
    words, hit = np.maximum(np.bincount(row, uses, n), 1), toxic[bucket]
    hits = np.bincount(row, uses * hit, n)
    shares = rows.column("shares").flatten().to_numpy().reshape(n, -1)
    figures = np.column_stack([shares, hits / words, np.bincount(row, hit, n), hits])
    bins = BIN_BUCKETS[np.arange(FIGURES), np.searchsorted(BIN_EDGES, figures, side="right")]
    rows_of = np.concatenate([row, np.repeat(np.arange(n), FIGURES), np.arange(n)])
    values = np.concatenate([np.sqrt(uses / words[row]), np.ones(n * (FIGURES + 1))])
    return figures, (rows_of, np.concatenate([bucket, bins.ravel(), np.full(n, BUCKETS)]), values)


def margins(rows: pa.RecordBatch, toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    row, bucket, value = features(rows, toxic)[1]
    return np.bincount(row, value * weights[bucket], rows.num_rows)


def descend(
    weights: np.ndarray, scale: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], unfit: np.ndarray, steps: int = 3, decay: float = 1e-5
) -> np.ndarray:
    """Adapts a logistic scorer to the soft labels of some texts' features in place; returns the buckets that they use."""
    row, bucket, value = found
    used, at = np.unique(bucket, return_inverse=True)
    own, squares = weights[used], scale[used]
    for _ in range(steps):
        margin = np.bincount(row, value * own[at], len(unfit))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - unfit) / len(unfit)
        slope = np.bincount(at, value * error[row], len(used)) + decay * own
        squares += slope**2
        own -= 0.5 * slope / np.sqrt(squares)
    weights[used], scale[used] = own, squares
    return used


def train(rows: DataFrame, toxic: np.ndarray, chances: pd.Series, rows_at_once: int = TEXTS_AT_ONCE, rounds: int = 5) -> np.ndarray:
    """Weights of a logistic scorer fitted on all described ``rows``, whose soft labels are the ``chances`` of their votes.

    In each round every task starts from the common weights and goes through its rows, ``rows_at_once`` at a
    time. The weights of a bucket are then averaged over the tasks that used it. Only weights reach the driver.
    """
    weights, scale = np.zeros(BUCKETS + 1, np.float32), np.full(BUCKETS + 1, 1e-8, np.float32)
    patterns, unfit = chances.index.to_numpy(), chances.to_numpy()

    def adapt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, used = weights.astype(float), scale.astype(float), np.zeros(BUCKETS + 1, bool)
        for batch in in_slices(batches, rows_at_once):
            figures, found = features(batch, toxic)
            used[descend(own, squares, found, unfit[np.searchsorted(patterns, vote_patterns(figures, batch))])] = True
        at = np.flatnonzero(used)
        yield pa.record_batch([pa.array(at), pa.array(own[at]), pa.array(squares[at])], names=["bucket", "weight", "scale"])

    for _ in range(rounds):
        adapted = rows.mapInArrow(adapt, "bucket long, weight double, scale double").groupBy("bucket")
        mean = adapted.agg(*[F.avg(c).cast("float").alias(c) for c in ("weight", "scale")]).toPandas()
        weights, scale = weights.copy(), scale.copy()
        weights[mean["bucket"]], scale[mean["bucket"]] = mean["weight"], mean["scale"]
    return weights


def margin_limit(rows: DataFrame, toxic: np.ndarray, weights: np.ndarray, lost: float) -> float | None:
    """The lowest margin, to a thousandth, that at most the share ``lost`` of all ``rows`` exceeds; None without rows."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = np.floor(margins(batch, toxic, weights) * MARGIN_STEPS)
            yield pa.record_batch([pa.array(at.astype(np.int64))], names=["step"])

    steps = rows.mapInArrow(step, "step long").groupBy("step").count().toPandas().sort_values("step")
    if steps.empty:
        return None
    above = steps["count"].sum() - steps["count"].cumsum()
    return (int(steps["step"][above <= lost * steps["count"].sum()].iloc[0]) + 1) / MARGIN_STEPS


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def vote_patterns(figures: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
    """One number for all votes on each row and its known labels."""
    known = [rows.column(f"known{i}").to_numpy() + 1 for i in range(len(ASPECTS))]
    return np.column_stack([votes(figures), *known]) @ 3 ** np.arange(len(RULES) + len(ASPECTS))


def vote_chances(rows: DataFrame, toxic: np.ndarray) -> pd.Series:
    """The probability of being unfit for each of the :func:`vote_patterns` of all ``rows``, in their order.

    There are at most as many as votes can combine, however many documents share them.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.record_batch([pa.array(vote_patterns(features(batch, toxic)[0], batch))], names=["pattern"])

    groups = rows.mapInArrow(vote, "pattern long").groupBy("pattern").count().toPandas().sort_values("pattern")
    digits = groups["pattern"].to_numpy(np.int64)[:, None] // 3 ** np.arange(len(RULES) + len(ASPECTS)) % 3
    fit = np.ones(len(groups))
    for i, rules in enumerate(ASPECTS):
        fit *= 1 - estimate_labels(digits[:, : len(RULES)][:, rules], groups["count"].to_numpy(float), digits[:, len(RULES) + i] - 1)
    return pd.Series(1 - fit, groups["pattern"])


def unfit_score(docs: DataFrame, labels: DataFrame, train_rows: int = TEXTS_AT_ONCE, clean_lost: float = 0.003) -> Column:
    """A column over ``text``: the probability that a document is of low quality or toxic.

    Low quality and toxicity have labellers of their own. Toxic stems are learned from all labelled documents,
    the labellers' accuracies and the linear scorer from all documents, ``train_rows`` of them at a time. The scorer
    is then shifted so that at most ``clean_lost`` of all labelled clean documents score over a half. ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``, 0 or 1 or null, and may be empty; without clean ones there is no shift.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.record_batch([batch.column(0), *describe(batch.column(1).to_pylist())], names=["doc_id", "shares", "buckets", "uses"])

    unfit = (F.col("quality") == 0, F.col("toxic") == 1)
    known = labels.groupBy("doc_id").agg(*[F.max(u.cast("int")).alias(f"known{i}") for i, u in enumerate(unfit)])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, f"doc_id long, {DESCRIBED}")
    # Labels are looked up in a hash table per partition, so that descriptions needn't be sorted.
    rows = rows.join(known.hint("shuffle_hash"), "doc_id", "left").drop("doc_id").fillna(-1, ["known0", "known1"])
    rows = staged(rows, "descriptions")
    toxic = toxic_buckets(rows.where("known1 >= 0").withColumnRenamed("known1", "toxic"))
    weights = train(rows, toxic, vote_chances(rows, toxic), train_rows)
    limit = margin_limit(rows.where("known0 = 0 and known1 = 0"), toxic, weights, clean_lost)
    shift = 0.0 if limit is None else min(0.0, -limit)

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        found = [np.zeros(0)]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            rows = pa.record_batch(describe(list(texts[at : at + TEXTS_AT_ONCE])), names=["shares", "buckets", "uses"])
            found.append(margins(rows, toxic, weights))
        return pd.Series(np.concatenate(found))

    return 1 / (1 + F.exp(-(margin(F.col("text").cast("string")) + shift)))


def classify_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TEXTS_AT_ONCE, most_unfit: float = 0.5) -> DataFrame:
    """``docs`` with ``unfit``, the probability of low quality or toxicity, and ``kept``: at most ``most_unfit``.

    A null or empty text is judged by its counts like any other. Columns of those names are replaced.
    """
    scored = docs.withColumn("unfit", unfit_score(docs, labels, train_rows))
    return scored.withColumn("kept", F.col("unfit") <= most_unfit)
