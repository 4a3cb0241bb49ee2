"""Quality rules with an isolation forest: fixed limits first, then documents unlike the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.llm.sampling import hash_sample
from starsales.llm.staging import staged
from starsales.llm.text_statistics import COUNTS, rule_shares, text_counts

BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
SCORE_STEPS = 1000


def _figures(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: word length and symbols, which the fixed rules leave open."""
    return rule_shares(counts)[:, [1, 2]]


def _expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` points."""
    n = np.maximum(n, 1).astype(float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Trees of random splits, each over its own part of the sample.

    A point that few splits set apart from the others has short paths and a score near 1.
    """

    def __init__(self, sample: np.ndarray, trees: int, seed: int = 11):
        random = np.random.default_rng(seed)
        parts = [part for part in np.array_split(sample, trees) if len(part)]
        self.scale = float(_expected_depth(np.array([max(map(len, parts), default=1)]))[0]) or 1.0
        self.trees = [self._grow(part, random) for part in parts]

    @staticmethod
    def _grow(points: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Rows of feature (-1 at a leaf), cut or path length, and the left child; the right one follows it."""
        limit, nodes, todo = int(np.ceil(np.log2(max(len(points), 2)))), [[-1, 0.0, 0]], [(0, points, 0)]
        while todo:
            at, own, depth = todo.pop()
            varied = np.flatnonzero(own.min(axis=0) < own.max(axis=0))
            if depth == limit or not len(varied):
                nodes[at] = [-1, depth + float(_expected_depth(np.array([len(own)]))[0]), at]
                continue
            feature = int(random.choice(varied))
            cut = random.uniform(own[:, feature].min(), own[:, feature].max())
            left = own[:, feature] <= cut
            nodes[at] = [feature, cut, len(nodes)]
            todo += [(len(nodes), own[left], depth + 1), (len(nodes) + 1, own[~left], depth + 1)]
            nodes += [[-1, 0.0, 0], [-1, 0.0, 0]]
        return np.array(nodes, float)

    def score(self, points: np.ndarray) -> np.ndarray:
        length = np.zeros(len(points))
        for tree in self.trees:
            feature, cut, child = tree[:, 0].astype(int), tree[:, 1], tree[:, 2].astype(int)
            at = np.zeros(len(points), int)
            while True:
                inner = np.flatnonzero(feature[at] >= 0)
                if not len(inner):
                    break
                own = at[inner]
                at[inner] = child[own] + (points[inner, feature[own]] > cut[own])
            length += cut[at]
        return 2.0 ** (-length / max(len(self.trees), 1) / self.scale)


def _threshold(scores: DataFrame, labels: DataFrame, good_lost: float) -> float:
    """The lowest score at which at most ``good_lost`` of the labelled good documents are rejected.

    Without labelled good documents nothing is rejected. At most ``SCORE_STEPS`` counts reach the driver.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    step = F.ceil(F.col("anomaly") * SCORE_STEPS).alias("step")
    counts = scores.join(good, "doc_id").groupBy(step).count().orderBy(F.desc("step")).collect()
    allowed, lowest = good_lost * sum(r["count"] for r in counts), 1.0
    for row in counts:
        allowed -= row["count"]
        lowest = row["step"] / SCORE_STEPS
        if allowed < 0:
            break
    return lowest


def judge_quality(
    docs: DataFrame, labels: DataFrame, trees: int = 100, tree_rows: int = 256, good_lost: float = 0.005
) -> DataFrame:
    """Each document's counts, whether it fails the fixed rules, and whether it is kept.

    ``doc_id``, the counts, ``base_failed`` (under 10 words, or over a fifth of the words in repeated
    five-word windows), ``anomaly`` (the forest's score, 0 to 1) and ``kept``: neither failed nor anomalous.

    The forest is fitted on at most ``trees * tree_rows`` documents, drawn by a hash of their id from those that
    pass the fixed rules; every document is scored. ``labels`` (``doc_id``, ``quality`` 0 or 1) set the
    threshold. A null text has no words and fails; rows with a null id are judged like others.
    """
    counts = staged(text_counts(docs).withColumn("base_failed", F.expr(BASE_FAILED)), "counts")
    key = ["doc_id", *COUNTS]
    sample = hash_sample(counts.where("not base_failed"), key, trees * tree_rows)
    sample = sample.orderBy(F.xxhash64(*key), "doc_id").select(COUNTS).toPandas()  # neighbours go to different trees
    forest = IsolationForest(_figures(sample.to_numpy(np.int64).reshape(-1, len(COUNTS))), trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = np.stack([batch.column(name).to_numpy() for name in COUNTS], axis=1)
            anomaly = pa.array(forest.score(_figures(figures)))
            yield pa.record_batch([*batch.columns, anomaly], names=[*batch.schema.names, "anomaly"])

    schema = ", ".join(f"{name} {kind}" for name, kind in counts.dtypes) + ", anomaly double"
    scores = staged(counts.mapInArrow(score, schema), "anomalies")
    limit = _threshold(scores.where("not base_failed"), labels, good_lost)
    return scores.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))
