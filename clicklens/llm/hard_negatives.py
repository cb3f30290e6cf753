"""Hard negatives for contrastive training: wrong-label rows that score close below a positive.

An anchor's positives are the best-scoring rows of its own label. For each positive, the
negatives are the best rows of other labels whose score lies within a given share of
the positive's: near enough to be hard, far enough not to be mislabelled positives.

Both are threshold joins over an inverted index. For a threshold, a row is listed under a
dimension only if the norms of row and anchor up to that dimension can reach the threshold;
earlier dimensions are left out, as they cannot decide alone. Partial sums over the listed
dimensions plus the norms of what is left bound every score; rows below the threshold are
dropped and the others scored exactly. Thresholds fall until every window is full or ends.

Components are multiplied by a scale and rounded down first, hence scores are whole
numbers (below 2^53). Rows with a null id, a null label, or a vector that is null, empty or holds null or
non-finite components take no part; vectors of different length are never compared. Ties
go to the smaller id. Of a repeated anchor id the least (label, vector) counts; other repeated
rows count each, but a row with the anchor's id never is its positive. Anchors without
positives, and windows without rows, give no rows, as does an empty table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.common import stored
from clicklens.llm.integer_vectors import finite, matrix, scaled, search_in_blocks

FIRST_THRESHOLD = 0.5  # of the highest score that the norms allow
BELOW_WINDOW = 0.9  # of the end of the lowest window, where that is less
LOWER = 0.75
LAST_THRESHOLD = 0.05  # below it, bounds tell little and every row is scored


class NormBoundIndex:
    """Per dimension, the rows of one block by falling norm of their components up to it.

    The rows listed for a threshold are the first ones of each list, so one index
    serves all thresholds.
    """

    def __init__(self, values: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.values, self.ids, self.labels = values, ids, labels
        self.norms = np.sqrt(np.cumsum(values.astype(np.float64) ** 2, axis=1))
        self.order = np.argsort(-self.norms, axis=0).T.copy()
        self.falling = -np.take_along_axis(self.norms.T, self.order, axis=1)
        self.listed = np.take_along_axis(values.T, self.order, axis=1).astype(np.float64)

    def at_least(self, query: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score ``threshold`` or more, and their scores."""
        own = np.sqrt(np.cumsum(query.astype(np.float64) ** 2))
        highest = own[-1] * -self.falling[-1, 0]
        if threshold <= LAST_THRESHOLD * highest:
            rows = np.arange(len(self.ids))
        else:
            bar = threshold - 0.5  # scores are whole numbers; half a point absorbs rounding
            least = np.divide(bar, own, out=np.full(len(own), np.inf), where=own > 0)
            half = len(query) // 2
            total = np.zeros(len(self.ids))
            for d in range(half, len(query)):
                end = np.searchsorted(self.falling[d], -least[d], "right")
                total[self.order[d, :end]] += query[d] * self.listed[d, :end]
            # What the dimensions below ``half`` can still add. Where ``half`` itself is not
            # listed for a row, all its unlisted dimensions together add less than the threshold.
            below = self.norms[:, half - 1] * own[half - 1] if half else 0
            left = np.where(self.norms[:, half] >= least[half], below, bar)
            rows = np.flatnonzero(total + left >= bar)
        scores = self.values[rows] @ query
        return rows[scores >= threshold], scores[scores >= threshold]

    def windows(self, query: np.ndarray, able: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[np.ndarray]:
        """For each window of scores, the ``able`` rows' ids and scores: the k best inside."""
        highest = np.sqrt(float((query * query).sum())) * -self.falling[-1, 0]
        threshold = min(FIRST_THRESHOLD * highest, BELOW_WINDOW * float(high.min()))
        while True:
            if threshold <= LAST_THRESHOLD * highest:
                threshold = -np.inf
            rows, scores = self.at_least(query, max(threshold, float(low.min())))
            scores, rows = scores[able[rows]], rows[able[rows]]
            first = np.lexsort((self.ids[rows], -scores))
            rows, scores = rows[first], scores[first]
            inside = [np.flatnonzero((scores >= a) & (scores <= b))[:k] for a, b in zip(low, high)]
            if all(len(found) == k or threshold <= a for found, a in zip(inside, low)):
                return [np.stack([self.ids[rows[found]], scores[found]]) for found in inside]
            threshold *= LOWER


def _search(own_label: bool, k: int):
    """A block search for the k best rows in each of an anchor's windows, of its own label or of any other."""

    def search(rows: pa.Table, asked: pa.Table) -> pa.RecordBatch | None:
        index = NormBoundIndex(matrix(rows), rows["vec_id"].to_numpy(), rows["label"].to_numpy())
        out = []
        for query, anchor in zip(matrix(asked), asked.drop(["vector"]).to_pylist()):
            own = index.labels == anchor["label"]
            windows = anchor["windows"]
            found = index.windows(query, own & (index.ids != anchor["vec_id"]) if own_label else ~own,
                                  *(np.array([w[end] for w in windows], float) for end in ("low", "high")), k)
            out += [np.vstack([np.full((3, near.shape[1]), [[anchor["vec_id"]], [w["positive_id"]], [w["positive_score"]]]), near])
                    for w, near in zip(windows, found)]
        columns = np.concatenate(out, axis=1).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], FOUND)

    return search


FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _window(positive_id, score, low, high):
    return F.struct(positive_id.alias("positive_id"), score.alias("positive_score"),
                    low.cast("double").alias("low"), high.cast("double").alias("high"))


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding and label. A negative's score is at least
    ``least_percent`` and at most ``most_percent`` of the positive's.
    """
    able = vectors.where(finite() & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        "vec_id", scaled(scale).alias("vector"), F.col("label").cast("long"), is_anchor.alias("anchor"))
    anchors = able.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least")).select("vec_id", "least.*")
    rows = able.drop("anchor").withColumn("windows", F.lit(None))
    schema = ", ".join(f"{name} long" for name in FOUND)

    nothing = F.lit(0).cast("long")
    everything = F.array(_window(nothing, nothing, F.lit("-Infinity"), F.lit("Infinity")))
    near = search_in_blocks(rows, anchors.withColumn("windows", everything), ["label"], _search(True, positives), schema)
    # Each anchor carries the windows of its few positives. Below a negative score lies no window.
    score = F.col("score")
    window = _window(F.col("vec_id"), score, score * least_percent / 100, score * most_percent / 100)
    windows = stored(
        _first(near, ["anchor_id"], positives).where("score >= 0")
        .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows")), "anchor-windows")
    found = search_in_blocks(rows, anchors.join(windows, "vec_id"), [], _search(False, negatives), schema)
    return _first(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
