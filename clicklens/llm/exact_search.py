"""Exact top-k search by inner product over an impact-ordered index.

For every dimension the index keeps the rows in segments of similar value. What a
segment can add to a query's score at most is its impact. A query reads segments by
falling impact, whatever their dimension, and adds each impact to the rows inside. Once
all impacts above zero are read, the rest can only lower a row's sum, so the sum bounds
its score. Rows whose sum lies below the k-th best exact score found so far cannot be
among the best. The search stops only when few enough rows are left that can; all of
these are scored exactly, so the result is the true top k.

Components are multiplied by a scale and rounded down first, hence scores are whole
numbers (below 2^53). Vectors that are null, empty or hold null or non-finite components take
no part; vectors of different length are never compared. Ties go to the smaller id.
A row is never its own neighbour. Of a repeated query id the least vector asks;
repeated rows are candidates each. Null ids take no part. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.common import read_table
from clicklens.llm.integer_vectors import finite, matrix, scaled, search_in_blocks

LEVELS = 32  # segments per dimension
STOPS = 5  # how often a search asks whether it may stop
RESCORED = 0.25  # it stops when at most this share of the rows can still be among the best


class ImpactIndex:
    """Rows of one block, in segments of similar value per dimension."""

    def __init__(self, values: np.ndarray, ids: np.ndarray):
        self.values, self.ids = values, ids
        order = np.argsort(values, axis=0).T
        ordered = np.take_along_axis(values.T, order, axis=1)
        low, high = ordered[:, :1], ordered[:, -1:]
        level = (ordered - low) // ((high - low) // LEVELS + 1)
        new = np.ones(level.shape, bool)
        new[:, 1:] = level[:, 1:] != level[:, :-1]
        self.rows = order.ravel()
        self.starts = np.flatnonzero(new)
        self.ends = np.append(self.starts[1:], new.size)
        self.dimension = self.starts // len(ids)
        self.low, self.high = ordered.ravel()[self.starts], ordered.ravel()[self.ends - 1]

    def best(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own, best first."""
        weight = query[self.dimension]
        impact = np.maximum(weight * self.low, weight * self.high)
        queue, sizes = np.argsort(-impact), self.ends - self.starts
        total = np.zeros(len(self.ids))
        open_ = self.ids != query_id
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rescore(rows):
            open_[rows] = False
            all_rows, all_scores = np.append(found, rows), np.append(scores, self.values[rows] @ query)
            first = np.lexsort((self.ids[all_rows], -all_scores))[:k]
            return all_rows[first], all_scores[first]

        start = 0
        for stop in np.linspace(np.count_nonzero(impact > 0), len(queue), STOPS).astype(int):
            part = queue[start:stop]
            rows = [self.rows[a:b] for a, b in zip(self.starts[part], self.ends[part])]
            if rows:
                total += np.bincount(np.concatenate(rows), np.repeat(impact[part], sizes[part]), len(total))
            start = stop
            # The most promising rows raise the bar for the others.
            able = np.flatnonzero(open_)
            found, scores = rescore(able[np.argpartition(-total[able], k)[:k]] if len(able) > k else able)
            able = np.flatnonzero(open_ & (total >= scores[-1])) if len(found) == k else np.flatnonzero(open_)
            if stop == len(queue) or len(able) <= RESCORED * len(total):
                found, scores = rescore(able)
                break
        return self.ids[found], scores


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k rows of highest inner product."""
    able = vectors.where(finite() & F.col("vec_id").isNotNull()).select(
        "vec_id", scaled(scale).alias("vector"), is_query.alias("query"))
    queries = able.where("query").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.RecordBatch:
        index = ImpactIndex(matrix(rows), rows["vec_id"].to_numpy())
        ids = asked["vec_id"].to_numpy()
        found = [index.best(query, query_id, k) for query, query_id in zip(matrix(asked), ids)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, [len(near) for near, _ in found])),
             *(pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found))],
            ["query_id", "vec_id", "score"])

    found = search_in_blocks(able.drop("query"), queries, [], search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings of highest inner product with every fiftieth one."""
    return best_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
