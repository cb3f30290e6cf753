"""Approximate nearest neighbours by collision counting over sorted projections.

Every vector is projected onto random directions, and each direction keeps its
vectors sorted. A query opens a window around its own projection in every sorted
array; vectors inside count one collision each. Widening all windows by a factor
stands for hashing anew with wider buckets. A vector that collides in most
directions is verified: its true distance is computed. The search ends when the
windows are wider than the distance of the worst neighbour found, or all vectors
are verified.

Vectors and queries are dealt into blocks, and each pair of blocks is searched by
itself; the best of all blocks remain. All vectors are indexed.

Vectors that are null, zero or hold null or non-finite components take no part, and
vectors of different length are never compared. Ties go to the smaller id. A query
with few candidates gets all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.common import read_table
from clicklens.llm.linking import group_starts, whole_groups
from clicklens.llm.near_vectors import usable

DIRECTIONS = 64
COLLISIONS = 0.62  # share of directions in which a vector must collide
WIDEN = 1.25
FIRST_WINDOW = 0.35  # in standard deviations of the projections
BLOCK = 4096
QUERY_BLOCK = 2048


class ProjectionIndex:
    """Sorted arrays of one block's projections."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, seed: int = 11):
        self.vectors, self.ids = vectors, ids
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIRECTIONS))
        projected = vectors @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)
        self.scale = float(projected.std()) or 1.0

    def nearest(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest vectors found, but for the query's own row."""
        n, half = len(self.ids), FIRST_WINDOW * self.scale
        centre = query @ self.directions
        low = np.array([np.searchsorted(row, c) for row, c in zip(self.sorted, centre)])
        high = low.copy()
        counts = np.zeros(n, np.int64)
        open_ = self.ids != query_id
        left = int(open_.sum())
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        while left:
            new_low = np.array([np.searchsorted(row, c - half) for row, c in zip(self.sorted, centre)])
            new_high = np.array([np.searchsorted(row, c + half, "right") for row, c in zip(self.sorted, centre)])
            met = [row[a:b] for row, a, b in zip(self.order, new_low, low)]
            met += [row[a:b] for row, a, b in zip(self.order, high, new_high)]
            counts += np.bincount(np.concatenate(met), minlength=n)
            low, high = new_low, new_high
            fresh = np.flatnonzero(open_ & (counts >= COLLISIONS * DIRECTIONS))
            open_[fresh] = False
            left -= len(fresh)
            rows = np.concatenate([rows, fresh])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))])
            best = np.lexsort((self.ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
            if len(rows) == k and distances[-1] <= half:
                break
            half *= WIDEN
        return self.ids[rows], distances


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's k nearest vectors."""
    able = vectors.select("vec_id", "embedding", is_query.alias("query")).where(usable() & F.col("vec_id").isNotNull())
    able = able.withColumn("size", F.size("embedding"))
    sizes = able.agg(F.count("*").alias("n"), F.count_if("query").alias("queries")).first()
    blocks, query_blocks = -(-sizes.n // BLOCK), -(-sizes.queries // QUERY_BLOCK)
    keys = ["size", "block", "query_block"]
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(1, n))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    indexed = able.withColumn("block", own(blocks, 1)).withColumn("query_block", every(query_blocks)).withColumn("query", F.lit(False))
    asked = able.where("query").withColumn("query_block", own(query_blocks, 2)).withColumn("block", every(blocks))

    def search(batches):
        for rows in whole_groups(batches, keys):
            edges = [*group_starts(rows, keys).tolist(), rows.num_rows]
            for start, end in zip(edges, edges[1:]):
                group = rows.slice(start, end - start)
                ids, query = group["vec_id"].to_numpy(), group["query"].to_numpy()
                if query.all() or not query.any():
                    continue
                values = np.stack(group["embedding"].to_numpy()).astype(np.float64)
                index = ProjectionIndex(values[~query], ids[~query])
                found = [index.nearest(values[i], ids[i], k) for i in np.flatnonzero(query)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[query], [len(near) for near, _ in found])),
                     pa.array(np.concatenate([near for near, _ in found]).astype(np.int64)),
                     pa.array(np.concatenate([distance for _, distance in found]))],
                    ["query_id", "vec_id", "score"],
                )

    found = (
        indexed.select(*keys, "query", "vec_id", "embedding")
        .unionByName(asked.select(*keys, "query", "vec_id", "embedding"))
        .repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
