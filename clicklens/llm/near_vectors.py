"""Link embeddings of the same label whose cosine reaches a threshold, exactly.

On the unit sphere a cosine of c is a distance of sqrt(2 - 2c). Each block of vectors
becomes a cover tree: levels whose radii halve, where every node covers its
descendants. Two trees are walked together from the top; a pair of nodes whose
centres lie further apart than their covering radii and the distance sought can hold
no link and is dropped. What is left at the bottom are single pairs, whose cosine is
computed in double precision.

Large labels are dealt into blocks, and every pair of blocks is a group of its own.
A group reports per vector how many links it found and one smaller vector that it
hangs on, never the pairs; components follow from those.

Vectors that are null, zero or hold null or non-finite components, or whose label or
length differs from the others', link with nothing. Each row with a repeated id
counts as a vector; results are per id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import read_table, stored
from clicklens.llm.linking import components, group_starts, local_roots, paired_blocks, whole_groups

COSINE = 0.98
BLOCK = 1024
SMALLEST_RADIUS = 2.0**-6


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CoverTree:
    """Levels of nodes: centre (a row), covering radius, and where the node's children start."""

    def __init__(self, unit: np.ndarray):
        distance = np.sqrt(np.maximum(0, 2 - 2 * (unit @ unit.T)))
        members = [np.arange(len(unit))]
        self.levels = []
        radius = 1.0
        while True:
            centres = np.array([rows[0] for rows in members])
            reach = np.array([distance[rows[0], rows].max() if len(rows) > 1 else 0.0 for rows in members])
            if all(len(rows) == 1 for rows in members):
                self.levels.append((centres, reach, None))
                return
            below, starts = [], []
            for rows in members:
                starts.append(len(below))
                while len(rows) > 1:
                    near = distance[rows[0], rows] <= radius if radius >= SMALLEST_RADIUS else rows == rows[0]
                    near[0] = True
                    below.append(rows[near])
                    rows = rows[~near]
                if len(rows):
                    below.append(rows)
            self.levels.append((centres, reach, np.array([*starts, len(below)])))
            members, radius = below, radius / 2

    def level(self, depth: int):
        """The nodes at ``depth``; single vectors stay as they are below the tree's end."""
        return self.levels[min(depth, len(self.levels) - 1)]


def close_pairs(a: CoverTree, b: CoverTree, cosines: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the first and second tree whose cosine reaches the threshold."""
    sought = np.sqrt(2 - 2 * threshold) + 1e-6
    left, right, depth = np.array([0]), np.array([0]), 0
    while True:
        (ca, ra, below_a), (cb, rb, below_b) = a.level(depth), b.level(depth)
        apart = np.sqrt(np.maximum(0, 2 - 2 * cosines[ca[left], cb[right]]))
        near = apart <= ra[left] + rb[right] + sought
        left, right = left[near], right[near]
        if below_a is None and below_b is None:
            rows, others = ca[left], cb[right]
            found = cosines[rows, others] >= threshold
            return rows[found], others[found]
        left, right = descend(left, right, below_a)
        right, left = descend(right, left, below_b)
        depth += 1


def descend(nodes: np.ndarray, partners: np.ndarray, starts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Replace nodes by their children, repeating each node's partner."""
    if starts is None:
        return nodes, partners
    count = starts[nodes + 1] - starts[nodes]
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(starts[nodes], count) + offset, np.repeat(partners, count)


def linked_vectors(vectors: DataFrame, threshold: float = COSINE, block: int = BLOCK) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label)."""
    vectors = vectors.select("vec_id", "embedding", "label")
    able = vectors.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    keys = ["label", "size", "low", "high"]

    def link(batches):
        for rows in whole_groups(batches, keys):
            edges = [*group_starts(rows, keys), rows.num_rows]
            for start, end in zip(edges, edges[1:]):
                group = rows.slice(start, end - start).combine_chunks()
                ids, block_no = group["vec_id"].to_numpy(), group["block"].to_numpy()
                values = np.stack(group["embedding"].to_numpy()).astype(np.float64)
                low, high = group["low"][0].as_py(), group["high"][0].as_py()
                first, second = np.flatnonzero(block_no == low), np.flatnonzero(block_no == high)
                if not len(first) or not len(second):
                    continue
                lengths = np.sqrt((values**2).sum(axis=1))
                unit = values / lengths[:, None]
                cosines = (values[first] @ values[second].T) / np.outer(lengths[first], lengths[second])
                tree = CoverTree(unit[first])
                other = tree if low == high else CoverTree(unit[second])
                a, b = close_pairs(tree, other, cosines, threshold)
                a, b = first[a], second[b]
                a, b = a[a != b], b[a != b]
                links = np.bincount(a, minlength=len(ids)) + (np.bincount(b, minlength=len(ids)) if low != high else 0)
                by_id = np.argsort(ids, kind="stable")
                place = np.argsort(by_id)
                root = ids[by_id][local_roots(place[a], place[b], len(ids))[place]]
                hit = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[hit]), pa.array(links[hit].astype(np.int64)), pa.array(root[hit])], ["vec_id", "links", "root"]
                )

    blocks = paired_blocks(able.withColumn("size", F.size("embedding")), ["label"], "vec_id", block)
    found = stored(
        blocks.select(*keys, "block", "vec_id", "embedding").repartition(*keys).sortWithinPartitions(*keys)
        .mapInArrow(link, "vec_id long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    parts = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        vectors.select("vec_id").join(links, "vec_id", "left")
        .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings within each label."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
