"""Group documents whose word shingles overlap, with an exact Jaccard threshold.

1. Every text becomes its set of hashed shingles. Equal sets collapse into one.
2. Two sets that reach the threshold share one of their smallest shingles: of n
   shingles, the n - ceil(t * n) + 1 smallest. Sets meet in groups by such shingles;
   shingles that only one set has are dropped, and of shingles that the same sets
   share, one stays.
3. Hashing shingles into cells turns a set into a point of cell counts; larger sets
   get more cells, in steps of two, so that counts stay small and telling. Two sets overlap at most by the sum of the smaller count of each cell. An
   R-tree over the points applies this bound to whole boxes, then to pairs. Sharing
   a common passage is not enough to pass. What passes makes clusters; every link
   lies inside one.
4. Inside a cluster, full sets are compared exactly; large clusters in pairs of
   blocks.

Steps 3 and 4 report for each set one smaller set that it hangs on, never all pairs.

Texts without words (null, blank) have no shingles and link with nothing; shorter
texts than a shingle count as one shingle. Rows with a null id get no component;
repeated ids count as one document with all their texts' links.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import Memo, read_table, sent_if_small, slices, stored, text_column
from clicklens.llm.linking import components, group_starts, local_roots, paired_blocks, whole_groups

WORDS = 4
PERCENT = 85
FEWEST_CELLS = 64
PER_CELL = 4
BLOCK = 512
BLOCK_SHINGLES = 1 << 18
LEAF = 16
COLUMNS_AT_ONCE = 4096
LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``words`` words."""
    parts = [part for part in text.encode().translate(LOWER).split(b" ") if part]
    if not parts:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(word_hashes().__getitem__, parts), np.uint64, len(parts))
    n = max(1, len(codes) - words + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(words, len(codes))):
        mixed = (mixed ^ codes[i : i + n]) * ODD
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1 if n else 0


def cell_views(hashes: np.ndarray, percent: int) -> list[dict]:
    """The set's cell counts as bytes, for every number of cells at which it can meet a partner.

    A set just above a step may link with one below it, so it also comes with half as
    many cells. Where a count does not fit a byte, all are set to the highest value,
    which keeps the bound on overlaps valid.
    """
    n = len(hashes)
    cells = max(FEWEST_CELLS, (1 << max(0, n - 1).bit_length()) // PER_CELL)
    counts = np.bincount((hashes >> np.uint64(40)) % np.uint64(cells), minlength=cells)
    views = [counts]
    if cells > FEWEST_CELLS and percent * n <= 100 * cells * PER_CELL // 2:
        views.append(counts.reshape(2, -1).sum(axis=0))
    return [{"cells": len(v), "counts": (v if v.max() < 256 else np.full(len(v), 255)).astype(np.uint8).tobytes()} for v in views]


VIEW = pa.struct([("cells", pa.int32()), ("counts", pa.binary())])


def fingerprints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: number of shingles, digest of the set, smallest shingles, cell counts."""

    def describe(batches):
        for batch in slices(batches):
            sets = [shingles(text, words) for text in text_column(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([s[: prefix_length(len(s), percent)].view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([cell_views(s, percent) for s in sets], pa.list_(VIEW))],
                ["doc_id", "n_shingles", "digest", "smallest", "views"],
            )

    schema = "doc_id long, n_shingles long, digest binary, smallest array<long>, views array<struct<cells: int, counts: binary>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


class CountTree:
    """R-tree over points of cell counts, packed by set size; boxes keep upper corners and sizes."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts.argmax(axis=1), sizes))
        self.levels = [(counts[self.order], sizes[self.order], sizes[self.order])]  # corner, smallest, largest size
        while len(self.levels[-1][0]) > 1:
            corner, low, high = self.levels[-1]
            starts = np.arange(0, len(corner), LEAF)
            self.levels.append((np.maximum.reduceat(corner, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of points whose overlap may suffice, each once."""
        left = right = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            keep = np.concatenate([
                self.may_link(depth, left[i : i + 65536], right[i : i + 65536], percent) for i in range(0, len(left), 65536)
            ]) if len(left) else np.zeros(0, bool)
            left, right = left[keep], right[keep]
            if depth == 0:
                apart = left < right
                return self.order[left[apart]], self.order[right[apart]]
            n, step = len(self.levels[depth - 1][0]), np.arange(LEAF)
            a = (left[:, None] * LEAF + step)[:, :, None] + np.zeros(LEAF, np.int64)
            b = (right[:, None] * LEAF + step)[:, None, :] + np.zeros((LEAF, 1), np.int64)
            inside = (a < n) & (b < n) & (a <= b)
            left, right = a[inside], b[inside]

    def may_link(self, depth: int, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
        corner, low, high = self.levels[depth]
        overlap = np.minimum(corner[left], corner[right]).sum(axis=1)
        overlap = np.minimum(overlap, np.minimum(high[left], high[right]))
        return (100 + percent) * overlap >= percent * (low[left] + low[right])


def telling_shingles(met: DataFrame) -> DataFrame:
    """(shingle, doc_id) without the shingles that bring together the same sets as another one.

    Near copies share most of their shingles, but need to meet only once.
    """
    members = F.struct(F.count("*"), F.min("doc_id"), F.max("doc_id"), F.bit_xor(F.xxhash64("doc_id")))
    groups = met.groupBy("shingle").agg(members.alias("members"))
    return met.join(groups.groupBy("members").agg(F.min("shingle").alias("shingle")), "shingle", "left_semi")


def candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that join all sets which may link into the same cluster."""
    spread = sets.select(F.explode("smallest").alias("shingle"), "doc_id")
    shared = spread.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    points = sets.select("doc_id", "n_shingles", F.inline("views"))
    met = stored(telling_shingles(stored(spread.join(shared, "shingle"), "shared-shingles")), "meetings").join(points, "doc_id")
    keys = ["cells", "shingle", "low", "high"]

    def search(batches):
        tables = (
            rows.slice(start, end - start) for rows in whole_groups(batches, keys)
            for start, end in pairwise([*group_starts(rows, keys[:1]).tolist(), rows.num_rows])
        )
        for rows in tables:
            ids = rows["doc_id"].to_numpy()
            sizes = rows["n_shingles"].to_numpy()
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8).reshape(len(ids), -1)
            starts = group_starts(rows, keys)
            ends = np.append(starts[1:], rows.num_rows)
            left, right = [], []
            two = starts[ends - starts == 2]  # by far the most frequent case, all at once
            overlap = np.minimum(counts[two], counts[two + 1]).sum(axis=1)
            two = two[(100 + percent) * overlap >= percent * (sizes[two] + sizes[two + 1])]
            left.append(two)
            right.append(two + 1)
            for start, end in zip(starts.tolist(), ends.tolist()):
                if end - start > 2:
                    a, b = CountTree(counts[start:end], sizes[start:end]).pairs(percent)
                    left.append(a + start)
                    right.append(b + start)
            root = local_roots(np.concatenate(left), np.concatenate(right), len(ids))
            hung = np.flatnonzero(root != np.arange(len(ids)))
            edges = np.unique(np.stack([ids[hung], ids[root[hung]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["a", "b"])

    return (
        paired_blocks(met, ["shingle", "cells"], "doc_id", 8 * BLOCK).repartition(*keys).sortWithinPartitions(*keys)
        .select(*keys, "doc_id", "n_shingles", "counts").mapInArrow(search, "a long, b long")
    )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    found = np.zeros((len(sets), len(sets)))
    for first in range(0, len(values), COLUMNS_AT_ONCE):
        start, end = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), min(COLUMNS_AT_ONCE, len(values) - first)), np.float32)
        held[row[start:end], column[start:end] - first] = 1
        found += held @ held.T
    return found


def exact_edges(clusters: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) that join exactly the sets which links connect, from (node, component, n_shingles).

    Clusters are dealt into blocks before the texts join them, so that texts move no further than needed.
    """
    keys = ["component", "low", "high"]
    dealt = paired_blocks(clusters, ["component"], "node", BLOCK, "n_shingles", BLOCK_SHINGLES).select("node", *keys)
    dealt = sent_if_small(stored(dealt, "dealt-clusters"))

    def compare(batches):
        for rows in whole_groups(slices(batches, 64), keys):
            edges = [*group_starts(rows, keys).tolist(), rows.num_rows]
            for start, end in zip(edges, edges[1:]):
                group = rows.slice(start, end - start)
                ids = group["node"].to_numpy()
                sets = [shingles(text or "", words) for text in group["text"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                common = overlaps(sets)
                union = sizes[:, None] + sizes[None, :] - common
                a, b = np.nonzero(np.triu((100 * common >= percent * union) & (common > 0), 1))
                root = local_roots(a, b, len(ids))
                hung = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[hung]), pa.array(ids[root[hung]])], ["a", "b"])

    return (
        docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(dealt, "node").select(*keys, "node", "text")
        .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")
    )


def near_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id reachable by links) of every row."""
    described = stored(fingerprints(docs, words, percent), "shingles")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(filled.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "first").distinct(), "copies")
    repeats = copies.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("first")).alias("own")).where("not own")
    sets = filled.join(sent_if_small(stored(repeats.select("doc_id"), "repeats")), "doc_id", "left_anti")
    clusters = components(candidate_edges(sets, percent)).join(
        sets.select(F.col("doc_id").alias("node"), "n_shingles").dropDuplicates(["node"]), "node")
    links = exact_edges(clusters, docs, words, percent)
    same = copies.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = components(links.union(same)).withColumnRenamed("node", "doc_id")
    return described.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest id stays.

    Rows without words or without an id stay; of repeated ids one row stays.
    """
    ids = near_groups(docs, words, percent).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component"), F.count("*").alias("n"))
    # Most ids come once and stay; only the others are looked up, so that few texts move.
    others = ids.where("n > 1 or doc_id <> component").select("doc_id", (F.col("doc_id") == F.col("component")).alias("_stays"))
    known = docs.join(sent_if_small(stored(others, "repeated-or-copies")), "doc_id", "left")
    repeated = known.where("_stays").dropDuplicates(["doc_id"])
    return known.where("_stays is null").union(repeated).select(*docs.columns)


def near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents."""
    return near_groups(read_table(spark, data_dir, "documents"))
