"""Connected components, and joins of large groups with themselves in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.common import stored

BROADCAST_GROUPS = 50_000


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For n rows joined by edges: the smallest row that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for ends in (root[left], root[right], left, right):
            np.minimum.at(root, ends, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node of ``edges`` (a, b).

    Each round hangs all larger neighbours of a node on its smallest neighbour, then
    does the same for the smaller ones, until every component is a star. Rounds grow
    with the logarithm of the longest path. All of it stays in tables.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        inner = now.join(now.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        several = now.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
        if inner.isEmpty() and several.isEmpty():
            break
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # After this step edges still lead from the larger node to the smaller.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = stored(small.where("a <> b").distinct(), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )


def paired_blocks(rows: DataFrame, group: list[str], row: str, most: int, size: str | None = None, most_size: int = 1) -> DataFrame:
    """Copy the rows of each group so that any two of them meet in some pair of blocks.

    A group is dealt by hash into blocks of about ``most`` rows; ``low`` and ``high``
    name a pair of blocks, ``block`` the row's own. A group of one block stays whole,
    so only large groups are copied, and no task needs more than two blocks at once.
    Where rows differ much, ``size`` names their size, and a block holds about ``most_size`` of it.
    """
    blocks = F.ceil(F.count("*") / most)
    if size:
        blocks = F.greatest(blocks, F.least(F.count("*"), F.ceil(F.sum(size) / most_size)))
    counts = stored(rows.groupBy(*group).agg(blocks.alias("blocks")).where("blocks > 1"), "group-sizes")
    # Groups of one block, nearly all, need no lookup, so the rows do not move for it.
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_GROUPS else counts
    return (
        rows.dropna(subset=group).join(counts, group, "left").fillna(1, ["blocks"])
        .withColumn("block", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_other", "blocks")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of ``keys`` is cut; a table may hold many groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        first = group_starts(rows, keys)
        same = bool(held) and all(held[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in keys)
        cut = int(first[-1])
        if cut or not same:
            if held and not same:
                yield pa.Table.from_batches(held)
                held = []
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """The first row of every run of equal keys."""
    change = np.zeros(rows.num_rows, bool)
    change[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)
