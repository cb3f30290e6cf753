"""Whole-number vectors, and searches that send queries past all rows in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.linking import group_starts, whole_groups

ROW_BLOCK = 1 << 20  # numbers in a block of rows: 16,384 vectors of 64
QUERY_BLOCK = 1 << 17


def finite(vector: str = "embedding") -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def scaled(scale: int, vector: str = "embedding") -> Column:
    """Each component times ``scale``, rounded down, so that inner products are exact whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def search_in_blocks(rows: DataFrame, queries: DataFrame, group: list[str],
                     search: Callable[[pa.Table, pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Let every query of a group meet every row of the same group, block by block.

    Both frames have the same columns, among them ``vec_id``, ``vector`` and the whole
    numbers ``group`` names; vectors are compared only when equally long. ``search``
    gets one block of rows and one of queries. A task holds one such pair of blocks,
    whose size is fixed in numbers, so neither a large group nor long vectors matter.
    """
    keys = ["width", *group]
    rows, queries = (df.withColumn("width", F.size("vector")) for df in (rows, queries))
    blocks = lambda size, name: F.ceil(F.count("*") * F.col("width") / size).cast("int").alias(name)
    sizes = rows.groupBy(*keys).agg(blocks(ROW_BLOCK, "row_blocks")).join(
        queries.groupBy(*keys).agg(blocks(QUERY_BLOCK, "query_blocks")), keys)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    dealt = (
        rows.join(sizes, keys).withColumn("asks", F.lit(False))
        .withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks"))
        .unionByName(
            queries.join(sizes, keys).withColumn("asks", F.lit(True))
            .withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks")))
        .drop("row_blocks", "query_blocks")
    )
    meeting = [*keys, "row_block", "query_block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, meeting):
            edges = [*group_starts(table, meeting).tolist(), table.num_rows]
            for start, end in zip(edges, edges[1:]):
                part = table.slice(start, end - start)
                asking = int(np.count_nonzero(part["asks"].to_numpy()))
                if 0 < asking < part.num_rows:
                    found = search(part.slice(0, part.num_rows - asking), part.slice(part.num_rows - asking))
                    if found is not None and found.num_rows:
                        yield found

    return dealt.repartition(*meeting).sortWithinPartitions(*meeting, "asks").mapInArrow(run, schema)


def matrix(part: pa.Table) -> np.ndarray:
    """The vectors of a block, one per row."""
    return part["vector"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
