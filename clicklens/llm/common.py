"""Helpers the training-data operators share: reading, word memos, scratch tables, blocks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.store import table_location

SLICE_ROWS = 256
LONGEST_MEMO_KEY = 64
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared checkpoint folder."""
    return table_location(spark, f"scratch/{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored table.

    Later steps then read files that outlive any executor instead of repeating
    the work above them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame) -> DataFrame:
    """A stored table of few narrow columns, sent to every executor while its size allows.

    Texts that join it then stay where they are.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a vocabulary file in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Memo(dict):
    """A dict that computes missing values and starts afresh when it is full.

    Texts repeat most of their words, so ``map(memo.__getitem__, words)`` runs at
    the speed of a dict lookup. The entry limit and the key length bound memory. Python
    workers outlive a stage, so a memo that starts to fill empties the one before it.
    """

    in_use: Memo | None = None

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if Memo.in_use is not self:
            if Memo.in_use is not None:
                Memo.in_use.clear()
            Memo.in_use = self
        value = self.compute(key)
        if len(key) <= LONGEST_MEMO_KEY:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that few texts are held as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_column(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch, null as the empty text."""
    return [text or "" for text in batch.column(name).to_pylist()]


def id_remainder(column: str, divisor: int):
    """crc32 of the id's decimal text modulo ``divisor``: a fixed split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(labels: DataFrame, column: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows (doc_id, label), drawn by hash of the id.

    Null ids and labels take no part; of repeated ids one row counts.
    """
    return (
        labels.select("doc_id", F.col(column).cast("int").alias("label")).dropna()
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
