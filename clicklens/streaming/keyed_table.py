"""A keyed table that streaming micro-batches merge into, without a table format.

Each micro-batch writes the new values of the keys it changed as one version,
``<path>/batch_id=<n>``, in overwrite mode: when a failed batch is replayed with
the same id (Spark replays it from the checkpointed offsets and state), its
version is rewritten rather than appended, so every batch takes effect exactly
once.  The table's current content is the latest version of every key; readers
resolve it with one aggregate keyed by the table key (``max_by`` on the batch
id), which Spark computes with a partial aggregate before the shuffle.
:func:`compact` folds all versions into one to keep reads short.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "batch_id"


def merge_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store ``batch`` (new values of the keys it holds) as version ``batch_id`` of the table."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSION}={int(batch_id)}")


def versions(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored versions (None before the first batch)."""
    try:
        df = spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/{VERSION}=*")
        df.schema
        return df
    except AnalysisException:
        return None


def current(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame | None:
    """The latest value of every key (None before the first batch has been merged)."""
    stored = versions(spark, path)
    if stored is None:
        return None
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(VERSION)).alias("_v")
    return stored.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def compact(spark: SparkSession, path: str, keys: list[str], columns: list[str], into: str) -> DataFrame | None:
    """Write the current content of the table at ``path`` as a single table at ``into``."""
    now = current(spark, path, keys, columns)
    if now is None:
        return None
    now.write.mode("overwrite").parquet(into)
    return spark.read.parquet(into)
