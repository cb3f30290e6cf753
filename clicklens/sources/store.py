"""Where jobs keep their tables, and how they write and reuse them.

Jobs store their outputs (cleaned tables, vocabularies, fold maps, per-fold
models) under ``<spark.checkpoint.dir>/clicklens/<name>``: the shared folder the
cluster already names for reliable checkpoints, so every executor sees the same
files and a restarted job finds what an earlier run wrote.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


@lru_cache(maxsize=1)
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="clicklens-")


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A session that runs in one process may leave it unset and gets a temporary
    folder; on a cluster that raises, because machines share no local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master.startswith("local") and not master.startswith("local-cluster"):
        return _local_folder()
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set: point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    root = shared_root(spark)
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    except Exception:
        pass
    return root


def table_location(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/clicklens/{name}"


def read_if_present(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written there yet."""
    try:
        df = spark.read.format(fmt).load(path)
        df.schema  # resolves the files now, so a missing path raises here
        return df
    except AnalysisException:
        return None


def new_location(spark: SparkSession, name: str) -> str:
    """A folder under ``name`` that no other result uses."""
    return table_location(spark, f"{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}")


def store(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a result of the job table ``name`` and return the stored copy.

    Every call writes a folder of its own under the name and none is ever overwritten, so
    a result stays readable whatever runs later. Reading the stored copy gives later
    stages a short lineage.
    """
    path = new_location(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


PUBLISHED = "location string, state string, published_at timestamp"


def publish(spark: SparkSession, name: str, location: str, state: str = "") -> None:
    """Make the complete result at ``location`` the current one of ``name``; earlier ones stay readable.

    ``state`` says what it was made from, see :func:`input_state`.
    """
    row = [(location, state, datetime.now(timezone.utc))]
    append_table(spark.createDataFrame(row, PUBLISHED).coalesce(1), table_location(spark, f"{name}/published"))


def published(spark: SparkSession, name: str) -> tuple[str, str] | None:
    """Location and state of the current result of ``name``, or None before the first."""
    records = read_if_present(spark, table_location(spark, f"{name}/published"))
    latest = records and records.orderBy(F.desc("published_at"), F.desc("location")).first()
    return latest and (latest.location, latest.state)


def input_state(*tables: DataFrame) -> str:
    """A short name for the files behind ``tables`` as they are now: their paths, sizes and times.

    It changes whenever an input is rewritten or extended, so what was fitted on the
    input before is not taken for current. Only file metadata is read, no columns.
    """
    parts = []
    for table in tables:
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        parts.append(str(tuple(table.select(file.alias("f")).distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("f"))).first())))
    return hashlib.sha1("".join(parts).encode()).hexdigest()[:12]


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, to keep artifacts of different inputs apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` (one atomic job commit)."""
    df.write.mode("append").parquet(path)
