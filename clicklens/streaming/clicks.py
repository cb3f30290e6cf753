"""Streaming jobs over the click log as release files deliver it.

The log arrives as files in ``logged_at`` order.  Three jobs keep tables up to
date from it, each surviving a stop and restart through its checkpoint folder:

* :func:`start_click_ingest` — the merged, deduplicated log with each row's
  earliest arrival (the streaming form of the batch merge);
* :func:`start_daily_activity` — per (user, day): distinct click rows, their
  total clicks and the latest arrival, upserted as late rows touch old days;
* :func:`start_feature_refresh` — day and creative features of every user a
  batch touches, recomputed from all their rows and upserted by user.

Rows may arrive at any time, so no watermark drops any.  The first two jobs keep no
state: each batch stores its own distinct rows as one version of a table
(:mod:`clicklens.streaming.keyed_table`).  The third keeps each user's days and creatives in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.operators.cleaning import subset_of
from clicklens.operators.features import day_features
from clicklens.sources.tables import AD_CLICKS
from clicklens.streaming import keyed_table

# Day 1 of the click log, as a timestamp.
FIRST_DAY = "2026-03-02 00:00:00"

INGEST_KEY = ["subset", "time", "user_id", "creative_id", "click_times"]
ACTIVITY_KEY = ["user_id", "time"]
REFRESH_FEATURES = [
    "len_active_days",
    "longest_consecutive_active_days",
    "active_days_gap_mean",
    "active_days_gap_max",
    "active_days_gap_std",
    "num_unique_creative_id",
]


def click_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The click files under ``landing`` as a stream, read with the declared schema, oldest first."""
    return (
        spark.readStream.schema(AD_CLICKS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _start(frame: DataFrame, sink, checkpoint: str, once: bool, mode: str = "update") -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="0 seconds")
    return writer.start()


def start_click_ingest(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store each batch's distinct rows with their earliest arrival as a version of ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("subset", subset_of()).groupBy(*INGEST_KEY)
        keyed_table.merge_batch(rows.agg(F.min("logged_at").alias("first_logged_at")), batch_id, table)

    return _start(stream, sink, checkpoint, once, "append")


def merged_log(spark: SparkSession, table: str) -> DataFrame | None:
    """The deduplicated log: one row per key (null equal to null) with its earliest arrival."""
    rows = keyed_table.versions(spark, table)
    return rows and rows.groupBy(*INGEST_KEY).agg(F.min("first_logged_at").alias("first_logged_at"))


def start_daily_activity(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep per (user, day) the distinct click rows, their total clicks and the latest arrival.

    A batch first adds its distinct rows to those under ``table``/rows. The keys it touches
    are then computed anew from all rows of their days and merged into ``table``/activity, so
    a replayed batch and a row that comes again change nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = _latest_arrivals(batch, "logged_at").sortWithinPartitions("time")
        keyed_table.merge_batch(arrived, batch_id, f"{table}/rows")
        rows = keyed_table.versions(spark, f"{table}/rows")
        touched = rows.where(F.col(keyed_table.VERSION) == batch_id).select(*ACTIVITY_KEY).distinct()
        days = [r.time for r in touched.select("time").distinct().collect()]  # at most the log's days
        distinct = _latest_arrivals(rows.where(F.col("time").isin(days)).join(touched, ACTIVITY_KEY, "left_semi"), "last_logged_at")
        keyed_table.merge_batch(distinct.groupBy(*ACTIVITY_KEY).agg(
            F.count("*").alias("records"),
            F.sum(F.col("click_times").cast("long")).alias("total_clicks"),
            F.max("last_logged_at").alias("last_logged_at"),
        ), batch_id, f"{table}/activity")

    return _start(stream, sink, checkpoint, once, "append")


def _latest_arrivals(rows: DataFrame, arrival: str) -> DataFrame:
    """One row per click content with its latest arrival."""
    return rows.groupBy(*ACTIVITY_KEY, "creative_id", "click_times").agg(F.max(arrival).alias("last_logged_at"))


def daily_activity(spark: SparkSession, table: str) -> DataFrame | None:
    """The activity table: the latest value of every (user, day)."""
    return keyed_table.current(spark, f"{table}/activity", ACTIVITY_KEY, ["records", "total_clicks", "last_logged_at"])


def feature_updates(stream: DataFrame) -> DataFrame:
    """Per user touched by a batch: day and creative features over all the user's rows so far.

    A user's state is their set of active days (at most the log's day span)
    and their set of clicked creatives; a user's features never stop changing,
    so this state is kept for every user, like the feature table itself.
    """
    agg = stream.groupBy("user_id").agg(
        F.array_sort(F.collect_set("time")).alias("_days"),
        F.size(F.collect_set("creative_id")).cast("int").alias("num_unique_creative_id"),
    )
    days = day_features(F.col("_days"))
    return agg.select("user_id", *[days[c].alias(c) for c in REFRESH_FEATURES[:5]], "num_unique_creative_id")


def start_feature_refresh(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Upsert the recomputed features of each batch's users into the feature table at ``table``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge_batch(batch, batch_id, table)

    return _start(feature_updates(stream), sink, checkpoint, once)


def refreshed_features(spark: SparkSession, table: str) -> DataFrame | None:
    return keyed_table.current(spark, table, ["user_id"], REFRESH_FEATURES)
