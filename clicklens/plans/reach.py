"""Advertiser reach and click frequency for any period, from summaries stored per day.

A day's summary holds a sketch of the users who clicked, and how many users clicked how
often. Both can be merged over days, so a period never needs the click log again. The
second part stays small by itself: an advertiser with n rows on a day has at most about
sqrt(2 n) different numbers of rows per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.plans import common
from clicklens.sources.click_store import enriched
from clicklens.sources.store import dataset_tag, input_state, new_location, publish, published

SKETCH_BITS = 12  # a standard error of about 1.6 %
LOG_DAYS = 91
WEEKS = [(day, day + 6) for day in range(1, LOG_DAYS, 7)]
QUANTILES = {"records_median": 0.5, "records_p90": 0.9}


def daily_summaries(clicks: DataFrame) -> DataFrame:
    """(advertiser_id, day, users, often): the users' sketch, and (records, pairs) counts of rows per user."""
    per_user = clicks.where("advertiser_id is not null").groupBy("advertiser_id", F.col("time").alias("day"), "user_id").agg(
        F.count("*").alias("records"))
    often = per_user.groupBy("advertiser_id", "day", "records").agg(
        F.count("*").alias("pairs"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
    return often.groupBy("advertiser_id", "day").agg(
        F.hll_union_agg("users").alias("users"), F.collect_list(F.struct("records", "pairs")).alias("often"))


def reach(summaries: DataFrame, periods: list[tuple[int, int]]) -> DataFrame:
    """Distinct users and quantiles of rows per user and day, for every advertiser active in a period."""
    spark = summaries.sparkSession
    days = spark.createDataFrame(sorted(set(periods)), "first_day int, last_day int").where("first_day <= last_day").withColumn(
        "day", F.explode(F.sequence("first_day", "last_day")))
    key = ["first_day", "last_day", "advertiser_id"]
    rows = summaries.join(days, "day")
    users = rows.groupBy(*key).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"))
    often = rows.select(*key, F.inline("often")).groupBy(*key, "records").agg(F.sum("pairs").alias("pairs"))
    upto = F.sum("pairs").over(Window.partitionBy(*key).orderBy("records")) / F.sum("pairs").over(Window.partitionBy(*key))
    quantiles = often.withColumn("upto", upto).groupBy(*key).agg(
        *[F.min(F.when(F.col("upto") >= p, F.col("records"))).alias(name) for name, p in QUANTILES.items()])
    return users.join(quantiles, key)


def stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summaries of the present click log and catalog, computed when either has changed."""
    inp, name = common.inputs(spark, data_dir), f"advertiser_days/{dataset_tag(data_dir)}"
    state = input_state(inp.clicks, inp.catalog)
    current = published(spark, name)
    if current is None or current[1] != state:
        location = new_location(spark, name)
        daily_summaries(enriched(inp.user_clicks)).write.parquet(location)
        publish(spark, name, location, state)
        current = location, state
    return spark.read.parquet(current[0])


def advertiser_reach_by_period(spark: SparkSession, data_dir: str, periods: list[tuple[int, int]] | None = None) -> DataFrame:
    """Reach and click frequency of each advertiser, by default for every week and for the whole log."""
    return reach(stored_summaries(spark, data_dir), periods or [*WEEKS, (1, LOG_DAYS)])
