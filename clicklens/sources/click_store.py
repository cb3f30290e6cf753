"""One merged click log with ad attributes, stored by user in click order.

Jobs that work per user read this table instead of merging the releases again. It is
bucketed by user, so grouping, windows and joins by user find a user's clicks in one
place and move no click rows. Every change writes a complete new state beside the
current one and then publishes it; readers of an earlier state are not disturbed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.joins import dimension
from clicklens.operators.cleaning import (
    AD_ATTRIBUTES,
    CLICK_CONTENT,
    TEXT_ID_COLUMNS,
    catalog_attributes,
    catalog_text,
    clean_catalog,
)
from clicklens.sources.store import dataset_tag, input_state, new_location, publish, published
from clicklens.sources.tables import Inputs

ROWS_PER_BUCKET = 250_000  # a task that groups a bucket's clicks by user and value takes about 1 KB for each
FEWEST_BUCKETS, MOST_BUCKETS = 16, 100_000
CLICK_ORDER = ["time", "creative_id", "click_times"]  # Spark puts nulls first

# ``listed``: the catalog has the creative; ``usable``: its listings are well-formed and agree.
# Attributes are null where missing or malformed; ``*_text`` keeps the catalog's own text.
SCHEMA = (
    "user_id bigint, position bigint, time int, creative_id bigint, click_times int, ad_id bigint, product_id bigint, "
    "product_category bigint, advertiser_id bigint, industry bigint, product_id_text string, industry_text string, "
    "listed boolean, usable boolean"
)
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]


def ad_table(catalog: DataFrame) -> DataFrame:
    """One row per listed creative with everything the store keeps of it."""
    text = catalog_text(catalog).select("creative_id", *[F.col(c).alias(f"{c}_text") for c in TEXT_ID_COLUMNS])
    usable = clean_catalog(catalog)[0].select("creative_id", F.lit(True).alias("usable"))
    return catalog_attributes(catalog).join(text, "creative_id").join(usable, "creative_id", "left").withColumn("listed", F.lit(True))


def with_ads(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click rows with what the store keeps of their ads; no task sorts the clicks it joins."""
    ads = dimension(ad_table(catalog), catalog.count())
    return clicks.select(*CLICK_CONTENT).join(ads, "creative_id", "left").fillna(False, ["listed", "usable"])


def buckets_needed(rows: int) -> int:
    return min(MOST_BUCKETS, max(FEWEST_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


def write_clicks(spark: SparkSession, name: str, clicks: DataFrame, catalog: DataFrame, state: str = "") -> DataFrame:
    """Store click rows, each content once, as the new state of ``name`` and return it.

    Repeats are dropped inside the buckets, so memory depends on a bucket's size, not on the log's.
    """
    buckets = buckets_needed(clicks.count())
    order = Window.partitionBy("user_id").orderBy(*CLICK_ORDER)
    rows = (
        with_ads(clicks, catalog).repartition(buckets, "user_id").distinct()
        .withColumn("position", (F.row_number().over(order) - 1).cast("long"))
        .select(*COLUMNS)
    )
    location = f"{new_location(spark, name)}/buckets={buckets}"
    (rows.write.format("parquet").bucketBy(buckets, "user_id").sortBy("user_id", "position")
     .option("path", location).saveAsTable(_table_name(location)))
    publish(spark, name, location, state)
    return open_clicks(spark, location)


def _table_name(location: str) -> str:
    return f"user_clicks_{hashlib.sha1(location.encode()).hexdigest()[:16]}"


def open_clicks(spark: SparkSession, location: str) -> DataFrame:
    """The stored state at ``location``, with its buckets known to Spark in any session."""
    table = _table_name(location)
    if not spark.catalog.tableExists(table):
        quoted, buckets = location.replace("'", "\\'"), location.rsplit("=", 1)[1]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMA}) USING parquet "
                  f"CLUSTERED BY (user_id) SORTED BY (user_id, position) INTO {buckets} BUCKETS LOCATION '{quoted}'")
    return spark.table(table)


def add_clicks(spark: SparkSession, name: str, clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add click rows to the store ``name``. Rows it already has change nothing.

    The result equals a store built at once from all rows added so far with the given catalog.
    """
    content = clicks.select(*CLICK_CONTENT)
    current = published(spark, name)
    if current:
        content = content.union(open_clicks(spark, current[0]).select(*CLICK_CONTENT))
    return write_clicks(spark, name, content, catalog)


def user_clicks(inp: Inputs) -> DataFrame:
    """The stored clicks of a data folder, stored again when its clicks or catalog have changed."""
    spark, name = inp.spark, f"user_clicks/{dataset_tag(inp.data_dir)}"
    state = input_state(inp.clicks, inp.catalog)
    current = published(spark, name)
    if current and current[1] == state:
        return open_clicks(spark, current[0])
    return write_clicks(spark, name, inp.clicks, inp.catalog, state)


def enriched(clicks: DataFrame) -> DataFrame:
    """Clicks in order with ad attributes, null where the catalog has no usable listing."""
    return clicks.select("user_id", "position", "time", "creative_id", "click_times",
                         *[F.when(F.col("usable"), F.col(c)).alias(c) for c in AD_ATTRIBUTES])
