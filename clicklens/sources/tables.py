"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass over the files
and fails fast when a release delivers a column of the wrong type.  Parquet
scans read only the columns and row groups a query needs (column pruning and
filter pushdown happen in the scan).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AD_CLICKS = T.StructType(
    [
        T.StructField("time", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("creative_id", T.LongType()),
        T.StructField("click_times", T.IntegerType()),
        T.StructField("release", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

AD_CATALOG = T.StructType(
    [
        T.StructField("creative_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.LongType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("industry", T.StringType()),
        T.StructField("release", T.StringType()),
    ]
)

USER_LABELS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("release", T.StringType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("prob", T.ArrayType(T.FloatType())),
    ]
)

TOKEN_VECTORS = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS = {
    "ad_clicks": AD_CLICKS,
    "ad_catalog": AD_CATALOG,
    "user_labels": USER_LABELS,
    "model_scores": MODEL_SCORES,
    "token_vectors": TOKEN_VECTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Inputs:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def clicks(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ad_clicks")

    @cached_property
    def user_clicks(self) -> DataFrame:
        """The merged log with ad attributes, stored by user (see :mod:`clicklens.sources.click_store`)."""
        from clicklens.sources.click_store import user_clicks

        return user_clicks(self)

    @property
    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ad_catalog")

    @property
    def labels(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "user_labels")

    @property
    def scores(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "model_scores")

    @property
    def vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "token_vectors")
