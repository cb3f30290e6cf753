"""Feature jobs: the per-user feature table and views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import features as feat
from clicklens.operators import ranking
from clicklens.plans import common
from clicklens.sources.store import dataset_tag, store


def user_features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user feature table (one row per clicking user), not stored."""
    inp = common.inputs(spark, data_dir)
    return feat.user_features(common.clicks_with_attributes(inp))


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every clicking user's behavioural statistics and store them keyed by user."""
    return store(spark, user_features_frame(spark, data_dir), f"user_feature_table/{dataset_tag(data_dir)}")


def _labelled_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = common.inputs(spark, data_dir)
    return common.labelled_clicks_with_attributes(inp)


def top_items_per_class(spark: SparkSession, data_dir: str, label: str = "age", item: str = "advertiser_id",
                        k: int = 10) -> DataFrame:
    """For each class, the k items clicked by the most distinct labelled users."""
    return ranking.top_items_per_group(_labelled_attribute_rows(spark, data_dir), label, item, k)


def distinctive_items(spark: SparkSession, data_dir: str, label: str = "age", item: str = "advertiser_id",
                      k: int = 10, threshold: int = 10) -> DataFrame:
    """Items in the top-k lists of fewer than ``threshold`` classes (kept) or of more."""
    return ranking.distinctive_items(_labelled_attribute_rows(spark, data_dir), label, item, k, threshold)


def distinctive_item_lists(rows: DataFrame, label: str = "age", columns=("advertiser_id", "industry"),
                           k: int = 10, threshold: int = 10) -> dict[str, list[int]]:
    """Kept distinctive items per column; at most classes x k items each, so they are collected."""
    out = {}
    for c in columns:
        kept = ranking.distinctive_items(rows, label, c, k, threshold).filter("kept")
        out[c] = sorted(r["item"] for r in kept.select("item").collect())
    return out


def distinctive_item_flags(spark: SparkSession, data_dir: str, label: str = "age",
                           columns=("advertiser_id", "industry")) -> DataFrame:
    """Per user (labelled or not), a 0/1 flag for every kept distinctive advertiser and industry."""
    inp = common.inputs(spark, data_dir)
    rows = common.clicks_with_attributes(inp)
    labelled_rows = rows.join(common.labels(inp), "user_id", "inner")
    items = distinctive_item_lists(labelled_rows, label, columns)
    return feat.item_flags(rows, items)
