"""Derived frames that many jobs start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cleaning
from clicklens.sources.click_store import ad_table
from clicklens.sources.tables import Inputs


def inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def merged_log(inp: Inputs) -> DataFrame:
    """Distinct click contents over all releases, stored by user."""
    return inp.user_clicks.select(*cleaning.CLICK_CONTENT)


def labels(inp: Inputs) -> DataFrame:
    """One row per labelled user: user_id, age, gender, y."""
    return cleaning.labelled_users(inp.labels)


def clicks_with_attributes(inp: Inputs) -> DataFrame:
    """Merged rows with the lenient view of their ads (malformed text as null)."""
    return inp.user_clicks.select(*cleaning.CLICK_CONTENT, *cleaning.AD_ATTRIBUTES)


def labelled_clicks_with_attributes(inp: Inputs) -> DataFrame:
    """Merged rows of labelled users with ad attributes, age, gender and y."""
    rows = clicks_with_attributes(inp)
    return rows.join(labels(inp), "user_id", "inner")


def matched_log(inp: Inputs) -> DataFrame:
    """Merged rows whose creative the catalog lists (any release)."""
    return inp.user_clicks.where("listed").select(*cleaning.CLICK_CONTENT)


def _attribute_text() -> list[Column]:
    return [F.col(f"{c}_text" if c in cleaning.TEXT_ID_COLUMNS else c).alias(c) for c in cleaning.AD_ATTRIBUTES]


def matched_with_text(inp: Inputs) -> DataFrame:
    """Matched rows with the catalog's raw attribute text (release ignored)."""
    return inp.user_clicks.where("listed").select(*cleaning.CLICK_CONTENT, *_attribute_text())


def catalog_with_text(inp: Inputs) -> DataFrame:
    """One row per listed creative with its raw attribute text (release ignored)."""
    return ad_table(inp.catalog).select("creative_id", *_attribute_text())


def is_test_users(inp: Inputs) -> DataFrame:
    return cleaning.user_subsets(inp.clicks).select(
        "user_id", (F.col("subset") == "test").alias("is_test")
    )
