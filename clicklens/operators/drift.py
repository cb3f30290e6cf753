"""How far two groups' values of a feature lie apart.

The two-sample Kolmogorov-Smirnov distance needs running totals over all values of a
feature in order. A feature may have as many values as there are users, so its values
are cut into pieces at approximate quantiles: totals run inside each piece, and start
from the sums of the pieces before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 200


def value_counts(long: DataFrame, digits: int = 6) -> DataFrame:
    """Rows of each side per (feature, rounded value), from (feature, value, is_test)."""
    return long.where("value is not null").groupBy("feature", F.round("value", digits).alias("value")).agg(
        F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("test"))


def largest_gap(counts: DataFrame, pieces: int = PIECES) -> DataFrame:
    """Per feature, the largest difference between the two sides' cumulative shares; null if a side is empty."""
    quantiles = F.percentile_approx("value", [i / pieces for i in range(1, pieces)])
    cuts = counts.groupBy("feature").agg(quantiles.alias("cuts"))  # one row per feature
    placed = counts.join(F.broadcast(cuts), "feature").select(
        "feature", "value", "train", "test",
        F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("piece"))

    earlier = Window.partitionBy("feature").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    sums = placed.groupBy("feature", "piece").agg(F.sum("train").alias("a"), F.sum("test").alias("b")).select(
        "feature", "piece",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "ab"])

    inside = Window.partitionBy("feature", "piece").orderBy("value")
    running = placed.select("feature", "piece", F.sum("train").over(inside).alias("a"), F.sum("test").over(inside).alias("b"))
    share = {c: F.try_divide(F.col(c) + F.col(f"{c}_before"), F.col(f"{c}_all")) for c in "ab"}
    return running.join(sums, ["feature", "piece"]).groupBy("feature").agg(
        F.max(F.abs(share["a"] - share["b"])).alias("distance"))


def presence(long: DataFrame) -> DataFrame:
    """Per feature and side: how many values there are and which share of users has none."""
    test, absent = F.col("is_test"), F.col("value").isNull()
    return long.groupBy("feature").agg(
        F.count_if(~test & ~absent).alias("train_values"), F.count_if(test & ~absent).alias("test_values"),
        F.try_divide(F.count_if(~test & absent), F.count_if(~test)).alias("train_null_share"),
        F.try_divide(F.count_if(test & absent), F.count_if(test)).alias("test_null_share"))
