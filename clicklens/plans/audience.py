"""The age and gender make-up of advertisers' audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans import common
from clicklens.sources.click_store import enriched

CLASSES = {"age": 10, "gender": 2}


def predicted_shares(scores: DataFrame) -> DataFrame:
    """(user_id, target, shares): each user's class probabilities over all its usable scores, summing to 1."""
    classes = F.create_map(*[F.lit(x) for pair in CLASSES.items() for x in pair])
    usable = (F.size("prob") == classes[F.col("target")]) & F.forall("prob", lambda p: (p >= 0) & (p < float("inf")))
    sums = [F.sum(F.get("prob", F.lit(i)).cast("double")) for i in range(max(CLASSES.values()))]
    summed = scores.where(usable).groupBy("user_id", "target").agg(F.array_compact(F.array(*sums)).alias("sums"))
    total = F.aggregate("sums", F.lit(0.0), lambda total, x: total + x)
    return summed.withColumn("total", total).where("total > 0").select(
        "user_id", "target", F.transform("sums", lambda x: x / F.col("total")).alias("shares"))


def class_shares(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """(user_id, age, gender): a user's share in every class, by its label or else as predicted."""
    one_hot = [F.array(*[(F.col(t) == c).cast("double") for c in range(1, n + 1)]).alias(t) for t, n in CLASSES.items()]
    of = lambda target: F.max(F.when(F.col("target") == target, F.col("shares"))).alias(target)
    predicted = predicted_shares(scores).groupBy("user_id").agg(*[of(t) for t in CLASSES])
    return labels.select("user_id", *one_hot).union(predicted.join(labels, "user_id", "left_anti"))


def audience_profile(clicks: DataFrame, shares: DataFrame) -> DataFrame:
    """Per advertiser, target and class: the audience's size, its expected users of the class and their share.

    Every user counts once, however often it clicked. Users without shares are unknown and
    take no part in ``share``. The sums are partial before the only exchange by advertiser.
    """
    audience = clicks.where("advertiser_id is not null and user_id is not null").select("user_id", "advertiser_id").distinct()
    known = [F.count(t).alias(f"known_{t}") for t in CLASSES]
    sums = [F.array(*[F.coalesce(F.sum(F.col(t)[i]), F.lit(0.0)) for i in range(n)]).alias(t) for t, n in CLASSES.items()]
    profile = audience.join(shares, "user_id", "left").groupBy("advertiser_id").agg(F.count("*").alias("users"), *known, *sums)
    targets = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"known_{t}").alias("known"), F.col(t).alias("sums")) for t in CLASSES])
    return (
        profile.select("advertiser_id", "users", F.inline(targets))
        .select("advertiser_id", "users", "target", "known", F.posexplode("sums").alias("at", "expected_users"))
        .select("advertiser_id", "target", (F.col("at") + 1).alias("class"), "users", (F.col("users") - F.col("known")).alias("unknown_users"),
                "expected_users", F.try_divide("expected_users", "known").alias("share"))
    )


def advertiser_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who an advertiser reaches: known labels, and predicted probabilities for everyone else."""
    inp = common.inputs(spark, data_dir)
    return audience_profile(enriched(inp.user_clicks), class_shares(common.labels(inp), inp.scores))
