"""Ingest and cleaning: merge releases, parse the catalog, validate labels, enrich.

The click log comes in several release files that overlap (a user shipped by
two training releases appears twice) and repeat rows; the catalog lists a
creative once per release and marks missing ids with a text sentinel; labels
repeat across releases and are sometimes out of domain.  These operators turn
them into one row per click content, one row per creative and one row per
labelled user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.columns import (
    id_text_state,
    joint_label,
    parse_id_text,
    valid_label,
)

CLICK_CONTENT = ["time", "user_id", "creative_id", "click_times"]
AD_ATTRIBUTES = ["ad_id", "product_id", "product_category", "advertiser_id", "industry"]
TEXT_ID_COLUMNS = ["product_id", "industry"]
TRAIN_RELEASES = ["round1", "round2"]
TEST_RELEASE = "test"


def subset_of(release="release"):
    """'test' for the test release, 'train' for the training releases."""
    r = F.col(release)
    return F.when(r == TEST_RELEASE, "test").when(r.isin(*TRAIN_RELEASES), "train")


def merge_releases(*dfs: DataFrame) -> DataFrame:
    """Union of release frames, then whole-row deduplication."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def append_logs(*dfs: DataFrame) -> DataFrame:
    """Union that keeps every row (labelled and unlabelled users together)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def merged_clicks(clicks: DataFrame, by_user: bool = False) -> DataFrame:
    """Distinct click contents over every release (null equals null).

    The deduplication shuffles on the whole row content, after a map-side
    partial dedup, so a user with a very large share of the rows is spread over
    many tasks; per-user aggregates downstream then receive pre-aggregated
    groups.  ``by_user`` instead hash-partitions the rows on ``user_id`` first,
    which saves a shuffle for per-user work when no user is heavy.
    """
    rows = clicks.select(*CLICK_CONTENT)
    if by_user:
        rows = rows.repartition("user_id")
    return rows.distinct()


def ingest_clicks(clicks: DataFrame) -> DataFrame:
    """One row per (subset, content) with the earliest arrival and the copy count."""
    return (
        clicks.withColumn("subset", subset_of())
        .groupBy("subset", *CLICK_CONTENT)
        .agg(F.min("logged_at").alias("first_logged_at"), F.count(F.lit(1)).alias("copies"))
    )


def user_subsets(clicks: DataFrame) -> DataFrame:
    """Per user: 'test' when any of its rows comes from the test release, else 'train'."""
    return clicks.groupBy("user_id").agg(
        F.when(F.bool_or(F.col("release") == TEST_RELEASE), "test").otherwise("train").alias("subset")
    )


def catalog_listings(catalog: DataFrame) -> DataFrame:
    """Listings with parsed text ids and a malformed flag (release kept)."""
    out = catalog
    for c in TEXT_ID_COLUMNS:
        out = out.withColumn(f"{c}_state", id_text_state(c))
    return out.withColumn(
        "malformed", F.greatest(*[F.col(f"{c}_state") == "malformed" for c in TEXT_ID_COLUMNS])
    ).withColumns({f"{c}_value": parse_id_text(c) for c in TEXT_ID_COLUMNS})


def clean_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per well-formed, consistent creative.

    A creative is quarantined when any listing holds text other than the
    sentinel or an integer, or when its parsed listings disagree.  The
    quarantine keeps every raw listing of such a creative with its reason.
    """
    listings = catalog_listings(catalog)
    parsed = F.struct(
        "ad_id",
        F.col("product_id_value").alias("product_id"),
        "product_category",
        "advertiser_id",
        F.col("industry_value").alias("industry"),
    )
    checks = listings.groupBy("creative_id").agg(
        F.bool_or("malformed").alias("any_malformed"),
        F.count_distinct(parsed).alias("versions"),
        F.min(parsed).alias("attrs"),
    )
    checks = checks.withColumn(
        "reason",
        F.when(F.col("any_malformed"), "malformed id text").when(
            F.col("versions") > 1, "conflicting listings"
        ),
    )
    clean = checks.filter(F.col("reason").isNull()).select(
        "creative_id", *[F.col(f"attrs.{c}").alias(c) for c in AD_ATTRIBUTES]
    )
    quarantine = catalog.join(
        checks.filter(F.col("reason").isNotNull()).select("creative_id", "reason"), "creative_id"
    )
    return clean, quarantine


def catalog_attributes(catalog: DataFrame) -> DataFrame:
    """One row per creative with parsed attributes; malformed text becomes null.

    This lenient view keeps every listed creative; the release is ignored and
    listings of one creative are expected to agree (the smallest value wins if
    they do not).
    """
    return catalog.groupBy("creative_id").agg(
        F.min("ad_id").alias("ad_id"),
        F.min(parse_id_text("product_id")).alias("product_id"),
        F.min("product_category").alias("product_category"),
        F.min("advertiser_id").alias("advertiser_id"),
        F.min(parse_id_text("industry")).alias("industry"),
    )


def catalog_text(catalog: DataFrame) -> DataFrame:
    """One row per creative with the raw attribute text (release ignored)."""
    return catalog.groupBy("creative_id").agg(*[F.min(c).alias(c) for c in AD_ATTRIBUTES])


def listed_creatives(catalog: DataFrame) -> DataFrame:
    return catalog.select("creative_id").distinct()


def label_table(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled, quarantine): one row per user whose listings are valid and agree.

    A listing is valid with age 1-10 and gender 1-2; a user with an invalid
    listing or listings that disagree is quarantined with a reason.
    """
    checks = labels.groupBy("user_id").agg(
        F.bool_and(valid_label()).alias("all_valid"),
        F.count_distinct(F.struct("age", "gender")).alias("versions"),
        F.min(F.struct("age", "gender")).alias("label"),
    )
    checks = checks.withColumn(
        "reason",
        F.when(~F.col("all_valid"), "label outside domain").when(
            F.col("versions") > 1, "conflicting listings"
        ),
    )
    good = checks.filter(F.col("reason").isNull()).select(
        "user_id",
        F.col("label.age").alias("age"),
        F.col("label.gender").alias("gender"),
    ).withColumn("y", joint_label())
    quarantine = labels.join(
        checks.filter(F.col("reason").isNotNull()).select("user_id", "reason"), "user_id"
    )
    return good, quarantine


def labelled_users(labels: DataFrame) -> DataFrame:
    return label_table(labels)[0]


def match_clicks(merged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Click rows whose creative the catalog lists (unknown creatives dropped)."""
    return merged.join(listed_creatives(catalog), "creative_id", "left_semi")


def fill_missing_category(df: DataFrame, cols, value=0) -> DataFrame:
    """Make a missing value a category of its own (0 for ids, 'un' for tokens)."""
    return df.fillna(value, subset=list(cols))


def select_cohort(
    df: DataFrame,
    age_range=(1, 10),
    gender=None,
    day_range=(1, 91),
) -> DataFrame:
    """Rows whose age, gender and day lie in the given inclusive ranges."""
    cond = F.col("age").between(*age_range) & F.col("time").between(*day_range)
    if gender is not None:
        cond = cond & (F.col("gender") == gender)
    return df.filter(cond)


def split_labelled(users: DataFrame, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, score): users with a valid label, and all others."""
    keys = labelled.select("user_id")
    return users.join(keys, "user_id", "left_semi"), users.join(keys, "user_id", "left_anti")


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def duplicate_counts(df: DataFrame, cols=None) -> DataFrame:
    """One row per distinct content with ``copies`` and ``surplus`` (copies after the first).

    Counting by grouping (with map-side partial counts) stays balanced even when
    one content is repeated a great many times.
    """
    cols = list(cols or df.columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("surplus", F.col("copies") - 1)
    )
