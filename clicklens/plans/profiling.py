"""Profiling jobs over the raw tables, the merged log and the user feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import cleaning, drift, profile
from clicklens.operators.features import FEATURE_COLUMNS, features_long
from clicklens.plans import common
from clicklens.plans.features import user_features_frame
from clicklens.plans.sql import reference_sql
from clicklens.sources.store import dataset_tag, store

INPUT_TABLES = ["ad_clicks", "ad_catalog", "user_labels", "model_scores", "token_vectors"]


def missing_value_report(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Null count and share of every column of every input table, with the catalog's sentinel share."""
    inp = common.inputs(spark, data_dir)
    frames = {
        "ad_clicks": inp.clicks,
        "ad_catalog": inp.catalog,
        "user_labels": inp.labels,
        "model_scores": inp.scores,
        "token_vectors": inp.vectors,
    }
    out = None
    for name in INPUT_TABLES:
        sentinel_cols = cleaning.TEXT_ID_COLUMNS if name == "ad_catalog" else ()
        part = profile.missing_report(frames[name], name, threshold, sentinel_cols)
        out = part if out is None else out.unionByName(part)
    return out


def _per_user_activity(inp) -> DataFrame:
    return common.merged_log(inp).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks_per_user"),
        F.count_distinct("time").alias("active_days"),
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of day and click count over merged rows, and of per-user activity."""
    inp = common.inputs(spark, data_dir)
    rows = profile.describe(common.merged_log(inp), ["time", "click_times"])
    users = profile.describe(_per_user_activity(inp), ["clicks_per_user", "active_days"])
    return rows.unionByName(users)


def cardinality_audit(spark: SparkSession, data_dir: str, expected: dict | None = None) -> DataFrame:
    """Row and distinct counts of the key columns, compared with ``expected[(table, column)]``."""
    inp = common.inputs(spark, data_dir)
    expected = expected or {}

    def exp(table):
        return {c: v for (t, c), v in expected.items() if t == table}

    parts = [
        profile.cardinality_audit(inp.clicks, "ad_clicks", ["user_id", "creative_id"], exp("ad_clicks")),
        profile.cardinality_audit(inp.catalog, "ad_catalog", ["creative_id", "advertiser_id"], exp("ad_catalog")),
        profile.cardinality_audit(inp.labels, "user_labels", ["user_id"], exp("user_labels")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _low_variance_sql(threshold: float = 1.0) -> str:
    from clicklens.operators.features import FEATURE_COLUMNS
    from clicklens.plans.sql import reference_sql

    parts = [f"SELECT '{c}' AS feature, stddev_samp(CAST({c} AS DOUBLE)) AS std FROM features" for c in FEATURE_COLUMNS]
    return (f"WITH features AS ({reference_sql('user_feature_table')}),\n"
            f"stds AS ({' UNION ALL '.join(parts)})\n"
            f"SELECT feature, std, coalesce(round_even(std, 2) <= {threshold}, false) AS listed FROM stds")


# Reference SQL (DuckDB): sample deviation of every feature, listed when it rounds (half to even) to at most 1.
LOW_VARIANCE_FEATURES_SQL = _low_variance_sql()


def low_variance_features(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """User features whose sample deviation, rounded to two places, is at most ``threshold``."""
    return profile.low_variance_columns(features_long(user_features_frame(spark, data_dir)), threshold)


def low_cardinality_features(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """User features with at most ``threshold`` distinct values (a null counts as one)."""
    return profile.low_cardinality_columns(features_long(user_features_frame(spark, data_dir)), threshold)


def user_sequence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: lengths and distinct counts of the day, creative, category and advertiser sequences."""
    inp = common.inputs(spark, data_dir)
    rows = common.clicks_with_attributes(inp)
    cols = ["time", "creative_id", "product_category", "advertiser_id"]
    # Distinct values are grouped before they are counted, so no user's values have to fit in one row.
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("long").alias("value")) for c in cols])
    values = rows.select("user_id", F.explode(pairs).alias("of")).groupBy("user_id", "of.name", "of.value").agg(
        F.count(F.lit(1)).alias("n"))
    aggs = []
    for c in cols:
        own = F.col("name") == c
        aggs += [
            F.sum(F.when(own, F.col("n"))).cast("int").alias(f"{c}_len"),
            F.count_if(own & F.col("value").isNotNull()).cast("int").alias(f"{c}_distinct"),
        ]
    per_user = values.groupBy("user_id").agg(*aggs)
    return per_user.join(common.is_test_users(inp), "user_id", "left").select(
        "user_id", "is_test", *[f"{c}_{s}" for c in cols for s in ("len", "distinct")]
    )


def activity_histogram_train_test(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histograms of active days per user, for training and test users."""
    inp = common.inputs(spark, data_dir)
    days = common.merged_log(inp).groupBy("user_id").agg(F.count_distinct("time").alias("active_days"))
    users = days.join(cleaning.user_subsets(inp.clicks), "user_id")
    return profile.equal_width_histogram(users, "active_days", "subset", bins)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of merged click rows per user."""
    inp = common.inputs(spark, data_dir)
    per_user = common.merged_log(inp).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return profile.box_stats(per_user, "n")


def heavy_user_share(spark: SparkSession, data_dir: str, cutoff: int = 52) -> DataFrame:
    """Share of users active on at least ``cutoff`` distinct days."""
    inp = common.inputs(spark, data_dir)
    days = common.merged_log(inp).groupBy("user_id").agg(F.count_distinct("time").alias("active_days"))
    return profile.tail_share(days, "active_days", cutoff)


def _labelled_rows(inp) -> DataFrame:
    return common.merged_log(inp).join(common.labels(inp), "user_id", "inner")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of merged click rows per age band, gender and joint class."""
    inp = common.inputs(spark, data_dir)
    return profile.label_distribution(_labelled_rows(inp))


def mean_clicks_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean click_times per age band and per gender over labelled users' merged rows."""
    inp = common.inputs(spark, data_dir)
    return profile.mean_by_label(_labelled_rows(inp), "click_times")


def approx_distinct_users_per_creative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicking users per creative, for reach reporting.

    The count is exact: (creative, user) pairs are deduplicated (partially on
    the map side, hashed on both columns so a hot creative spreads over many
    tasks), then counted per creative.  On a long-tailed creative
    distribution this ships less than per-creative sketches would, since a
    sketch buffer is kilobytes while most creatives have few users.
    """
    inp = common.inputs(spark, data_dir)
    pairs = inp.clicks.select("creative_id", "user_id").distinct()
    return pairs.groupBy("creative_id").agg(F.count("user_id").alias("users_estimate"))


def approx_clicks_per_user_quantiles(spark: SparkSession, data_dir: str, probs=(0.5, 0.8, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles (rank error under 0.01 %) of merged click rows per user."""
    inp = common.inputs(spark, data_dir)
    per_user = common.merged_log(inp).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    q = per_user.agg(F.percentile_approx("n", list(probs), 10000).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("clicks"))
    return q.select(F.explode(pairs).alias("r")).select(
        F.col("r.p").alias("p"), F.col("r.clicks").cast("long").alias("clicks")
    )


def narrow_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed range and narrowest integer type of each integer column of the log and catalog."""
    inp = common.inputs(spark, data_dir)
    return profile.narrow_types(inp.clicks, "ad_clicks").unionByName(profile.narrow_types(inp.catalog, "ad_catalog"))


def feature_drift_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user feature, the Kolmogorov-Smirnov distance between training and test users,
    to spot features whose distribution shifts."""
    inp, tag = common.inputs(spark, data_dir), dataset_tag(data_dir)
    long = features_long(user_features_frame(spark, data_dir)).join(common.is_test_users(inp), "user_id")
    long = store(spark, long, f"feature_sides/{tag}")
    counts = store(spark, drift.value_counts(long), f"feature_value_counts/{tag}")
    return drift.presence(long).join(drift.largest_gap(counts), "feature", "left").select(
        "feature", "distance", "train_values", "test_values", "train_null_share", "test_null_share")


# Reference SQL (DuckDB): largest gap between the cumulative shares of training and test users per feature.
FEATURE_DRIFT_TRAIN_TEST_SQL = f"""WITH features AS ({reference_sql('user_feature_table')}),
sides AS (SELECT user_id, coalesce(bool_or(release = 'test'), false) AS is_test FROM ad_clicks GROUP BY user_id),
long AS ({" UNION ALL ".join(f"SELECT user_id, '{c}' AS feature, round(CAST({c} AS DOUBLE), 6) AS value FROM features" for c in FEATURE_COLUMNS)}),
sided AS (SELECT * FROM long JOIN sides USING (user_id)),
counts AS (SELECT feature, value, count(*) FILTER (NOT is_test) AS a, count(*) FILTER (is_test) AS b
           FROM sided WHERE value IS NOT NULL GROUP BY ALL),
shares AS (SELECT feature, sum(a) OVER w / nullif(sum(a) OVER (PARTITION BY feature), 0)
                         - sum(b) OVER w / nullif(sum(b) OVER (PARTITION BY feature), 0) AS gap
           FROM counts WINDOW w AS (PARTITION BY feature ORDER BY value)),
gaps AS (SELECT feature, max(abs(gap)) AS distance FROM shares GROUP BY feature)
SELECT feature, any_value(distance) AS distance,
       count(value) FILTER (NOT is_test) AS train_values, count(value) FILTER (is_test) AS test_values,
       count(*) FILTER (NOT is_test AND value IS NULL) / nullif(count(*) FILTER (NOT is_test), 0) AS train_null_share,
       count(*) FILTER (is_test AND value IS NULL) / nullif(count(*) FILTER (is_test), 0) AS test_null_share
FROM sided LEFT JOIN gaps USING (feature) GROUP BY feature"""
