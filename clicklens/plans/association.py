"""Association jobs: how strongly click attributes and user features relate to each other
and to the labels, used to choose features before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import association as assoc
from clicklens.operators.cleaning import label_table
from clicklens.operators.features import FEATURE_COLUMNS
from clicklens.operators.missing import apply_nan_strategy
from clicklens.plans import common
from clicklens.plans.features import user_features_frame

# Column pairs scored on the labelled click rows: (x, y) asks how much y tells about x.
NOMINAL_PAIRS = [
    ("product_category", "y"),
    ("industry", "age"),
    ("advertiser_id", "gender"),
    ("y", "product_category"),
    ("gender", "industry"),
]
CATEGORY_MEASURE_PAIRS = [
    ("product_category", "click_times"),
    ("industry", "click_times"),
    ("age", "click_times"),
    ("y", "time"),
]
CONTINUOUS_PAIRS = [
    ("len_active_days", "num_unique_creative_id"),
    ("active_days_gap_mean", "len_active_days"),
    ("advertiser_id_click_times_mean", "industry_click_times_mean"),
    ("longest_consecutive_active_days", "active_days_gap_max"),
]
MATRIX_COLUMNS = [
    "advertiser_id_click_times_mean",
    "industry_click_times_max",
    "len_active_days",
    "longest_consecutive_active_days",
    "active_days_gap_mean",
    "num_unique_creative_id",
    "num_unique_product_category",
    "num_unique_industry",
]
NOMINAL_FEATURES = ["num_unique_product_category", "num_unique_industry"]


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged click rows of labelled users with attributes and labels, nulls replaced by 0."""
    inp = common.inputs(spark, data_dir)
    rows = common.labelled_clicks_with_attributes(inp)
    return apply_nan_strategy(rows, "replace", 0.0)


def conditional_entropy(spark: SparkSession, data_dir: str, pairs=NOMINAL_PAIRS) -> DataFrame:
    """H(x given y) in nats for each requested pair of click-row columns."""
    return assoc.conditional_entropy(labelled_rows(spark, data_dir), pairs)


def theils_u(spark: SparkSession, data_dir: str, pairs=NOMINAL_PAIRS) -> DataFrame:
    """Theil's U(x given y) for each requested ordered pair of click-row columns."""
    return assoc.theils_u(labelled_rows(spark, data_dir), pairs)


def cramers_v(spark: SparkSession, data_dir: str, pairs=NOMINAL_PAIRS) -> DataFrame:
    """Chi-square and bias-corrected Cramer's V for each requested pair."""
    return assoc.cramers_v(labelled_rows(spark, data_dir), pairs)


def correlation_ratio(spark: SparkSession, data_dir: str, pairs=CATEGORY_MEASURE_PAIRS) -> DataFrame:
    """Correlation ratio of a numeric click-row column across the values of a nominal one."""
    return assoc.correlation_ratio(labelled_rows(spark, data_dir), pairs)


def filled_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_nan_strategy(user_features_frame(spark, data_dir), "replace", 0.0)


def _pearson_sql(pairs=CONTINUOUS_PAIRS) -> str:
    from clicklens.operators.features import FEATURE_COLUMNS
    from clicklens.plans.sql import reference_sql

    filled = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0) AS {c}" for c in FEATURE_COLUMNS)
    parts = [
        f"SELECT '{x}' AS x_column, '{y}' AS y_column, CASE WHEN stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 "
        f"THEN greatest(-1.0, least(1.0, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) END AS r "
        f"FROM filled"
        for x, y in pairs
    ]
    return (f"WITH features AS ({reference_sql('user_feature_table')}),\n"
            f"filled AS (SELECT {filled} FROM features)\n" + "\nUNION ALL\n".join(parts))


# Reference SQL (DuckDB): Pearson's r of the default feature pairs, nulls as 0.
PEARSON_CORRELATION_SQL = _pearson_sql()


def pearson_correlation(spark: SparkSession, data_dir: str, pairs=CONTINUOUS_PAIRS) -> DataFrame:
    """Pearson's r between pairs of user features (nulls as 0)."""
    return assoc.pearson(filled_user_features(spark, data_dir), pairs)


def association_matrix(
    spark: SparkSession,
    data_dir: str,
    columns=MATRIX_COLUMNS,
    nominal=NOMINAL_FEATURES,
    use_theil: bool = False,
) -> DataFrame:
    """Association of every ordered pair of chosen user features, by column roles."""
    return assoc.association_matrix(filled_user_features(spark, data_dir), columns, nominal, use_theil)


def feature_relevance(spark: SparkSession, data_dir: str, nominal=NOMINAL_FEATURES) -> DataFrame:
    """Each user feature scored against the joint class over labelled users."""
    inp = common.inputs(spark, data_dir)
    labelled = label_table(inp.labels)[0].select("user_id", "y")
    feats = user_features_frame(spark, data_dir).join(labelled, "user_id", "inner")
    feats = apply_nan_strategy(feats, "replace", 0.0)
    return assoc.feature_relevance(feats, FEATURE_COLUMNS, "y", nominal)
