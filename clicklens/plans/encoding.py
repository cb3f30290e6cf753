"""Encoding jobs: targets as indicators, scaled features, numeric codes for nominal
columns and out-of-fold target encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import cleaning, encoding
from clicklens.operators.features import features_long
from clicklens.operators.missing import impute_long
from clicklens.plans import common
from clicklens.plans.features import user_features_frame
from clicklens.plans.training import fold_table

def one_hot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vectors of age band, gender and joint class for each labelled user."""
    inp = common.inputs(spark, data_dir)
    return encoding.one_hot_labels(common.labels(inp))


def _log_scaled_sql() -> str:
    from clicklens.operators.features import FEATURE_COLUMNS
    from clicklens.plans.sql import reference_sql

    parts = [
        f"SELECT user_id, '{c}' AS feature, CASE WHEN CAST({c} AS DOUBLE) + 1e-8 > 0 "
        f"THEN log2(CAST({c} AS DOUBLE) + 1e-8) END AS value_log FROM features"
        for c in FEATURE_COLUMNS
    ]
    return f"WITH features AS ({reference_sql('user_feature_table')})\n" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): log2(value + 1e-8) of every feature-table value, one row per user and feature.
LOG_SCALED_FEATURES_SQL = _log_scaled_sql()


def log_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """log2(value + 1e-8) of every user feature value, in long form."""
    long = features_long(user_features_frame(spark, data_dir))
    return encoding.log_scale(long)


def _standardize_sql() -> str:
    from clicklens.operators.features import FEATURE_COLUMNS
    from clicklens.plans.sql import reference_sql

    long = "\nUNION ALL\n".join(
        f"SELECT user_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM features" for c in FEATURE_COLUMNS
    )
    return f"""WITH features AS ({reference_sql('user_feature_table')}),
labelled AS ({reference_sql('load_user_labels')}),
long AS ({long}),
fit AS (
  SELECT feature, avg(value) AS mean, CASE WHEN stddev_pop(value) > 0 THEN stddev_pop(value) ELSE 1.0 END AS scale
  FROM long WHERE value IS NOT NULL AND user_id IN (SELECT user_id FROM labelled) GROUP BY feature)
SELECT l.user_id, l.feature, (l.value - f.mean) / f.scale AS z, f.mean, f.scale
FROM long l LEFT JOIN fit f USING (feature)"""


# Reference SQL (DuckDB): z-scores of every feature value, centre and scale fitted on labelled users.
STANDARDIZE_FEATURES_SQL = _standardize_sql()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of every user feature, with centre and scale fitted on labelled users only."""
    inp = common.inputs(spark, data_dir)
    long = features_long(user_features_frame(spark, data_dir))
    train = long.join(common.labels(inp).select("user_id"), "user_id", "left_semi")
    return encoding.standard_scale(long, encoding.fit_standard_scale(train))


def encode_nominal_columns(spark: SparkSession, data_dir: str, nominal=("product_category", "industry")) -> DataFrame:
    """Numeric codes of the catalog's nominal columns, one row per (creative, code name)."""
    inp = common.inputs(spark, data_dir)
    return encoding.numerical_encoding(cleaning.catalog_text(inp.catalog), "creative_id", list(nominal))


def _impute_sql() -> str:
    from clicklens.operators.features import FEATURE_COLUMNS
    from clicklens.plans.sql import reference_sql

    parts = [
        f"SELECT user_id, '{c}' AS feature, CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN 0.0 "
        f"ELSE CAST({c} AS DOUBLE) END AS value FROM features"
        for c in FEATURE_COLUMNS
    ]
    return f"WITH features AS ({reference_sql('user_feature_table')})\n" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): the 'replace' strategy, every null or NaN feature value becoming 0.0.
IMPUTE_FEATURE_NULLS_SQL = _impute_sql()


def impute_feature_nulls(spark: SparkSession, data_dir: str, strategy: str = "replace", value: float = 0.0) -> DataFrame:
    """The user feature table in long form with a missing-value strategy applied."""
    return impute_long(features_long(user_features_frame(spark, data_dir)), strategy, value)


def target_encoding(spark: SparkSession, data_dir: str, category: str = "advertiser_id", label: str = "age",
                    k: int = 5, seed: int = 42) -> DataFrame:
    """Out-of-fold class shares per (user, category value), using the stored fold map."""
    inp = common.inputs(spark, data_dir)
    rows = common.clicks_with_attributes(inp)
    labelled = common.labels(inp)
    rows = rows.join(labelled.select("user_id", label), "user_id", "left")
    folds = fold_table(spark, data_dir, k, seed)
    return encoding.target_encode(rows.select("user_id", category, label), category, label, folds)
