from clicklens.plans import features
from clicklens.plans.sql import reference_sql

from tests.helpers import assert_same_rows


def test_user_feature_table_matches_sql(spark, sf001):
    df = features.user_feature_table(spark, sf001)
    assert_same_rows(df, reference_sql("user_feature_table"), sf001)


def test_user_feature_table_odd_rows(spark, odd):
    df = features.user_features_frame(spark, odd)
    assert_same_rows(df, reference_sql("user_feature_table"), odd)


def test_log_scaled_features_match_sql(spark, sf001):
    from clicklens.plans import encoding

    assert_same_rows(encoding.log_scaled_features(spark, sf001), encoding.LOG_SCALED_FEATURES_SQL, sf001)


def test_pearson_correlation_matches_sql(spark, sf001):
    from clicklens.plans import association

    assert_same_rows(association.pearson_correlation(spark, sf001), association.PEARSON_CORRELATION_SQL, sf001)


def test_standardize_features_match_sql(spark, sf001):
    from clicklens.plans import encoding

    assert_same_rows(encoding.standardize_features(spark, sf001), encoding.STANDARDIZE_FEATURES_SQL, sf001)


def test_impute_feature_nulls_match_sql(spark, sf001):
    from clicklens.plans import encoding

    assert_same_rows(encoding.impute_feature_nulls(spark, sf001), encoding.IMPUTE_FEATURE_NULLS_SQL, sf001)


def test_low_variance_features_match_sql(spark, odd):
    from clicklens.plans import profiling

    assert_same_rows(profiling.low_variance_features(spark, odd), profiling.LOW_VARIANCE_FEATURES_SQL, odd)


def test_low_variance_features_match_sql_at_scale(spark, sf001):
    from clicklens.plans import profiling

    assert_same_rows(profiling.low_variance_features(spark, sf001), profiling.LOW_VARIANCE_FEATURES_SQL, sf001)


def test_no_item_is_distinctive(spark):
    """Where every age band prefers the same items, no item is flagged and no row returned."""
    from clicklens.operators import features as operators

    rows = spark.createDataFrame([(age, age, 7, 3) for age in range(1, 11)], "user_id long, age int, advertiser_id long, industry long")
    items = features.distinctive_item_lists(rows)
    assert items == {"advertiser_id": [], "industry": []}
    flags = operators.item_flags(rows, items)
    assert flags.columns == ["user_id", "column_name", "item", "flag"] and flags.count() == 0
