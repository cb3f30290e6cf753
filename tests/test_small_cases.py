"""Operators on a few rows made up here, against values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators import drift, ensemble, sequences
from clicklens.plans import evaluation, profiling

from tests.helpers import assert_same_rows


def test_bootstrap_draws_are_in_range_and_repeatable(spark):
    rows = spark.range(300).selectExpr(
        "cast(id % 7 as long) user_id", "cast(id as int) time", "id creative_id", "cast(1 as int) click_times")
    draw = lambda df: {(r.user_id, r.epoch): r for r in sequences.augment_bootstrap(df, 2, 5, n=30).collect()}
    got = draw(rows)
    assert got == draw(rows.repartition(5))
    assert len(got) == 14
    for r in got.values():
        assert r.len == 30 and 20 <= r.k <= 29 and len(r.positions) == r.k
        assert all(0 <= p < 30 for p in r.positions)
    assert any(len(set(r.positions)) < r.k for r in got.values())


def test_tuned_weights_reach_the_averages(spark):
    scores = spark.createDataFrame(
        [(1, "m", "gender", 0, "test", [0.6, 0.4]), (1, "m", "gender", 1, "test", [0.6, 0.4])],
        "user_id long, model string, target string, fold int, split string, prob array<float>")
    weights = spark.createDataFrame([("m", "gender", 0, [0.1, 1.0])], "model string, target string, fold int, weights array<double>")
    weighted = ensemble.apply_class_weights(scores, weights)
    assert {r.fold: r.predicted for r in weighted.collect()} == {0: 2, 1: 1}
    averaged = ensemble.average_folds(weighted.withColumn("prob", F.col("weighted")), k=2)
    assert averaged.first()["prob"] == pytest.approx([0.33, 0.4])
    label = ensemble.predict_labels(averaged, ["model", "user_id"]).first()
    assert (label.model, label.predicted_age, label.predicted_gender) == ("m", -1, 2)


def test_distance_of_distributions(spark):
    same = [("same", float(v), side) for v in range(50) for side in (True, False)]
    apart = [("apart", float(v), v >= 25) for v in range(50)]
    part = [("part", v, False) for v in (1.0, 2.0, 3.0, 4.0)] + [("part", v, True) for v in (3.0, 4.0)]
    rest = [("one side", 1.0, True), ("one side", None, False)]
    long = spark.createDataFrame(same + apart + part + rest, "feature string, value double, is_test boolean")
    for pieces in (2, 3, 7):
        got = {r.feature: r.distance for r in drift.largest_gap(drift.value_counts(long), pieces).collect()}
        assert got == {"same": 0.0, "apart": 1.0, "part": 0.5, "one side": None}
    one = drift.presence(long).where("feature = 'one side'").first()
    assert (one.train_values, one.test_values, one.train_null_share, one.test_null_share) == (0, 1, 1.0, 0.0)


@pytest.mark.parametrize("job, sql", [
    (profiling.feature_drift_train_test, profiling.FEATURE_DRIFT_TRAIN_TEST_SQL),
    (evaluation.accuracy_by_history_length, evaluation.ACCURACY_BY_HISTORY_LENGTH_SQL),
])
def test_reports_match_reference_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
    assert_same_rows(job(spark, odd), sql, odd)


def test_weighted_file_covers_every_model_and_user(spark, sf0001):
    got = evaluation.class_weighted_prediction_file(spark, sf0001)
    plain = evaluation.predict_labels(spark, sf0001)
    own = got.where(F.col("model") == evaluation.DEFAULT_MODEL)
    assert own.count() == plain.count() == own.join(plain, "user_id").count()
    assert got.select("model").distinct().count() == 2
