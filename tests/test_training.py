"""Cross-validated classifiers, saved fold models, predictions and the model input table."""

import pytest
from pyspark.sql import functions as F
from clicklens.plans import common, training


@pytest.fixture(scope="module")
def oof(spark, sf001):
    return training.cross_validated_probabilities(spark, sf001).cache()


def _accuracy_and_majority(oof, labelled, target):
    rows = oof.filter(F.col("target") == target).join(labelled, "user_id")
    pred = F.array_position("prob", F.array_max("prob"))
    acc = rows.agg(F.avg((pred == F.col(target)).cast("double"))).first()[0]
    top = labelled.groupBy(target).count().orderBy(F.desc("count")).first()["count"]
    return acc, top / labelled.count()


def test_every_labelled_user_scored_once_per_target(spark, sf001, oof):
    labelled = common.labels(common.inputs(spark, sf001))
    assert oof.count() == 2 * labelled.count()
    assert oof.select("user_id", "target").distinct().count() == oof.count()
    sums = oof.select(F.aggregate("prob", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-6).count() == 0
    widths = {r["target"]: r["w"] for r in oof.groupBy("target").agg(F.max(F.size("prob")).alias("w")).collect()}
    assert widths == {"age": 10, "gender": 2}


def test_fold_is_the_users_held_out_fold(spark, sf001, oof):
    folds = training.fold_table(spark, sf001)
    assert oof.join(folds, "user_id").filter(oof.fold != folds.fold).count() == 0


@pytest.mark.parametrize("target", ["age", "gender"])
def test_out_of_fold_accuracy_beats_majority_class(spark, sf001, oof, target):
    labelled = common.labels(common.inputs(spark, sf001))
    acc, majority = _accuracy_and_majority(oof, labelled, target)
    assert acc > majority


def test_prediction_job_covers_every_clicking_user(spark, sf001):
    out = training.audience_prediction_job(spark, sf001)
    users = common.inputs(spark, sf001).clicks.select("user_id").distinct()
    assert out.count() == users.count() == out.select("user_id").distinct().count()
    assert out.filter(~F.col("predicted_age").between(1, 10) | ~F.col("predicted_gender").between(1, 2)).count() == 0
    assert out.filter(F.col("is_labelled") != F.col("fold").isNotNull()).count() == 0


def test_model_input_table_has_one_row_per_user(spark, sf001):
    table = training.model_input_table(spark, sf001)
    users = common.inputs(spark, sf001).clicks.select("user_id").distinct()
    assert table.count() == users.count() == table.select("user_id").distinct().count()
    assert table.filter(F.size("creative_id") != 80).filter(F.col("creative_id").isNotNull()).count() == 0
    flags = [c for c in table.columns if c.startswith(("advertiser_id_", "industry_")) and "click_times" not in c]
    assert flags
    assert table.filter(F.col("is_labelled") != F.col("age").isNotNull()).count() == 0


def test_unlabelled_predictions_resemble_labelled_shares(spark, sf001, oof):
    scores = training.score_unlabelled_users(spark, sf001)
    labelled = common.labels(common.inputs(spark, sf001))
    pred = F.array_position("prob", F.array_max("prob"))
    gender = scores.filter(F.col("target") == "gender").select(pred.alias("g"))
    predicted_share = gender.agg(F.avg((F.col("g") == 1).cast("double"))).first()[0]
    labelled_share = labelled.agg(F.avg((F.col("gender") == 1).cast("double"))).first()[0]
    assert abs(predicted_share - labelled_share) < 0.15
