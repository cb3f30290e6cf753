"""Evaluation and ensembling jobs over stored class probabilities (model_scores):
accuracy and loss reports, class-weight tuning, fold averaging, blending,
stacking and the prediction file."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.columns import argmax_1based
from clicklens.operators import ensemble
from clicklens.operators.models import run_parallel
from clicklens.plans import common
from clicklens.plans.sql import reference_sql
from clicklens.sources.store import dataset_tag, store, table_location

DEFAULT_MODEL = "bilstm_mask"


def _valid(inp) -> DataFrame:
    return ensemble.validation_rows(inp.scores, common.labels(inp))


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold accuracy per model and target, and age + gender accuracy per model."""
    return ensemble.accuracy_report(_valid(common.inputs(spark, data_dir)))


def log_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold cross-entropy per model and target, and their equal-weight combination."""
    return ensemble.log_loss_report(_valid(common.inputs(spark, data_dir)))


def fold_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and loss of every model on each validation fold, and their mean over folds."""
    return ensemble.fold_summary(_valid(common.inputs(spark, data_dir)))


def class_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, target and fold: class multipliers tuned by coordinate ascent on validation accuracy."""
    return ensemble.class_weight_search(_valid(common.inputs(spark, data_dir)))


def apply_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored score multiplied by its fold's tuned class weights, with the weighted prediction."""
    inp = common.inputs(spark, data_dir)
    weights = ensemble.class_weight_search(_valid(inp))
    return ensemble.apply_class_weights(inp.scores, weights)


def _test_scores(inp) -> DataFrame:
    return inp.scores.filter(F.col("split") == "test")


def average_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test user, model and target: the five fold models' probabilities summed with weight 1/5."""
    return ensemble.average_folds(_test_scores(common.inputs(spark, data_dir)))


def blend_models(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted blend of the models' fold-averaged test probabilities (equal weights by default)."""
    inp = common.inputs(spark, data_dir)
    averaged = ensemble.average_folds(_test_scores(inp))
    if weights is None:
        models = sorted(r[0] for r in inp.scores.select("model").distinct().collect())
        weights = {m: 1.0 / len(models) for m in models}
    return ensemble.blend(averaged, weights)


def predict_labels(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each test user's predicted age band and gender from one model's fold-averaged probabilities."""
    inp = common.inputs(spark, data_dir)
    averaged = ensemble.average_folds(_test_scores(inp).filter(F.col("model") == model))
    return ensemble.predict_labels(averaged)


def export_predictions_csv(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                           path: str | None = None) -> DataFrame:
    """Average one model's test-fold probabilities, pick age band and gender, write a headered CSV."""
    inp = common.inputs(spark, data_dir)
    averaged = ensemble.average_folds(_test_scores(inp).filter(F.col("model") == model), divide_by_present=True)
    predictions = ensemble.predict_labels(averaged)
    path = path or table_location(spark, f"predictions/{dataset_tag(data_dir)}_{model}.csv")
    predictions.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.option("header", True).schema(
        "user_id long, predicted_age int, predicted_gender int").csv(path)


def class_weighted_prediction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's predictions from fold averages that carry the tuned class weights.

    Each fold's test probabilities are multiplied by the class weights found on that
    fold's validation rows before they are averaged. Stores the averages and writes one
    headered CSV folder per model.
    """
    inp, tag = common.inputs(spark, data_dir), dataset_tag(data_dir)
    weights = ensemble.class_weight_search(_valid(inp))
    weighted = ensemble.apply_class_weights(_test_scores(inp), weights).withColumn("prob", F.col("weighted"))
    averaged = store(spark, ensemble.average_folds(weighted), f"class_weighted_averages/{tag}")
    path = table_location(spark, f"predictions/{tag}_class_weighted")
    predictions = ensemble.predict_labels(averaged, ["model", "user_id"])
    predictions.write.mode("overwrite").partitionBy("model").option("header", True).csv(path)
    written = spark.read.option("header", True).schema(
        "user_id long, predicted_age int, predicted_gender int, model string").csv(path)
    return written.select("model", "user_id", "predicted_age", "predicted_gender")


def blend_weight_search(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Choose each model's blend weight per target on out-of-fold scores; write the blend's prediction file.

    Weights are multiples of 1/steps. The file is a headered CSV folder with each test
    user's age band and gender from the blended fold averages.
    """
    inp = common.inputs(spark, data_dir)
    models = sorted(r[0] for r in inp.scores.select("model").distinct().collect())
    found = ensemble.blend_weight_search(_valid(inp), models, steps)
    averaged = ensemble.average_folds(_test_scores(inp), divide_by_present=True)
    blended = averaged.limit(0).select("user_id", "target", "prob")
    for target in sorted({f["target"] for f in found}):
        weights = {f["model"]: f["weight"] for f in found if f["target"] == target and f["weight"] > 0}
        own = ensemble.blend(averaged.where(F.col("target") == target), weights)
        blended = blended.union(own.select("user_id", "target", "prob"))
    path = table_location(spark, f"predictions/{dataset_tag(data_dir)}_blend.csv")
    ensemble.predict_labels(blended).write.mode("overwrite").option("header", True).csv(path)
    return spark.createDataFrame(
        [tuple(f.values()) for f in found],
        "target string, model string, weight double, rows long, model_accuracy double, blend_accuracy double")


# Last length of each history band: the usual median, then the two sequence caps in use.
HISTORY_BANDS = {"0-22": 22, "23-80": 80, "81-150": 150}


def accuracy_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold accuracy per model, target and length of the users' click histories,
    to see what a longer sequence cap would gain."""
    inp = common.inputs(spark, data_dir)
    lengths = common.matched_log(inp).groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks"))
    band = F.lit("151+")
    for name, last in reversed(HISTORY_BANDS.items()):
        band = F.when(F.coalesce("clicks", F.lit(0)) <= last, name).otherwise(band)
    return _valid(inp).join(lengths, "user_id", "left").groupBy("model", "target", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("predicted") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


# Reference SQL (DuckDB): argmax accuracy per band of distinct clicks on listed creatives.
ACCURACY_BY_HISTORY_LENGTH_SQL = f"""WITH labelled AS ({reference_sql('load_user_labels')}),
history AS (
  SELECT user_id, count(*) AS clicks
  FROM (SELECT DISTINCT user_id, time, creative_id, click_times FROM ad_clicks
        WHERE creative_id IN (SELECT creative_id FROM ad_catalog)) GROUP BY user_id),
valid AS (
  SELECT s.model, s.target, coalesce(h.clicks, 0) AS clicks,
         list_position(s.prob, list_max(s.prob)) = CASE WHEN s.target = 'age' THEN l.age ELSE l.gender END AS correct
  FROM model_scores s JOIN labelled l USING (user_id) LEFT JOIN history h USING (user_id) WHERE s.split = 'valid')
SELECT model, target,
       CASE WHEN clicks <= 22 THEN '0-22' WHEN clicks <= 80 THEN '23-80' WHEN clicks <= 150 THEN '81-150' ELSE '151+' END AS band,
       count(*) AS rows, count(*) FILTER (correct) AS correct, count(*) FILTER (correct) / count(*) AS accuracy
FROM valid GROUP BY ALL"""


def stack_models(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """A logistic regression over all models' log-probabilities, out of fold for labelled users
    and fitted on all of them for the test users."""
    inp = common.inputs(spark, data_dir)
    models = sorted(r[0] for r in inp.scores.select("model").distinct().collect())
    valid = _valid(inp)
    averaged = ensemble.average_folds(_test_scores(inp), divide_by_present=True)
    out = None
    for target, classes in ensemble.CLASSES.items():
        def features(df, key_cols):
            logp = F.transform("prob", lambda p: F.log(F.greatest(p, F.lit(ensemble.CLIP))))
            per = df.filter(F.col("target") == target).select(*key_cols, "model", logp.alias("lp"))
            wide = per.groupBy(*key_cols).pivot("model", models).agg(F.first("lp"))
            complete = wide.dropna(subset=models)
            return complete.select(*key_cols, array_to_vector(F.concat(*[F.col(m) for m in models])).alias("features"))

        train = features(valid.withColumn("label0", F.col("label") - 1), ["user_id", "fold", "label0"]).persist()
        test = features(averaged, ["user_id"])
        lr = LogisticRegression(family="multinomial", regParam=reg, maxIter=30, labelCol="label0")
        folds = sorted(r[0] for r in train.select("fold").distinct().collect())
        # The per-fold fits and the full fit are independent; run them side by side.
        subsets = [train.filter(F.col("fold") != f) for f in folds] + [train]
        fitted = run_parallel([(lambda d=d: lr.fit(d)) for d in subsets])
        parts = [m.transform(train.filter(F.col("fold") == f)).select(
            "user_id", F.lit("valid").alias("split"), "probability") for f, m in zip(folds, fitted)]
        parts.append(fitted[-1].transform(test).select("user_id", F.lit("test").alias("split"), "probability"))
        scored = parts[0]
        for p in parts[1:]:
            scored = scored.unionByName(p)
        prob = vector_to_array("probability")
        # A class absent from training gets no column; pad so every row has one entry per class.
        prob = F.concat(prob, F.array_repeat(F.lit(0.0), F.lit(classes) - F.size(prob)))
        scored = scored.select("user_id", F.lit(target).alias("target"), "split", prob.alias("prob"))
        scored = scored.withColumn("predicted", argmax_1based("prob"))
        out = scored if out is None else out.unionByName(scored)
    return out
