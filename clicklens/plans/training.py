"""Training-set jobs: reusable stratified folds and per-epoch batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.columns import argmax_1based
from clicklens.operators import ensemble, models, profile, ranking
from clicklens.operators import features as feat
from clicklens.operators import sequences as seq
from clicklens.plans import common
from clicklens.sources.store import append_table, dataset_tag, input_state, read_if_present, store, table_location


def fold_location(spark: SparkSession, data_dir: str, k: int, seed: int) -> str:
    return table_location(spark, f"folds/{dataset_tag(data_dir)}_k{k}_seed{seed}")


def fold_table(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """The stored fold map of the labelled users, drawn once and extended for new users.

    An existing assignment is never redrawn: users already in it keep their
    fold; labelled users missing from it are dealt on, class by class, from
    where the stored deal stopped, so class shares stay balanced.
    """
    inp = common.inputs(spark, data_dir)
    users = common.labels(inp).select("user_id", "y")
    path = fold_location(spark, data_dir, k, seed)
    existing = read_if_present(spark, path)
    if existing is None:
        append_table(ranking.stratified_folds(users, "y", k, seed), path)
    else:
        new = users.join(existing.select("user_id"), "user_id", "left_anti")
        if new.limit(1).count() > 0:
            offsets = existing.groupBy("y").agg(F.count(F.lit(1)).alias("start"))
            append_table(ranking.stratified_folds(new, "y", k, seed, offsets=offsets), path)
    stored = spark.read.parquet(path)
    return stored.select("user_id", "fold").join(users, "user_id").select("user_id", "y", "fold")


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds over labelled users, stored and reused on later runs."""
    return fold_table(spark, data_dir, 5, 42)


def epoch_batches(spark: SparkSession, data_dir: str, epochs: int = 3, size: int = 256, seed: int = 42,
                  drop_last: bool = True) -> DataFrame:
    """Labelled users cut into reshuffled batches of ``size`` for each of ``epochs`` epochs."""
    inp = common.inputs(spark, data_dir)
    users = common.labels(inp).select("user_id")
    return ranking.epoch_batches(users, epochs, size, seed, drop_last)


def model_input_table(spark: SparkSession, data_dir: str, n: int = 80, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per clicking user with everything a sequence classifier trains on, stored.

    Columns: the user's last ``n`` clicks as padded vocabulary ids per ad field
    and their length, the attention mask, validity mask and pooling offset, the
    click probabilities, the behavioural statistics plus one 0/1 flag per
    distinctive advertiser and industry, and the label columns (age, gender, y,
    fold; null for users without a valid label) with ``is_labelled``.
    Every part is an aggregate keyed by user, joined on ``user_id``.
    """
    from clicklens.plans import features as feature_plans
    from clicklens.plans import sequences as sequence_plans

    inp = common.inputs(spark, data_dir)
    rows = common.clicks_with_attributes(inp)
    labelled = common.labels(inp)
    labelled_rows = rows.join(labelled.select("user_id", "age"), "user_id", "inner")
    items = feature_plans.distinctive_item_lists(labelled_rows, "age")
    stats = feat.user_features(rows).join(feat.item_flag_columns(rows, items), "user_id", "left")
    tokens = sequence_plans.token_sequence_corpus(spark, data_dir, n).drop("click_times", "time")
    matched = common.matched_log(inp)
    masks = seq.attention_masks(matched, n).drop("length")
    probs = seq.click_probabilities(matched, n).drop("length")
    folds = fold_table(spark, data_dir, k, seed).select("user_id", "fold")
    table = (
        stats.join(tokens, "user_id", "left")
        .join(masks, "user_id", "left")
        .join(probs, "user_id", "left")
        .join(labelled.select("user_id", "age", "gender", "y"), "user_id", "left")
        .join(folds, "user_id", "left")
        .withColumn("is_labelled", F.col("y").isNotNull())
    )
    return store(spark, table, f"model_input_table/{dataset_tag(data_dir)}")


# Types by name in the compact tables, and columns that stay as declared.
COMPACT_TYPES = {"time": "ByteType", "age": "ByteType", "gender": "ByteType", "y": "ByteType",
                 "ad_id": "IntegerType", "advertiser_id": "IntegerType"}
DECLARED_TYPES = ("subset", "user_id", "creative_id", "product_id", "product_category", "industry")


def compact_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched log and the feature table in the narrowest types their values allow; list the types."""
    from clicklens.plans import cleaning
    from clicklens.plans import features as feature_plans

    listed = []
    for job in (cleaning.enriched_click_log, feature_plans.user_feature_table):
        table, name = job(spark, data_dir), job.__name__
        types = profile.compact_types(table, COMPACT_TYPES, DECLARED_TYPES)
        store(spark, profile.with_types(table, types), f"compact/{dataset_tag(data_dir)}/{name}")
        listed += [(name, *t.values()) for t in types]
    return spark.createDataFrame(
        listed, "table_name string, column_name string, declared_type string, stored_type string, nulls long")


def model_location(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                   hash_features: int = models.HASH_FEATURES) -> str:
    """Where the fold models fitted on the present clicks, catalog and labels lie.

    Changed inputs or parameters give another folder, so older models are never taken for current.
    """
    inp = common.inputs(spark, data_dir)
    state = input_state(inp.clicks, inp.catalog, inp.labels)
    return table_location(spark, f"models/{dataset_tag(data_dir)}_k{k}_seed{seed}_width{hash_features}_{state}")


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clicking user: the bag of distinct ad tokens they clicked."""
    inp = common.inputs(spark, data_dir)
    return models.user_model_inputs(common.clicks_with_attributes(inp))


def cross_validated_probabilities(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                                  inputs: DataFrame | None = None,
                                  hash_features: int = models.HASH_FEATURES) -> DataFrame:
    """Out-of-fold age and gender probabilities of every labelled user; each fold's model is saved."""
    inp = common.inputs(spark, data_dir)
    labelled = common.labels(inp)
    folds = fold_table(spark, data_dir, k, seed)
    inputs = model_inputs(spark, data_dir) if inputs is None else inputs
    oof = models.cross_validate(inputs, labelled, folds, model_location(spark, data_dir, k, seed, hash_features),
                                hash_features=hash_features)
    return store(spark, oof, f"oof_probabilities/{dataset_tag(data_dir)}")


def _saved_folds(spark: SparkSession, data_dir: str, k: int, inputs: DataFrame | None = None) -> list[int]:
    root = model_location(spark, data_dir, k)
    present = all(read_if_present(spark, f"{root}/{t}/fold={f}/metadata", "text") is not None
                  for t in models.TARGETS for f in range(k))
    if not present:
        cross_validated_probabilities(spark, data_dir, k, inputs=inputs)
    return list(range(k))


def score_unlabelled_users(spark: SparkSession, data_dir: str, k: int = 5,
                           inputs: DataFrame | None = None) -> DataFrame:
    """Probabilities of every unlabelled clicking user from each saved fold model (trained if missing)."""
    inp = common.inputs(spark, data_dir)
    inputs = model_inputs(spark, data_dir) if inputs is None else inputs
    folds = _saved_folds(spark, data_dir, k, inputs)
    unlabelled = inputs.join(common.labels(inp).select("user_id"), "user_id", "left_anti")
    scores = models.score_with_saved(unlabelled, model_location(spark, data_dir, k), folds)
    return store(spark, scores, f"test_probabilities/{dataset_tag(data_dir)}")


def audience_prediction_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Raw clicks, catalog and labels to an age band and gender for every clicking user.

    Writes out-of-fold and per-fold test probabilities, reports out-of-fold
    accuracy per target and their sum, and writes the prediction CSV.
    Labelled users get their out-of-fold prediction, the others the argmax of
    their fold-averaged probabilities.
    """
    tag = dataset_tag(data_dir)
    # Token bags of every clicking user, built once for training and scoring.
    inputs = store(spark, model_inputs(spark, data_dir), f"model_inputs/{tag}")
    oof = cross_validated_probabilities(spark, data_dir, k, inputs=inputs)
    test = score_unlabelled_users(spark, data_dir, k, inputs=inputs)
    inp = common.inputs(spark, data_dir)
    labelled = common.labels(inp)
    valid = oof.withColumn("model", F.lit("clicklens")).withColumn("split", F.lit("valid"))
    report = ensemble.accuracy_report(ensemble.validation_rows(valid, labelled))
    store(spark, report, f"oof_accuracy/{tag}")
    test_avg = ensemble.average_folds(test.withColumn("model", F.lit("clicklens")), k)
    clicking = oof.join(inputs.select("user_id"), "user_id", "left_semi")
    oof_pred = clicking.withColumn("_p", argmax_1based("prob")).groupBy("user_id").agg(
        F.max(F.when(F.col("target") == "age", F.col("_p"))).alias("predicted_age"),
        F.max(F.when(F.col("target") == "gender", F.col("_p"))).alias("predicted_gender"),
        F.first("fold").alias("fold"),
    ).withColumn("is_labelled", F.lit(True))
    test_pred = ensemble.predict_labels(test_avg).withColumn("fold", F.lit(None).cast("int")).withColumn(
        "is_labelled", F.lit(False))
    out = oof_pred.unionByName(test_pred).select(
        "user_id", F.col("predicted_age").cast("int"), F.col("predicted_gender").cast("int"),
        F.col("fold").cast("int"), "is_labelled")
    stored = store(spark, out, f"audience_predictions/{tag}")
    stored.select("user_id", "predicted_age", "predicted_gender").write.mode("overwrite").option(
        "header", True).csv(table_location(spark, f"predictions/{tag}_clicklens.csv"))
    return stored
