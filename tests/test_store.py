"""Stored results stay readable, and models follow their inputs."""

import shutil

from pyspark.sql import functions as F

from clicklens.plans import features, training
from clicklens.sources.store import input_state
from clicklens.sources.tables import Inputs


def test_later_jobs_leave_earlier_results_readable(spark, sf0001):
    first = features.user_feature_table(spark, sf0001)
    count = first.count()
    training.compact_training_tables(spark, sf0001)
    features.user_feature_table(spark, sf0001)
    assert first.agg(F.count("len_active_days")).first()[0] == count


def test_changed_labels_cause_a_refit(spark, sf0001, tmp_path):
    data = f"{tmp_path}/data"
    shutil.copytree(sf0001, data, copy_function=shutil.copyfile)
    before = input_state(Inputs(spark, data).labels)
    assert input_state(Inputs(spark, data).labels) == before
    old = training.score_unlabelled_users(spark, data).where("target = 'gender'").toPandas()
    labels = Inputs(spark, sf0001).labels.withColumn("gender", 3 - F.col("gender"))
    labels.write.mode("overwrite").parquet(f"{tmp_path}/turned")
    shutil.copy(next((tmp_path / "turned").glob("*.parquet")), f"{data}/user_labels.parquet")
    spark.catalog.clearCache()
    spark.catalog.refreshByPath(f"{data}/user_labels.parquet")
    new = training.score_unlabelled_users(spark, data).where("target = 'gender'").toPandas()
    both = old.merge(new, on=["user_id", "fold"])
    assert len(both) == len(old) and (both["prob_x"].map(lambda p: p[0] > 0.5) != both["prob_y"].map(lambda p: p[0] > 0.5)).mean() > 0.5
