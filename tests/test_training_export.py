"""The exported file sets: order, completeness, agreement with the jobs they are built from."""

import glob

import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clicklens.plans import common, sequences, training, training_export


@pytest.fixture(scope="module")
def export(spark, sf001):
    return training_export.fold_sharded_training_export(spark, sf001)


def test_one_row_per_user_and_epoch_in_own_fold(spark, sf001, export):
    corpus = sequences.token_sequence_corpus(spark, sf001)
    want = corpus.join(training.fold_table(spark, sf001), "user_id").select("user_id", "fold")
    for epoch in (0, 1):
        got = export.where(F.col("epoch") == epoch).select("user_id", "fold")
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    sets = export.groupBy("epoch", "fold").agg(
        F.count("*").alias("n"), F.count_distinct("position").alias("places"), F.min("position").alias("low"), F.max("position").alias("high"))
    assert all(r.n == r.places == r.high + 1 and r.low == 0 for r in sets.collect())


def test_columns_equal_the_jobs_of_their_name(spark, sf001, export):
    first = export.where("epoch = 1")
    for job, columns in ((sequences.token_sequence_corpus, [*training_export.ID_FIELDS, "length"]),
                         (sequences.attention_masks, ["attention_mask"]), (sequences.click_probabilities, ["click_times_prob"])):
        mine = first.select("user_id", *columns)
        theirs = job(spark, sf001).select("user_id", *columns)
        assert mine.exceptAll(theirs).isEmpty()
    drawn = sequences.weighted_sequence_augmentation(spark, sf001).select("user_id", "epoch", F.col("positions").alias("sampled"))
    assert export.select("user_id", "epoch", "sampled").exceptAll(drawn).isEmpty()
    assert export.where("exists(stats, x -> x is null or isnan(x))").isEmpty()
    assert export.select(F.size("stats")).distinct().count() == 1


def test_epochs_differ_in_order_and_draws_only(export):
    fixed = [c for c in export.columns if c not in ("epoch", "position", "sampled")]
    epochs = [export.where(F.col("epoch") == e) for e in (0, 1)]
    assert epochs[0].select(fixed).exceptAll(epochs[1].select(fixed)).isEmpty()
    assert epochs[0].join(epochs[1], ["user_id", "position"]).count() < epochs[0].count() / 10


def test_files_of_a_set_are_in_order_whatever_the_partitions(spark, sf001, export, tmp_path):
    """Small files, so that a set has several; they are read by name without Spark."""
    users = training_export.labelled_sequences(spark, sf001)
    examples = training_export.training_examples(spark, sf001, users)
    training_export.write_file_sets(examples.repartition(3), users, f"{tmp_path}/few", 2, 42, per_file=20)
    training_export.write_file_sets(examples.repartition(11), users, f"{tmp_path}/many", 2, 42, per_file=20)
    want = {(r.epoch, r.fold, r.position): r.user_id for r in export.collect()}
    got = {}
    for run in ("few", "many"):
        for epoch in (0, 1):
            for fold in range(5):
                files = sorted(glob.glob(f"{tmp_path}/{run}/epoch={epoch}/fold={fold}/*.parquet"))
                assert len(files) > 1
                rows = [row for file in files for row in pq.ParquetFile(file).read(["position", "user_id"]).to_pylist()]
                assert [row["position"] for row in rows] == list(range(len(rows)))
                got |= {(epoch, fold, row["position"]): row["user_id"] for row in rows}
        assert got == want


def test_a_rerun_replaces_the_export(spark, sf001, export):
    before = training_export.current_export(spark, sf001)
    again = training_export.fold_sharded_training_export(spark, sf001)
    assert training_export.current_export(spark, sf001) != before
    assert again.exceptAll(export).isEmpty() and again.count() == export.count()
