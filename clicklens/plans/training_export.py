"""Write training examples as ordered file sets that an external sequence trainer can stream.

There is one file set per epoch and fold, ``epoch=E/fold=F``. The files of a set, read by
name, hold its users in a fresh pseudo-random order. Every run writes all sets anew and
publishes them together, so a trainer never sees half of an export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.columns import hash_bits
from clicklens.operators import features as feat
from clicklens.operators import ranking
from clicklens.operators import sequences as seq
from clicklens.plans import common
from clicklens.plans.sequences import token_sequence_corpus
from clicklens.plans.training import fold_table
from clicklens.sources.store import dataset_tag, new_location, publish, published

ID_FIELDS = ["creative_id", "ad_id", "product_id", "advertiser_id", "industry"]
USERS_PER_FILE = 100_000


def labelled_sequences(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """Padded id sequences, labels and fold of every labelled user with clicks."""
    labelled = common.labels(common.inputs(spark, data_dir)).select("user_id", "age", "gender")
    folds = fold_table(spark, data_dir).select("user_id", "fold")
    corpus = token_sequence_corpus(spark, data_dir, n).select("user_id", *ID_FIELDS, "length")
    return corpus.join(labelled, "user_id").join(folds, "user_id")


def training_examples(spark: SparkSession, data_dir: str, users: DataFrame, n: int = 80) -> DataFrame:
    """``users`` with click weights and statistics; ``_w`` and ``len`` serve the draws of each epoch."""
    inp = common.inputs(spark, data_dir)
    kept = seq.keep_rows(common.matched_log(inp), n).withColumns(
        {"_w": seq.click_weight(), "_clicks": F.coalesce("click_times", F.lit(0)).cast("int")})
    weights = seq.collect_sequences(kept, ["_w", "_clicks"]).select(
        "user_id", "_w", F.col("length").alias("len"), seq.padded_probabilities("_w", n).alias("click_times_prob"),
        seq.pad("_clicks", n, F.lit(seq.MASK_PAD)).alias("attention_mask"))
    finite = lambda c: F.when(F.isnan(F.col(c).cast("double")), 0.0).otherwise(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    statistics = feat.user_features(common.clicks_with_attributes(inp)).select(
        "user_id", F.array(*map(finite, feat.FEATURE_COLUMNS)).alias("stats"))
    return users.join(weights, "user_id").join(statistics, "user_id")


def write_file_sets(examples: DataFrame, users: DataFrame, location: str, epochs: int, seed: int,
                    per_file: int = USERS_PER_FILE) -> DataFrame:
    """Write ``examples`` (user_id, fold, _w, len and more) once per epoch under ``location``.

    Places are drawn over the ids and folds of ``users`` alone; the wide rows then move once, each straight to
    its file. Nothing depends on how the rows were partitioned.
    """
    numbers = list(range(epochs))
    each = users.select("user_id", "fold", F.explode(F.array(*map(F.lit, numbers))).alias("epoch"))
    hashed = each.withColumn("_h", hash_bits(F.lit(seed), F.lit("place"), F.col("epoch"), F.col("user_id")))
    places = ranking.hash_order_index(hashed, ["epoch", "fold"], "_h", "user_id", "place").groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("epoch", F.col("place") - 1))).alias("_places"))

    sizes = sorted(users.groupBy("fold").count().collect())  # one row per fold
    first, files = {}, 0
    for epoch in numbers:
        for fold, count in sizes:
            first[epoch, fold], files = files, files + -(-count // per_file)
    starts = F.create_map(*[F.lit(x) for (epoch, fold), start in first.items() for x in (f"{epoch} {fold}", start)])

    rows = examples.join(places, "user_id").withColumn("epoch", F.explode(F.array(*map(F.lit, numbers))))
    rows = seq.draw_weighted(rows, seed).withColumnRenamed("positions", "sampled").withColumn("position", F.col("_places")[F.col("epoch")])
    file = (starts[F.concat_ws(" ", "epoch", "fold")] + F.floor(F.col("position") / per_file)).cast("int") if files else F.lit(0)
    (rows.drop("_w", "len", "k", "_places").repartitionById(max(1, files), file)
     .sortWithinPartitions("epoch", "fold", "position").write.partitionBy("epoch", "fold").parquet(location))
    schema = rows.drop("_w", "len", "k", "_places").schema
    return examples.sparkSession.read.schema(schema).parquet(location)


def current_export(spark: SparkSession, data_dir: str) -> str | None:
    """The folder that holds the file sets of the latest complete export."""
    found = published(spark, f"training_export/{dataset_tag(data_dir)}")
    return found and found[0]


def fold_sharded_training_export(spark: SparkSession, data_dir: str, epochs: int = 2, seed: int = 42) -> DataFrame:
    """Write each labelled user's training example once per epoch into its fold's file set.

    A trainer leaves one fold's sets out and streams the others. Between epochs only the
    order and the drawn positions change.
    """
    name = f"training_export/{dataset_tag(data_dir)}"
    location = new_location(spark, name)
    users = labelled_sequences(spark, data_dir)
    rows = write_file_sets(training_examples(spark, data_dir, users), users, location, epochs, seed)
    publish(spark, name, location)
    return rows.select("epoch", "fold", "position", "user_id", *ID_FIELDS, "length", "attention_mask",
                       "click_times_prob", "sampled", "stats", "age", "gender")
