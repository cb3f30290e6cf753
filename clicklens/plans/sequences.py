"""Sequence jobs: vocabularies, padded token sequences, masks, click weights and
per-epoch augmentation samples for sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import sequences as seq
from clicklens.operators.cleaning import AD_ATTRIBUTES
from clicklens.plans import common
from clicklens.sources.store import dataset_tag, store


def _token_rows(inp) -> DataFrame:
    return seq.token_columns(common.matched_with_text(inp))


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-field token index by falling frequency (ties by text), 0 left for padding."""
    inp = common.inputs(spark, data_dir)
    return seq.build_vocabulary(seq.tokens_long(_token_rows(inp)))


def token_sequence_corpus(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """Aligned, vocabulary-encoded sequences of the last ``n`` clicks per user, stored with the vocabulary."""
    inp = common.inputs(spark, data_dir)
    rows = _token_rows(inp)
    vocab = store(spark, seq.build_vocabulary(seq.tokens_long(rows)), f"token_vocabulary/{dataset_tag(data_dir)}")
    ads = seq.token_columns(common.catalog_with_text(inp), ["creative_id", *AD_ATTRIBUTES])
    encoded = seq.encode_sequences(rows, ads, vocab, seq.TOKEN_FIELDS, n)
    return store(spark, encoded, f"token_sequences/{dataset_tag(data_dir)}")


def click_bucket_sequences(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """Padded click-count bucket sequence of each user's last ``n`` clicks."""
    inp = common.inputs(spark, data_dir)
    return seq.bucket_sequences(common.matched_log(inp), n)


def attention_masks(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """Click weights, validity mask and pooling offset of each user's padded sequence."""
    inp = common.inputs(spark, data_dir)
    return seq.attention_masks(common.matched_log(inp), n)


def click_probabilities(spark: SparkSession, data_dir: str, n: int = 80) -> DataFrame:
    """Click counts normalised over each user's kept positions."""
    inp = common.inputs(spark, data_dir)
    return seq.click_probabilities(common.matched_log(inp), n)


def weighted_sequence_augmentation(spark: SparkSession, data_dir: str, epochs: int = 2, seed: int = 42) -> DataFrame:
    """Per epoch, a click-weighted subsample without replacement of each user's last 80 positions."""
    inp = common.inputs(spark, data_dir)
    return seq.augment_weighted(common.matched_log(inp), epochs, seed, 80)


def bootstrap_sequence_augmentation(spark: SparkSession, data_dir: str, epochs: int = 2, seed: int = 42) -> DataFrame:
    """Per epoch, a uniform resample with replacement of each user's last 150 positions."""
    inp = common.inputs(spark, data_dir)
    return seq.augment_bootstrap(common.matched_log(inp), epochs, seed, 150)


def encode_documents(spark: SparkSession, data_dir: str, n: int = 80, pad_to_n: bool = True) -> DataFrame:
    """First ``n`` creative tokens per user, '<UNK>' outside the labelled users' vocabulary, padded."""
    inp = common.inputs(spark, data_dir)
    rows = common.matched_log(inp)
    labelled_rows = rows.join(common.labels(inp).select("user_id"), "user_id", "left_semi")
    vocab = labelled_rows.select(F.col("creative_id").cast("string").alias("token")).distinct()
    return seq.encode_documents(rows, vocab, n, pad_to_n)


def raw_click_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's whole click history per ad field as a space-joined document."""
    inp = common.inputs(spark, data_dir)
    return seq.raw_documents(common.matched_with_text(inp), ["creative_id", *AD_ATTRIBUTES])
