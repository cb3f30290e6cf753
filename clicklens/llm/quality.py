"""Select documents that resemble good text, by importance resampling.

Two generative models count hashed n-grams: one over documents labelled good (the
target), one over the whole corpus (the raw text). A document's importance weight
is the ratio of the probabilities that the models give it. N-grams are runs of four
bytes, which see spelling, case, signs and markup in any language, and pairs of
neighbouring words, told apart only by whether the word repeats.

Documents are then drawn without replacement in proportion to their weights: add
Gumbel noise to each log weight and keep the k largest. The noise comes from the
id, so that reruns agree. k is the number of documents whose log weight passes the
limit that best parts good from bad labels.

Null and empty texts have no n-grams and a log weight of 0. Repeated texts get equal
weights. Without labels of both kinds every document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import labelled_sample, read_table, slices, stored, text_column

BUCKETS = 1 << 14
GRAM = 4
AT_ONCE = 1 << 20
MOST_LABELLED = 20_000
BINS = 1000


def grams(data: np.ndarray) -> np.ndarray:
    """Bucket of every run of GRAM bytes."""
    n = len(data) - GRAM + 1
    if n < 1:
        return np.zeros(0, np.int64)
    code = data[:n].astype(np.uint32)
    for i in range(1, GRAM):
        code = code << np.uint32(8) | data[i : i + n]
    return (code * np.uint32(0x9E3779B1) >> np.uint32(33 - BUCKETS.bit_length())).astype(np.int64)


def add_counts(text: str, counts: np.ndarray) -> None:
    """Add the text's n-grams to ``counts``: BUCKETS byte runs, then words that differ or repeat."""
    data = np.frombuffer(text.encode(), np.uint8)
    for start in range(0, len(data), AT_ONCE):
        counts[:BUCKETS] += np.bincount(grams(data[start : start + AT_ONCE + GRAM - 1]), minlength=BUCKETS)
    repeats, pairs = word_pairs(text)
    counts[BUCKETS] += pairs - repeats
    counts[BUCKETS + 1] += repeats


def word_pairs(text: str) -> tuple[int, int]:
    words = text.split()
    return sum(map(eq, words, words[1:])), max(0, len(words) - 1)


@dataclass
class ImportanceModel:
    """Log ratio of target to raw probability per bucket, and the limit on log weights."""

    ratio: np.ndarray
    limit: float = float("-inf")

    def log_weight(self, text: str) -> float:
        data = np.frombuffer(text.encode(), np.uint8)
        total = 0.0
        for start in range(0, len(data), AT_ONCE):
            total += float(self.ratio[grams(data[start : start + AT_ONCE + GRAM - 1])].sum())
        repeats, pairs = word_pairs(text)
        return total + float((pairs - repeats) * self.ratio[BUCKETS] + repeats * self.ratio[BUCKETS + 1])

    def column(self, text: str = "text") -> Column:
        @F.pandas_udf("double")
        def weigh(texts: pd.Series) -> pd.Series:
            return pd.Series([self.log_weight(x or "") for x in texts], dtype="float64")

        return weigh(F.col(text))


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ImportanceModel:
    """Count both models and find the limit.

    The raw model counts every document. The target model and the limit use at most
    ``most_labelled`` labelled documents, drawn by hash.
    """
    sample = labelled_sample(labels, "quality", most_labelled)
    good = {row.doc_id for row in sample.where("label = 1").collect()}  # at most most_labelled ids
    ids = docs.sparkSession.sparkContext.broadcast(good)

    def count(batches):
        raw, target = np.zeros(BUCKETS + 2, np.int64), np.zeros(BUCKETS + 2, np.int64)
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch)):
                own = np.zeros(BUCKETS + 2, np.int64)
                add_counts(text, own)
                raw += own
                if doc_id in ids.value:
                    target += own
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS + 2)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"]
        )

    counted = (
        docs.select("doc_id", "text").mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas().sort_values("bucket")  # one row per bucket
    )
    if not good or counted.empty:
        return ImportanceModel(np.zeros(BUCKETS + 2))
    raw, target = counted["raw"].to_numpy(float) + 1, counted["target"].to_numpy(float) + 1
    runs = slice(0, BUCKETS), slice(BUCKETS, None)  # each kind of n-gram is a distribution of its own
    ratio = np.concatenate([np.log(target[k] / target[k].sum()) - np.log(raw[k] / raw[k].sum()) for k in runs])
    model = ImportanceModel(ratio)
    scored = docs.join(F.broadcast(sample), "doc_id").select("label", model.column().alias("weight")).toPandas()
    model.limit = best_limit(scored["weight"].to_numpy(), scored["label"].to_numpy())
    return model


def best_limit(weights: np.ndarray, good: np.ndarray) -> float:
    """The limit with the fewest errors: good at or below it, or bad above it."""
    if good.all() or not good.any():
        return float("-inf")
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    errors = np.concatenate([[0], np.cumsum(np.where(good == 1, 1, -1))])
    last = np.concatenate([[True], weights[1:] > weights[:-1], [True]])  # never between equal weights
    cut = int(np.argmin(np.where(last, errors, np.inf)))
    if cut == 0:
        return float("-inf")
    return float(weights[cut - 1] if cut == len(weights) else (weights[cut - 1] + weights[cut]) / 2)


def gumbel(doc_id: str = "doc_id") -> Column:
    """Gumbel noise fixed by the id."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(23)), F.lit(1 << 40)) + 0.5) / (1 << 40)
    return -F.log(-F.log(uniform))


def kth_largest(scores: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, by counting in ever finer bins; only bin counts reach the driver."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    while k > 0 and high > low:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(BINS - 1))
        inside = scores.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
        bins = inside.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for found in sorted(bins, key=lambda row: -row.bin):
            if k <= found.n:
                break
            k -= found.n
        low, high = found.low, found.high
    return high if k > 0 else float("inf")


def selection(docs: DataFrame, model: ImportanceModel) -> tuple[DataFrame, float]:
    """doc_id, log_weight and score of every document, and the score of the last one kept."""
    scores = stored(
        docs.select("doc_id", model.column().alias("log_weight")).withColumn("score", F.col("log_weight") + gumbel()),
        "importance",
    )
    k = scores.where(F.col("log_weight") > model.limit).count()
    return scores, kth_largest(scores, "score", k)


def resampled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling keeps."""
    model = fit(docs, labels)
    _, last = selection(docs, model)
    return docs.where(model.column() + gumbel() >= last)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight, noisy score and decision for every document."""
    docs = read_table(spark, data_dir, "documents")
    scores, last = selection(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scores.withColumn("kept", F.col("score") >= last)
