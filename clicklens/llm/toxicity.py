"""Score toxicity with gradient-boosted trees over a few dense text features.

A lexicon of word stems is learnt first: whole words and word beginnings that occur
in toxic documents more often than chance allows, given how many stems are tried.
Features are then rates per word: lexicon hits, hits near a second-person word,
capitals, exclamation and question marks, words obfuscated with signs or digits, and
the densest stretch of the text. Trees are fitted on three quarters of the labelled
sample; isotonic regression on the rest turns their output into probabilities.

Only the text is an input. Null and empty texts have all features 0 and get the
score of such a text. Repeated texts get equal scores. Without both labels every
score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import Memo, id_remainder, labelled_sample, read_table, slices, stored, text_column

MOST_LABELLED = 20_000
MOST_STEMS = 20_000
STEM_LENGTHS = (4, 5, 6)
HELD_OUT_FOLDS = 5
NEAR = 5
STRETCH = 50
FEATURES = 9
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted".split())
HIT, YOU, CAPITALS, MARK, OBFUSCATED = 1, 2, 4, 8, 16


def letters(word: str) -> str:
    return "".join(filter(str.isalpha, word)).lower()


def stems(word: str) -> list[str]:
    """The whole word, marked as such, and its beginnings."""
    plain = letters(word)
    return [f"{plain}."] + [plain[:n] for n in STEM_LENGTHS if len(plain) >= n] if len(plain) > 2 else []


def learn_lexicon(docs: DataFrame) -> list[str]:
    """Stems that mark toxic documents, from (text, label).

    Counts documents, not occurrences. A stem is taken when the log-likelihood ratio
    of its two counts exceeds what the best of all stems reaches by chance.
    """

    def count(batches):
        toxic, clean = Counter(), Counter()
        of_word = Memo(stems)
        for batch in slices(batches):
            for label, text in zip(batch.column("label").to_pylist(), text_column(batch)):
                (toxic if label else clean).update({s for word in set(text.split()) for s in of_word[word]})
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([toxic[s] for s in names], pa.int64()),
             pa.array([clean[s] for s in names], pa.int64())],
            ["stem", "toxic", "clean"],
        )

    sizes = docs.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    share = sizes.toxic / sizes["all"]
    found = F.col("toxic") + F.col("clean")
    part = lambda seen, rate: F.when(seen > 0, seen * F.log(seen / (found * rate))).otherwise(0.0)
    counted = stored(
        docs.select("text", "label").mapInArrow(count, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(found >= 3)
        .withColumn("evidence", part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)),
        "toxic-stems",
    )
    tried = max(1, counted.count())
    chosen = counted.where((F.col("toxic") > found * share) & (F.col("evidence") > float(np.log(tried)) + 1))
    return [row.stem for row in chosen.orderBy(F.desc("evidence"), "stem").limit(MOST_STEMS).collect()]


def word_flags(lexicon: frozenset[str]) -> Callable[[str], int]:
    def flags(word: str) -> int:
        plain = word.lower() if word.isalpha() else letters(word)
        inner = word.strip(".,;:!?\"'()[]{}-–—«»¿¡…")
        return (
            HIT * (len(plain) > 2 and (f"{plain}." in lexicon or any(plain[:n] in lexicon for n in STEM_LENGTHS)))
            | YOU * (plain in SECOND_PERSON)
            | CAPITALS * (len(plain) > 1 and word.isupper())
            | MARK * ("!" in word or "?" in word)
            | OBFUSCATED * (bool(plain) and len(inner) > 2 and not inner.replace("-", "").replace("'", "").isalpha())
        )

    return flags


def features(text: str, flag: Memo) -> list[float]:
    marks = np.fromiter(map(flag.__getitem__, text.split()), np.uint8)
    n = len(marks)
    if not n:
        return [0.0] * FEATURES
    hits = marks & HIT
    total = int(hits.sum())
    near = densest = 0.0
    if total:
        you = np.flatnonzero(marks & YOU)
        places = np.flatnonzero(hits)
        if len(you):
            after = you[np.minimum(np.searchsorted(you, places), len(you) - 1)]
            before = you[np.maximum(np.searchsorted(you, places) - 1, 0)]
            near = float((np.minimum(abs(after - places), abs(before - places)) <= NEAR).sum()) / n
        sums = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
        width = min(STRETCH, n)
        densest = float((sums[width:] - sums[:-width]).max()) / width
    rate = lambda bit: float(np.count_nonzero(marks & bit)) / n
    return [total / n, float(np.log1p(total)), near, densest, rate(YOU), rate(CAPITALS), rate(MARK), rate(OBFUSCATED), float(np.log1p(n))]


class ToxicityModel:
    """A fitted scorer; ``scored`` adds a score to any table with a text column."""

    def __init__(self, lexicon=(), trees=None, calibration=None, constant: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.constant = frozenset(lexicon), trees, calibration, constant

    def with_features(self, docs: DataFrame) -> DataFrame:
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def of_texts(batches: "pd.Series") -> "pd.Series":
            return pd.Series([features(x or "", flags_of(lexicon)) for x in batches], dtype=object)

        return docs.withColumn("_toxic_features", array_to_vector(of_texts("text")))

    def with_margin(self, featured: DataFrame) -> DataFrame:
        scored = self.trees.transform(featured)
        return scored.withColumn("_toxic_margin", vector_to_array("_toxic_raw")[1])

    def scored(self, docs: DataFrame, column: str) -> DataFrame:
        """``docs`` and the calibrated probability of being toxic."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(self.constant))
        done = self.calibration.transform(self.with_margin(self.with_features(docs)))
        limited = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_toxic_score")))
        return done.select(*[done[c] for c in docs.columns if c != column], limited.alias(column))


_FLAGS: dict[frozenset, Memo] = {}


def flags_of(lexicon: frozenset[str]) -> Memo:
    """The word memo of the lexicon in use, kept while a worker lives."""
    if lexicon not in _FLAGS:
        _FLAGS.clear()
        _FLAGS[lexicon] = Memo(word_flags(lexicon))
    return _FLAGS[lexicon]


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on at most ``most_labelled`` labelled documents outside the held-out fold."""
    sample = labelled_sample(labels.where(id_remainder("doc_id", HELD_OUT_FOLDS) != 0), "toxic", most_labelled)
    training = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity-sample")
    seen = {row.label: row.n for row in training.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        return ToxicityModel(constant=float(1 in seen))
    model = ToxicityModel(learn_lexicon(training))
    rows = stored(model.with_features(training).select("doc_id", F.col("label").cast("double"), "_toxic_features"),
                  "toxicity-features")
    for_trees = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)) > 0
    fitted = rows.where(for_trees)
    if fitted.select("label").distinct().count() < 2:
        fitted = rows
    trees = GBTClassifier(
        featuresCol="_toxic_features", labelCol="label", predictionCol="_toxic_class",
        maxIter=15, maxDepth=3, stepSize=0.3, seed=5,
    )
    model.trees = trees.setRawPredictionCol("_toxic_raw").setProbabilityCol("_toxic_probability").fit(fitted)
    rest = rows.where(~for_trees)
    if rest.select("label").distinct().count() < 2:
        rest = rows
    model.calibration = IsotonicRegression(
        featuresCol="_toxic_margin", labelCol="label", predictionCol="_toxic_score"
    ).fit(model.with_margin(rest).select("label", "_toxic_margin"))
    return model


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic."""
    scored = fit(docs, labels).scored(docs, "_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it lies in the fold that training never sees."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit(docs, read_table(spark, data_dir, "labels")).scored(docs, "score")
    return scored.select(
        "doc_id", (id_remainder("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
