"""Jobs without reference SQL, recomputed in pandas or held to the quality they promise."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.functions.columns import argmax_1based
from clicklens.operators import profile
from clicklens.plans import association, common, evaluation, features, profiling, training
from clicklens.sources.tables import Inputs


@pytest.fixture(scope="module")
def table(spark, sf001):
    return features.user_features_frame(spark, sf001).toPandas().set_index("user_id")


def test_low_cardinality_features(spark, sf001, table):
    got = {r.feature: (r.distinct_values, r.listed) for r in profiling.low_cardinality_features(spark, sf001).collect()}
    want = {c: table[c].nunique() + int(table[c].isna().any()) for c in table.columns}
    assert got == {c: (n, n <= 3) for c, n in want.items()}


def entropy(values):
    share = np.unique(values, return_counts=True)[1] / len(values)
    return -(share * np.log(share)).sum()


def test_feature_relevance(spark, sf001, table):
    y = common.labels(Inputs(spark, sf001)).toPandas().set_index("user_id")["y"]
    rows = table.join(y, how="inner").fillna(0).astype(float)
    groups = [own for _, own in rows.groupby("y")]
    found = association.feature_relevance(spark, sf001).collect()
    assert {r.feature for r in found} == set(table.columns) and len({r.measure for r in found}) == 2
    for r in found:
        x = rows[r.feature]
        if r.measure == "correlation_ratio":
            between = sum(len(g) * (g[r.feature].mean() - x.mean()) ** 2 for g in groups)
            want = np.sqrt(between / ((x - x.mean()) ** 2).sum()) if between else 0.0
        else:
            given = sum(len(g) / len(rows) * entropy(g[r.feature]) for g in groups)
            want = (entropy(x) - given) / entropy(x) if entropy(x) else 1.0
        assert r.score == pytest.approx(want, abs=1e-6), r.feature


def test_stacking_is_no_worse_than_the_best_model(spark, sf001):
    labelled = common.labels(Inputs(spark, sf001))
    stacked = evaluation.stack_models(spark, sf001).cache()
    assert stacked.where(F.abs(F.aggregate("prob", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-6).isEmpty()
    assert stacked.where(argmax_1based("prob") != F.col("predicted")).isEmpty()
    best = {}
    for r in evaluation.accuracy_report(spark, sf001).collect():
        for target in ("age", "gender"):
            value = r.asDict().get(f"{target}_accuracy")
            if value is None and r.asDict().get("target") == target:
                value = r.accuracy
            best[target] = max(best.get(target, 0), value or 0)
    for target in ("age", "gender"):
        valid = stacked.where((F.col("split") == "valid") & (F.col("target") == target)).join(labelled, "user_id")
        assert best[target] > 0 and valid.agg(F.avg((F.col("predicted") == F.col(target)).cast("int"))).first()[0] >= best[target] - 0.01


def test_clicks_per_user_quantiles(spark, sf001):
    counts = np.sort([r["count"] for r in common.merged_log(Inputs(spark, sf001)).groupBy("user_id").count().collect()])
    for r in profiling.approx_clicks_per_user_quantiles(spark, sf001).collect():
        low, high = np.searchsorted(counts, r.clicks), np.searchsorted(counts, r.clicks, "right")
        assert high > low and low - 0.01 * len(counts) <= r.p * len(counts) <= high + 0.01 * len(counts)


def test_new_users_join_stored_folds(spark, sf001, tmp_path):
    """Users labelled later are dealt on; nobody moves and every class stays balanced."""
    data = f"{tmp_path}/data"
    shutil.copytree(sf001, data, copy_function=shutil.copyfile)
    everyone = Inputs(spark, sf001).labels
    everyone.where(F.col("user_id") % 3 != 0).coalesce(1).write.parquet(f"{tmp_path}/some")
    shutil.copy(next((tmp_path / "some").glob("*.parquet")), f"{data}/user_labels.parquet")
    before = {r.user_id: r.fold for r in training.fold_table(spark, data).collect()}
    shutil.copy(f"{sf001}/user_labels.parquet", f"{data}/user_labels.parquet")
    spark.catalog.refreshByPath(f"{data}/user_labels.parquet")
    after = training.fold_table(spark, data).collect()
    assert 0 < len(before) < len(after) and before.items() <= {r.user_id: r.fold for r in after}.items()
    sizes = {}
    for r in after:
        sizes.setdefault(r.y, [0] * 5)[r.fold] += 1
    assert all(max(s) - min(s) <= 1 for s in sizes.values())


def test_an_empty_log_gives_nulls(spark):
    nothing = spark.createDataFrame([], "n long")
    assert profile.box_stats(nothing, "n").first().asDict() == {
        "q1": None, "median": None, "q3": None, "low_whisker": None, "high_whisker": None, "outliers": 0}
    assert profile.tail_share(nothing, "n").first().asDict() == {"users": 0, "heavy_users": 0, "share": None}
