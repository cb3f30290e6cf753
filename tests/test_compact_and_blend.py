"""Narrow column types, blend weights and co-occurrence on small rows made up here."""

import numpy as np

from clicklens.operators import ensemble, profile


def test_types_follow_the_values(spark):
    df = spark.createDataFrame(
        [(1, 127, 1.5, 1e300, None, 5), (200, -3, None, 0.0, None, 6)],
        "age int, clicks int, mean double, wide double, empty long, user_id long")
    types = profile.compact_types(df, {"age": "ByteType"}, ["user_id"])
    assert {t["column_name"]: (t["stored_type"], t["nulls"]) for t in types} == {
        "age": ("IntegerType", 0), "clicks": ("ShortType", 0), "mean": ("FloatType", 1), "wide": ("DoubleType", 0),
        "empty": ("LongType", 2), "user_id": ("LongType", 0)}
    assert sorted(profile.with_types(df, types).collect()) == sorted(df.collect())


def test_no_other_weights_do_better(spark):
    draw = np.random.default_rng(3)
    truth = draw.integers(1, 4, 200)
    probs = {m: draw.dirichlet([1, 1, 1], 200) + 0.3 * np.eye(3)[truth - 1] for m in ("a", "b.c", "d")}
    rows = [(i, m, "age", i % 5, p[i].tolist(), int(truth[i])) for m, p in probs.items() for i in range(200 if m == "a" else 190)]
    valid = spark.createDataFrame(rows, "user_id long, model string, target string, fold int, prob array<double>, label int")
    found = {f["model"]: f for f in ensemble.blend_weight_search(valid, list(probs))}
    share = lambda weights: (sum(w * probs[m][:190] for m, w in weights.items()).argmax(axis=1) + 1 == truth[:190]).mean()
    best = share({m: f["weight"] for m, f in found.items()})
    assert abs(sum(f["weight"] for f in found.values()) - 1) < 1e-9
    assert all(f["rows"] == 190 and f["blend_accuracy"] == best and f["model_accuracy"] == share({m: 1}) for m, f in found.items())
    assert best == max(share(dict(zip(probs, (i / 10, j / 10, (10 - i - j) / 10)))) for i in range(11) for j in range(11 - i))
