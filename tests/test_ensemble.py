"""Class-weight search against a direct search written with numpy."""

import numpy as np
import pytest

from clicklens.operators import ensemble
from clicklens.plans import evaluation

GRID = [(10 * k) * 0.001 for k in range(200)]


def brute_force(probs: np.ndarray, labels: np.ndarray, max_rounds: int = 50):
    """Coordinate ascent exactly as specified, evaluating every candidate directly."""
    n, c = probs.shape
    w = np.ones(c)

    def correct(weights):
        return int((np.argmax(probs * weights, axis=1) + 1 == labels).sum())

    cur = correct(w)
    before = cur
    rounds = 0
    for _ in range(max_rounds):
        rounds += 1
        changed = False
        for i in range(c):
            scores = []
            for g in GRID:
                trial = w.copy()
                trial[i] = g
                scores.append(correct(trial))
            best = max(scores)
            if best > cur:
                w[i] = GRID[scores.index(best)]
                cur = best
                changed = True
        if not changed:
            break
    return list(w), before / n, cur / n, rounds


def test_small_case(spark):
    # Probabilities with zero-based labels 0 0 1 1 1, i.e. classes 1 1 2 2 2.
    rows = [("m", "gender", 0, [0.9, 0.1], 1), ("m", "gender", 0, [0.7, 0.3], 1),
            ("m", "gender", 0, [0.6, 0.4], 2), ("m", "gender", 0, [0.55, 0.45], 2),
            ("m", "gender", 0, [0.2, 0.8], 2)]
    df = spark.createDataFrame(rows, "model string, target string, fold int, prob array<double>, label int")
    out = ensemble.class_weight_search(df).collect()[0]
    assert out["weights"] == pytest.approx([0.43, 1.0])
    assert out["accuracy_before"] == pytest.approx(0.6)
    assert out["accuracy_after"] == pytest.approx(1.0)


def test_search_matches_brute_force(spark, sf001):
    got = {(r["model"], r["target"], r["fold"]): r for r in evaluation.class_weight_search(spark, sf001).collect()}
    from clicklens.plans import common

    valid = ensemble.validation_rows(common.inputs(spark, sf001).scores, common.labels(common.inputs(spark, sf001)))
    pdf = valid.toPandas()
    checked = 0
    for (model, target, fold), grp in pdf.groupby(["model", "target", "fold"]):
        if target != "gender" and checked >= 4:
            continue
        probs = np.stack(grp["prob"].to_numpy())
        w, before, after, rounds = brute_force(probs, grp["label"].to_numpy())
        r = got[(model, target, fold)]
        assert r["weights"] == pytest.approx(w)
        assert r["accuracy_before"] == pytest.approx(before)
        assert r["accuracy_after"] == pytest.approx(after)
        assert r["accuracy_after"] >= r["accuracy_before"]
        assert r["rounds"] == rounds
        checked += 1
    assert checked >= 4
