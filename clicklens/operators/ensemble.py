"""Evaluation and ensembling of class-probability tables.

A probability table has one row per (user, model, target, fold) with ``prob``,
an array of class probabilities (class 1 first).  Element-wise sums over folds
or models gather at most a handful of arrays per group, so they are collected
per group and folded with ``zip_with``.

The class-weight search runs coordinate ascent for every (model, target,
fold) group at once: each step is one pass over the cached validation rows
that scores all candidate weights of one class for all groups, and only the
per-group candidate counts (groups x candidates integers) reach the driver.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.columns import argmax_1based

CLIP = 1e-7
CLASSES = {"age": 10, "gender": 2}
# Candidate multipliers (10 k) * 0.001 for k = 0..199, in double arithmetic.
WEIGHT_GRID = [(10 * k) * 0.001 for k in range(200)]


def as_double_array(c="prob") -> Column:
    return F.transform(F.col(c) if isinstance(c, str) else c, lambda x: x.cast("double"))


def validation_rows(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Out-of-fold rows of labelled users with ``label`` (the true class) and the prediction."""
    valid = scores.filter(F.col("split") == "valid").join(labels.select("user_id", "age", "gender"), "user_id")
    return valid.select(
        "user_id", "model", "target", "fold",
        as_double_array("prob").alias("prob"),
        F.when(F.col("target") == "age", F.col("age")).otherwise(F.col("gender")).cast("int").alias("label"),
    ).withColumn("predicted", argmax_1based("prob"))


def _true_prob() -> Column:
    p = F.element_at("prob", F.col("label"))
    return F.least(F.greatest(p, F.lit(CLIP)), F.lit(1.0 - CLIP))


def accuracy_report(valid: DataFrame) -> DataFrame:
    """Argmax accuracy per (model, target) and per model their sum (target 'sum')."""
    per = valid.groupBy("model", "target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))
    total = per.filter(F.col("target").isin("age", "gender")).groupBy("model").agg(
        F.lit("sum").alias("target"), F.lit(None).cast("long").alias("rows"),
        F.lit(None).cast("long").alias("correct"), F.sum("accuracy").alias("accuracy"),
    )
    return per.unionByName(total)


def log_loss_report(valid: DataFrame) -> DataFrame:
    """Mean cross-entropy per (model, target) and the 0.5/0.5 combination per model."""
    per = valid.groupBy("model", "target").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(-F.log(_true_prob())).alias("log_loss")
    )
    combined = per.groupBy("model").agg(
        F.lit("combined").alias("target"), F.lit(None).cast("long").alias("rows"),
        (0.5 * F.sum(F.when(F.col("target") == "age", F.col("log_loss")))
         + 0.5 * F.sum(F.when(F.col("target") == "gender", F.col("log_loss")))).alias("log_loss"),
    )
    return per.unionByName(combined)


def fold_summary(valid: DataFrame) -> DataFrame:
    """Accuracy and loss per validation fold, and their unweighted mean per (model, target)."""
    per = valid.groupBy("model", "target", "fold").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("predicted") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"),
        F.avg(-F.log(_true_prob())).alias("log_loss"),
    )
    mean = per.groupBy("model", "target").agg(
        F.lit(None).cast("int").alias("fold"), F.sum("rows").alias("rows"),
        F.avg("accuracy").alias("accuracy"), F.avg("log_loss").alias("log_loss"),
    )
    return per.unionByName(mean)


def weighted_argmax(prob: Column, weights: Column) -> Column:
    return argmax_1based(F.zip_with(prob, weights, lambda p, w: p * w))


def _rival_columns(cls: Column, weights_col: str) -> list[Column]:
    """p_cls and the best rival (largest p_j w_j over j != cls, lowest index on ties)."""
    prob, w = F.col("prob"), F.col(weights_col)
    scored = F.transform(F.sequence(F.lit(1), F.size(prob)), lambda j: F.struct(
        F.when(j == cls, F.lit(None)).otherwise(F.element_at(prob, j) * F.element_at(w, j)).alias("v"), j.alias("j")))
    rival = F.aggregate(
        scored, F.struct(F.lit(None).cast("double").alias("v"), F.lit(None).cast("int").alias("j")),
        lambda acc, x: F.when(x["v"].isNotNull() & (acc["v"].isNull() | (x["v"] > acc["v"])), x).otherwise(acc),
    )
    return [F.element_at(prob, cls).alias("p_i"), rival["v"].alias("rv"), rival["j"].alias("rj")]


def _first_winning_index(cls: Column) -> Column:
    """Smallest grid index k at which class ``cls`` (weight c_k) becomes the prediction; 200 if none.

    Winning is monotone in c: ``p_i c > rival``, or equal with ``cls`` the lower index.
    The index is therefore next to ``100 * rival / p_i``; only its neighbours are tried.
    """
    size = len(WEIGHT_GRID)
    ratio = F.coalesce(F.try_divide(100 * F.col("rv"), F.col("p_i")), F.lit(0.0))
    near = F.floor(F.least(ratio, F.lit(float(size)))).cast("int")

    def wins(k: Column) -> Column:
        score = F.col("p_i") * ((k * 10).cast("double") * F.lit(0.001))  # as in WEIGHT_GRID
        return F.col("rv").isNull() | (score > F.col("rv")) | ((score == F.col("rv")) & (cls < F.col("rj")))

    found = F.lit(size)
    for step in (2, 1, 0, -1):
        k = near + step
        found = F.when(k.between(0, size - 1) & wins(k), k).otherwise(found)
    return found


def _correct_by_candidate(hist: list[tuple[int, str, int]]) -> list[int]:
    """Correct rows for each grid index from (first winning index, row kind, rows) counts.

    A row whose label is the searched class is correct from its index on; a row
    whose label is the rival is correct before it; other rows never are.
    """
    size = len(WEIGHT_GRID)
    up = [0] * (size + 1)
    down = [0] * (size + 1)
    for k0, kind, n in hist:
        if kind == "own":
            up[k0] += n
        elif kind == "rival":
            down[k0] += n
    out, own_on, rival_off = [], 0, sum(down)
    for k in range(size):
        own_on += up[k]
        rival_off -= down[k]
        out.append(own_on + rival_off)
    return out


def class_weight_search(valid: DataFrame) -> DataFrame:
    """Coordinate ascent on accuracy per (model, target, fold), from all-ones weights.

    A round visits classes 1..C; for class i the 200 grid values are scored
    with the other weights fixed, and the smallest value reaching the highest
    accuracy is taken if it strictly beats the current accuracy.  Rounds repeat
    until one changes nothing; ``rounds`` counts that last round too.
    """
    spark = valid.sparkSession
    keys = ["model", "target", "fold"]
    rows = valid.select(*keys, "prob", "label").persist()
    groups = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.size("prob")).alias("classes"),
        F.count_if(F.col("label") == argmax_1based("prob")).alias("correct"),
    ).collect()
    state = {
        tuple(g[k] for k in keys): {"n": g["n"], "classes": g["classes"], "w": [1.0] * g["classes"],
                                    "correct": g["correct"], "before": g["correct"], "rounds": 0, "active": True}
        for g in groups
    }
    max_classes = max((s["classes"] for s in state.values()), default=0)
    while any(s["active"] for s in state.values()):  # accuracy rises strictly, so this ends
        changed = {k: False for k, s in state.items() if s["active"]}
        for cls in range(1, max_classes + 1):
            live = {k: s for k, s in state.items() if s["active"] and s["classes"] >= cls}
            if not live:
                continue
            # The searched class travels as a column, so every step runs the same compiled code.
            weights = spark.createDataFrame(
                [(*k, s["w"], cls) for k, s in live.items()],
                "model string, target string, fold int, w array<double>, _cls int",
            )
            c = F.col("_cls")
            scored = rows.join(F.broadcast(weights), keys).select(*keys, "label", "_cls", *_rival_columns(c, "w"))
            kind = F.when(F.col("label") == c, "own").when(F.col("label") == F.col("rj"), "rival").otherwise("other")
            hist = scored.groupBy(*keys, _first_winning_index(c).alias("k0"), kind.alias("kind")).agg(
                F.count(F.lit(1)).alias("n")).collect()
            per_group: dict = {}
            for r in hist:
                per_group.setdefault(tuple(r[x] for x in keys), []).append((r["k0"], r["kind"], r["n"]))
            counts = [(k, _correct_by_candidate(h)) for k, h in per_group.items()]
            for k, scores in counts:
                s = state[k]
                best = max(scores)
                if best > s["correct"]:
                    s["w"][cls - 1] = WEIGHT_GRID[scores.index(best)]
                    s["correct"] = best
                    changed[k] = True
        for k in changed:
            state[k]["rounds"] += 1
            if not changed[k]:
                state[k]["active"] = False
    rows.unpersist()
    return spark.createDataFrame(
        [(*k, s["w"], s["before"] / s["n"], s["correct"] / s["n"], s["rounds"]) for k, s in state.items()],
        "model string, target string, fold int, weights array<double>, accuracy_before double, "
        "accuracy_after double, rounds int",
    )


def apply_class_weights(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Every score multiplied by its fold's class weights (ones where none were tuned), not renormalised."""
    w = weights.select("model", "target", "fold", F.col("weights").alias("_w"))
    joined = scores.join(F.broadcast(w), ["model", "target", "fold"], "left")
    ones = F.array_repeat(F.lit(1.0), F.size("prob"))
    weighted = F.zip_with(as_double_array("prob"), F.coalesce("_w", ones), lambda p, x: p * x)
    return joined.select(
        "user_id", "model", "target", "fold", "split", weighted.alias("weighted")
    ).withColumn("predicted", argmax_1based("weighted"))


def elementwise_sum(arrays: Column) -> Column:
    """Element-wise sum of a (small) array of equally long arrays."""
    return F.aggregate(
        F.slice(arrays, F.lit(2), F.size(arrays)), F.element_at(arrays, 1),
        lambda acc, a: F.zip_with(acc, a, lambda x, y: x + y),
    )


def average_folds(test_scores: DataFrame, k: int = 5, divide_by_present: bool = False) -> DataFrame:
    """Per (user, model, target): sum of prob / k over the folds present (or their mean)."""
    grouped = test_scores.groupBy("user_id", "model", "target").agg(
        F.collect_list(as_double_array("prob")).alias("_ps"), F.count(F.lit(1)).cast("int").alias("folds")
    )
    total = elementwise_sum(F.col("_ps"))
    denom = F.col("folds") if divide_by_present else F.lit(float(k))
    return grouped.select("user_id", "model", "target", F.transform(total, lambda x: x / denom).alias("prob"), "folds")


def blend(averaged: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Weighted element-wise sum over models per (user, target); users lacking a model are left out."""
    w = averaged.sparkSession.createDataFrame(list(weights.items()), "model string, _w double")
    scaled = averaged.join(F.broadcast(w), "model").select(
        "user_id", "target", "model", F.transform("prob", lambda x: x * F.col("_w")).alias("p")
    )
    grouped = scaled.groupBy("user_id", "target").agg(
        F.collect_list("p").alias("_ps"), F.count_distinct("model").alias("_m")
    ).filter(F.col("_m") == len(weights))
    return grouped.select("user_id", "target", elementwise_sum(F.col("_ps")).alias("prob")).withColumn(
        "predicted", argmax_1based("prob")
    )


def weight_grid(models: int, steps: int = 10) -> list[list[float]]:
    """All sets of ``models`` weights that are multiples of 1/steps and sum to 1, the most even first."""
    shares = [c for c in product(range(steps + 1), repeat=models - 1) if sum(c) <= steps]
    whole = [[*c, steps - sum(c)] for c in shares]
    return [[n / steps for n in c] for c in sorted(whole, key=lambda c: (sum(n * n for n in c), c))]


def _times(weight: Column):
    return lambda p: p * weight


def blend_weight_search(valid: DataFrame, models: list[str], steps: int = 10) -> list[dict]:
    """Per target: the blend weights with the highest accuracy on rows that all ``models`` scored.

    Every set of weights on the grid is tried on every row in one pass; only the counts
    of right predictions reach the driver. A target without such rows has no entry.
    """
    grid = weight_grid(len(models), steps)
    keys, probs = ["target", "user_id", "fold", "label"], [f"prob_{i}" for i in range(len(models))]
    scored = valid.groupBy(*keys).pivot("model", models).agg(F.min("prob")).toDF(*keys, *probs).dropna(subset=probs)
    tried = F.posexplode(F.lit(grid).cast("array<array<double>>")).alias("no", "w")
    terms = [F.transform(c, _times(F.get("w", F.lit(i)))) for i, c in enumerate(probs)]
    right = argmax_1based(elementwise_sum(F.array(*terms))) == F.col("label")
    counts = (
        scored.select("target", "label", *probs, tried)
        .groupBy("target", "no").agg(F.count_if(right).alias("correct"), F.count(F.lit(1)).alias("rows")).collect()
    )
    found = []
    for target in sorted({c.target for c in counts}):
        own = {c.no: c for c in counts if c.target == target}
        best = min(own.values(), key=lambda c: (-c.correct, c.no))
        for i, model in enumerate(models):
            alone = own[grid.index([float(j == i) for j in range(len(models))])]
            found.append({"target": target, "model": model, "weight": grid[best.no][i], "rows": best.rows,
                          "model_accuracy": alone.correct / best.rows, "blend_accuracy": best.correct / best.rows})
    return found


def predict_labels(averaged: DataFrame, keys=("user_id",)) -> DataFrame:
    """Per user: argmax age band and gender (1-based, lower wins ties); -1 for a missing target."""
    per = averaged.withColumn("_pred", argmax_1based("prob"))
    return per.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("target") == "age", F.col("_pred"))), F.lit(-1)).cast("int").alias("predicted_age"),
        F.coalesce(F.max(F.when(F.col("target") == "gender", F.col("_pred"))), F.lit(-1)).cast("int").alias("predicted_gender"),
    )
