"""Association between columns of mixed type.

Many column pairs are scored in one job: the input is unpivoted into
``(pair, x, y)`` rows, contingency counts or per-category moments are grouped
by pair, and each statistic is a closed form over those small tables.  No
per-pair loop runs on the driver, and the number of jobs does not grow with
the number of pairs.

Statistics (natural logarithms):

* conditional entropy ``H(x|y) = sum p_xy ln(p_y / p_xy)``;
* Theil's U ``(H(x) - H(x|y)) / H(x)``, 1 when x is constant;
* bias-corrected Cramer's V with Yates' continuity correction on 2x2 tables;
* correlation ratio ``sqrt(between-group SS / total SS)``, 0 when the numerator is 0;
* Pearson's r from population moments, null when a column is constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _pairs_long(df: DataFrame, pairs, x_name="x", y_name="y", x_type="string", y_type="string") -> DataFrame:
    """Rows (pid, x, y) for every input row and requested pair, with values of the given types."""
    structs = [
        F.struct(F.lit(i).alias("pid"), F.col(a).cast(x_type).alias(x_name), F.col(b).cast(y_type).alias(y_name))
        for i, (a, b) in enumerate(pairs)
    ]
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _category_type(df: DataFrame, columns) -> str:
    """One type that tells apart the values of all ``columns``: whole numbers if they are, else text."""
    return "bigint" if all(isinstance(df.schema[c].dataType, T.IntegralType) for c in columns) else "string"


def _pair_names(df: DataFrame, pairs, left: str, right: str) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], f"pid int, {left} string, {right} string")


def contingency(df: DataFrame, pairs) -> DataFrame:
    """Observed cells (pid, x, y, c) with row (cx), column (cy) and pair (n) totals."""
    kind = _category_type(df, {c for pair in pairs for c in pair})
    cells = _pairs_long(df, pairs, x_type=kind, y_type=kind).groupBy("pid", "x", "y").agg(F.count(F.lit(1)).alias("c"))
    totals = cells.groupBy("pid").agg(F.sum("c").alias("n"))
    return (
        cells.withColumn("cx", F.sum("c").over(Window.partitionBy("pid", "x")))
        .withColumn("cy", F.sum("c").over(Window.partitionBy("pid", "y")))
        .join(totals, "pid")
    )


def _entropies(df: DataFrame, pairs) -> DataFrame:
    t = contingency(df, pairs)
    cond = t.groupBy("pid").agg(
        F.sum(F.col("c") / F.col("n") * F.log(F.col("cy") / F.col("c"))).alias("h_x_given_y")
    )
    marg = (
        t.select("pid", "x", "cx", "n").distinct()
        .groupBy("pid")
        .agg(F.sum(-F.col("cx") / F.col("n") * F.log(F.col("cx") / F.col("n"))).alias("h_x"))
    )
    return cond.join(marg, "pid")


def conditional_entropy(df: DataFrame, pairs) -> DataFrame:
    """H(x given y) in nats for each (x_column, y_column) pair."""
    h = _entropies(df, pairs)
    return _pair_names(df, pairs, "x_column", "y_column").join(h, "pid", "left").select(
        "x_column", "y_column", F.col("h_x_given_y").alias("entropy")
    )


def theils_u(df: DataFrame, pairs) -> DataFrame:
    """Theil's uncertainty coefficient U(x given y) for each ordered pair."""
    h = _entropies(df, pairs).withColumn(
        "u",
        # Clamped, as rounding may leave [0, 1] by a hair.
        F.when(F.col("h_x") == 0, F.lit(1.0)).otherwise(
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("h_x") - F.col("h_x_given_y")) / F.col("h_x")))
        ),
    )
    return _pair_names(df, pairs, "x_column", "y_column").join(h, "pid", "left").select(
        "x_column", "y_column", "u"
    )


def cramers_v(df: DataFrame, pairs) -> DataFrame:
    """Pearson's chi-square (Yates-corrected on 2x2 tables) and bias-corrected Cramer's V.

    Empty cells need not be materialised: ``sum (O-E)^2/E = n (sum O^2/(r c) - 1)``
    over observed cells, and in a 2x2 table every cell has the same ``|O - E|``,
    so ``chi2 = max(|O-E| - 0.5, 0)^2 * n^3 / (r1 r2 c1 c2)`` from any observed cell.
    """
    t = contingency(df, pairs).withColumn("e", F.col("cx") * F.col("cy") / F.col("n"))
    per_pair = t.groupBy("pid").agg(
        F.first("n").alias("n"),
        F.count_distinct("x").alias("r"),
        F.count_distinct("y").alias("k"),
        F.sum(F.col("c") * F.col("c") / (F.col("cx") * F.col("cy"))).alias("s"),
        F.max(F.abs(F.col("c") - F.col("e"))).alias("dev"),
    )
    row_prod = t.select("pid", "x", "cx").distinct().groupBy("pid").agg(F.product("cx").alias("rp"))
    col_prod = t.select("pid", "y", "cy").distinct().groupBy("pid").agg(F.product("cy").alias("cp"))
    p = per_pair.join(row_prod, "pid").join(col_prod, "pid")
    n = F.col("n").cast("double")
    yates = F.pow(F.greatest(F.col("dev") - 0.5, F.lit(0.0)), 2) * F.pow(n, 3) / (F.col("rp") * F.col("cp"))
    chi2 = F.when((F.col("r") == 2) & (F.col("k") == 2), yates).otherwise(n * (F.col("s") - 1.0))
    p = p.withColumn("chi2", chi2)
    phi2 = F.greatest(
        F.lit(0.0), F.col("chi2") / n - (F.col("k") - 1) * (F.col("r") - 1) / (n - 1.0)
    )
    rc = F.col("r") - F.pow(F.col("r") - 1, 2) / (n - 1.0)
    kc = F.col("k") - F.pow(F.col("k") - 1, 2) / (n - 1.0)
    denom = F.least(kc - 1.0, rc - 1.0)
    v = F.when((F.col("r") <= 1) | (F.col("k") <= 1) | (denom <= 0), F.lit(None)).otherwise(
        F.sqrt(phi2 / denom)
    )
    p = p.withColumn("v", v.cast("double"))
    return _pair_names(df, pairs, "x_column", "y_column").join(p, "pid", "left").select(
        "x_column", "y_column", F.col("chi2").cast("double").alias("chi2"), "v"
    )


def _eta(df: DataFrame, pairs) -> DataFrame:
    long = _pairs_long(df, pairs, "cat", "m", _category_type(df, {c for c, _ in pairs}), "double")
    groups = long.groupBy("pid", "cat").agg(
        F.count(F.lit(1)).alias("nc"), F.avg("m").alias("mc"), F.var_pop("m").alias("vc"),
        F.min("m").alias("low"), F.max("m").alias("high"),
    )
    grand = groups.groupBy("pid").agg((F.sum(F.col("nc") * F.col("mc")) / F.sum("nc")).alias("mu"),
        (F.min("low") == F.max("high")).alias("constant"),
    )
    g = groups.join(grand, "pid")
    ss = g.groupBy("pid", "constant").agg(
        F.sum(F.col("nc") * F.pow(F.col("mc") - F.col("mu"), 2)).alias("between"),
        F.sum(F.col("nc") * F.col("vc")).alias("within"),
    )
    return ss.withColumn(
        "eta",
        F.when(F.col("constant") | (F.col("between") == 0), F.lit(0.0)).otherwise(
            F.sqrt(F.col("between") / (F.col("between") + F.col("within")))
        ),
    )


def correlation_ratio(df: DataFrame, pairs) -> DataFrame:
    """Correlation ratio eta for (category_column, measure_column) pairs."""
    e = _eta(df, pairs)
    return _pair_names(df, pairs, "category_column", "measure_column").join(e, "pid", "left").select(
        "category_column", "measure_column", "eta"
    )


def pearson(df: DataFrame, pairs) -> DataFrame:
    """Pearson's r from population moments, null when either column is constant."""
    long = _pairs_long(df, pairs, x_type="double", y_type="double")
    m = long.groupBy("pid").agg(
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
    )
    # Clamp rounding noise into [-1, 1]; a constant column leaves r null.
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cov") / (F.col("sx") * F.col("sy"))))
    m = m.withColumn("r", F.when((F.col("sx") > 0) & (F.col("sy") > 0), r))
    return _pair_names(df, pairs, "x_column", "y_column").join(m, "pid", "left").select(
        "x_column", "y_column", "r"
    )


def association_matrix(df: DataFrame, columns, nominal=(), use_theil: bool = False) -> DataFrame:
    """Association of every ordered pair of ``columns`` in long form.

    Two nominal columns get Cramer's V (or, with ``use_theil``, U(row given col));
    a nominal and a continuous column the correlation ratio with the nominal as
    category; two continuous columns Pearson's r.  The diagonal is 1 and names the
    statistic of two columns of its role.
    """
    columns = list(columns)
    nominal = set(nominal)
    nn, mixed, cc = [], [], []
    for a in columns:
        for b in columns:
            if a == b:
                continue
            if a in nominal and b in nominal:
                nn.append((a, b))
            elif a in nominal or b in nominal:
                mixed.append((a, b))
            else:
                cc.append((a, b))
    spark = df.sparkSession
    of_nominal = "theils_u" if use_theil else "cramers_v"
    parts = [
        spark.createDataFrame([(c, c, of_nominal if c in nominal else "pearson", 1.0) for c in columns],
                              "row_column string, col_column string, measure string, value double")
    ]
    if nn:
        if use_theil:
            t = theils_u(df, nn).select(
                F.col("x_column").alias("row_column"), F.col("y_column").alias("col_column"),
                F.lit("theils_u").alias("measure"), F.col("u").alias("value"))
        else:
            t = cramers_v(df, nn).select(
                F.col("x_column").alias("row_column"), F.col("y_column").alias("col_column"),
                F.lit("cramers_v").alias("measure"), F.col("v").alias("value"))
        parts.append(t)
    if mixed:
        oriented = [(a, b) if a in nominal else (b, a) for a, b in mixed]
        eta = correlation_ratio(df, sorted(set(oriented)))
        for_rows = spark.createDataFrame(
            [(a, b, a if a in nominal else b, b if a in nominal else a) for a, b in mixed],
            "row_column string, col_column string, category_column string, measure_column string",
        )
        parts.append(
            for_rows.join(eta, ["category_column", "measure_column"], "left").select(
                "row_column", "col_column", F.lit("correlation_ratio").alias("measure"), F.col("eta").alias("value"))
        )
    if cc:
        half = sorted({tuple(sorted(p)) for p in cc})
        r = pearson(df, half)
        both = r.unionByName(r.select(F.col("y_column").alias("x_column"), F.col("x_column").alias("y_column"), "r"))
        parts.append(both.select(
            F.col("x_column").alias("row_column"), F.col("y_column").alias("col_column"),
            F.lit("pearson").alias("measure"), F.col("r").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_relevance(df: DataFrame, features, label: str = "y", nominal=()) -> DataFrame:
    """Score each feature against ``label``: U(feature given label) if nominal, else eta."""
    nominal = set(nominal)
    nom = [f for f in features if f in nominal]
    con = [f for f in features if f not in nominal]
    parts = []
    if con:
        parts.append(correlation_ratio(df, [(label, f) for f in con]).select(
            F.col("measure_column").alias("feature"), F.lit("correlation_ratio").alias("measure"),
            F.col("eta").alias("score")))
    if nom:
        parts.append(theils_u(df, [(f, label) for f in nom]).select(
            F.col("x_column").alias("feature"), F.lit("theils_u").alias("measure"), F.col("u").alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
