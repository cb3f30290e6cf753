"""Profiling: null reports, summaries, cardinalities, histograms and label shares.

Every report is a fixed number of aggregates whatever the column count: the
per-column statistics are computed side by side in one pass, then turned into
one row per column with ``explode``.  Exact quantiles use ``percentile``, whose
buffer holds one counter per distinct value, which stays small for the counts
and day numbers profiled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.columns import NULL_SENTINEL

INTEGER_TYPES = {
    "ByteType": (-128, 127),
    "ShortType": (-32768, 32767),
    "IntegerType": (-(2**31), 2**31 - 1),
    "LongType": (-(2**63), 2**63 - 1),
}
LARGEST_FLOAT = (2 - 2**-23) * 2.0**127


def _rows_of(structs) -> DataFrame:
    return F.explode(F.array(*structs)).alias("r")


def missing_report(
    df: DataFrame,
    table_name: str,
    threshold: float = 30.0,
    sentinel_cols=(),
    sentinel: str = NULL_SENTINEL,
) -> DataFrame:
    """Null count and share per column, flagged at ``threshold`` percent, in one pass.

    For ``sentinel_cols`` the count and share of values equal to ``sentinel``
    are reported too.  Shares are rounded half-even to two places.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        if c in sentinel_cols:
            aggs.append(F.count_if(F.col(c) == F.lit(sentinel)).alias(f"_s_{c}"))
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n_{c}").alias("null_count"),
            (F.col(f"_s_{c}") if c in sentinel_cols else F.lit(None).cast("long")).alias("sentinel_count"),
        )
        for c in df.columns
    ]
    rows = one.select("_rows", _rows_of(structs)).select(
        F.lit(table_name).alias("table_name"), "r.column_name", F.col("_rows").alias("rows"),
        "r.null_count", "r.sentinel_count",
    )

    def pct(c):
        return F.bround(F.try_divide(100.0 * F.col(c), F.col("rows")), 2)

    return rows.select(
        "table_name", "column_name", "rows", "null_count",
        pct("null_count").alias("null_pct"),
        (pct("null_count") >= threshold).alias("flagged"),
        "sentinel_count",
        pct("sentinel_count").alias("sentinel_pct"),
    )


def describe(df: DataFrame, cols, name_col: str = "series") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias(name_col),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.element_at(f"{c}__q", 1).alias("q25"),
            F.element_at(f"{c}__q", 2).alias("q50"),
            F.element_at(f"{c}__q", 3).alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return one.select(_rows_of(structs)).select("r.*")


def cardinality_audit(df: DataFrame, table_name: str, cols, expected: dict | None = None) -> DataFrame:
    """Rows and non-null distinct counts of ``cols``, compared with expected figures."""
    expected = expected or {}
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_distinct(c).alias(f"_d_{c}") for c in cols])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_d_{c}").alias("distinct_values"),
            F.lit(expected.get(c)).cast("long").alias("expected"),
        )
        for c in cols
    ]
    return one.select("_rows", _rows_of(structs)).select(
        F.lit(table_name).alias("table_name"),
        "r.column_name",
        F.col("_rows").alias("rows"),
        "r.distinct_values",
        "r.expected",
        (F.col("r.distinct_values") == F.col("r.expected")).alias("matches"),
    )


def low_variance_columns(long: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per feature of a long (feature, value) table: sample deviation and whether
    its half-even rounding to two places is at most ``threshold``."""
    return long.groupBy("feature").agg(F.stddev_samp("value").alias("std")).select(
        "feature", "std", F.coalesce(F.bround("std", 2) <= threshold, F.lit(False)).alias("listed")
    )


def low_cardinality_columns(long: DataFrame, threshold: int = 3) -> DataFrame:
    """Per feature: distinct non-null values plus one when any value is null."""
    counted = long.groupBy("feature").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("long"))).alias("distinct_values")
    )
    return counted.withColumn("listed", F.col("distinct_values") <= threshold)


def equal_width_histogram(values: DataFrame, col: str, group: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the overall min and max of ``col``, per ``group``.

    Bin i holds [lo_i, hi_i), the last also the maximum.  Bin membership uses
    exact integer arithmetic on integral values: ``bins * (x - min) div (max - min)``.
    Every group gets all bins, empty ones with 0.
    """
    lo, hi = values.agg(F.min(col), F.max(col)).first()
    span = (hi - lo) if lo is not None else 0
    x = F.col(col)
    if span and span > 0:
        # bins * (x - lo) and span are integers, so the quotient's floor is exact.
        idx = F.least(F.floor(F.lit(bins) * (x - F.lit(lo)) / F.lit(span)), F.lit(bins - 1)) + 1
    else:
        idx = F.lit(1)
    counts = values.groupBy(group, idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    totals = values.groupBy(group).agg(F.count(F.lit(1)).alias("_total"))
    width = (span / bins) if span else 0.0
    grid = totals.select(group, "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left").select(
        group,
        F.col("bin").cast("int").alias("bin"),
        (F.lit(float(lo or 0)) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lo"),
        (F.lit(float(lo or 0)) + F.col("bin") * F.lit(width)).cast("double").alias("hi"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        (F.coalesce("users", F.lit(0)) / F.col("_total")).alias("share"),
    )
    return out


def box_stats(values: DataFrame, col: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    q = values.agg(F.percentile(F.col(col).cast("double"), [0.25, 0.5, 0.75]).alias("q")).first()["q"]
    # Without values all figures are null and there are no outliers.
    q1, med, q3 = (F.lit(x).cast("double") for x in q or [None] * 3)
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    x = F.col(col).cast("double")
    return values.agg(
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        F.min(F.when(x >= lo_fence, x)).alias("low_whisker"),
        F.max(F.when(x <= hi_fence, x)).alias("high_whisker"),
        F.count_if((x < lo_fence) | (x > hi_fence)).alias("outliers"),
    )


def tail_share(values: DataFrame, col: str, cutoff: int = 52) -> DataFrame:
    """Users, users with ``col`` at least ``cutoff``, and their share."""
    return values.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col(col) >= cutoff).alias("heavy_users"),
        F.try_divide(F.count_if(F.col(col) >= cutoff), F.count(F.lit(1))).alias("share"),
    )


def label_distribution(rows: DataFrame, labels=("age", "gender", "y")) -> DataFrame:
    """Count and share of rows per class of each label column."""
    long = rows.select(
        _rows_of([F.struct(F.lit(l).alias("label"), F.col(l).cast("int").alias("class")) for l in labels])
    ).select("r.label", "r.class")
    counts = long.groupBy("label", "class").agg(F.count(F.lit(1)).alias("click_rows"))
    # At most a few dozen (label, class) rows reach this window.
    return counts.withColumn(
        "share", F.col("click_rows") / F.sum("click_rows").over(Window.partitionBy("label"))
    )


def mean_by_label(rows: DataFrame, col: str, labels=("age", "gender")) -> DataFrame:
    """Rows and mean of ``col`` (non-null values only) per class of each label."""
    long = rows.filter(F.col(col).isNotNull()).select(
        col, _rows_of([F.struct(F.lit(l).alias("label"), F.col(l).cast("int").alias("class")) for l in labels])
    ).select(col, "r.label", "r.class")
    return long.groupBy("label", "class").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(col).alias(f"mean_{col}")
    )


def narrow_types(df: DataFrame, table_name: str) -> DataFrame:
    """Per integer column: observed range and the narrowest integer type strictly containing it."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    declared = {f.name: type(f.dataType).__name__ for f in df.schema.fields}
    one = df.agg(*[F.min(c).cast("long").alias(f"_lo_{c}") for c in cols],
                 *[F.max(c).cast("long").alias(f"_hi_{c}") for c in cols])
    structs = []
    for c in cols:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        choice = F.lit(None).cast("string")
        for name in reversed(list(INTEGER_TYPES)):
            tmin, tmax = INTEGER_TYPES[name]
            choice = F.when((lo > F.lit(tmin)) & (hi < F.lit(tmax)), F.lit(name)).otherwise(choice)
        choice = F.when(lo.isNull(), F.lit(declared[c])).otherwise(F.coalesce(choice, F.lit("LongType")))
        structs.append(F.struct(F.lit(c).alias("column_name"), lo.alias("min_value"), hi.alias("max_value"),
                                choice.alias("narrow_type")))
    return one.select(_rows_of(structs)).select(F.lit(table_name).alias("table_name"), "r.*")


def compact_types(df: DataFrame, fixed: dict[str, str], kept=()) -> list[dict]:
    """Per column: ``declared`` and the narrowest ``stored`` type for its values, and its ``nulls``.

    ``fixed`` names the type of some columns, used where all values fit it; ``kept``
    columns keep their declared type, as do columns without values. Other integers get
    the first integer type whose limits lie outside their range; doubles become floats
    where their range allows. One aggregate finds all ranges.
    """
    types = {f.name: type(f.dataType).__name__ for f in df.schema}
    numbers = [c for c, t in types.items() if t in INTEGER_TYPES or t == "DoubleType"]
    found = df.agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in types],
        *[f(c).alias(f"{name}_{c}") for c in numbers for name, f in (("lo", F.min), ("hi", F.max))],
    ).first()

    def stored(c: str) -> str:
        if c in kept or c not in numbers or not found[f"n_{c}"]:
            return types[c]
        lo, hi = found[f"lo_{c}"], found[f"hi_{c}"]
        if c in fixed:
            least, most = INTEGER_TYPES[fixed[c]]
            return fixed[c] if least <= lo and hi <= most else types[c]
        if types[c] == "DoubleType":
            return "FloatType" if -LARGEST_FLOAT < lo and hi < LARGEST_FLOAT else "DoubleType"
        return next((t for t, (least, most) in INTEGER_TYPES.items() if least < lo and hi < most), "LongType")

    return [
        {"column_name": c, "declared_type": types[c], "stored_type": stored(c), "nulls": found["rows"] - found[f"n_{c}"]}
        for c in types
    ]


def with_types(df: DataFrame, types: list[dict]) -> DataFrame:
    """``df`` cast to the stored types that :func:`compact_types` found."""
    return df.select(*[
        F.col(t["column_name"]).cast(getattr(T, t["stored_type"])()).alias(t["column_name"])
        if t["stored_type"] != t["declared_type"] else F.col(t["column_name"])
        for t in types
    ])
