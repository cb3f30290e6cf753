"""Per-user behavioural features.

All features are aggregates keyed by ``user_id``.  The input is hash-partitioned
on ``user_id`` once (see :func:`clicklens.operators.cleaning.merged_clicks`);
every aggregate below groups by ``user_id`` or a superset of it, so the whole
feature table costs one shuffle of the click rows, with partial aggregation on
the map side.

Day-based features (active days, streaks, gaps) work on the sorted set of a
user's distinct days.  That set is bounded by the day span of the log (91
days), so it is built with a partial ``collect_set`` and evaluated with
higher-order array functions instead of a sort of all click rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_DIMS = ["advertiser_id", "product_category", "industry"]
UNIQUE_COLS = ["creative_id", "advertiser_id", "industry", "product_category"]

FEATURE_COLUMNS = (
    [f"{d}_click_times_{s}" for d in STAT_DIMS for s in ("mean", "max", "std", "min")]
    + [
        "len_active_days",
        "longest_consecutive_active_days",
        "active_days_gap_mean",
        "active_days_gap_max",
        "active_days_gap_std",
    ]
    + [f"num_unique_{c}" for c in UNIQUE_COLS]
)

# Features that are counts or category-like codes rather than measurements.
COUNT_FEATURES = ["len_active_days", "longest_consecutive_active_days"] + [
    f"num_unique_{c}" for c in UNIQUE_COLS
]


def _gaps(days: Column) -> Column:
    n = F.size(days)
    return F.when(
        n >= 2,
        F.transform(F.sequence(F.lit(2), n), lambda i: F.element_at(days, i) - F.element_at(days, i - 1)),
    )


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda a, x: a + x) / F.size(arr)


def _std_pop(arr: Column) -> Column:
    m = _mean(arr)
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - m) * (x - m)) / F.size(arr))


def _longest_run(days: Column) -> Column:
    gaps = _gaps(days)
    run = F.aggregate(
        gaps,
        F.struct(F.lit(1).alias("cur"), F.lit(1).alias("best")),
        lambda acc, g: F.when(
            g == 1,
            F.struct(
                (acc["cur"] + 1).alias("cur"),
                F.greatest(acc["best"], acc["cur"] + 1).alias("best"),
            ),
        ).otherwise(F.struct(F.lit(1).alias("cur"), acc["best"].alias("best"))),
    )
    return F.when(F.size(days) >= 2, run["best"]).otherwise(F.size(days))


def day_features(days: Column) -> dict[str, Column]:
    """Features of a sorted array of distinct day numbers."""
    gaps = _gaps(days)
    return {
        "len_active_days": F.size(days).cast("int"),
        "longest_consecutive_active_days": _longest_run(days).cast("int"),
        "active_days_gap_mean": _mean(gaps).cast("double"),
        "active_days_gap_max": F.array_max(gaps).cast("int"),
        "active_days_gap_std": _std_pop(gaps).cast("double"),
    }


def active_day_set(day: str = "time") -> Column:
    return F.array_sort(F.collect_set(day))


def distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` in the group, a null counting as one more value."""
    return (F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).cast("int")


def activity_features(rows: DataFrame, key: str = "user_id", day: str = "time", unique_cols=UNIQUE_COLS) -> DataFrame:
    """Active days, longest streak, gap statistics and distinct counts per key."""
    agg = rows.groupBy(key).agg(
        active_day_set(day).alias("_days"),
        *[distinct_with_null(c).alias(f"num_unique_{c}") for c in unique_cols],
    )
    return agg.select(key, *[v.alias(k) for k, v in day_features(F.col("_days")).items()],
                      *[f"num_unique_{c}" for c in unique_cols])


def click_stats(rows: DataFrame, key: str = "user_id", dims=STAT_DIMS, weight: str = "click_times") -> DataFrame:
    """Sum ``weight`` per (key, value of each dim), then mean/max/std(pop)/min of the sums.

    Null values form no group; a group whose weights are all null is skipped.
    """
    long = rows.select(
        key,
        weight,
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).cast("long").alias("value")) for d in dims])
        ).alias("kv"),
    ).select(key, weight, "kv.dim", "kv.value")
    sums = (
        long.filter(F.col("value").isNotNull())
        .groupBy(key, "dim", "value")
        .agg(F.sum(weight).alias("s"))
        .filter(F.col("s").isNotNull())
    )
    aggs = []
    for d in dims:
        s = F.when(F.col("dim") == d, F.col("s"))
        aggs += [
            F.avg(s).alias(f"{d}_click_times_mean"),
            F.max(s).alias(f"{d}_click_times_max"),
            F.stddev_pop(s).alias(f"{d}_click_times_std"),
            F.min(s).alias(f"{d}_click_times_min"),
        ]
    return sums.groupBy(key).agg(*aggs)


def user_features(rows: DataFrame, key: str = "user_id", day: str = "time", weight: str = "click_times") -> DataFrame:
    """The user feature table from merged click rows enriched with ad attributes.

    Each row is unpivoted into (dimension, value) pairs: the three statistic
    dimensions, the other distinct-count columns and the day.  One aggregate
    keyed by (user, dimension, value) gives the click sums per value, the
    distinct values (a null value is a group of its own, so it counts once) and
    the active days; a second aggregate keyed by user turns them into the
    features.  The whole table is one chain of aggregates over the click rows,
    with no self-join, so the rows are scanned and shuffled once.
    """
    dims = list(dict.fromkeys([*STAT_DIMS, *UNIQUE_COLS]))
    pairs = [F.struct(F.lit(d).alias("dim"), F.col(d).cast("long").alias("value")) for d in dims]
    pairs.append(F.struct(F.lit("_day").alias("dim"), F.col(day).cast("long").alias("value")))
    groups = (
        rows.filter(F.col(key).isNotNull())
        .select(key, F.col(weight).cast("long").alias("_w"), F.explode(F.array(*pairs)).alias("kv"))
        .groupBy(key, "kv.dim", "kv.value")
        .agg(F.sum("_w").alias("s"))
    )
    aggs = []
    for d in STAT_DIMS:
        s = F.when((F.col("dim") == d) & F.col("value").isNotNull(), F.col("s"))
        aggs += [
            F.avg(s).alias(f"{d}_click_times_mean"),
            F.max(s).alias(f"{d}_click_times_max"),
            F.stddev_pop(s).alias(f"{d}_click_times_std"),
            F.min(s).alias(f"{d}_click_times_min"),
        ]
    aggs += [F.count_if(F.col("dim") == c).cast("int").alias(f"num_unique_{c}") for c in UNIQUE_COLS]
    aggs.append(F.array_sort(F.collect_list(F.when(F.col("dim") == "_day", F.col("value").cast("int")))).alias("_days"))
    out = groups.groupBy(key).agg(*aggs)
    days = day_features(F.col("_days"))
    return out.select(key, *[days[c].alias(c) if c in days else F.col(c) for c in FEATURE_COLUMNS])


def features_long(features: DataFrame, key: str = "user_id", cols=None) -> DataFrame:
    """Feature table in long form (key, feature, value as double)."""
    cols = list(cols or [c for c in features.columns if c != key])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return features.select(key, F.explode(pairs).alias("kv")).select(key, "kv.feature", "kv.value")


def item_flags(rows: DataFrame, items: dict[str, list[int]], key: str = "user_id") -> DataFrame:
    """Per (key, column_name, item): 1 when the key ever clicked the item, else 0.

    ``items`` maps an item column of ``rows`` to its flagged items; the lists are
    bounded (at most classes x k items per column).  One aggregate per key
    collects the flagged items it clicked; every key then gets a row per item.
    """
    sets = rows.groupBy(key).agg(
        *[F.collect_set(F.when(F.col(c).isin(*ids), F.col(c).cast("long"))).alias(f"_set_{c}")
          for c, ids in items.items()]
    )
    # Typed, as the lists may all be empty; then there are no rows.
    grid = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).cast("long").alias("item"))
                     for c, ids in items.items() for i in ids]).cast("array<struct<column_name: string, item: bigint>>")
    out = sets.select(key, *[f"_set_{c}" for c in items], F.explode(grid).alias("kv"))
    flag = F.lit(False)
    for c in items:
        flag = F.when(F.col("kv.column_name") == c, F.array_contains(F.col(f"_set_{c}"), F.col("kv.item"))).otherwise(flag)
    return out.select(key, F.col("kv.column_name").alias("column_name"), F.col("kv.item").alias("item"),
                      flag.cast("int").alias("flag"))


def item_flag_columns(rows: DataFrame, items: dict[str, list[int]], key: str = "user_id") -> DataFrame:
    """Wide form of :func:`item_flags`: one 0/1 column ``<column>_<item>`` per flagged item.

    One aggregate per key; the item lists are bounded (classes x k per column),
    so the number of output columns does not grow with the data.
    """
    flags = [
        F.max((F.col(c).cast("long") == F.lit(i)).cast("int")).alias(f"{c}_{i}")
        for c, ids in items.items()
        for i in ids
    ]
    if not flags:
        return rows.select(key).distinct()
    out = rows.groupBy(key).agg(*flags)
    return out.fillna(0, subset=[f"{c}_{i}" for c, ids in items.items() for i in ids])
