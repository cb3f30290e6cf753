"""Top-k lists, exact global row order, stratified folds and training batches.

A window ordered over a whole group runs in one task, which does not scale
when one group (one class, the tokens seen once, one epoch) holds a large
share of the rows.  :func:`ordered_index` numbers rows exactly without that:
rows are cut into ordered buckets, bucket sizes are counted (a small table),
their running totals give each bucket's offset, and rows are numbered inside
their bucket only.  Hash-ordered permutations use the top bits of the hash as
the bucket, so buckets are balanced by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import hash_bits

HASH_BUCKETS = 1024


def ordered_index(
    df: DataFrame,
    group_cols,
    bucket_cols,
    bucket_order,
    within_order,
    name: str = "rank",
) -> DataFrame:
    """Exact 1-based position of each row within ``group_cols``.

    Rows are ordered by ``bucket_order`` (sort expressions over ``bucket_cols``)
    and then by ``within_order``; every row of an earlier bucket must come
    before every row of a later one.
    """
    group_cols, bucket_cols = list(group_cols), list(bucket_cols)
    counts = df.groupBy(*group_cols, *bucket_cols).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    running = Window.partitionBy(*group_cols).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0))).drop("_bucket_rows")
    # One offset row per bucket: adaptive execution broadcasts it when it is small.
    keyed = df.join(offsets, group_cols + bucket_cols, "inner")
    inside = Window.partitionBy(*group_cols, *bucket_cols).orderBy(*within_order)
    return keyed.withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("long")).drop("_offset")


def hash_order_index(df: DataFrame, group_cols, hash_col: str, tie_col: str, name: str = "rank",
                     buckets: int = HASH_BUCKETS) -> DataFrame:
    """Position of each row within its group in the order of a 32-bit hash (ties by ``tie_col``)."""
    shift = max(0, 32 - (buckets - 1).bit_length())
    bucketed = df.withColumn("_hb", F.shiftright(F.col(hash_col), shift))
    out = ordered_index(bucketed, group_cols, ["_hb"], [F.col("_hb")], [F.col(hash_col), F.col(tie_col)], name)
    return out.drop("_hb")


def top_items_per_group(rows: DataFrame, label: str, item: str, k: int = 10, key: str = "user_id") -> DataFrame:
    """The ``k`` items with most distinct ``key`` values per class; ties to the smaller item.

    Null items are excluded.  The filter on ``row_number`` lets Spark keep only
    the running top k per class in each task before the final shuffle.
    """
    users = (
        rows.filter(F.col(item).isNotNull() & F.col(label).isNotNull())
        .select(F.col(label).cast("int").alias("class"), F.col(item).cast("long").alias("item"), key)
        .distinct()
        .groupBy("class", "item")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    w = Window.partitionBy("class").orderBy(F.col("users").desc(), F.col("item").asc())
    return users.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "class", "rank", "item", "users"
    )


def distinctive_items(rows: DataFrame, label: str, item: str, k: int = 10, threshold: int = 10,
                      key: str = "user_id") -> DataFrame:
    """Items in any class's top-k list, with the number of lists holding them and
    ``kept`` when that number is strictly below ``threshold``."""
    tops = top_items_per_group(rows, label, item, k, key)
    return tops.groupBy("item").agg(F.count(F.lit(1)).cast("int").alias("classes_in_top")).withColumn(
        "kept", F.col("classes_in_top") < threshold
    )


def stratified_folds(users: DataFrame, label: str = "y", k: int = 5, seed: int = 42, key: str = "user_id",
                     offsets: DataFrame | None = None) -> DataFrame:
    """Assign ``k`` folds so that fold sizes within each class differ by at most one.

    Users of a class are put in a pseudo-random order by a hash of (seed, key)
    and dealt round-robin.  ``offsets`` (class, start) continues the deal for
    users added to an existing assignment of ``start`` users of that class.
    """
    hashed = users.withColumn("_h", hash_bits(F.lit(seed), F.col(key)))
    ranked = hash_order_index(hashed, [label], "_h", key, "_rank")
    start = F.lit(0)
    if offsets is not None:
        ranked = ranked.join(F.broadcast(offsets), label, "left")
        start = F.coalesce(F.col("start"), F.lit(0))
    return ranked.withColumn("fold", ((start + F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank", "start")


def epoch_batches(users: DataFrame, epochs: int, size: int = 256, seed: int = 42, drop_last: bool = True,
                  key: str = "user_id") -> DataFrame:
    """Per epoch, a fresh hash permutation of the users cut into batches of ``size``."""
    n = users.count()
    per_epoch = users.select(key, F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    hashed = per_epoch.withColumn("_h", hash_bits(F.lit(seed), F.col("epoch"), F.col(key)))
    ranked = hash_order_index(hashed, ["epoch"], "_h", key, "_rank")
    keep = n - (n % size) if drop_last else n
    return ranked.filter(F.col("_rank") <= keep).select(
        F.col("epoch").cast("int").alias("epoch"),
        key,
        ((F.col("_rank") - 1) / size).cast("int").alias("batch"),
    )
