"""Per-user click sequences: ordering, truncation, vocabularies, padding, masks and sampling.

A user's clicks are ordered by (time, creative_id, click_times with nulls
first); after deduplication no two rows of a user tie on that key.  Sequences
are built by collecting one array of structs per user and sorting it, so all
fields stay aligned position by position.  When only the last (or first) n
rows are needed they are cut with a ``row_number() <= n`` filter first, which
Spark evaluates as a per-task top-n before the shuffle.

Random draws use :func:`clicklens.functions.columns.hash_uniform` over
(seed, user, epoch, position), so they repeat exactly whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.columns import click_bucket, hash_bits, hash_uniform, token_text
from clicklens.functions.joins import dimension
from clicklens.operators.ranking import ordered_index

MASK_PAD = -10000
UNKNOWN = "<UNK>"
PADDING = "<PAD>"
TOKEN_FIELDS = ["creative_id", "ad_id", "product_id", "product_category", "advertiser_id", "industry",
                "click_times", "time"]
CLICK_FIELDS = ["click_times", "time"]  # differ from click to click; the others follow from the creative
LONG_MIN = -(2**63)


def order_key() -> Column:
    """The click order (time, creative_id, click_times with nulls first) as one sortable struct."""
    return F.struct(
        F.col("time").alias("t"),
        F.col("creative_id").alias("c"),
        F.coalesce(F.col("click_times").cast("long"), F.lit(LONG_MIN)).alias("k"),
    )


def _order(desc: bool):
    if desc:
        return [F.col("time").desc(), F.col("creative_id").desc(), F.col("click_times").desc_nulls_last()]
    return [F.col("time").asc(), F.col("creative_id").asc(), F.col("click_times").asc_nulls_first()]


def keep_rows(rows: DataFrame, n: int, keep: str = "last", key: str = "user_id") -> DataFrame:
    """The last (or first) ``n`` rows of each user in click order."""
    w = Window.partitionBy(key).orderBy(*_order(desc=(keep == "last")))
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def collect_sequences(rows: DataFrame, fields, key: str = "user_id") -> DataFrame:
    """One row per user with an aligned, click-ordered array per field and ``length``."""
    agg = rows.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(order_key().alias("_k"), *[F.col(f) for f in fields]))).alias("_s")
    )
    return agg.select(
        key,
        *[F.transform("_s", _field_getter(f)).alias(f) for f in fields],
        F.size("_s").cast("int").alias("length"),
    )


def _field_getter(name: str):
    """A one-argument lambda for ``transform`` (a two-argument one would receive the index)."""
    return lambda x: x[name]


def pad(arr, n: int, value) -> Column:
    """Right-pad an array to length ``n`` with ``value``."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.concat(arr, F.array_repeat(value, F.lit(n) - F.size(arr)))


def bucket_sequences(rows: DataFrame, n: int = 80, key: str = "user_id") -> DataFrame:
    """Padded sequence of click-count buckets (last ``n`` clicks) and its unpadded length."""
    kept = keep_rows(rows, n, "last", key).withColumn("click_times_buck", click_bucket("click_times"))
    seqs = collect_sequences(kept, ["click_times_buck"], key)
    return seqs.select(key, pad("click_times_buck", n, F.lit(0)).alias("click_times_buck"), "length")


def attention_masks(rows: DataFrame, n: int = 80, pad_value: int = MASK_PAD, key: str = "user_id") -> DataFrame:
    """Click counts as weights padded with ``pad_value``, validity mask and pooling offset."""
    kept = keep_rows(rows, n, "last", key).withColumn("_w", F.coalesce(F.col("click_times"), F.lit(0)).cast("int"))
    seqs = collect_sequences(kept, ["_w"], key)
    mask = pad("_w", n, F.lit(pad_value).cast("int"))
    valid = F.transform("attention_mask", lambda m: F.least(F.greatest(m, F.lit(0)), F.lit(1)))
    return seqs.select(key, mask.alias("attention_mask"), "length").withColumn("valid", valid).withColumn(
        "offset", F.transform("valid", lambda v: ((1 - v) * MASK_PAD).cast("int"))
    ).select(key, "attention_mask", "valid", "offset", "length")


def click_weight() -> Column:
    """click_times as a sampling weight: null, zero and negative count as 0."""
    return F.greatest(F.coalesce(F.col("click_times"), F.lit(0)), F.lit(0)).cast("double")


def _probabilities(weights: Column) -> Column:
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    n = F.size(weights)
    return F.when(total > 0, F.transform(weights, lambda w: w / total)).otherwise(
        F.transform(weights, lambda w: F.lit(1.0) / n)
    )


def padded_probabilities(weights, n: int) -> Column:
    """Weights normalised to sum to 1, or evenly spread when all are 0, padded with 0.0."""
    return pad(_probabilities(F.col(weights)), n, F.lit(0.0))


def click_probabilities(rows: DataFrame, n: int = 80, key: str = "user_id") -> DataFrame:
    """Click counts normalised to sum to 1 over the kept positions, padded with 0.0."""
    kept = keep_rows(rows, n, "last", key).withColumn("_w", click_weight())
    seqs = collect_sequences(kept, ["_w"], key)
    return seqs.select(key, padded_probabilities("_w", n).alias("click_times_prob"), "length")


def _sample_size(length: Column, seed: int, key: str) -> Column:
    """k uniform in [floor(2 len / 3), len - 1]; 0 when len is 1 (or 0)."""
    lo = F.floor(length * 2 / 3).cast("long")
    span = length - lo
    draw = hash_bits(F.lit(seed), F.col(key), F.col("epoch"), F.lit("k"))
    return F.when(length <= 1, F.lit(0)).otherwise(lo + F.pmod(draw, F.greatest(span, F.lit(1)))).cast("int")


def _per_epoch(seqs: DataFrame, epochs: int) -> DataFrame:
    out = seqs.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    return out.withColumn("epoch", F.col("epoch").cast("int"))


def draw_weighted(seqs: DataFrame, seed: int, key: str = "user_id") -> DataFrame:
    """Add ``k`` and ``positions``: k positions drawn without replacement, proportional to the weights ``_w``.

    ``seqs`` has ``epoch`` and ``len``. Efraimidis-Spirakis: each position gets the key -ln(u)/w and the k smallest
    keys are drawn, in key order; positions of zero weight sort after all
    positive ones (by u), so they are drawn only when the positive ones run out.
    """
    ep = seqs.withColumn("k", _sample_size(F.col("len"), seed, key))
    keys = F.transform(
        F.sequence(F.lit(0), F.col("len") - 1),
        lambda i: F.struct(
            (F.element_at("_w", i + 1) <= 0).alias("zero"),
            F.when(F.element_at("_w", i + 1) > 0,
                   -F.log(hash_uniform(F.lit(seed), F.col(key), F.col("epoch"), i)) / F.element_at("_w", i + 1))
            .otherwise(hash_uniform(F.lit(seed), F.col(key), F.col("epoch"), i)).alias("key"),
            i.alias("pos"),
        ),
    )
    drawn = F.transform(F.slice(F.array_sort(keys), 1, F.col("k")), lambda s: s["pos"].cast("int"))
    return ep.withColumn("positions", F.when(F.col("k") > 0, drawn).otherwise(F.array().cast("array<int>")))


def augment_weighted(rows: DataFrame, epochs: int, seed: int, n: int = 80, key: str = "user_id") -> DataFrame:
    """Per (user, epoch): a click-weighted draw from the user's last ``n`` positions, see :func:`draw_weighted`."""
    kept = keep_rows(rows, n, "last", key).withColumn("_w", click_weight())
    seqs = collect_sequences(kept, ["_w", "creative_id"], key)
    ep = draw_weighted(_per_epoch(seqs, epochs).withColumn("len", F.col("length")), seed, key)
    return ep.select(
        key, "epoch", F.col("len").cast("int").alias("len"), "k", "positions",
        F.transform("positions", lambda p: F.element_at("creative_id", p + 1)).alias("creative_id"),
    )


def augment_bootstrap(rows: DataFrame, epochs: int, seed: int, n: int = 150, key: str = "user_id") -> DataFrame:
    """Per (user, epoch): k positions drawn uniformly with replacement, in draw order."""
    kept = keep_rows(rows, n, "last", key)
    seqs = collect_sequences(kept, ["creative_id"], key)
    ep = _per_epoch(seqs, epochs).withColumn("len", F.col("length"))
    ep = ep.withColumn("k", _sample_size(F.col("len"), seed, key))
    draws = F.transform(
        F.sequence(F.lit(0), F.col("k") - 1),
        lambda j: F.pmod(hash_bits(F.lit(seed), F.col(key), F.col("epoch"), F.lit("draw"), j), F.col("len")).cast("int"),
    )
    ep = ep.withColumn("positions", F.when(F.col("k") > 0, draws).otherwise(F.array().cast("array<int>")))
    return ep.select(
        key, "epoch", F.col("len").cast("int").alias("len"), "k", "positions",
        F.transform("positions", lambda p: F.element_at("creative_id", p + 1)).alias("creative_id"),
    )


def token_columns(rows: DataFrame, fields=TOKEN_FIELDS) -> DataFrame:
    """Each field as a token: decimal text, 'un' for null or the sentinel, other text as is."""
    return rows.withColumns({f"tok_{f}": token_text(f) for f in fields})


def build_vocabulary(tokens_long: DataFrame) -> DataFrame:
    """(field, token, idx, freq): idx from 1 by falling frequency, ties by token text.

    The numbering is exact and distributed: tokens are bucketed by (frequency,
    first three characters), which is consistent with the order, so the large
    bucket of rare tokens is split into many small ones.
    """
    freq = tokens_long.groupBy("field", "token").agg(F.count(F.lit(1)).alias("freq"))
    freq = freq.withColumn("_pre", F.substring("token", 1, 3))
    ranked = ordered_index(
        freq, ["field"], ["freq", "_pre"], [F.col("freq").desc(), F.col("_pre").asc()], [F.col("token").asc()], "idx"
    )
    return ranked.select("field", "token", F.col("idx").cast("int").alias("idx"), "freq")


def tokens_long(rows: DataFrame, fields=TOKEN_FIELDS, extra=()) -> DataFrame:
    """One row per (input row, field) with the field's token."""
    structs = [F.struct(F.lit(f).alias("field"), F.col(f"tok_{f}").alias("token")) for f in fields]
    return rows.select(*extra, F.explode(F.array(*structs)).alias("_ft")).select(*extra, "_ft.field", "_ft.token")


def encode_ads(ads: DataFrame, vocab: DataFrame, fields) -> DataFrame:
    """One row per creative with the vocabulary index of each of its fields, from one row of tokens per creative."""
    coded = tokens_long(ads, fields, extra=["creative_id"]).join(vocab.select("field", "token", "idx"), ["field", "token"])
    return coded.groupBy("creative_id").agg(*[F.max(F.when(F.col("field") == f, F.col("idx"))).alias(f"idx_{f}") for f in fields])


def encode_sequences(rows: DataFrame, ads: DataFrame, vocab: DataFrame, fields=TOKEN_FIELDS, n: int = 80,
                     key: str = "user_id") -> DataFrame:
    """Vocabulary indices of the last ``n`` rows of each user, one padded array per field.

    ``ads`` has the tokens of every creative once. They are looked up there, so a kept row moves
    once to meet all its ad's indices and once back to its user, whatever the number of fields.
    """
    w = Window.partitionBy(key).orderBy(*_order(desc=True))
    kept = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    for f in [f for f in fields if f in CLICK_FIELDS]:
        tokens = vocab.where(F.col("field") == f).select(F.col("token").alias(f"tok_{f}"), F.col("idx").alias(f"idx_{f}"))
        kept = kept.join(dimension(tokens, tokens.count()), f"tok_{f}", "left").drop(f"tok_{f}")
    of_ad = [f for f in fields if f not in CLICK_FIELDS]
    if of_ad:
        kept = kept.join(dimension(encode_ads(ads, vocab, of_ad), ads.count()), "creative_id", "left")
    grouped = kept.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_rn", *[f"idx_{f}" for f in fields])), asc=False).alias("_c"))
    cols = [pad(F.transform("_c", _index_getter(f)), n, F.lit(0)).alias(f) for f in fields]
    return grouped.select(key, *cols, F.size("_c").cast("int").alias("length"))


def _index_getter(name: str):
    return lambda x: F.coalesce(x[f"idx_{name}"], F.lit(0))


def encode_documents(rows: DataFrame, vocab_tokens: DataFrame, n: int = 80, pad_to_n: bool = True,
                     key: str = "user_id") -> DataFrame:
    """The first ``n`` creative tokens per user; tokens outside ``vocab_tokens`` become '<UNK>'."""
    kept = keep_rows(rows, n, "first", key).withColumn("token", F.col("creative_id").cast("string"))
    known = vocab_tokens.select("token", F.lit(True).alias("_known"))
    marked = kept.join(known, "token", "left").withColumn(
        "token", F.when(F.col("_known"), F.col("token")).otherwise(F.lit(UNKNOWN))
    )
    seqs = collect_sequences(marked, ["token"], key)
    toks = pad("token", n, F.lit(PADDING)) if pad_to_n else F.col("token")
    return seqs.select(key, toks.alias("tokens"), F.col("length").alias("seq_len"))


def raw_documents(rows: DataFrame, fields, key: str = "user_id") -> DataFrame:
    """Each user's whole click history per field as one space-joined document."""
    toks = rows.withColumns({f"_d_{f}": token_text(f, spaces_to_underscore=True) for f in fields})
    seqs = collect_sequences(toks, [f"_d_{f}" for f in fields], key)
    return seqs.select(
        key, F.col("length").alias("token_count"),
        *[F.array_join(f"_d_{f}", " ").alias(f"{f}_doc") for f in fields],
    )
