"""Mix document sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot ``i`` takes the point
``i * f mod F``, where ``f / F`` are neighbouring Fibonacci numbers, so close to the
golden ratio; the source whose interval holds the point fills the slot. Each point
from 0 to ``F - 1`` comes once, so a source wins as many slots as its interval is long:
those that its target needs. Such points spread evenly, so every stretch of the mix is
close to the target weights, not only the whole. Slots beyond all intervals stay empty.

Each source's documents are shuffled by hash and laid end to end; the source's
slot of rank ``r`` takes words ``r * block_words`` up to ``(r + 1) * block_words``
of that stream, which starts again when it is used up.

All steps are DataFrame operations. Running positions are two-level sums (per
bucket, then inside it), so no source, however large, is ordered in one task.

Defined results for odd rows: a null or blank text has size 0 and is taken 0
times; a null source is a source of its own; repeated ids are separate documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.common import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]"
WEIGHT_CYCLE = 3
MAX_REPEATS = 3
BLOCK_WORDS = 4096
SLOTS_AT_LEAST = 32_768
CELLS = 4096
BUCKET_ROWS = 4096
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: source_no, source_size, target and target_words.

    Sources weigh 1, 2, 3, repeating, in code point order with null last, and share
    all words. A target stops at MAX_REPEATS times its source's size; the excess
    goes to the other sources by weight. The common level that this settles at is
    found by one pass over the sources in the order in which they would fill up.
    The windows run over one row per source.
    """
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = MAX_REPEATS * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), "source_no")
    before = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(~F.col("full"), F.col("level"))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.col("source_no") % WEIGHT_CYCLE + 1)
        .withColumn("total", F.sum("source_size").over(everywhere))
        .withColumn("level", (F.col("total") - before) / weight_left)
        .withColumn("full", limit < F.col("level") * F.col("weight"))
        .withColumn("level", F.max(level).over(everywhere))
        .withColumn("target", F.when(F.col("full"), limit).otherwise(F.col("level") * F.col("weight")).cast("double"))
        .withColumn("target_words", F.round("target").cast("long"))
        .select("source", "source_no", "source_size", "target", "target_words", "total")
    )


def ranked_slots(sources: DataFrame, block: int) -> DataFrame:
    """slot, source_no, rank: which source fills each slot, and its how-manieth slot it is."""
    needed = F.ceil(F.col("target_words") / block)
    owned = (
        sources.select("source_no", needed.alias("needed"))
        .withColumn("high", F.sum("needed").over(Window.orderBy("source_no")))
        .withColumn("low", F.col("high") - F.col("needed"))
    )
    n_slots = owned.agg(F.max("high")).first()[0] or 0
    step, points = 1, 1
    while points < n_slots:
        step, points = points, step + points
    width = points // CELLS + 1
    cells = owned.where("needed > 0").select(
        "source_no", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell"),
    )
    slots = (
        sources.sparkSession.range(points)
        .select(F.col("id").alias("slot"), (F.col("id") * F.lit(step) % points).alias("point"))
        .withColumn("cell", F.floor(F.col("point") / width))
        .join(cells, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_no", F.floor(F.col("slot") / BUCKET_ROWS).alias("stretch"))
    )
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        slots.groupBy("source_no", "stretch").agg(F.count("*").alias("n"))
        .withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    )
    inside = Window.partitionBy("source_no", "stretch").orderBy("slot")
    return slots.join(stretches, ["source_no", "stretch"]).select(
        "slot", "source_no", (F.col("first") + F.row_number().over(inside) - 1).alias("rank")
    )


def measured(docs: DataFrame, row: str | None = None) -> DataFrame:
    """row, doc_id, source, size of every document, stored so that row numbers stay.

    ``row`` names a column that numbers the documents already.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    number = F.col(row) if row else F.monotonically_increasing_id()
    return stored(docs.select(number.alias("row"), "doc_id", "source", size.alias("size")), "mix-sizes")


def mix(sizes: DataFrame, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces (slot, row, pass, size, first_word, words), and the sources' targets.

    ``sizes`` comes from :func:`measured`. Ordered by slot, the pieces are the
    mixed training stream: ``words`` words of document ``row`` from ``first_word`` on,
    in the given pass over its source. ``size`` is the whole document's.
    """
    sources = stored(source_targets(sizes).coalesce(1), "mix-sources")
    found = sources.agg(F.max("total").alias("words"), F.count("*").alias("n")).first()
    total = found.words or 0
    block = max(1, min(BLOCK_WORDS, total // SLOTS_AT_LEAST))
    known = F.broadcast(sources) if found.n <= BROADCAST_SOURCES else sources
    known = known.withColumnRenamed("source", "of")
    buckets = sizes.count() // BUCKET_ROWS + 1
    order = F.xxhash64("doc_id", F.lit(seed))
    docs = (
        sizes.where("size > 0")
        .join(known, F.col("source").eqNullSafe(F.col("of")))
        .select("row", "size", "source_no", "source_size", "target_words", order.alias("order"),
                F.pmod(order, F.lit(buckets)).alias("bucket"))
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
        .withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "row")
    begin, end = F.col("begin"), F.col("end")
    slot_begin, slot_end = F.col("rank") * block, (F.col("rank") + 1) * block
    pieces = (
        docs.join(starts, ["source_no", "bucket"])
        .withColumn("offset", F.col("first") + F.sum("size").over(inside) - F.col("size"))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("begin", F.col("pass") * F.col("source_size") + F.col("offset"))
        .withColumn("end", F.least(begin + F.col("size"), F.col("target_words")))
        .where(begin < end)
        .withColumn("rank", F.explode(F.sequence(F.floor(begin / block), F.floor((end - 1) / block))))
        .select("row", "pass", "size", "source_no", "rank",
                (F.greatest(begin, slot_begin) - begin).alias("first_word"),
                (F.least(end, slot_end) - F.greatest(begin, slot_begin)).alias("words"))
    )
    placed = pieces.join(ranked_slots(sources, block), ["source_no", "rank"])
    return placed.select("slot", "row", "pass", "size", "first_word", "words"), sources


def mixed_amounts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words the mix takes."""
    sizes = measured(docs)
    pieces, sources = mix(sizes)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    sources = sources.select(F.col("source").alias("of"), "source_size", "target")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return (
        sizes.join(sources, F.col("source").eqNullSafe(F.col("of")))
        .join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it, in the order of the mix.

    The document at which a source's target ends is cut after the last word taken.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-documents")
    pieces, _ = mix(measured(numbered, "_row"))
    # A pass takes a document from its first word on. Stored, so that Spark knows the
    # table's size and moves texts only once while it is small enough to broadcast.
    copies = stored(
        pieces.groupBy(F.col("row").alias("_row"), "pass", F.col("size").alias("_size"))
        .agg(F.sum("words").alias("_words"), F.min("slot").alias("_slot")).drop("pass"),
        "mix-copies",
    )
    start = F.concat(F.lit(rf"^(?:{BLANK}*+{WORD}+){{"), F.col("_words").cast("string"), F.lit("}+"))
    text = F.when(F.col("_words") < F.col("_size"), F.regexp_substr("text", start)).otherwise(F.col("text"))
    return numbered.join(copies, "_row").withColumn("text", text).orderBy("_slot", "_row").select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    return mixed_amounts(read_table(spark, data_dir, "documents"))
