"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Words and pairs of neighbouring words are counted over all training documents. A
count is quantised to its power of two, and the filter holds one entry per level up
to the count's own; level 1 is for what occurs once. A count is read back by probing
levels until one is missing: entries are never lost, and a wrong hit raises a count by
one level. The filter goes to all workers and grows with the corpus up to the memory
given for it (``filter_mb``). Where the corpus has more n-grams than that holds at its
error rate, those counted least stay out, and pairs that the filter does not know are
looked up by a join with the stored counts.

A token's probability mixes the pair's relative frequency with the word's own, which
is smoothed so that unknown words have one too. Frequent words' exact counts are
broadcast (at most ``FREQUENT_WORDS``); the other words of a document are looked up by a join.

Words are lower-cased (A-Z) and parted at ASCII white space; each text ends with an
end token. Null and empty texts are that token alone. Without training text every
word is unknown. Repeated rows each get their own score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import id_remainder, read_table, slices, stored, text_column
from clicklens.llm.near_texts import LOWER

END = 1  # the end token's code
PROBES = 4
SEGMENT_BITS = 1 << 23  # 1 MB
FILTER_MB = 128
BITS_PER_ENTRY = 10
FREQUENT_WORDS = 500_000  # 8 MB
PAIR_WEIGHT = 0.5
TOKENS_AT_ONCE = 4_000_000
HELD_OUT = 10


def scrambled(keys: np.ndarray, number: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(number * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)
STRETCH = 1 << 16
POWERS, INVERSE_POWERS = (np.cumprod(np.r_[np.uint64(1), np.full(STRETCH - 1, f, np.uint64)]) for f in (FACTOR, INVERSE))
LETTERS = scrambled(np.arange(1, 257, dtype=np.uint64), 1)


def tokens(text: str) -> np.ndarray:
    """64-bit codes of the words and the end token.

    A word's code is a polynomial in ``FACTOR`` over its letters' numbers, so running sums
    over the text give all words' codes at once; dividing by the factor's power at the
    word's start makes it the same everywhere. The text is read in stretches of bounded size.
    """
    letters = np.frombuffer(text.encode().translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(letters == 32, prepend=True, append=True))  # starts and ends in turn
    sums, before = np.zeros(len(edges), np.uint64), np.zeros(1, np.uint64)
    stretches = range(0, len(letters), STRETCH)
    cuts = np.searchsorted(edges, [*stretches, len(letters)], side="right")
    for start, first, end in zip(stretches, cuts, cuts[1:]):
        part = letters[start : start + STRETCH]
        running = np.cumsum(LETTERS[part] * POWERS[: len(part)]) * np.uint64(pow(FACTOR, start, 2**64)) + before
        sums[first:end] = running[edges[first:end] - start - 1]
        before = running[-1:]
    starts = edges[::2]
    shift = np.array([pow(INVERSE, start, 2**64) for start in stretches], np.uint64)
    codes = (sums[1::2] - sums[::2]) * INVERSE_POWERS[starts % STRETCH] * shift[starts // STRETCH]
    return np.append(scrambled(codes, 0), np.uint64(END))


def pairs(codes: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it; the first follows an end."""
    before = np.concatenate([np.array([END], np.uint64), codes[:-1]])
    return scrambled(before, 1) ^ codes


class CountFilter:
    """The log-frequency Bloom filter. A key's segment comes from its lowest bits.

    Keys whose level is below ``least`` are not in it.
    """

    def __init__(self, bits: np.ndarray, least: int = 1):
        self.bits = bits
        self.least = least
        self.segments = len(bits) * 8 // SEGMENT_BITS

    @staticmethod
    def segment(keys: np.ndarray, segments: int) -> np.ndarray:
        return (keys & np.uint64(segments - 1)).view(np.int64)

    @staticmethod
    def places(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """A key's first place in its segment at ``level``, and the way from each of its places to the next."""
        mixed = scrambled(keys, 2 + level)
        return (mixed & np.uint64(SEGMENT_BITS - 1)).view(np.int64), (mixed >> np.uint64(40) | np.uint64(1)).view(np.int64)

    def has(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Which of ``keys`` have an entry for ``level``, by position."""
        found = np.arange(len(keys))
        start = self.segment(keys, self.segments) * (SEGMENT_BITS // 8)
        place, way = self.places(keys, level)
        for _ in range(PROBES):
            hit = np.flatnonzero(self.bits[start + (place >> 3)] >> (place & 7).astype(np.uint8) & 1)
            if len(hit) < len(found):
                found, start, place, way = found[hit], start[hit], place[hit], way[hit]
            place = place + way & SEGMENT_BITS - 1
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Approximate counts; 0 for keys that are not stored."""
        level, open_, number = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(open_):
            number += 1
            open_ = open_[self.has(keys[open_], number)]
            level[open_] = number
        return np.where(level < self.least, 0.0, np.where(level > 1, 1.5 * 2.0 ** (level - 1), 1.0))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """pair (false for single words), key and n over all of ``docs``."""

    def count(batches):
        held, size = [], 0

        def counted():
            codes = np.concatenate(held)
            for is_pair, keys in ((False, codes), (True, np.concatenate([pairs(c) for c in held]))):
                keys, n = np.unique(keys, return_counts=True)
                for i in range(0, len(keys), 100_000):
                    part = keys[i : i + 100_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), is_pair)), pa.array(part.view(np.int64)), pa.array(n[i : i + 100_000])],
                        ["pair", "key", "n"],
                    )

        for batch in slices(batches):
            found = [tokens(text) for text in text_column(batch)]
            held += found
            size += sum(map(len, found))
            if size >= TOKENS_AT_ONCE:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    counts = docs.select("text").mapInArrow(count, "pair boolean, key long, n long")
    return counts.groupBy("pair", "key").agg(F.sum("n").alias("n"))


def build_filter(ngrams: DataFrame, filter_mb: int = FILTER_MB) -> tuple[np.ndarray, int]:
    """The filter's bytes for (key, n), and the lowest level that it has room for.

    Each segment is made in one task. The number of segments is the power of two that
    the entries need, within ``filter_mb``; without memory all keys stay out.
    """
    level = F.floor(F.log2("n")).cast("int") + 1
    levels = {row.level: row.n for row in ngrams.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect()}
    most = 1 << (filter_mb.bit_length() - 1) if filter_mb > 0 else 0
    least, entries, segments = 1, sum(k * n for k, n in levels.items()), 1
    while entries * BITS_PER_ENTRY > most * SEGMENT_BITS:
        entries -= least * levels.get(least, 0)
        least += 1
    while entries * BITS_PER_ENTRY > segments * SEGMENT_BITS:
        segments *= 2

    def fill(batches):
        segment, bits = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["segment", "bits"])
        for batch in batches:
            keys, top = batch.column("key").to_numpy().view(np.uint64), batch.column("level").to_numpy()
            places = CountFilter.segment(keys, segments)
            for own in dict.fromkeys(places.tolist()):
                if own != segment:
                    if segment is not None:
                        yield done()
                    segment, bits = own, np.zeros(SEGMENT_BITS, bool)
                here, high = keys[places == own], top[places == own]
                for level in range(1, int(high.max()) + 1):
                    place, way = CountFilter.places(here[high >= level], level)
                    for _ in range(PROBES):
                        bits[place] = True
                        place = place + way & SEGMENT_BITS - 1
        if segment is not None:
            yield done()

    segment = F.pmod("key", F.lit(segments))  # a power of two, so the sign does not matter
    rows = ngrams.where(level >= least).select("key", level.alias("level"))
    made = rows.repartition(segment).sortWithinPartitions(segment).mapInArrow(fill, "segment int, bits binary")
    whole = np.zeros(segments * SEGMENT_BITS // 8, np.uint8)
    for row in made.toLocalIterator():
        start = row.segment * SEGMENT_BITS // 8
        whole[start : start + SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return whole, least


def words_by_frequency(words: DataFrame) -> tuple[int, int, DataFrame, DataFrame]:
    """Number of tokens, number of words, and the frequent and the other rows of (key, n).

    Counts are split at an eighth of a power of two, so that no sort is needed and ties stay together.
    """
    step = F.floor(8 * F.log2("n"))
    steps = words.groupBy(step.alias("step")).agg(F.sum("n").alias("tokens"), F.count("*").alias("kinds")).collect()
    room, least = FREQUENT_WORDS, None
    for row in sorted(steps, reverse=True):
        room -= row.kinds
        if room < 0:
            break
        least = row.step
    frequent = F.lit(False) if least is None else step >= least
    words = words.select("key", "n")
    return sum(row.tokens for row in steps), sum(row.kinds for row in steps), words.where(frequent), words.where(~frequent)


def looked_up_gain(scored: DataFrame, ngrams: DataFrame, least: int, everything: float) -> DataFrame:
    """row and found: what the trained pairs among the ``unknown`` ones add to the score."""
    words = ngrams.where("not pair")
    count_of = lambda name: words.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"))
    left_out = ngrams.where("pair").where(F.col("n") < 2 ** (least - 1)).select("key", "n")
    ratio = F.col("n") / F.col("n_before") / ((F.col("n_word") + 0.1) / everything)
    return (
        scored.select("row", F.inline("unknown"))
        .join(left_out, "key").join(count_of("before"), "before").join(count_of("word"), "word")
        .groupBy("row").agg(F.sum(F.log10(1 + PAIR_WEIGHT / (1 - PAIR_WEIGHT) * ratio)).alias("found"))
    )


def score_documents(docs: DataFrame, training: DataFrame, filter_mb: int = FILTER_MB) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``.

    base_score is the text's log10 probability by single words, score that by pairs too.
    """
    ngrams = stored(count_ngrams(training), "ngrams")
    words = ngrams.where("not pair")
    total, kinds, frequent, rare_words = words_by_frequency(words)
    everything = total + 0.1 * (kinds + 1)
    frequent = frequent.toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    context = docs.sparkSession.sparkContext
    known = context.broadcast((keys[order], frequent["n"].to_numpy()[order]))
    # A word of a trained pair occurs at least once, so single words need no entry for that.
    made, least = build_filter(ngrams.where("pair or n > 1"), filter_mb)
    bits = context.broadcast(made)

    def score(batches):
        head, head_counts = known.value
        counts = CountFilter(bits.value, least)

        def with_rare(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
            """Exact counts, and the filter's for words that are not frequent.

            A word is counted at least as often as its pairs, so it is in the filter if they are.
            """
            found, rare = found.astype(np.float64), np.flatnonzero(found == 0)
            found[rare] = np.maximum(1, counts.counts(keys[rare]))
            return found

        for batch in slices(batches):
            texts = [tokens(text) for text in text_column(batch)]
            sizes = np.array([len(codes) for codes in texts])
            starts = np.cumsum(sizes) - sizes
            codes = np.concatenate(texts)
            if len(head):
                kinds, kind = np.unique(codes, return_inverse=True)
                at = np.minimum(np.searchsorted(head, kinds), len(head) - 1)
                exact = np.where(head[at] == kinds, head_counts[at], 0)[kind]
            else:
                exact = np.zeros(len(codes), np.int64)
            logs = np.where(exact > 0, np.log10((exact + 0.1) / everything), 0.0)
            both = np.concatenate([pairs(text) for text in texts])
            together = counts.counts(both)
            seen = np.flatnonzero(together)
            alone = with_rare(exact[seen], codes[seen])
            first = np.isin(seen, starts)
            before = np.where(first, np.uint64(END), codes[seen - 1])
            history = with_rare(np.where(first, exact[sizes[0] - 1], exact[seen - 1]), before)
            history = np.maximum(history, together[seen])
            gain = np.full(len(codes), np.log10(1 - PAIR_WEIGHT))
            ratio = together[seen] / history / ((alone + 0.1) / everything)
            gain[seen] = np.log10(1 - PAIR_WEIGHT + PAIR_WEIGHT * ratio)
            unknown = np.flatnonzero(together == 0) if least > 1 else np.zeros(0, np.int64)
            previous = np.where(np.isin(unknown, starts), np.uint64(END), codes[unknown - 1])
            asked = pa.StructArray.from_arrays([pa.array(keys.view(np.int64)) for keys in (both[unknown], codes[unknown], previous)], ["key", "word", "before"])
            asked = pa.ListArray.from_arrays(pa.array(np.searchsorted(unknown, [*starts, len(codes)]), pa.int32()), asked)
            rare = [codes[s : s + n][exact[s : s + n] == 0].view(np.int64) for s, n in zip(starts, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(np.add.reduceat((exact > 0).astype(np.int64), starts)),
                 pa.array(np.add.reduceat(logs, starts)), pa.array(np.add.reduceat(gain, starts)), pa.array(rare, pa.list_(pa.int64())), asked],
                ["doc_id", "n_tokens", "head_known", "head_score", "gain", "rare", "unknown"],
            )

    schema = (
        "doc_id long, n_tokens long, head_known long, head_score double, gain double, rare array<long>, "
        "unknown array<struct<key: long, word: long, before: long>>"
    )
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
    # Stored, so that only row numbers and keys are moved to look words up, and no text is scored again.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    n = F.coalesce("n", F.lit(0))
    looked_up = (
        scored.select("row", F.explode("rare").alias("key")).join(rare_words, "key", "left")
        .groupBy("row").agg(F.sum(F.log10((n + 0.1) / everything)).alias("log"), F.count("n").alias("rare_known"))
    )
    result = scored.drop("rare", "unknown").join(looked_up, "row", "left")
    gain = F.col("gain")
    if least > 1:
        result = result.join(looked_up_gain(scored, ngrams, least, everything), "row", "left")
        gain += F.coalesce("found", F.lit(0.0))
    base = F.col("head_score") + F.coalesce("log", F.lit(0.0))
    return result.select(
        "doc_id", "n_tokens", (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + gain).alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of the nine tenths that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", HELD_OUT) == 0
    return score_documents(docs, docs.where(~held_out)).withColumn("held_out", held_out)
