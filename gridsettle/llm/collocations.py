"""Phrases whose words stand together more often than their parts do alone.

Only the longest windows are counted: each word with up to three that follow it
in the same piece of text, padded where the piece ends.  A ROLLUP over the
window's columns then sums ever shorter prefixes, which gives the counts of all
phrases, of all words, and of each language in one pass.

Few windows have to be that long.  One also ends where its next two or three
words are too rare together to be in any phrase.  That is known from counts in
a fixed number of hash buckets: a bucket holds at least the occurrences of each
sequence in it, so no frequent one is lost, and a bit for each bucket is all that
tasks need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import BATCH_ROWS, FEW_ROWS, documents, settings, stored
from gridsettle.llm.words import Words, byte_kinds, slices

MIN_COUNT = 30
LONGEST = 4
#: A phrase inside a longer one goes if the longer one makes up this share of its occurrences.
INSIDE_PERCENT = 80
SCALE = 2_000_000
TOP = 2000
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
#: Hash buckets for short sequences: 2**26 bits are 8 MB, whatever the size of the corpus.
BUCKET_BITS = 26
BITMAP = 32768
NO_LANGUAGE = "und"
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]
WIDE = "decimal(20,0)"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Texts:
    """The words of some texts as numbers, with the language of each."""

    def __init__(self, batch: pa.RecordBatch):
        words = Words(batch.column(1), byte_kinds(BLANKS, BREAKS), lower=True)
        self.numbers, self.distinct = words.numbered()
        languages = batch.column(0).dictionary_encode()
        self.languages = languages.dictionary
        self.language = np.repeat(languages.indices.to_numpy(zero_copy_only=False), np.diff(words.rows))
        #: Whether the next word belongs to the same piece.
        self.joined = np.append(words.pieces[1:] == words.pieces[:-1], False)[:len(self.numbers)]

    def buckets(self, longest: int) -> list[np.ndarray]:
        """Bucket of each word, and of the sequences of up to ``longest`` words that start there."""
        words, languages = (np.fromiter(map(xxhash.xxh64_intdigest, x.to_pylist()), np.uint64, len(x)) for x in (self.distinct, self.languages))
        words = words[self.numbers]
        hashes = [_mixed(words + languages[self.language])]
        for k in range(1, longest):
            hashes.append(_mixed(hashes[-1] * np.uint64(0x9E3779B97F4A7C15) + np.roll(words, -k)))
        return [(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) for h in hashes]


def _marked(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def _frequent(found: _Texts, bits: np.ndarray, word: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words may be in phrases, and which of them may be followed there by the next one."""
    known = _marked(bits, word)
    return known, found.joined & known & np.roll(known, -1) & _marked(bits, pair)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_Texts]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column(1)):
            yield _Texts(batch.slice(at, len(texts)))
            at += len(texts)


def frequent_buckets(texts: DataFrame, min_count: int, short: Broadcast | None = None) -> Broadcast:
    """A bit for each bucket, set where its sequences occur at least ``min_count`` times together.

    First for words and pairs; given the bits of these as ``short``, for three
    words whose pairs are both frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _batches(batches):
            if short is None:
                word, pair = found.buckets(2)
                wanted = np.concatenate([word, pair[found.joined]])
            else:
                word, pair, triple = found.buckets(3)
                follows = _frequent(found, np.frombuffer(short.value, np.uint8), word, pair)[1]
                wanted = triple[follows & np.roll(follows, -1)]
            buckets, n = np.unique(wanted, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(n)], ["bucket", "n"])

    frequent = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    # However many buckets there are, they come back as 2,048 bitmaps at most.
    parts = frequent.select(F.floor(F.col("bucket") / BITMAP).cast("int").alias("part"), (F.col("bucket") % BITMAP).cast("long").alias("bit"))
    bits = np.zeros((1 << BUCKET_BITS) // 8, np.uint8)
    with settings(texts.sparkSession, {BATCH_ROWS: str(FEW_ROWS)}):
        rows = parts.groupBy("part").agg(F.call_function("bitmap_construct_agg", F.col("bit")).alias("bits")).collect()
    for row in rows:
        bits[row.part * BITMAP // 8:(row.part + 1) * BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits.tobytes())


def longest_windows(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, w1 to w4, n): how often each longest window occurs; missing words at its end are null.

    A word too rare for any phrase is a window of nulls only.
    """
    short = frequent_buckets(texts, min_count)
    triples = frequent_buckets(texts, min_count, short)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short_bits, triple_bits = (np.frombuffer(x.value, np.uint8) for x in (short, triples))
        for found in _batches(batches):
            if not len(found.numbers):
                continue
            word, pair, triple = found.buckets(3)
            known, follows = _frequent(found, short_bits, word, pair)
            goes_on = follows & np.roll(follows, -1) & _marked(triple_bits, triple)
            # The words of each window as numbers, null where it has ended.
            going = [known, follows, goes_on, goes_on & np.roll(goes_on, -1)]
            words = [pa.array(np.roll(found.numbers, -k), mask=~there) for k, there in enumerate(going)]
            windows = pa.table([found.language, *words], ["lang", *COLUMNS])
            counted = windows.group_by(windows.column_names, use_threads=False).aggregate([([], "count_all")])
            # Windows that begin alike stand together, which makes the shuffled data smaller.
            language, *words, n = (c.combine_chunks() for c in counted.sort_by([(c, "ascending") for c in windows.column_names]).columns)
            first, *others = (found.distinct.take(w).cast(pa.string()) for w in words)
            text = pc.binary_join_element_wise(pc.fill_null(first, ""), *others, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([found.languages.take(language), text, n], ["lang", "window", "n"])

    # One column of text is less to shuffle than a column for each word; words hold no spaces.
    windows = texts.mapInArrow(count, "lang string, window string, n long").groupBy("lang", "window").agg(F.sum("n").alias("n"))
    words = F.split("window", " ")
    return windows.select("lang", *(F.nullif(F.get(words, F.lit(k)), F.lit("")).alias(c) for k, c in enumerate(COLUMNS)), "n")


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, words, f): the phrases of up to four words that occur at least ``min_count`` times, and each language's
    number of words as the phrase without words.

    Words are lower-cased (A-Z only) and stand between spaces and tabs; phrases
    don't reach over marks or line ends.  A null text has no words, and a null
    language is ``und``.  Repeated rows count repeatedly.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    rolled = longest_windows(texts, min_count).rollup("lang", *COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    # A prefix of k words is complete where exactly the columns after it are rolled up and its last word is no padding.
    is_phrase = F.lit(False)
    for k in range(LONGEST):
        is_phrase = is_phrase | ((F.col("rolled") == (1 << (LONGEST - 1 - k)) - 1) & F.col(COLUMNS[k]).isNotNull())
    is_total = F.col("rolled") == (1 << LONGEST) - 1
    words = F.when(is_total, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*COLUMNS)))
    # The first condition holds for keys alone, so that Spark drops the other rows before it sums.
    return rolled.filter(is_total | is_phrase).filter(F.col("f") >= F.when(is_total, 0).otherwise(min_count)).select("lang", words.alias("words"), "f")


def _cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with l, r, and the score of its lowest-scoring cut."""
    cut = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, F.size("words")).alias("tail"))
    heads, tails = (counts.select("lang", F.col("words").alias(part), F.col("f").alias(name)) for part, name in (("head", "l"), ("tail", "r")))
    score = F.expr(f"cast({SCALE} as {WIDE}) * cast(a as {WIDE}) div (cast(l as {WIDE}) + cast(r as {WIDE}))")
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    return scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _covered(candidates: DataFrame) -> DataFrame:
    """(lang, phrase, most): phrases inside longer candidates, with the count of the most frequent of these."""
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    longer = candidates.filter(F.size("words") > 2).select("lang", "a", F.explode(F.array_distinct(parts)).alias("phrase"))
    return longer.groupBy("lang", "phrase").agg(F.max("a").alias("most"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (occurrences), l and r (those of its parts), n (words of the language), score.

    A phrase is cut in two where that scores lowest; the score is the share of
    the parts' occurrences that the phrase makes up, in millionths.  Phrases that
    mostly occur inside one longer phrase are left out.  An empty table, or one
    without frequent phrases, gives no rows.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts", FEW_ROWS)
    candidates = counts.filter(F.size("words") > 1).select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"))
    scored = _cuts(candidates, counts.filter(F.size("words").between(1, LONGEST - 1))).join(_covered(candidates), ["lang", "phrase"], "left")
    covered = F.lit(100).cast(WIDE) * F.col("most").cast(WIDE) >= F.lit(inside_percent).cast(WIDE) * F.col("a").cast(WIDE)
    free = scored.filter(F.col("most").isNull() | ~covered).drop("most")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language is first cut down in parts, so none passes through one task whole.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for group in (["lang", part], ["lang"]):
        free = free.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).filter(F.col("rank") <= top)
    totals = counts.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return free.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(documents(spark, tables))
