"""Benchmark passages inside documents.

A window is as many words as a benchmark item has.  A window close to an item
must share shingles of five words with it, even with any few of the item's
shingles that outnumber what it may miss; those anchors place the windows.
Each window gets a 64-bit SimHash.  Hashes within the radius agree on at least
one of its blocks, so a join on blocks finds all of them, and the similarity
of the weighted shingles (repeated ones count repeatedly) then decides.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import documents, fresh, sized_for_broadcast, stored
from gridsettle.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Hashes of windows at the least similarity differ in 10 of 64 bits on average; beyond 19 they practically never do.
RADIUS = 19
MAX_BROADCAST_ANCHORS = 1_000_000
MAX_BROADCAST_TEXTS = 1_000_000


def as_words(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " "))


def sequences(words: Column, size: int) -> Column:
    """All sequences of ``size`` words, in order."""
    return F.regexp_extract_all(words, F.lit(f"(?<![^ ])(?=([^ ]+(?: [^ ]+){{{size - 1}}}))"), F.lit(1))


def shingles(words: Column) -> Column:
    """The shingles of a text; one of fewer than five words is a shingle itself."""
    short = ~words.rlike(f"^(?:[^ ]+ ){{{SHINGLE_WORDS - 1}}}[^ ]")
    return F.when(words == "", F.array().cast("array<string>")).when(short, F.array(words)).otherwise(sequences(words, SHINGLE_WORDS))


def sim_hash(hashes: Column) -> Column:
    """Each bit is what most of the hashes have there."""
    def majority(bit: Column) -> Column:
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + 2 * F.getbit(h, bit).cast("int") - 1) > 0

    one = F.lit(1).cast("long")
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda total, bit: total.bitwiseOR(F.when(majority(bit), F.call_function("shiftleft", one, bit)).otherwise(F.lit(0).cast("long"))))


def blocks(fingerprint: Column) -> Column:
    """The 64 bits as RADIUS + 1 numbered blocks of three or four bits."""
    parts, at = [], 0
    for k in range(RADIUS + 1):
        width = (64 - at) // (RADIUS + 1 - k)
        parts.append(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, at).bitwiseAND(F.lit((1 << width) - 1)).alias("bits")))
        at += width
    return F.array(*parts)


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of shingles in which repeated ones count repeatedly."""
    shared = F.aggregate(
        F.array_intersect(a, b), F.lit(0),
        lambda n, x: n + F.least(F.size(F.filter(a, lambda y: y == x)), F.size(F.filter(b, lambda y: y == x))))
    return shared / (F.size(a) + F.size(b) - shared)


def find_passages(docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: doc_id, text_key, item_id, first_word, n_words and similarity.

    One row per document text and item, for the most similar window.  Case is
    ignored.  Items of fewer than five words are found where all their words stand
    together; null and empty texts hold nothing; repeated rows are found once.
    """
    items = items.select("item_id", as_words(F.col("text")).alias("words")).distinct()
    items = items.withColumn("shingles", shingles(F.col("words"))).filter(F.size("shingles") > 0)
    items = items.withColumn("n_words", F.size(F.split("words", " ")))
    short = [r.n_words for r in items.filter(F.col("n_words") < SHINGLE_WORDS).select("n_words").distinct().collect()]
    placed = items.select("item_id", "n_words", F.size("shingles").alias("n"), F.posexplode("shingles").alias("offset", "shingle"))
    placed = placed.withColumn("anchor", F.xxhash64("shingle"))
    place = F.row_number().over(Window.partitionBy("item_id", "n_words").orderBy("anchor", "offset"))
    anchors = placed.withColumn("place", place).filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * min_similarity) + 1)
    anchors = sized_for_broadcast(anchors.select("anchor", "n_words", "offset").distinct(), MAX_BROADCAST_ANCHORS)

    text = F.xxhash64("text").alias("text_key")
    spots = None
    for size in [SHINGLE_WORDS, *short]:
        some = docs.select("doc_id", text, F.posexplode(sequences(as_words(F.col("text")), size)).alias("at", "shingle"))
        spots = some if spots is None else spots.unionByName(some)
    spots = spots.select("doc_id", "text_key", "at", F.xxhash64("shingle").alias("anchor")).join(anchors, "anchor")
    spots = spots.select("doc_id", "text_key", F.struct("n_words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("first_word")).alias("place"))
    places = stored(spots.groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places")), "anchored-windows")
    # Only texts with an anchor are read again; each is split into words once.
    texts = docs.select("doc_id", text, "text").join(sized_for_broadcast(places.select("text_key").distinct(), MAX_BROADCAST_TEXTS), "text_key", "left_semi")
    texts = texts.join(places.withColumnRenamed("doc_id", "place_id"), "text_key").filter(F.col("doc_id").eqNullSafe(F.col("place_id")))
    windows = texts.select("doc_id", "text_key", F.split(as_words(F.col("text")), " ").alias("words"), "places")
    windows = windows.select("doc_id", "text_key", F.explode(F.transform("places", lambda p: F.struct(
        p.n_words.alias("n_words"), p.first_word.alias("first_word"), F.array_join(F.slice("words", p.first_word + 1, p.n_words), " ").alias("window")))).alias("w"))
    windows = stored(windows.select("doc_id", "text_key", "w.*").distinct(), "windows")

    def hashed(df: DataFrame) -> DataFrame:
        return df.withColumn("fingerprint", sim_hash(F.transform("shingles", lambda s: F.xxhash64(s)))).withColumn("b", F.explode(blocks(F.col("fingerprint"))))

    texts_seen = windows.select("n_words", "window").distinct().withColumn("shingles", shingles(F.col("window"))).filter(F.size("shingles") > 0)
    left = hashed(texts_seen).select("n_words", "window", "b", "fingerprint", "shingles")
    right = hashed(items).select("n_words", "b", "item_id", F.col("fingerprint").alias("item_fingerprint"), F.col("shingles").alias("item_shingles"))
    near = left.join(right, ["n_words", "b"]).filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
    near = near.groupBy("n_words", "window", "item_id").agg(F.any_value("shingles").alias("shingles"), F.any_value("item_shingles").alias("item_shingles"))
    close = near.withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles"))).filter(F.col("similarity") >= min_similarity)
    found = windows.join(close.select("n_words", "window", "item_id", "similarity"), ["n_words", "window"])
    best = F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best")
    return found.groupBy("doc_id", "text_key", "item_id").agg(best).select(
        "doc_id", "text_key", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words", "best.similarity")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found_id, found_key = fresh(docs, "found_id"), fresh(docs, "found_key")
    found = find_passages(docs, items).select(F.col("doc_id").alias(found_id), F.col("text_key").alias(found_key)).distinct()
    found = sized_for_broadcast(found, MAX_BROADCAST_TEXTS)
    return docs.join(found, (F.xxhash64(docs["text"]) == F.col(found_key)) & docs["doc_id"].eqNullSafe(F.col(found_id)), "left_anti")


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item whose text it holds."""
    return find_passages(documents(spark, tables), read_table(spark, tables, "benchmark")).drop("text_key")
