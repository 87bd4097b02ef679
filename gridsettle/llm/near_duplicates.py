"""Groups of near-duplicate documents.

A text is its set of five-word shingles.  Equal sets form one node.  Each set
is sketched by registers that hold the smallest of many hashes on an
exponential scale; registers of a union are the larger of both, and two sets
agree in a register about as often as they share a shingle.  Nodes that agree
in a whole band of registers are candidates.  The joint likelihood of two
sketches estimates the similarity, and the full sets confirm it.

Large buckets are not compared pair by pair.  Every member is first held
against the member that meets most others; what gets linked there needs no
further comparison, and only pairs from different components are tried next.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import FEW_ROWS, documents, sized_for_broadcast, stored

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_ROWS = 48, 7
REGISTERS = BANDS * BAND_ROWS
#: Spacing and rate of the exponential scale, and the largest register.
BASE, RATE, LARGEST = 1.001, 20.0, 65535
#: Pairs are dropped unseen only when their estimate is this far below the limit, about five standard deviations.
MARGIN = 0.12
REMEMBERED = 300_000
#: Buckets up to this size are compared by pairs, larger ones in blocks.
SMALL_BUCKET, BLOCK = 16, 512
#: Up to so many row numbers are sent to the texts; beyond, texts are shuffled to them.
MAX_BROADCAST_ROWS = 1_000_000


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_WORDS = _Words()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; a text of fewer than five words is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        joined = _mixed(joined + hashes[k:len(words) - width + 1 + k])
    return np.unique(joined)


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    seeds = _mixed(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:REGISTERS] | np.uint64(1), seeds[REGISTERS:]


def sketch(shingles: np.ndarray) -> np.ndarray:
    factors, offsets = _functions()
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 128):
        np.minimum(least, (shingles[start:start + 128, None] * factors + offsets).min(0), out=least)
    x = -np.log1p(-np.minimum((least.astype(np.float64) + 1) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(x) / math.log(BASE)), 0, LARGEST).astype(np.uint16)


def similarity_estimates(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarities of pairs of sets, given their sketches (one in each row) and sizes."""
    more, less = (a > b).sum(1), (a < b).sum(1)
    same, m = a.shape[1] - more - less, a.shape[1]
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    p, q = u * u * (same + less), v * v * (same + more)
    return np.clip((p + q - np.sqrt((p - q) ** 2 + 4 * less * more * (u * v) ** 2)) / (2 * m * u * v), 0, 1)


def sketches(texts: Column) -> Column:
    @F.arrow_udf("struct<set_key:binary,n:long,registers:binary,bands:array<long>>")
    def make(batch: pa.Array) -> pa.Array:
        keys, sizes, registers, bands = [], [], [], []
        for text in batch:
            shingles = shingle_set(text.as_py())
            row = sketch(shingles)
            keys.append(xxhash.xxh128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
            registers.append(row.tobytes() if len(shingles) else None)
            bands.append([xxhash.xxh64_intdigest(part.tobytes(), seed=k) - 2**63 for k, part in enumerate(row.reshape(BANDS, BAND_ROWS))] if len(shingles) else [])
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["set_key", "n", "registers", "bands"])

    return make(texts)


@lru_cache(maxsize=1)
def _pair_functions():
    """Column functions over pairs: the estimate from two sketches, and the exact test on two sets."""

    @F.arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
        return pa.array(similarity_estimates(*rows, size_a.to_numpy(zero_copy_only=False), size_b.to_numpy(zero_copy_only=False)))

    @F.arrow_udf("long")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), assume_unique=True)) for x, y in zip(a, b)], pa.int64())

    return estimate, shared


def shingle_sets(texts: Column) -> Column:
    @F.arrow_udf("binary")
    def make(batch: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py()).tobytes() for t in batch], pa.binary())

    return make(texts)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node that can be reached."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("root")), "labels")
    while True:
        known = labels.select(F.col("node").alias("b"), F.col("root").alias("near"))
        nearest = both.join(known, "b").groupBy("a").agg(F.min("near").alias("near"))
        step = labels.join(nearest, labels.node == nearest.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = stored(step.join(jump, "root").select("node", "old", F.least("root", "next").alias("root")), "labels")
        labels = step.select("node", "root")
        if step.filter("old != root").isEmpty():
            return labels


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: first by estimate, then exactly."""
    estimate, shared = _pair_functions()
    a, b = (nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}")) for x in "ab")
    likely = pairs.join(a, "a").join(b, "b").filter(estimate("r_a", "r_b", "n_a", "n_b") >= percent / 100 - MARGIN)
    likely = stored(likely.select("a", "b", "n_a", "n_b"), "likely-pairs", FEW_ROWS)
    # The sets are far larger than the pairs: pairs go to them, and of the second ones only those in a pair are shuffled.
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab")
    b = b.join(sized_for_broadcast(likely.select("b").distinct(), MAX_BROADCAST_ROWS), "b", "left_semi")
    tested = a.join(sized_for_broadcast(likely, MAX_BROADCAST_ROWS), "a").join(b, "b").withColumn("shared", shared("s_a", "s_b"))
    return stored(tested.filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"), "near-pairs", FEW_ROWS)


def block_links(nodes: np.ndarray, roots: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the components of some nodes, from an exact comparison of all of them."""
    sizes = np.array(list(map(len, sets)))
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    group, links, own = np.unique(roots, return_inverse=True)[1], [], np.zeros(len(values), np.int64)
    for i in range(len(nodes)):
        if (group == group[i]).all():
            break
        mine = places[starts[i]:starts[i] + sizes[i]]
        own[mine] = 1
        shared = np.add.reduceat(own[places], starts)
        own[mine] = 0
        for j in np.flatnonzero((group != group[i]) & (100 * shared >= percent * (sizes + sizes[i] - shared))):
            if group[j] != group[i]:
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def _linked_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components inside large buckets.

    Members are dealt to blocks of bounded size and each two blocks meet in one
    task, which returns at most one link per member and never the pairs.
    """

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        found = block_links(pdf.node.to_numpy(), pdf.root.to_numpy(), [np.frombuffer(x, np.uint64) for x in pdf.shingles], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("bucket", "node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return sets.join(sized_for_broadcast(dealt, MAX_BROADCAST_ROWS), "node").groupBy("bucket", "i", "j").applyInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The stored rows (doc, row, n and sketch), and (row, root) for each of them."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), sketches(F.col("text")).alias("s"))
    # The row number is stored with the rows, so it stays the same whenever they are read.
    rows = stored(rows.select("doc", "s.*", F.monotonically_increasing_id().alias("row")), "sketches", FEW_ROWS)
    classes = rows.filter("n > 0").groupBy("set_key").agg(F.min("row").alias("node"))
    classes = stored(classes, "equal-sets")
    sketched = rows.select(F.col("row").alias("node"), "n", "registers", "bands")

    entries = sketched.select("node", "bands").join(sized_for_broadcast(classes.select("node"), MAX_BROADCAST_ROWS), "node", "left_semi")
    entries = entries.select("node", F.explode("bands").alias("bucket"))
    # Counted where they already lie, so the entries are shuffled once.
    members = stored(entries.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).filter("members > 1"), "bucket-members")
    met = stored(members.groupBy("node").agg(F.sum("members").alias("met")), "met-nodes")
    nodes = stored(sketched.drop("bands").join(sized_for_broadcast(met, MAX_BROADCAST_ROWS), "node"), "candidates")
    sets = stored(rows.select(F.col("row").alias("node"), "doc.text").join(sized_for_broadcast(nodes.select("node"), MAX_BROADCAST_ROWS), "node", "left_semi").select("node", shingle_sets(F.col("text")).alias("shingles")), "candidate-sets", FEW_ROWS)

    centres = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("top")).select("bucket", F.col("top.node").alias("centre"))
    stars = members.join(centres, "bucket").filter("node != centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    links = _confirmed(stars, nodes, sets, percent)
    labels = components(links)

    labelled = members.select("bucket", "node", "members").join(labels, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    rest = stored(labelled.filter("members > 2").join(mixed.select("bucket"), "bucket", "left_semi"), "mixed-buckets")
    small = rest.filter(F.col("members") <= SMALL_BUCKET).join(nodes.select("node", "n"), "node")
    a, b = (small.select("bucket", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "n")]) for x in "ab")
    pairs = a.join(b, (a.bucket == b.bucket) & (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b"))
                   & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    pairs = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    more = _confirmed(pairs, nodes, sets, percent).union(_linked_in_blocks(rest.filter(F.col("members") > SMALL_BUCKET), sets, percent))
    more = stored(more, "later-links")
    if not more.isEmpty():
        labels = components(links.union(more))

    roots = classes.join(labels, "node", "left").select("set_key", F.coalesce("root", "node").alias("root"))
    return rows, rows.select("row", "set_key").join(roots, "set_key", "left").select("row", F.coalesce("root", "row").alias("root"))


def group_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with a ``row`` number, ``n_shingles`` and the ``root`` row of its group.

    Null texts and texts without words are in no group but their own.
    """
    rows, roots = _grouped(docs, percent)
    return rows.select("doc", "row", F.col("n").alias("n_shingles")).join(roots, "row")


def keep_one(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest doc_id; texts without words all stay."""
    rows, roots = _grouped(docs, percent)
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id")).join(roots, "row")
    first = ids.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    kept = stored(first.select(F.col("first.row").alias("row")), "kept-rows")
    return rows.select("doc", "row").join(sized_for_broadcast(kept, MAX_BROADCAST_ROWS), "row", "left_semi").select("doc.*")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document, linking texts that share 85 percent of their shingles."""
    grouped = group_documents(documents(spark, tables).select("doc_id", "text"), percent=85)
    grouped = stored(grouped.select("doc.doc_id", "n_shingles", "root"), "groups")
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "root").select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
