"""Scores of texts under models of the corpus.

The byte model predicts by partial matching.  Its trie holds every context of
up to five bytes that the training texts contain.  A byte that has not followed
its context is coded by an escape and looked up after the next shorter one,
where the bytes that the longer context has seen are left out.  A text's score
is the sum over its bytes and an end mark.

The trie grows with the corpus, so no task holds all of it.  Contexts that end
in the same three bytes share a bucket, which has all that a byte after them
needs except the contexts of up to two bytes; those are at most 2**24 counts
and reach every task.  Texts are taken in chunks: each asks the buckets for the
distinct byte sequences it contains, and their chances come back to it.

The base model counts words.  The most frequent words are scored in place; all
others meet their counts in a join, so the vocabulary may grow without bound.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.llm.common import FEW_ROWS, documents, stored

FOLDS, HELD_OUT_FOLD = 7, 2
FREQUENT_WORDS = 200_000
COUNTED_WORDS = 500_000
BYTES_AT_ONCE = 1 << 20
#: Grams whose chances a bucket works out at once.
ASKED_AT_ONCE = 1 << 17
#: Bytes of context in the trie, and the number of buckets it is dealt to.
CONTEXT, BUCKETS = 5, 1024
#: Buckets whose grams a task hands on at once.
BUCKETS_AT_ONCE = 64
CHUNK_BYTES = 1 << 25
GRAM_BITS = 8 * (CONTEXT + 1)


def held_out(doc_id: Column) -> Column:
    """Whether a document stays out of training; a missing id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS)) == HELD_OUT_FOLD


def _trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Every byte of the text and an end mark, each with the two bytes before it, as numbers in bounded arrays."""
    framed = np.frombuffer(b"\0\0" + text + b"\0", np.uint8)
    for start in range(0, len(text) + 1, BYTES_AT_ONCE):
        s = framed[start:start + BYTES_AT_ONCE + 2].astype(np.int32)
        yield (s[:-2] << 16) | (s[1:-1] << 8) | s[2:]


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """Every byte of the text and an end mark, each with the bytes of its longest context, as numbers in bounded arrays."""
    framed = np.frombuffer(b"\0" * CONTEXT + text + b"\0", np.uint8)
    for start in range(0, len(text) + 1, BYTES_AT_ONCE):
        s = framed[start:start + BYTES_AT_ONCE + CONTEXT].astype(np.int64)
        grams = s[CONTEXT:].copy()
        for back in range(1, CONTEXT + 1):
            grams |= s[CONTEXT - back:len(s) - back] << (8 * back)
        yield grams


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _merged(grams: np.ndarray, n: np.ndarray | None, more: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Distinct grams in order, and their counts if given, with more such grams put in without sorting them all again."""
    if not len(grams):
        return more, times
    at = np.searchsorted(grams, more)
    new = grams[np.minimum(at, len(grams) - 1)] != more
    if n is not None:
        n[at[~new]] += times[~new]
        n = np.insert(n, at[new], times[new])
    return np.insert(grams, at[new], more[new]), n


def _in_buckets(chunk: int, grams: np.ndarray, n: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """A row for each bucket that has some of the grams, a few at a time; ``grams`` are in order and start with their bucket."""
    edges = np.searchsorted(grams, np.arange(BUCKETS + 1) << GRAM_BITS)
    used = np.flatnonzero(np.diff(edges))
    for start in range(0, len(used), BUCKETS_AT_ONCE):
        some = used[start:start + BUCKETS_AT_ONCE]
        parts = [slice(edges[b], edges[b + 1]) for b in some]
        yield pa.RecordBatch.from_arrays([
            pa.array(some, pa.int32()), pa.array([chunk] * len(some), pa.int64()), pa.array([(grams[p] & ((1 << GRAM_BITS) - 1)).tobytes() for p in parts], pa.binary()),
            pa.array([None if n is None else n[p].tobytes() for p in parts], pa.binary())], ["bucket", "chunk", "grams", "n"])


def bucket_grams(texts: DataFrame, counted: bool) -> DataFrame:
    """Distinct grams by bucket: with their counts, as chunk -1, or without, for each chunk of the texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty(0, np.int64)
        grams, n, waiting, fresh, current = empty, empty if counted else None, [], 0, -1

        def merged() -> tuple[np.ndarray, np.ndarray | None]:
            keys, times = np.unique(np.concatenate([empty, *waiting]), return_counts=True)
            waiting.clear()
            suffix = (keys >> 8) & 0xFFFFFF
            keys |= ((suffix * 0x9E3779B1 & 0xFFFFFFFF) * BUCKETS >> 32) << GRAM_BITS
            order = np.argsort(keys)
            return _merged(grams, n, keys[order], times[order] if counted else None)

        for batch in batches:
            for chunk, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if chunk != current or len(grams) >= CHUNK_BYTES // 4:
                    grams, n = merged()
                    yield from _in_buckets(current, grams, n)
                    grams, n, fresh, current = empty, empty if counted else None, 0, chunk
                for part in _grams(text.as_py() or b""):
                    waiting.append(part)
                    fresh += len(part)
                    if fresh >= BYTES_AT_ONCE:
                        grams, n = merged()
                        fresh = 0
        grams, n = merged()
        yield from _in_buckets(current, grams, n)

    chunk = F.lit(-1).cast("long") if counted else F.col("chunk")
    return texts.select(chunk.alias("chunk"), F.col("text").cast("binary")).mapInArrow(gather, "bucket int, chunk long, grams binary, n binary")


def count_corpus(training: DataFrame) -> DataFrame:
    """Rows (word, n) and (trigram, n) over all training texts; the end of a text is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        grams: list[np.ndarray] = []
        sums: dict[int, int] = Counter()

        def gather() -> None:
            if grams:
                keys, n = np.unique(np.concatenate(grams), return_counts=True)
                sums.update(dict(zip(keys.tolist(), n.tolist())))
                grams.clear()

        def rows(word: list[bytes | None], trigram: list[int | None], n: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(word, pa.binary()), pa.array(trigram, pa.int32()), pa.array(n, pa.int64())], ["word", "trigram", "n"])

        waiting = 0
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or b""
                words.update(text.lower().split())
                words[b""] += 1
                for part in _trigrams(text):
                    grams.append(part)
                    waiting += len(part)
                    if waiting >= BYTES_AT_ONCE:
                        gather()
                        waiting = 0
                if len(words) >= COUNTED_WORDS:
                    yield rows(list(words), [None] * len(words), list(words.values()))
                    words.clear()
        gather()
        yield rows(list(words), [None] * len(words), list(words.values()))
        yield rows([None] * len(sums), list(sums), list(sums.values()))

    counted = training.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, trigram int, n long")
    return stored(counted.groupBy("word", "trigram").agg(F.sum("n").alias("n")), "corpus-counts", FEW_ROWS)


def byte_model(trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of every byte after every two bytes, as an array indexed by the three bytes."""
    model = np.empty((256, 256, 256), np.float32)
    order = np.argsort(trigrams)
    trigrams, counts = trigrams[order], counts[order].astype(np.float64)
    pairs = np.bincount(trigrams & 0xFFFF, counts, 1 << 16).reshape(256, 256)
    single = np.broadcast_to(pairs.sum(0), (256, 256))
    edges = np.searchsorted(trigrams, np.arange(257) << 16)
    for first in range(256):
        part = slice(edges[first], edges[first + 1])
        longest = np.bincount(trigrams[part] & 0xFFFF, counts[part], 1 << 16).reshape(256, 256)
        left, chance, open_ = np.ones((256, 1)), np.zeros((256, 256)), np.ones((256, 256), bool)
        for seen in (longest, pairs, single):
            n = np.where(open_, seen, 0.0)
            kinds = np.count_nonzero(n, 1)[:, None]
            total = n.sum(1)[:, None]
            escapes = np.where(open_.sum(1)[:, None] > kinds, kinds, 0)  # no escape once every byte is known
            whole = np.maximum(total + escapes, 1)
            chance += left * n / whole
            left = np.where(kinds > 0, left * escapes / whole, left)
            open_ = open_ & (n == 0)
        chance += open_ * left / np.maximum(open_.sum(1), 1)[:, None]
        model[first] = np.log10(np.maximum(chance, 1e-300))
    return model.reshape(-1)


@lru_cache(maxsize=1)
def _kept_model(trigrams: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The model of short contexts and its counts, built once in each worker process."""
    keys, n = np.frombuffer(trigrams, np.int32), np.frombuffer(counts, np.int64)
    seen = np.zeros(1 << 24, np.int64)
    seen[keys] = n
    return byte_model(keys, n), seen


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted numbers stand in the ordered keys, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Trie:
    """The contexts of three and more bytes of one bucket, on top of the model of shorter ones."""

    def __init__(self, grams: np.ndarray, n: np.ndarray, short: np.ndarray, short_counts: np.ndarray) -> None:
        self.short, self.short_counts, self.levels = short, short_counts, []
        for length in range(4, CONTEXT + 2):
            keys, times = _summed(grams & ((1 << 8 * length) - 1), n)
            starts = np.flatnonzero(np.diff(keys >> 8, prepend=-1))
            shorter = keys & ((1 << 8 * (length - 1)) - 1)
            below = self.levels[-1][1][_places(self.levels[-1][0], shorter)[0]] if self.levels else short_counts[shorter]
            total, covered = (np.add.reduceat(x, starts) if len(starts) else times[:0] for x in (times, below))
            self.levels.append((keys, times, keys[starts] >> 8, total, np.diff(starts, append=len(keys)), covered))

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of every gram after the others."""
        last = grams & 0xFFFFFF
        chance, seen = self.short[last].astype(np.float64), self.short_counts[last] > 0
        pairs, pair = np.unique(last >> 8, return_inverse=True)
        after = self.short_counts.reshape(-1, 256)[pairs]
        total, kinds = after.sum(1)[pair], np.count_nonzero(after, 1)[pair]
        for length, (keys, times, contexts, totals, all_kinds, covered) in enumerate(self.levels, 4):
            part = grams & ((1 << 8 * length) - 1)
            context, known = _places(contexts, part >> 8)
            known = np.flatnonzero(known)
            context, part = context[known], part[known]
            at, hit = _places(keys, part)
            n, k = totals[context], all_kinds[context]
            # The shorter context again, without the bytes that this one has seen.
            old_n, old_k, old_seen = total[known], kinds[known], seen[known]
            left_n, left_k = old_n - covered[context], old_k - k
            whole = np.maximum(left_n + np.where(old_k < 256, left_k, 0), 1)
            old_whole = old_n + np.where(old_k < 256, old_k, 0)
            again = np.where(old_seen, 1.0, np.where(left_k > 0, left_k, whole) / old_k) * old_whole / whole
            escaped = chance[known] + np.log10(again) + np.log10(k / (n + k))
            chance[known] = np.where(hit, np.log10(times[at] / (n + np.where(k < 256, k, 0))), escaped) if len(known) else escaped
            total[known], kinds[known], seen[known] = n, k, hit
        return chance


def text_scores(texts: list[bytes], keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The sum of each text's chances; ``keys`` are in order and hold all grams of the texts.

    A gram leaves 16 bits of a number free, which take the text it stands in.
    Sorted like that, grams of many texts meet the keys in order, at a fraction
    of the time that a search for every byte takes.
    """
    scores, waiting, held, first = np.zeros(len(texts)), [], 0, 0

    def add() -> None:
        places = np.concatenate([np.empty(0, np.uint64), *waiting])
        waiting.clear()
        places.sort()
        grams = (places >> 16).view(np.int64)
        starts = np.flatnonzero(np.diff(grams, prepend=-1))
        found = np.repeat(chances[np.searchsorted(keys, grams[starts])], np.diff(starts, append=len(grams)))
        sums = np.bincount((places & 0xFFFF).view(np.int64), found)
        scores[first:first + len(sums)] += sums

    for at, text in enumerate(texts):
        for part in _grams(text):
            waiting.append((part.view(np.uint64) << 16) | np.uint64(at - first))
            held += len(part)
            if held >= BYTES_AT_ONCE or at - first == 0xFFFF:
                add()
                held, first = 0, at
    add()
    return scores


def in_chunks(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row, with the number of a chunk of neighbouring rows of bounded size."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            chunks = []
            for size in pc.binary_length(batch.column(1)).to_pylist():
                if held >= CHUNK_BYTES:
                    chunk, held = chunk + 1, 0
                held += size or 0
                chunks.append(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), *batch.columns], ["chunk", "doc_id", "text"])

    # The chunks are stored with the rows, so they stay the same whenever they are read.
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(number, "chunk long, doc_id long, text binary"), "text-chunks", FEW_ROWS)


def score_texts(docs: DataFrame, training: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    Null texts count as empty, repeated rows are scored one by one, and with no
    training text every byte is equally likely.
    """
    spark = docs.sparkSession
    counts = count_corpus(training)
    words = counts.filter(F.col("word").isNotNull()).select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = words.orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    trie = counts.filter(F.col("trigram").isNotNull()).select("trigram", "n").toPandas()
    short = spark.sparkContext.broadcast((trie.trigram.to_numpy(np.int32).tobytes(), trie.n.to_numpy(np.int64).tobytes()))
    shared = spark.sparkContext.broadcast({bytes(r.word): math.log10(r.n + 1) for r in top})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chances of the grams that chunks ask for; in each bucket the counts come first."""
        model, current, counted, ready = _kept_model(*short.value), None, [], None
        for batch in batches:
            chunks, grams, chances, asked = [], [], [], []

            def reply() -> None:
                if asked:
                    found = ready.chances(np.concatenate(asked)).astype(np.float32)
                    grams.extend(keys.tobytes() for keys in asked)
                    chances.extend(part.tobytes() for part in np.split(found, np.cumsum([len(keys) for keys in asked])[:-1]))
                    asked.clear()

            for bucket, chunk, keys, n in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    reply()
                    current, counted, ready = bucket, [], None
                keys = np.frombuffer(keys, np.int64)
                if n is not None:
                    counted.append((keys, np.frombuffer(n, np.int64)))
                    if len(counted) == 64:
                        counted = [_summed(*map(np.concatenate, zip(*counted)))]
                    continue
                if ready is None:
                    ready = Trie(*map(np.concatenate, zip((np.empty(0, np.int64),) * 2, *counted)), *model)
                chunks.append(chunk)
                asked.append(keys)
                if sum(map(len, asked)) >= ASKED_AT_ONCE:
                    reply()
            reply()
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(grams, pa.binary()), pa.array(chances, pa.binary())], ["chunk", "grams", "chances"])

    texts = in_chunks(docs)
    asked = bucket_grams(training, True).union(bucket_grams(texts, False))
    answers = asked.repartition("bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(answer, "chunk long, grams binary, chances binary")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores of texts; in each chunk the chances of its grams come first."""
        _kept_model.cache_clear()  # no longer needed, and as large as all that follows
        frequent, current, parts, keys, chances = shared.value, None, [], None, None
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("doc_id", "n_tokens", "known", "logs", "score", "rare", "times")}
            held: list[bytes] = []
            for chunk, is_text, doc_id, text, grams, n in zip(*batch.columns):
                if chunk.as_py() != current:
                    if held:
                        out["score"].extend(text_scores(held, keys, chances))
                    current, parts, keys, held = chunk.as_py(), [], None, []
                if not is_text.as_py():
                    parts.append((np.frombuffer(grams.as_py(), np.int64), np.frombuffer(n.as_py(), np.float32)))
                    continue
                if keys is None:
                    keys, chances = map(np.concatenate, zip(*parts))
                    order = np.argsort(keys)
                    keys, chances, parts = keys[order], chances[order], []
                text = text.as_py() or b""
                held.append(text)
                out["doc_id"].append(doc_id.as_py())
                own = Counter(text.lower().split())
                own[b""] = 1
                rare = {w: own[w] for w in set(own).difference(frequent)}
                out["n_tokens"].append(own.total())
                out["known"].append(own.total() - sum(rare.values()))
                out["logs"].append(math.fsum(map(mul, own.values(), map(frequent.get, own, repeat(0.0)))))
                out["rare"].append(list(rare))
                out["times"].append(list(rare.values()))
            if held:
                out["score"].extend(text_scores(held, keys, chances))
            yield pa.RecordBatch.from_arrays([
                pa.array(out["doc_id"], pa.int64()), pa.array(out["n_tokens"], pa.int64()), pa.array(out["known"], pa.int64()), pa.array(out["logs"], pa.float64()),
                pa.array(out["score"], pa.float64()), pa.array(out["rare"], pa.list_(pa.binary())), pa.array(out["times"], pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "known", "logs", "score", "rare", "times"])

    rows = answers.select("chunk", F.lit(False).alias("is_text"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("text"), "grams", "chances").union(
        texts.select("chunk", F.lit(True), "doc_id", "text", F.lit(None).cast("binary"), F.lit(None).cast("binary")))
    scored = rows.repartition("chunk").sortWithinPartitions("chunk", "is_text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, logs double, score double, rare array<binary>, times array<long>")
    # The row number is stored with the rows, so it stays the same whenever they are read.
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts", FEW_ROWS)
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    found = rare.join(words, "word").groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    return scored.drop("rare", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"), "score")


def score_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores all documents under models of those in the training folds."""
    docs = documents(spark, tables)
    scored = score_texts(docs, docs.filter(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
