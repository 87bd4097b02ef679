"""Stretches of a text that repeat themselves: the same words over and over.

A run is a stretch of words with a smallest period (words that far apart are
equal) that holds at least three periods and that no neighbouring word extends.

Runs are found by block convolution.  At each dyadic scale the words are cut
into blocks, and the sum of squared differences between a block and every place
of the window that follows is one convolution, computed exactly by a
number-theoretic transform.  Zeros are occurrences of the block.  A run whose
period is of the scale holds a whole block and its next occurrence, so the
distances of the zeros are all the periods there can be; each is then extended
to both sides as far as the words agree.

The words of many texts are taken as one sequence, with a mark between texts
that equals nothing.  Blocks with a word that does not return within the window
cannot occur there and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsettle.llm.words import Words, byte_kinds, slices

MIN_WORDS, MIN_PERIODS = 24, 3
#: Smallest block; its window reaches periods from 1 up.
SMALLEST = 8
PRIME, ROOT = 998_244_353, 3
#: Numbers transformed at once.
TRANSFORMED = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo(np.int64).max
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x + np.uint64(1)) * FACTOR
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(size // 2, np.uint64)
    done = 1
    while done < len(powers):
        more = min(done, len(powers) - done)
        powers[done:done + more] = powers[:more] * np.uint64(pow(root, done, PRIME)) % np.uint64(PRIME)
        done += more
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    prime, count, size = np.uint64(PRIME), *rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % prime, (a + prime - b) * _roots(2 * half, False) % prime], 2).reshape(count, size)
        half //= 2
    return rows


def restored(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms these are."""
    prime, count, size = np.uint64(PRIME), *rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % prime
        rows = np.stack([(a + b) % prime, (a + prime - b) % prime], 2).reshape(count, size)
        half *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % prime


def occurrences(values: np.ndarray, starts: np.ndarray, size: int, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) wherever a block of ``size`` values occurs again ``near`` to ``far`` places later.

    ``values`` are below PRIME.  Equal stretches are always found; others
    practically never, since their squared differences would have to add up to a
    multiple of the prime.
    """
    width = far - near + size
    length, prime = 1 << (width - 1).bit_length(), np.uint64(PRIME)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(starts), step := max(TRANSFORMED // length, 1)):
        some = starts[at:at + step]
        blocks, windows = np.zeros((2, len(some), length), np.uint64)
        blocks[:, :size] = values[some[:, None] + np.arange(size - 1, -1, -1)]
        windows[:, :width] = values[some[:, None] + np.arange(near, near + width)]
        products = restored(transform(blocks) * transform(windows) % prime)[:, size - 1:width]
        squares = np.concatenate([np.zeros((len(some), 1), np.uint64), np.cumsum(windows[:, :width] ** 2 % prime, 1)], 1)
        differences = (blocks ** 2 % prime).sum(1, keepdims=True) + squares[:, size:] - squares[:, :-size] + 2 * (prime - products)
        row, distance = np.nonzero(differences % prime == 0)
        found.append((some[row], distance + near))
    return tuple(map(np.concatenate, zip(*found)))


class _Extensions:
    """How far two places of a sequence agree, by hashes of its parts."""

    def __init__(self, words: np.ndarray):
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), FACTOR)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(words.astype(np.uint64)) * self.powers[:-1])])

    def agreement(self, a: np.ndarray, distance: np.ndarray, forward: bool) -> np.ndarray:
        """The number of equal words at and after ``a`` and ``a + distance``, or before both."""
        low = np.zeros(len(a), np.int64)
        high = len(self.sums) - 1 - a - distance if forward else a.copy()
        shift = self.powers[distance]
        while (low < high).any():
            middle = (low + high + 1) // 2
            start, end = (a, a + middle) if forward else (a - middle, a)
            same = (self.sums[end] - self.sums[start]) * shift == self.sums[end + distance] - self.sums[start + distance]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _stretch(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """The stretch around ``start`` that has a period, compared word by word."""
    differs = np.flatnonzero(words[:-period] != words[period:])
    k = int(np.searchsorted(differs, start))
    return int(differs[k - 1]) + 1 if k else 0, (int(differs[k]) if k < len(differs) else len(words) - period) + period


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs of a sequence of numbers from 0 up, by start and period."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, NEVER)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    farthest, size, found = again, 1, []
    values = None
    while MIN_PERIODS * size <= max(n, MIN_WORDS) and len(farthest):
        if size >= SMALLEST:
            starts = np.flatnonzero(farthest < 2 * size) * size
            if len(starts):
                if values is None:
                    values = _mixed(words.astype(np.uint64)) % np.uint64(PRIME)
                # Numbers after the end equal nothing by more than chance.
                padded = np.concatenate([values, _mixed(np.arange(n, n + 3 * size, dtype=np.uint64) * FACTOR) % np.uint64(PRIME)])
                found.append(occurrences(padded, starts, size, 1 if size == SMALLEST else size, 2 * size - 1))
        size *= 2
        farthest = farthest[:len(farthest) // 2 * 2].reshape(-1, 2).max(1)
    block, period = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    inside = block + period < n
    block, period = block[inside], period[inside]
    if not len(block):
        return block, block, period
    extensions = _Extensions(words)
    after, before = extensions.agreement(block, period, True), extensions.agreement(block, period, False)
    start, end = block - before, block + after + period
    long = (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)) & (after > 0)
    runs: dict[tuple[int, int], int] = {}
    seen = np.unique(np.stack([start[long], end[long], period[long], ], 1), axis=0) if long.any() else np.empty((0, 3), np.int64)
    for s, e, p in seen.tolist():
        if (s, e) in runs:  # a multiple of the smallest period, which comes first
            continue
        if not np.array_equal(words[s:e - p], words[s + p:e]):  # equal hashes of different words
            s, e = _stretch(words, s, p)
            if e - s < max(MIN_WORDS, MIN_PERIODS * p) or runs.get((s, e), p) < p:
                continue
        runs[s, e] = p
    rows = np.array(sorted((s, p, e - s) for (s, e), p in runs.items()), np.int64).reshape(-1, 3)
    return rows[:, 0], rows[:, 2], rows[:, 1]


def _described(texts: pa.Array) -> pa.StructArray:
    words = Words(texts, byte_kinds())
    numbers, distinct = words.numbered()
    count = np.diff(words.rows)
    row = np.repeat(np.arange(len(texts)), count)
    # Each text is followed by a mark of its own.
    sequence = np.empty(len(numbers) + len(texts), np.int64)
    sequence[np.arange(len(numbers)) + row] = numbers
    sequence[words.rows[1:] + np.arange(len(texts))] = len(distinct) + np.arange(len(texts))
    start, length, period = find_runs(sequence)
    text = np.searchsorted(words.rows[1:] + np.arange(len(texts)), start)
    steps = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(steps, start - text + period, 1)
    np.add.at(steps, start - text + length, -1)
    kept = np.cumsum(steps[:-1]) == 0
    left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[words.rows], pa.int32()), words.words.filter(pa.array(kept)).cast(pa.string()))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - text - words.rows[text], length, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), runs)
    return pa.StructArray.from_arrays([pa.array(count), runs, pc.binary_join(left, " ")], ["n_words", "runs", "collapsed"])


def periodic_runs(texts: Column) -> Column:
    """n_words, ``runs`` (start, length, period; by start, then period) and the text ``collapsed`` to one period of each run.

    Words lie between ASCII white space and are numbered from 0.  The collapsed
    text has its words joined by one space, without those after the first period
    of any run.  Null and empty texts have no words, no runs and collapse to an
    empty text.
    """

    @F.arrow_udf(FOUND)
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(list(map(_described, slices(batch))) or [_described(batch)])

    return describe(texts)


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equals the one that starts first, then that of the smallest period."""
    def better(best: Column, run: Column) -> Column:
        wide = "decimal(20,0)"
        more = run["length"].cast(wide) * best["period"].cast(wide) > best["length"].cast(wide) * run["period"].cast(wide)
        return F.when(more, run).otherwise(best)

    return F.when(F.size(runs) > 0, F.aggregate(runs, F.get(runs, F.lit(0)), better))


def run_digest(docs: DataFrame) -> DataFrame:
    """Runs of every document of (doc_id, text): how many, the strongest one, and digests of all and of the collapsed text."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = found.withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
