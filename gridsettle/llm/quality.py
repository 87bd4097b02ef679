"""Quality rules per document and per host.

Each text is measured once.  Documents that break the base rules are rejected
outright.  Softer rules only count against a document on a host with a bad
record: failures are summed per host, the rate is shrunk towards the corpus
by a beta prior fitted to all hosts, and the host's verdict is joined back.
A document that breaks no rule is kept wherever it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsettle.llm.common import FEW_ROWS, documents, sized_for_broadcast, stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUP_LINES_PER_WORD = 0.05
MAX_WORD_CHARS = 12
BAD_HOST_RATE = 0.5
#: Weight of the prior where hosts differ by no more than chance.
STRONGEST = 1e6
MAX_BROADCAST_HOSTS = 100_000
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
REPEAT_WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of 8 words that occur at least twice in the text, first places included.

    Windows are compared by 64-bit hashes.
    """
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    window = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for width, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0xD6E8FEB86659FD93)):
        window = window[:-width] * np.uint64(factor) + window[width:]
    ranked = np.sort(window)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(window, twice))
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(steps)))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)] if "\n" in text else []
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def count_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")


def base_failed(c: Column) -> Column:
    return (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEAT_PERCENT * c.n_words)


def soft_failed(c: Column) -> Column:
    return ((c.n_symbols > MAX_SYMBOLS_PER_WORD * c.n_words) | (c.n_dup_lines > MAX_DUP_LINES_PER_WORD * c.n_words)
            | (c.word_chars > MAX_WORD_CHARS * c.n_words))


def prior_strength(mean: float, spread: float, chance: float) -> float:
    """How many documents the prior counts for.

    ``spread`` is the mean squared distance of the hosts' rates from ``mean``, of
    which ``chance`` (the mean of 1 / documents) is there even if all hosts are alike.
    """
    if not 0 < mean < 1 or chance >= 1:
        return STRONGEST
    alike = (spread / (mean * (1 - mean)) - chance) / (1 - chance)
    return min(max(1 / alike - 1, 1.0), STRONGEST) if alike > 0 else STRONGEST


def host_rates(checked: DataFrame) -> DataFrame:
    """Shrunk failure rate of each host from rows (host, failed).

    The prior is a beta distribution with the hosts' mean and with the variance
    that their rates have beyond what chance gives hosts of their sizes.
    """
    hosts = checked.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    mean, square, first, chance = hosts.agg(F.sum("bad") / F.sum("n"), F.avg(rate * rate), F.avg(rate), F.avg(1 / F.col("n"))).first()
    if mean is None:  # no documents
        mean = square = first = chance = 0.0
    strength = prior_strength(mean, square - 2 * mean * first + mean ** 2, chance)
    return hosts.select("host", "n", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("rate"))


def verdicts(counted: DataFrame, bad_host_rate: float = BAD_HOST_RATE) -> DataFrame:
    """Adds base_failed, host_rate and kept to rows with ``host`` (null: a host of its own) and the counts in ``c``."""
    c = counted.c
    rates = host_rates(counted.select(F.coalesce("host", F.lit("")).alias("host"), (base_failed(c) | soft_failed(c)).alias("failed")))
    rates = rates.select(F.col("host").alias("rated_host"), F.col("rate").alias("host_rate"))
    rates = sized_for_broadcast(rates, MAX_BROADCAST_HOSTS)
    joined = counted.join(rates, F.coalesce(counted.host, F.lit("")) == rates.rated_host, "left").drop("rated_host")
    return joined.withColumn("base_failed", base_failed(c)).withColumn(
        "kept", ~F.col("base_failed") & ~(soft_failed(c) & (F.col("host_rate") >= bad_host_rate)))


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns.

    A null text has no words and fails; an empty table stays empty.
    """
    measured = docs.select(F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("doc"), F.col(host).cast("string").alias("host"), count_texts("text").alias("c"))
    return verdicts(stored(measured, "quality-documents", FEW_ROWS)).filter("kept").select("doc.*")


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, base rule and verdict of every document."""
    docs = documents(spark, tables)
    counted = docs.select("doc_id", F.col("source").alias("host"), count_texts("text").alias("c"))
    return verdicts(stored(counted, "quality-counts")).select("doc_id", "c.*", "base_failed", "kept", "host", "host_rate")
