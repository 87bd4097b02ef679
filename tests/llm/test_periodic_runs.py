"""Runs against a search that tries every period at every place."""

import random

import numpy as np
from pyspark.sql import functions as F

from gridsettle.llm.periodic_runs import find_runs, periodic_runs, restored, run_digest, strongest, transform


def plain(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smallest = not any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if end > start and length >= max(24, 3 * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(draw, size):
    """Words with stretches that repeat, break off and overlap."""
    words = []
    while len(words) < size:
        unit = draw.choices("ab" if draw.random() < 0.5 else "abcd", k=draw.choice([1, 2, 3, 5, 8, 9, 12, 17, 31, 40]))
        words += unit * draw.choice([1, 1, 2, 3, 4, 9, 30]) + draw.choices("xyab", k=draw.randrange(2))
    return words[:size]


def test_runs_equal_a_plain_search(spark):
    draw = random.Random(1)
    texts = [made_up(draw, draw.randrange(250)) for _ in range(300)]
    rows = [(i, draw.choice([" ", "  ", "\n", "\t \r"]).join(w), "x") for i, w in enumerate(texts)] + [(-1, None, "x"), (-2, " \n ", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(4)
    got = {r.doc_id: r.f for r in docs.select("doc_id", periodic_runs(F.col("text")).alias("f")).collect()}
    seen = 0
    for i, words in [*enumerate(texts), (-1, []), (-2, [])]:
        want = plain(words)
        kept = [True] * len(words)
        for start, length, period in want:
            kept[start + period:start + length] = [False] * (length - period)
        assert [(r.start, r.length, r.period) for r in got[i].runs] == want
        assert (got[i].n_words, got[i].collapsed) == (len(words), " ".join(w for w, k in zip(words, kept) if k))
        seen += len(want)
    assert seen > 300


def test_long_periods():
    """Periods far beyond the smallest block, in a sequence of otherwise different numbers."""
    draw = np.random.default_rng(2)
    for period in (97, 1000, 4097):
        unit = draw.integers(1000, 10**6, period)
        words = np.concatenate([np.arange(500), np.tile(unit, 4)[:3 * period + 5], np.arange(500, 900)])
        start, length, found = find_runs(words)
        assert (start.tolist(), length.tolist(), found.tolist()) == ([500], [3 * period + 5], [period])


def test_transform_is_exact():
    rows = np.random.default_rng(1).integers(0, 998_244_353, (3, 64)).astype(np.uint64)
    assert (restored(transform(rows)) == rows).all()


def test_strongest_run(spark):
    """More periods win exactly; ties go to the earliest start, then the smallest period."""
    runs = [(50, 30, 3), (60, 300, 30), (70, 301, 30), (90, 602, 60)]
    df = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:long,length:long,period:long>>")
    assert [r[0] and tuple(r[0]) for r in df.select(strongest(F.col("runs"))).collect()] == [(70, 301, 30), None]


def test_digest(spark, odd_docs, no_docs):
    assert run_digest(no_docs).count() == 0
    rows = run_digest(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.runs_sha256 and r.collapsed_sha256 for r in rows)
    r = run_digest(spark.createDataFrame([(1, "so " + "very good " * 20 + "indeed")], "doc_id int, text string")).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (1, 1, 40, 2, 20000)
    assert r.collapsed_sha256 == spark.range(1).select(F.sha2(F.lit("so very good indeed"), 256)).first()[0]
