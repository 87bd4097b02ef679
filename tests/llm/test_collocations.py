"""Phrases against a plain count of everything."""

import os
import random
import re
from collections import Counter

import pytest

from gridsettle.llm.collocations import collocation_report, collocations, phrase_counts
from gridsettle.llm.common import documents

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, min_count=30, top=2000):
    """The same result by counting every phrase of every piece."""
    counts, totals = {}, Counter()
    lowered = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lowered)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                found.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k:k + size]] = max(inside[p[k:k + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] < 80 * a or not inside[p]:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    """Made-up texts of few words, so that phrases overlap, repeat and tie."""
    draw = random.Random(3)
    words = ["New", "york", "city", "é", "É", "the", "of", "a", "a", "日本", "x-1", "5\u00a0%", "\\s"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "]) for _ in range(draw.randrange(60))) for _ in range(150)]
    rows = [(draw.choice(["en", "de", None, "und"]), t) for t in texts]
    rows += [("en", None), (None, ""), ("fr", " .,; "), ("en", "new york city " * 500)] + rows[:9]
    docs = spark.createDataFrame([(a, b, 1, "w") for a, b in rows], "lang string, text string, n int, w1 string").repartition(5)
    for min_count, top in ((3, 2000), (10, 7)):
        got = sorted(map(tuple, collocations(docs, min_count, top).select(*COLUMNS).collect()))
        assert got == plain(rows, min_count, top)


def test_padding_is_dropped_before_the_sums(spark):
    """A window of one word gives rows for longer prefixes too, which no result needs."""
    docs = spark.createDataFrame([("en", "one two three. four")], "lang string, text string")
    plan = phrase_counts(docs, 1)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate [^\n]*\n[ :]*\+- Filter [^\n]*\n[ :]*\+- Expand", plan), plan


def test_no_phrases(spark, no_docs):
    assert collocations(no_docs).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two")], "lang string, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_a_plain_count(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = sorted(map(tuple, collocation_report(spark, tables).select(*COLUMNS).collect()))
    assert got == plain(documents(spark, tables).select("lang", "text").collect())
