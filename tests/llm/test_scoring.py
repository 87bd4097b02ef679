import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridsettle.llm import scoring


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def base(docs):
    out = [(r.doc_id, zlib.crc32(("" if r.doc_id is None else str(r.doc_id)).encode()) % 7 == 2, tokens(r.text)) for r in docs]
    counts = Counter(t for _, held, ts in out if not held for t in ts)
    n, v = sum(counts.values()), len(counts)
    return Counter((d, len(ts), sum(counts[t] > 0 for t in ts), n, round(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in ts), 6)) for d, _, ts in out)


def check(docs, frequent):
    rows = scoring.score_texts(docs, docs.filter(~scoring.held_out(F.col("doc_id"))), frequent).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == base(docs.collect())
    return rows


def test_word_scores(spark, data_dir, odd_docs):
    check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), 100)
    check(odd_docs, 3)


def test_chances_add_up_and_known_text_scores_better():
    text = b"the cat sat on the mat and the cat ate the rat " * 20
    grams, n = np.unique(np.concatenate(list(scoring._trigrams(text))), return_counts=True)
    model = scoring.byte_model(grams, n).reshape(-1, 256)
    assert np.allclose((10.0 ** model.astype(float)).sum(1), 1, atol=1e-3)

    def score(t):
        return sum(float(model.reshape(-1)[p].sum()) for p in scoring._trigrams(t)) / len(t)

    assert score(b"the cat on the rat") > score(b"eht tac no eht tar") > score(b"\xff\x00QZ#") - 1e-9
    assert np.isclose(score(b"the"), -sum(-float(model.reshape(-1)[g]) for p in scoring._trigrams(b"the") for g in p) / 3)


def test_chances_after_long_contexts_add_up():
    text = b"the cat sat on the mat and the cat ate the rat " * 20 + bytes(range(256)) + b"a cat at bat"
    trigrams, n = np.unique(np.concatenate(list(scoring._trigrams(text))), return_counts=True)
    short = scoring._kept_model(trigrams.astype(np.int32).tobytes(), n.tobytes())
    trie = scoring.Trie(*np.unique(np.concatenate(list(scoring._grams(text))), return_counts=True), *short)
    for context in (b"e cat", b"t the", b"xxcat", b"xxxat", b"\x01\x02\x03\x04\x05", b"QQQQ\xff", b"a\0cat"):
        grams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.isclose((10.0 ** trie.chances(grams)).sum(), 1, atol=1e-3)


def test_words_of_the_corpus_beat_others_with_the_same_triples(spark):
    # "abcdy" is no word of the corpus, but "abcde" and "xbcdy" hold all its triples equally often.
    training = spark.createDataFrame([(i, ("abcde", "xbcdy")[i % 2]) for i in range(1000)], "doc_id long, text string")
    texts = spark.createDataFrame([(1, "abcde"), (2, "abcdy")], "doc_id long, text string")
    rows = {r.doc_id: r.score for r in scoring.score_texts(texts, training).collect()}
    assert rows[1] > rows[2] + 2


def test_held_out_texts_of_the_corpus_beat_shuffled_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").filter("length(text) > 200")
    unseen = docs.filter(scoring.held_out(F.col("doc_id"))).select("doc_id", "text")
    mixed = unseen.union(unseen.select(-1 - F.col("doc_id"), F.reverse("text")))
    rows = {r.doc_id: r.score for r in scoring.score_texts(mixed, docs.filter(~scoring.held_out(F.col("doc_id")))).collect()}
    better = [rows[d] > rows[-1 - d] for d in rows if d >= 0]
    assert better and sum(better) >= 0.95 * len(better)


def test_empty_table(no_docs):
    assert scoring.score_texts(no_docs, no_docs).collect() == []


def test_grams_are_merged_and_handed_on_in_bounded_parts():
    rnd = np.random.default_rng(1)
    parts = [np.unique(rnd.integers(0, scoring.BUCKETS << scoring.GRAM_BITS, 5000) >> 40 << 40, return_counts=True) for _ in range(3)]
    grams, n = np.empty(0, np.int64), np.empty(0, np.int64)
    for keys, times in parts:
        grams, n = scoring._merged(grams, n, keys, times.copy())
    want = sum((Counter(dict(zip(k.tolist(), t.tolist()))) for k, t in parts), Counter())
    assert list(zip(grams.tolist(), n.tolist())) == sorted(want.items())
    batches = list(scoring._in_buckets(7, grams, n))
    assert max(b.num_rows for b in batches) <= scoring.BUCKETS_AT_ONCE < sum(b.num_rows for b in batches)
    rows = [r for b in batches for r in b.to_pylist()]
    assert [(r["bucket"] << scoring.GRAM_BITS) + g for r in rows for g in np.frombuffer(r["grams"], np.int64).tolist()] == sorted(want)


def test_grams_of_many_texts_are_looked_up_together(monkeypatch):
    rnd = np.random.default_rng(2)
    texts = [bytes(rnd.integers(97, 101, n).tolist()) for n in (0, 5000, 3, 0, 700, *[1] * 70_000, 40)] + [b"\xff" * 9]
    parts = [np.concatenate(list(scoring._grams(t))) for t in texts]
    keys = np.unique(np.concatenate(parts))
    chances = -rnd.random(len(keys)).astype(np.float32)
    want = [chances[np.searchsorted(keys, p)].sum(dtype=float) for p in parts]

    class Keys(np.ndarray):
        asked = 0

        def searchsorted(self, v, side="left", sorter=None):
            Keys.asked += len(v)
            return self.view(np.ndarray).searchsorted(v, side, sorter)

    assert np.allclose(scoring.text_scores(texts, keys.view(Keys), chances), want)
    assert Keys.asked < sum(map(len, parts)) / 10  # each sequence once for many texts, not once for every byte
    monkeypatch.setattr(scoring, "BYTES_AT_ONCE", 1000)
    assert np.allclose(scoring.text_scores(texts, keys, chances), want)
