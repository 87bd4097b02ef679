import random
from collections import Counter

import numpy as np
import pytest

from gridsettle.llm import repeats


def brute(docs):
    """What is left of every document, string by string."""
    first = {}
    ranked = [(repeats.NO_DOC_ID if d is None else d, (t or "").encode()) for d, t in docs]
    for d, b in ranked:
        for i in range(len(b) - 49):
            s = b[i:i + 50]
            first[s] = min(first.get(s, d), d)
    out = Counter()
    for (doc, _), (d, b) in zip(docs, ranked):
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i:i + 50]] < d:
                gone[i:i + 50] = b"\1" * 50
        runs = len(bytes(gone).replace(b"\0", b" ").split())
        out[doc, bytes(x for x, g in zip(b, gone) if not g), runs] += 1
    return out


def check(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert Counter((r.doc_id, bytes(r.kept), len(r.spans)) for r in repeats.remove_repeats(df).collect()) == brute(docs)


@pytest.mark.parametrize("piece", [300, 1 << 21])
def test_exactly_the_repeated_strings_go(spark, data_dir, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    repeats._tables.cache_clear()
    rnd = random.Random(4)
    shared = ["".join(rnd.choice("abc deé") for _ in range(n)) for n in (49, 50, 51, 80, 400)]
    docs = []
    for i in range(200):
        text = "".join(rnd.choice("xyz ") for _ in range(rnd.randrange(200)))
        docs.append((rnd.randrange(100), text + rnd.choice(shared)[rnd.randrange(9):] + text[::-1] + rnd.choice(shared)))
    docs += [(500 + i, "same text " * 9) for i in range(50)] + [(None, "same text " * 9), (None, "only here " * 9), (None, "only here " * 9), (7, "ab" * 300), (8, "ab" * 100)]
    check(spark, docs)
    repeats._tables.cache_clear()


def test_stored_documents(spark, data_dir):
    check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()])


def test_odd_and_empty(spark, odd_docs, no_docs):
    check(spark, [(r.doc_id, r.text) for r in odd_docs.collect()])
    assert repeats.remove_repeats(no_docs).collect() == []


def test_a_common_phrase_leaves_no_position_open():
    rnd = random.Random(5)
    other = ["".join(rnd.choice("bcdfghjklmnpqrstvxyz") for _ in range(60)) for _ in range(400)]
    texts = [f"{a} without warranty {b}".encode() for a, b in zip(other[::2], other[1::2])]
    entries = [repeats.anchored(piece, rows) for piece, rows in repeats._pieces(texts)]
    e = {f: np.concatenate([x[f] for x in entries]) for f in entries[0]}
    _, settled, still_open = repeats._ranked(e | {"doc_id": e["text"]})
    assert not settled.any() and not still_open.any()
