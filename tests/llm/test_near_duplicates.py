import random

import numpy as np
import pytest

from gridsettle.llm import near_duplicates as nd
from gridsettle.llm.common import settings


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def brute(docs, percent):
    """Smallest reachable row of every row, from all pairs."""
    sets, root = [shingles(t) for _, t in docs], list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [docs[find(i)][0] for i in range(len(docs))]


def near_copies():
    """Made-up texts: groups of copies with a few words changed, in chains and stars."""
    rnd, docs = random.Random(5), []
    for group in range(12):
        text = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([3, 30, 150, 400]))]
        for _ in range(rnd.choice([1, 2, 5, 40])):
            copy = list(text)
            for _ in range(rnd.randrange(5)):
                copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(99)}"
            docs.append((len(docs), " ".join(copy)))
            text = copy if group % 2 else text
    return docs


def groups(df, percent):
    rows = nd.group_documents(df, percent).collect()
    least = {}
    for r in rows:
        least[r.root] = min(least.get(r.root, r.doc.doc_id), r.doc.doc_id)
    return {r.doc.doc_id: least[r.root] for r in rows}


@pytest.mark.parametrize("small", [2, 16])
def test_all_links_are_found(spark, data_dir, monkeypatch, small):
    monkeypatch.setattr(nd, "SMALL_BUCKET", small)
    monkeypatch.setattr(nd, "BLOCK", 10)
    docs = near_copies()
    docs += [(1000 + r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert groups(df, 85) == {d: c for (d, _), c in zip(docs, brute(docs, 85), strict=True)}
    assert {r.doc_id for r in nd.keep_one(df).collect()} == set(brute(docs, 80))


def test_estimates_are_close():
    rnd = np.random.default_rng(3)
    for shared, own in ((900, 50), (500, 250), (100, 450)):
        x = rnd.integers(0, 2**63, shared + 2 * own).astype(np.uint64)
        a, b = x[:shared + own], np.concatenate([x[:shared], x[shared + own:]])
        size = np.array([len(a)])
        assert abs(nd.similarity_estimates(nd.sketch(a)[None], nd.sketch(b)[None], size, size)[0] - shared / (shared + 2 * own)) < 0.12
        assert (np.maximum(nd.sketch(a), nd.sketch(b)) == nd.sketch(np.union1d(a, b))).all()


def test_odd_and_empty(odd_docs, no_docs):
    kept = nd.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    want = {str(r) for r in odd_docs.collect()}
    rows = [str(r) for r in kept.collect()]
    assert len(rows) == len(set(rows)) == len(want) and set(rows) == want
    assert nd.keep_one(no_docs).collect() == []


def test_few_pairs_go_to_the_sets_instead_of_shuffling_them(spark):
    sets = spark.createDataFrame([(n, bytes(8 * [n])) for n in range(40)], "node long, shingles binary")
    members = spark.createDataFrame([(1, n, n, 40) for n in range(40)], "bucket long, node long, root long, members long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = nd._linked_in_blocks(members, sets, 80)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
