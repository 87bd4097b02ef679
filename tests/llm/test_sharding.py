import zlib
from collections import Counter, defaultdict

from gridsettle.llm.sharding import assign_shards


def check(rows, docs, shards):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))


def test_even_bytes_with_a_hot_text(spark):
    docs = [(i, "copied text" if i % 3 == 0 else f"text {i} " * (i % 50)) for i in range(6000)]
    rows = assign_shards(spark.createDataFrame(docs, "doc_id long, text string"), shards=10).collect()
    check(rows, docs, 10)
    size = Counter()
    for r in rows:
        size[r["shard"]] += r.size
    largest = max(r.size for r in rows)
    assert len(size) == 10 and max(size.values()) - min(size.values()) <= 2 * largest


def test_identical_rows_split(spark):
    docs = [(None, None)] * 1000 + [(1, "x" * 100)] * 500
    rows = assign_shards(spark.createDataFrame(docs, "doc_id long, text string"), shards=5).collect()
    check(rows, docs, 5)
    assert len({r["shard"] for r in rows}) == 5


def test_odd_and_empty(odd_docs, no_docs):
    check(assign_shards(odd_docs).collect(), [(r.doc_id, r.text) for r in odd_docs.collect()], 40)
    assert assign_shards(no_docs).collect() == []
