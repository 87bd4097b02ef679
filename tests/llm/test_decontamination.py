from collections import Counter

from pyspark.sql import functions as F

from gridsettle.llm import decontamination as dc


def grams(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute(docs, items, least=0.8):
    """Every item-sized window of every document against every item."""
    found, wanted = {}, [(i, grams((item or "").lower().split())) for i, item in items]
    for d, text in docs:
        words = (text or "").lower().split()
        every = grams(words)
        for i, want in wanted:
            if not every & want:
                continue
            n = want.total() + 4
            for at in range(max(len(words) - n, 0) + 1):
                have = grams(words[at:at + n])
                s = (have & want).total() / (have | want).total()
                if s >= least and s > found.get((d, i), 0):
                    found[d, i] = s
    return found


def test_planted_passages(spark, data_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").collect()]
    long = [t for _, t in items if len(t.split()) >= 45]
    # Made-up variants: cut at either end, one word changed, one added, upper case, other white space.
    for k, t in enumerate(long):
        w = t.split()
        docs += [(1000 + 10 * k, "before it " + " ".join(w[2:]) + " after it and more"), (1001 + 10 * k, " ".join(w[:20] + ["changed"] + w[21:])),
                 (1002 + 10 * k, "x " + " ".join(w[:30] + ["added"] + w[30:]) + " y"), (1003 + 10 * k, "\n\t".join(w).upper()), (1004 + 10 * k, " ".join(w[:20]))]
    want = brute(docs, items)
    rows = dc.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): r.similarity for r in rows}
    assert len(got) == len(rows) and set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-9 for k in got)
    assert len(got) > 5


def test_short_items(spark):
    """Items of fewer words than a shingle are found where they stand whole."""
    items = spark.createDataFrame([(1, "What is blue cheese"), (2, "Photosynthesis"), (3, "a b c d e f")], "item_id long, text string")
    docs = [(1, "so what  is BLUE\ncheese made of"), (2, "what is blue"), (3, "photosynthesis, or photosynthesis"), (4, "blue cheese"), (5, "a b c d e"), (6, "x a b c d e f")]
    rows = dc.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in rows} == {(1, 1, 1, 4), (3, 2, 2, 1), (6, 3, 1, 6)}


def test_report_finds_what_was_planted(spark, data_dir):
    """The registered job over the stored tables gives what a search of every window gives."""
    tables = f"{data_dir}/sf0.01"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tables}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {(r.doc_id, r.item_id) for r in dc.contamination_report(spark, tables).collect()} == set(brute(docs, items))


def test_odd_and_empty(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "too short"), (4, "The same line the same line the same line"), (4, "The same line the same line the same line")], "item_id long, text string")
    odd_docs = odd_docs.withColumn("found_key", F.lit(1)).withColumn("found_id", F.lit("x"))
    left = dc.remove_contaminated(odd_docs, items)
    assert left.columns == odd_docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in odd_docs.collect() if not (r.text or "").startswith("The same line"))
    assert dc.remove_contaminated(no_docs, items).collect() == [] and dc.find_passages(odd_docs, items.limit(0)).collect() == []
