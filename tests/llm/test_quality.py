import re
from collections import Counter

from gridsettle.llm import quality


def counts(text):
    """The same counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark, odd_docs, data_dir):
    texts = [r.text for r in odd_docs.collect()]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    for t in texts:
        assert quality.text_counts(t) == counts(t)


def test_bad_host_rejects_only_what_breaks_a_rule(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    noisy = " ".join(f"word{i}###" for i in range(40))
    rows = [(i, noisy, "bad") for i in range(50)] + [(100, clean, "bad"), (101, noisy, "good")] + [(200 + i, clean, "good") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {100, 101} | {200 + i for i in range(50)}


def test_rates_shrink_towards_the_corpus(spark):
    rows = [("a", i < 50) for i in range(100)] + [("b", True)] + [("c", False)] * 20 + [(f"d{k}", False) for k in range(100) for _ in range(20)]
    rate = {r.host: r.rate for r in quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    # One failure in one document says less than 50 in 100.
    assert rate["c"] < rate["b"] < rate["a"] < 0.5


def test_hosts_of_one_document_are_not_judged_by_it(spark):
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(i, words + " ###" * 3 if i % 10 == 0 else words, f"host{i}") for i in range(300)]
    assert quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 300


def test_report_equals_plain_rules(spark, data_dir):
    """The registered job against counts in plain Python and the beta prior worked out host by host."""
    tables = f"{data_dir}/sf0.01"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    want, hosts = {}, {}
    for d, r in docs.items():
        c = counts(r.text)
        base = c[0] < 20 or 100 * c[4] > 30 * c[0]
        soft = c[2] > 0.1 * c[0] or c[3] > 0.05 * c[0] or c[1] > 12 * c[0]
        want[d] = c, base, soft
        hosts.setdefault(r.source or "", []).append(base or soft)
    mean = sum(map(sum, hosts.values())) / len(docs)
    spread = sum((sum(h) / len(h) - mean) ** 2 for h in hosts.values()) / len(hosts)
    chance = sum(1 / len(h) for h in hosts.values()) / len(hosts)
    alike = (spread / (mean * (1 - mean)) - chance) / (1 - chance)
    strength = min(max(1 / alike - 1, 1), 1e6) if alike > 0 else 1e6
    rows = quality.quality_report(spark, tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        c, base, soft = want[r.doc_id]
        h = hosts[docs[r.doc_id].source or ""]
        bad = (sum(h) + mean * strength) / (len(h) + strength) >= 0.5
        assert ((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words), r.base_failed, r.kept) == (c, base, not base and not (soft and bad))


def test_odd_and_empty(odd_docs, no_docs):
    good = quality.keep_good(odd_docs)
    assert good.columns == odd_docs.columns
    assert {r.doc_id for r in good.collect()} <= {r.doc_id for r in odd_docs.collect()}
    assert quality.keep_good(no_docs).collect() == []
