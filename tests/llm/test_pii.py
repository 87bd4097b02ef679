import hashlib
import random
import re

from pyspark.sql import functions as F

from gridsettle.llm import pii


def plain(text):
    """The base kinds by the plain patterns."""
    found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(d) <= 19 and (sum(d[::2]) + sum(x * 2 - 9 * (x > 4) for x in d[1::2])) % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    found += [(m.start(), 3, "phone", m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


#: Addresses and numbers made up for the test.
TRICKY = [
    "a@b.co,x@@y.de x@y@z.org .@-.- a@b", "1.2.3.4.5.6.7.8 999.1.1.1 1.1.1.0001 12.34.56.78.", "4111 1111-1111 1111 4111111111111112 4111  1111",
    "+1 (437) 555-0689 +12 +49-30-12345678) + 1 +1+123456789", "é@x.de ünï@bücher.de ok@bücher.de a.b%c+d-e@x-y.z-1.com.", "1.2.3", "9" * 500 + "@" + "a." * 50 + "b",
]


def test_base_kinds_match_the_plain_patterns(spark, data_dir):
    texts = TRICKY + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect() if r.text]
    for t in texts:
        assert pii.base_spans(t) == plain(t)


#: Slower forms of the patterns, which say the same without helping the search.
PLAIN_KEY = re.compile(r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])")
PLAIN_UNIT = re.compile(r"""\+?\(?[0-9][0-9().-]*+(?!\w)(?:[ ]\(?[0-9][0-9().-]*+(?!\w))*+|[^\s"',;<>()]+""")


def test_keys_and_words_match_the_plain_patterns():
    # Keys, numbers and noise made up for the test.
    draw = random.Random(5)
    parts = ["a" * 31, "b" * 20, "1", "0" * 31, "9" * 20, "F", "A1" * 16, "a1" * 16, "g", " ", " ", "+", "(", ")", ".", "-", ",", "é", "٣", "'", "+1 (437) 555-0142", "3.5kg"]
    texts = TRICKY + ["", "1" + "a" * 31, "a" * 31 + "1", "x" + "a1" * 16] + ["".join(draw.choices(parts, k=draw.randrange(1, 9))) for _ in range(20_000)]
    for t in texts:
        assert [(a, b) for a, _, kind, b in pii.all_seeds(t) if kind == pii.SECRET] == [m.span() for m in PLAIN_KEY.finditer(t)]
        assert pii.UNIT.findall(t) == PLAIN_UNIT.findall(t)
        assert pii.base_spans(t) == plain(t)


def test_texts_without_mixed_digits_are_not_searched_for_keys(monkeypatch):
    monkeypatch.setattr(pii, "KEY", None)
    assert pii.all_seeds("Built in 1987, abode of 12 bees.") == []


def test_trusted_label_finds_other_values(spark):
    rows = [(i, f"hello there mail: user{i}@example.com and color: blue{i}") for i in range(30)] + [(100, "mail: user-at-home"), (101, "color: green"), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[100] == "mail: <EMAIL>" and masked[101] == "color: green" and masked[102] is None
    assert masked[3] == "hello there mail: <EMAIL> and color: blue3"


def test_trusted_phrase_finds_other_values(spark):
    # Numbers and sentences made up for the test.
    rows = [(i, f"Case {i}. You can reach me at +1 437 555 {1000 + i} today, the sky is grey{i} today.") for i in range(30)]
    rows += [(100, "Please reach me at 555-0142."), (101, "or reach me at 555 0143, thanks"), (102, "we met at noon and the sky is blue")]
    masked = {r.doc_id: r.text for r in pii.mask(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[100] == "Please reach me at <PHONE>." and masked[101] == "or reach me at <PHONE>, thanks" and masked[102] == rows[-1][1]
    assert masked[3] == "Case 3. You can reach me at <PHONE> today, the sky is grey3 today."


def test_long_values_are_masked_whole(spark):
    # Keys made up for the test.
    rows = [(i, f'token = "{i:032x}a"') for i in range(30)] + [(100, 'token = "' + "xY7." * 100 + 'end" stays'), (101, "see " + "0a" * 100 + " there")]
    masked = {r.doc_id: r.text for r in pii.mask(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[100] == 'token = "<SECRET>" stays' and masked[101] == "see <SECRET> there"


def test_odd_and_empty(odd_docs, no_docs):
    masked = pii.mask(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_docs.collect()))
    assert pii.mask(no_docs).collect() == []


def test_report(spark, data_dir):
    rows = {r.doc_id: r for r in pii.private_data_report(spark, f"{data_dir}/sf0.001").collect()}
    for d in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect():
        spans = [f"{k}:{a}:{b}" for a, _, k, b in plain(d.text or "")]
        assert rows[d.doc_id].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(rows[d.doc_id].spans.split(",")) | {""}


def test_phrases_around_few_seeds_are_left_out(spark):
    # Addresses and sentences made up for the test.
    texts = [f"please write to me{i}@example.com now" for i in range(9)] + [f"it was in {x}" for x in [*"abcdefgh" * 5, "p1@x.de", "p2@x.de", "p3@x.de"]]
    found = [(t, [dict(zip(("start", "rank", "kind", "end"), s)) for s in pii.all_seeds(t)]) for t in texts]
    phrases = pii.seed_phrases(spark.createDataFrame(found, f"text string, spans {pii.SPANS}"))
    assert phrases == {(3, 0): {("please", "write", "to")}, (2, 0): {("write", "to")}, (1, 1): {("to", "now")}}
    values = pii.phrased_values("Now, please write to (him) now. Write to: ab@c.de", pii.all_seeds("Now, please write to (him) now. Write to: ab@c.de"), phrases)
    assert {(v["value"], v["kind"]) for v in values} == {("him", None), ("ab@c.de", "email")} and len(values) == 4


def test_rare_phrases_count_however_many_others_there_are(spark):
    # Addresses, numbers and sentences made up for the test.
    many = spark.range(200_000).selectExpr("concat('kindly write to u', id, '@example.com right now') as text")
    few = spark.range(4).selectExpr("concat('please ring me at +1 437 555 100', id) as text")
    seeds = many.union(few).select("text", pii.find_seeds(F.col("text"))["spans"].alias("spans"))
    assert pii.seed_phrases(seeds)[3, 0] == {("kindly", "write", "to"), ("ring", "me", "at")}
