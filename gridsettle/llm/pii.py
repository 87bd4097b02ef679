"""Personal data and secrets in texts.

Fixed patterns find e-mail addresses, IP addresses, card numbers, phone
numbers and long hexadecimal keys.  These seeds teach the labels that people
write before such data (``card no: ...``, ``token = "..."``) and the phrases
around it in running text (``reach me at ...``): labels, phrases and their
values form a graph, and in each round a label or phrase is scored by how many
of its values are trusted and a value by its best label.  Values of trusted
labels and phrases are then found too, whatever they look like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.llm.common import documents, sized_for_broadcast, stored

KINDS = ["email", "ip", "card", "phone"]
SECRET = "secret"
ROUNDS = 3
MIN_TRUST = 0.5
MIN_SEEDS = 3
#: Pseudo-counts that keep labels with few values from being trusted.
DOUBT = 1.0
#: Least share of seeds among all that stands inside a phrase.
MIN_SHARE = MIN_TRUST / 2
#: Phrases and labels that are sent to every task; joins with more of them are shuffled.
MAX_PHRASES = 200_000
#: Places for the hashes of phrases: 2**27 bits are 16 MB, however many phrases there are.
PLACE_BITS = 27
BITMAP = 32768
#: Words that are looked up at once, and phrases counted before they are handed on.
RUN_WORDS = 50_000

LOCAL_PART = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Starting at a digit lets the search skip everything else; it must be the first of its number.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
KEY = re.compile(r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])")
#: A digit beside a hexadecimal letter: every key has one, and most texts have none.
KEY_HINT = re.compile(r"[0-9](?:(?=[A-Fa-f])|(?<=[A-Fa-f][0-9]))")
LABELLED = re.compile(r"""(?<!\w)([^\W\d]\w{1,30})["']?[ \t]{0,3}[:=][ \t]{0,3}["']?([^\s"',;<>]{4,})""")
#: A number with its groups, or a word.  The first check spares most words the search for a number.
UNIT = re.compile(r"""(?=[+(0-9])\+?\(?[0-9][0-9().-]*+(?!\w)(?:[ ]\(?[0-9][0-9().-]*+(?!\w))*+|[^\s"',;<>()]+""")
#: Words before and after a value that make up a phrase.
PHRASES = [(3, 0), (2, 0), (1, 1), (0, 2)]
#: Signs after a word that don't belong to it.
CLOSING = ".:!?)"
#: The words of phrases, by how many stand before and after the value.
Phrases = dict[tuple[int, int], set[tuple[str, ...]]]
NOT_DIGITS = re.compile("[^0-9]+")
VALUE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("value", pa.string()), ("kind", pa.string())])
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
FOUND = f"spans {SPANS}, labelled array<struct<start:int,end:int,label:string,value:string,kind:string>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (c := ord(text[start - 1])) < 128 and c in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (free := domain.end())
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, place of the kind, kind, end) of the four base kinds, in order."""
    found = [(a, 0, "email", b) for a, b in emails(text)]
    found += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, "card", m.end()))
    if "+" in text:
        found += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def labelled_values(text: str, seeds: list[tuple[int, int, str, int]]) -> list[dict]:
    """Values that follow a label; ``kind`` is that of the seed they touch, if any."""
    if ":" not in text and "=" not in text:
        return []
    values, k = [], 0
    for m in LABELLED.finditer(text):
        start, end = m.span(2)
        while k < len(seeds) and seeds[k][3] <= start:
            k += 1
        kind = seeds[k][2] if k < len(seeds) and seeds[k][0] < end else None
        values.append({"start": start, "end": end, "label": m[1].lower(), "value": m[2], "kind": kind})
    return values


def all_seeds(text: str) -> list[tuple[int, int, str, int]]:
    """Spans of the base kinds and of keys, in order."""
    keys = KEY.finditer(text) if KEY_HINT.search(text) else ()
    return sorted(base_spans(text) + [(m.start(), len(KINDS), SECRET, m.end()) for m in keys])


def words_of(text: str, seeds: list[tuple[int, int, str, int]]) -> tuple[list[str], list[tuple[int, int]]]:
    """Words of a text in lower case, each seed being one word, whatever signs it has; and (word number, seed number) of the seeds."""
    words, places, done = [], [], 0
    for k, (start, _, kind, end) in enumerate([*seeds, (len(text), 0, "", len(text))]):
        if start >= done:
            words += [(w.rstrip(CLOSING) or w).lower() for w in UNIT.findall(text, done, start)]
            if kind:
                places.append((len(words), k))
                words.append(f"<{kind}>")
            done = end
    return words, places


def contexts(words: list[str], before: int, after: int) -> Iterator[tuple[str, ...]]:
    """The words around each word that has enough on both sides; the first is word number ``before``."""
    return zip(*[words[k:len(words) - before - after + k] for k in [*range(before), *range(before + 1, before + 1 + after)]])


def phrase_label(before: int, context: tuple[str, ...]) -> str:
    return "\n".join([str(before), *context])


def seed_contexts(text: str, seeds: list[tuple[int, int, str, int]]) -> Iterator[tuple[str, str]]:
    """(phrase, value) of every phrase around a seed."""
    words, places = words_of(text, seeds)
    for i, k in places:
        for before, after in PHRASES:
            if before <= i < len(words) - after:
                yield phrase_label(before, tuple(words[i - before:i] + words[i + 1:i + 1 + after])), text[seeds[k][0]:seeds[k][3]]


def phrased_values(text: str, seeds: list[tuple[int, int, str, int]], known: Phrases) -> list[dict]:
    """Values inside the known phrases: seeds, or single words or numbers."""
    words, places = words_of(text, seeds)
    hits = [(i, phrase_label(before, c)) for (before, after), wanted in known.items() if not wanted.isdisjoint(contexts(words, before, after))
            for i, c in enumerate(contexts(words, before, after), before) if c in wanted]
    if not hits:
        return []
    # Only texts with a hit are gone through again for the places of their words.
    units, done = [], 0
    for start, kind, end in [*[(seeds[k][0], seeds[k][2], seeds[k][3]) for _, k in places], (len(text), None, len(text))]:
        units += [(m.start(), m.start() + len(m[0].rstrip(CLOSING) or m[0]), None) for m in UNIT.finditer(text, done, start)]
        units.append((start, end, kind))
        done = end
    return [{"start": a, "end": b, "label": label, "value": text[a:b], "kind": kind} for i, label in hits for a, b, kind in [units[i]]]


def as_seeds(spans: pa.Scalar) -> list[tuple[int, int, str, int]]:
    return [(s["start"], s["rank"], s["kind"], s["end"]) for s in spans.as_py()]


def as_phrases(labels: Iterable[str]) -> Phrases:
    known: Phrases = {}
    for label in labels:
        before, *context = label.split("\n")
        known.setdefault((int(before), len(context) - int(before)), set()).add(tuple(context))
    return known


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _phrase_places(before: int, around: list[np.ndarray]) -> list[np.ndarray]:
    """The two places of each phrase, from the hashes of its first words, its second words and so on."""
    h = np.full(len(around[0]), before + 1, np.uint64)
    for words in around:
        h = _mixed(h * np.uint64(0x9E3779B97F4A7C15) + words)
    return [(h >> np.uint64(64 - PLACE_BITS)).astype(np.int64), (h & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)]


def phrase_bits(phrases: DataFrame) -> Broadcast:
    """A bit for each place, set where a phrase of the rows (label) has one of its two; empty without phrases."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (before, _), contexts_ in as_phrases(batch.column(0).to_pylist()).items():
                places = np.concatenate(_phrase_places(before, [_word_hashes(list(words)) for words in zip(*contexts_)]))
                yield pa.RecordBatch.from_arrays([pa.array((places // BITMAP).astype(np.int32)), pa.array(places % BITMAP)], ["part", "bit"])

    # However many phrases there are, they come back as 4,096 bitmaps at most.
    parts = phrases.select("label").mapInArrow(place, "part int, bit long").groupBy("part").agg(
        F.call_function("bitmap_construct_agg", F.col("bit")).alias("bits")).collect()
    bits = np.zeros((1 << PLACE_BITS) // 8 if parts else 0, np.uint8)
    for row in parts:
        bits[row.part * BITMAP // 8:(row.part + 1) * BITMAP // 8] = np.frombuffer(row.bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(bits.tobytes())


def likely_phrases(texts: Iterable[tuple[str, list[tuple[int, int, str, int]]]], bits: bytes) -> Iterator[tuple[int, str]]:
    """(text number, label) wherever the words around a word have both places set in ``bits``.

    That holds for every occurrence of the phrases that ``bits`` was made of, and rarely for others.
    """
    marks = np.frombuffer(bits, np.uint8)

    def look_up(words: list[str], ends: list[int], first: int) -> Iterator[tuple[int, str]]:
        hashes = _word_hashes(words)
        for before, after in PHRASES:
            n = len(words) - before - after
            if n <= 0:
                continue
            around = [*range(before), *range(before + 1, before + 1 + after)]
            one, other = _phrase_places(before, [hashes[k:k + n] for k in around])
            at = np.flatnonzero(marks[one >> 3] >> (one & 7).astype(np.uint8) & 1)
            at = at[(marks[other[at] >> 3] >> (other[at] & 7).astype(np.uint8) & 1).astype(bool)]
            text = np.searchsorted(ends, at, side="right")
            # Words of two texts are no phrase.
            whole = text == np.searchsorted(ends, at + before + after, side="right")
            for i, k in zip(at[whole].tolist(), text[whole].tolist()):
                yield first + k, phrase_label(before, tuple(words[i + j] for j in around))

    words, ends, first = [], [], 0
    for text, seeds in texts:
        words += words_of(text, seeds)[0]
        ends.append(len(words))
        if len(words) >= RUN_WORDS:
            yield from look_up(words, ends, first)
            words, ends, first = [], [], first + len(ends)
    yield from look_up(words, ends, first)


def trusted_phrases(found: DataFrame, min_seeds: int = MIN_SEEDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Phrases around several different seeds that seldom stand around anything else as rows (label), from rows (text, spans).

    All phrases with ``min_seeds`` seeds are counted in all texts, and those stay whose occurrences
    are seeds to at least ``min_share``.  Tasks get a bitmap of fixed size to find them, and a join
    on the phrases themselves drops what only looks like one.
    """

    def around_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = Counter(p for text, spans in zip(*batch.columns) for p in seed_contexts(text.as_py(), as_seeds(spans)))
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.string()),
                                              pa.array(pairs.values(), pa.int64())], ["label", "value", "n"])

    pairs = found.filter(F.size("spans") > 0).select("text", "spans").mapInArrow(around_seeds, "label string, value string, n long")
    backed = stored(pairs.groupBy("label", "value").agg(F.sum("n").alias("n")).groupBy("label").agg(
        F.count(F.lit(1)).alias("seeds"), F.sum("n").alias("around_seeds")).filter(F.col("seeds") >= min_seeds), "seed-phrases")
    bits = phrase_bits(backed)
    if not bits.value:
        return backed.select("label")

    def everywhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["label", "n"])

        counts: Counter = Counter()
        texts = ((text.as_py(), as_seeds(spans)) for batch in batches for text, spans in zip(*batch.columns))
        for _, label in likely_phrases(texts, bits.value):
            counts[label] += 1
            if len(counts) >= RUN_WORDS:
                yield counted(counts)
                counts.clear()
        yield counted(counts)

    total = found.filter("text != ''").select("text", "spans").mapInArrow(everywhere, "label string, n long").groupBy("label").agg(F.sum("n").alias("total"))
    kept = backed.join(total, "label").filter(F.col("around_seeds") >= min_share * F.col("total"))
    return stored(kept.select("label"), "trusted-phrases")


def seed_phrases(found: DataFrame, min_seeds: int = MIN_SEEDS, min_share: float = MIN_SHARE) -> Phrases:
    """The trusted phrases in memory, to search single texts with ``phrased_values``."""
    return as_phrases(r.label for r in trusted_phrases(found, min_seeds, min_share).collect())


def find_seeds(texts: Column) -> Column:
    """spans (base kinds and keys) and values with a label of each text; null counts as empty."""

    @F.arrow_udf(f"struct<{FOUND.replace('spans ', 'spans:').replace('labelled ', 'labelled:')}>")
    def find(batch: pa.Array) -> pa.Array:
        rows = []
        for text in batch:
            text = text.as_py() or ""
            seeds = all_seeds(text)
            rows.append({"spans": [dict(zip(("start", "rank", "kind", "end"), s)) for s in seeds], "labelled": labelled_values(text, seeds)})
        span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("labelled", pa.list_(VALUE))]))

    return find(texts)


def find_phrased(found: DataFrame, phrases: DataFrame) -> DataFrame:
    """Values inside the phrases (label) as rows (row, start, end, label, value, kind), from rows (row, text, spans)."""
    bits = phrase_bits(phrases)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, text, spans = batch.columns
            likely: dict[int, set[str]] = {}
            for k, label in likely_phrases(((t.as_py(), as_seeds(s)) for t, s in zip(text, spans)), bits.value):
                likely.setdefault(k, set()).add(label)
            rows = [{"row": row[k].as_py(), **v} for k, labels in likely.items() for v in phrased_values(text[k].as_py(), as_seeds(spans[k]), as_phrases(labels))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("row", pa.int64()), *VALUE]))

    texts = found.filter("text != ''") if bits.value else found.limit(0)
    values = texts.select("row", "text", "spans").mapInArrow(find, "row long, start int, end int, label string, value string, kind string")
    return values.join(sized_for_broadcast(phrases, MAX_PHRASES), "label", "left_semi").select("row", "start", "end", "label", "value", "kind")


def trusted_labels(labelled: DataFrame, rounds: int = ROUNDS, min_trust: float = MIN_TRUST, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Labels worth trusting, with the kind most of their seeds have, from rows (label, value, kind or null).

    Labels with fewer than ``min_seeds`` different seeds are not trusted, and vouch for no value either.
    """
    kinds = labelled.filter("kind is not null").groupBy("label", "value").agg(F.max("kind").alias("kind")).groupBy("label", "kind").agg(
        F.count(F.lit(1)).alias("n")).groupBy("label").agg(F.max_by("kind", F.struct("n", "kind")).alias("kind"), F.sum("n").alias("seeds"))
    kinds = stored(kinds.filter(F.col("seeds") >= min_seeds), "label-kinds")
    edges = labelled.join(sized_for_broadcast(kinds.select("label"), MAX_PHRASES), "label", "left_semi")
    edges = stored(edges.groupBy("label", "value").agg(F.max("kind").alias("kind")), "label-graph")
    values = edges.filter("kind is not null").select("value").distinct().withColumn("trust", F.lit(1.0))
    for _ in range(rounds):
        labels = stored(
            edges.join(values, "value", "left").groupBy("label")
            .agg((F.sum(F.coalesce("trust", F.lit(0.0))) / (F.count(F.lit(1)) + DOUBT)).alias("trust")), "label-trust")
        values = edges.join(labels, "label").groupBy("value").agg(
            F.greatest(F.max("trust"), F.max(F.col("kind").isNotNull().cast("double"))).alias("trust"))
    return labels.filter(F.col("trust") >= min_trust).join(kinds, "label").select("label", "kind", "trust")


def find_private_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc`` and their ``spans`` in order: seeds, and values of trusted labels and phrases.

    Null and empty texts have no spans; repeated rows are searched one by one.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), find_seeds(F.col("text")).alias("found"))
    # The row number is stored with the rows, so it stays the same whenever they are read.
    rows = stored(rows.select("doc", "found.*", F.monotonically_increasing_id().alias("row")), "private-data")
    texts = rows.select("row", F.col("doc.text").alias("text"), "spans")
    phrased = stored(find_phrased(texts, trusted_phrases(texts)), "phrased-values")
    values = rows.select("row", F.explode("labelled").alias("v")).select("row", "v.*").unionByName(phrased)
    labels = trusted_labels(values.select("label", "value", "kind")).withColumnRenamed("kind", "label_kind")
    rank = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, KINDS)), F.col("label_kind")), F.lit(0)) - 1, F.lit(len(KINDS)))
    # A value can have several labels and phrases; the most trusted one gives its kind.
    best = values.filter(F.col("kind").isNull()).join(sized_for_broadcast(labels, MAX_PHRASES), "label").groupBy("row", "start", "end").agg(
        F.max_by("label_kind", F.struct("trust", "label")).alias("label_kind"))
    more = stored(best.groupBy("row").agg(
        F.collect_list(F.struct("start", rank.cast("int").alias("rank"), F.col("label_kind").alias("kind"), "end")).alias("more")), "more-values")
    # Few texts have such values, and then no text has to be shuffled to get them.
    return rows.drop("labelled").join(sized_for_broadcast(more, MAX_PHRASES), "row", "left").select(
        "doc", F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))).alias("all_spans"), F.col("spans").alias("seed_spans"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; other columns stay."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            if found:
                parts, done = [], 0
                for s in found:
                    if s["end"] > done:
                        parts += [text[done:max(s["start"], done)], f"<{s['kind'].upper()}>"] if s["start"] >= done else []
                        done = s["end"]
                text = "".join(parts) + text[done:]
            out.append(text)
        return pa.array(out, pa.string())

    found = find_private_data(docs)
    return found.select(*[replace("doc.text", "all_spans").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("seed_spans", lambda s: s["kind"] == kind))


def private_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_private_data(documents(spark, tables).select("doc_id", "text"))
    base = F.filter("seed_spans", lambda s: s["rank"] < len(KINDS))
    return found.select(
        "doc.doc_id", *[_count(kind).cast("long").alias(f"n_{kind}") for kind in KINDS], F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("all_spans")).alias("spans"))
