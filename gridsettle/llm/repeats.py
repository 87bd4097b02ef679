"""Removal of passages that repeat across documents.

Every string of 50 bytes that also starts in an earlier document is removed.
The strings are ranked in rounds, as in prefix doubling: positions are sorted
by a short string first, those whose rank nobody shares leave, and the rest are
ranked again by longer strings until the full 50 bytes decide.

The first round needs no entry per byte.  Of the 24-byte strings inside a
50-byte string, the one with the smallest hash is its anchor.  Equal strings
have equal anchors, and neighbours mostly share theirs, so one entry stands for
about 14 positions.  An entry also carries a hash of all text its positions
cover: where that is shared with an earlier document, all of them are settled
at once.  Only what shares the anchor but not the text goes into the round over
the single positions.  Shorter anchors would need fewer entries at first, but
common phrases would then leave many more positions open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.llm.common import FEW_ROWS, documents, stored

LENGTH, ANCHOR = 50, 24
#: Bytes hashed at once; longer texts are taken in pieces that overlap by less than one string.
PIECE = 1 << 18
PLACE_BITS = np.uint64(24)
PART_BYTES = 1 << 24
#: Entries packed at once: with fewer, each part would get only a handful at a time.
SENT = 1 << 19
LEAST_PARTS = 16
NO_DOC_ID = 2**63 - 1
FACTOR = 0x9E3779B97F4A7C15
#: An entry: rank keys, document, first position and how many more positions follow it.
FIELDS = {"key": np.uint64, "cover": np.uint64, "doc_id": np.int64, "text_key": np.int64, "start": np.int32, "more": np.uint8}
ENTRIES = "part int, settled boolean, " + ", ".join(f"`{f}` binary" for f in FIELDS)
RUNS = "doc_id long, text_key long, removed array<long>, open array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte, the powers of the factor, and their inverses."""
    size = 2 * PIECE + LENGTH
    powers = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, f, np.uint64)])) for f in (FACTOR, pow(FACTOR, -1, 2**64))]
    return _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR)), *powers


class _Strings:
    """Hashes of any substrings of some bytes."""

    def __init__(self, text: np.ndarray):
        numbers, powers, self.inverses = _tables()
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(numbers[text] * powers[:len(text)])])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def _pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
    """Texts gathered to about PIECE bytes, with a row (text, place in it, place in the piece, length) for each part."""
    parts, rows, size = [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), PIECE):
            part = text[at:at + PIECE + LENGTH - 1]
            if size + len(part) > 2 * PIECE:
                yield b"".join(parts), np.array(rows)
                parts, rows, size = [], [], 0
            parts.append(part)
            rows.append((k, at, size, len(part)))
            size += len(part)
    if parts:
        yield b"".join(parts), np.array(rows)


def anchored(piece: bytes, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Entries of all 50-byte strings of a piece; ``text`` is the number of the text."""
    strings = _Strings(np.frombuffer(piece, np.uint8))
    at = np.arange(len(piece) - ANCHOR + 1)
    short = strings.hashes(at, at + ANCHOR)
    least, width, window = (short >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64), 1, LENGTH - ANCHOR + 1
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    whole = np.zeros(len(piece) + 1, np.int8)
    whole[rows[:, 2]] += 1
    whole[rows[:, 2] + rows[:, 3] - LENGTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(whole, dtype=np.int8))
    anchor = (least[starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    row = rows[np.searchsorted(rows[:, 2], starts[first], side="right") - 1]
    cover = strings.hashes(starts[first], starts[last] + LENGTH) + ((anchor[first] - starts[first]) * 64 + last - first).astype(np.uint64) * np.uint64(FACTOR)
    return {"key": short[anchor[first]], "cover": cover, "text": row[:, 0], "start": starts[first] - row[:, 2] + row[:, 1], "more": (last - first).astype(np.uint8)}


def _ranked(e: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts entries by rank; returns the order, which are settled by an earlier document, and which stay open."""
    order = np.lexsort((e["doc_id"], e["cover"], e["key"]))
    key, cover, doc_id = e["key"][order], e["cover"][order], e["doc_id"][order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new_cover = new_key | np.concatenate([[True], cover[1:] != cover[:-1]])
    firsts = np.flatnonzero(new_cover)
    settled = doc_id > doc_id[firsts][np.cumsum(new_cover) - 1]
    keys, group = np.flatnonzero(new_key), np.cumsum(new_key) - 1
    shared = (np.minimum.reduceat(doc_id, keys) != np.maximum.reduceat(doc_id, keys)) & (np.add.reduceat(new_cover.astype(np.int64), keys) > 1)
    return order, settled, shared[group] & ~settled


def _sent(e: dict[str, np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Entries packed by part.  Those that a document of the same batch settles go on by their own document."""
    order, settled, _ = _ranked(e)
    for done in (False, True):
        some = order[settled == done]
        part = ((e["text_key"][some].view(np.uint64) if done else e["key"][some]) % np.uint64(parts)).astype(np.int64)
        by_part = np.argsort(part, kind="stable") if done else np.lexsort((e["start"][some], e["text_key"][some], part))
        some, part = some[by_part], part[by_part]
        edges = np.searchsorted(part, np.arange(parts + 1))
        full = [k for k in range(parts) if edges[k] < edges[k + 1]]
        columns = [pa.array([(e[f][some[edges[k]:edges[k + 1]]] if not done or f not in ("key", "cover") else np.empty(0)).astype(kind).tobytes() for k in full], pa.binary()) for f, kind in FIELDS.items()]
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([done] * len(full), pa.bool_()), *columns], ["part", "settled", *FIELDS])


def _resolve(group: pa.Table) -> pa.Table:
    """Runs of positions of each document: removed, or open for the next round."""
    found = []
    for done in (False, True):
        rows = group.filter(pc.equal(group["settled"], done))
        e = {f: np.frombuffer(b"".join(rows[f].to_pylist()), kind) for f, kind in FIELDS.items()}
        e["start"] = e["start"].astype(np.int64)
        if len(e["start"]):
            order, settled, is_open = (np.arange(len(e["start"])), np.ones(len(e["start"]), bool), np.zeros(len(e["start"]), bool)) if done else _ranked(e)
            kept = settled | is_open
            order = order[kept]
            found.append((e["doc_id"][order], e["text_key"][order], e["start"][order] << 8 | e["more"][order], is_open[kept]))
    doc_id, text_key, runs, is_open = map(np.concatenate, zip(*found)) if found else (np.empty(0, t) for t in (np.int64, np.int64, np.int64, bool))
    order = np.lexsort((is_open, text_key, doc_id))
    doc_id, text_key, runs, is_open = doc_id[order], text_key[order], runs[order], is_open[order]
    first = np.flatnonzero(np.concatenate([[True], (doc_id[1:] != doc_id[:-1]) | (text_key[1:] != text_key[:-1])])) if len(runs) else np.empty(0, np.int64)
    edges = np.concatenate([first, [len(runs)]])
    lists = []
    for wanted in (False, True):
        before = np.concatenate([[0], np.cumsum(is_open == wanted)])
        lists.append(pa.ListArray.from_arrays(pa.array(before[edges], pa.int32()), pa.array(runs[is_open == wanted], pa.int64())))
    return pa.Table.from_arrays([pa.array(doc_id[first]), pa.array(text_key[first]), *lists], ["doc_id", "text_key", "removed", "open"])


def _positions(runs: np.ndarray) -> np.ndarray:
    """All positions of some runs, in order and once each."""
    more = (runs & 255) + 1
    return np.unique(np.repeat((runs >> 8) - np.cumsum(more) + more, more) + np.arange(more.sum()))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, runs) of the documents with strings that start in an earlier one.

    Missing ids come after all others.  Documents with the same id, repeated
    rows among them, do not remove each other's text.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    texts = texts.filter(F.octet_length("text") >= LENGTH)
    parts = max(LEAST_PARTS, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)

    def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for piece, rows in _pieces(batch.column(2).to_pylist()):
                e = anchored(piece, rows)
                text = e.pop("text")
                gathered.append(e | {"doc_id": ids[text], "text_key": keys[text]})
                size += len(text)
                if size >= SENT:
                    yield from _sent(_together(gathered), parts)
                    gathered, size = [], 0
        if gathered:
            yield from _sent(_together(gathered), parts)

    def by_position(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for doc_id, key, text, runs in zip(*(batch.column(k) for k in range(4))):
                text, at = np.frombuffer(text.as_py(), np.uint8), _positions(runs.values.to_numpy())
                for piece in range(0, len(text), PIECE):
                    here = at[np.searchsorted(at, piece):np.searchsorted(at, piece + PIECE)]
                    if len(here):
                        strings = _Strings(text[piece:piece + PIECE + LENGTH - 1])
                        gathered.append(_single(strings.hashes(here - piece, here - piece + LENGTH), doc_id.as_py(), key.as_py(), here))
                        size += len(here)
                    if size >= SENT:
                        yield from _sent(_together(gathered), parts)
                        gathered, size = [], 0
        if gathered:
            yield from _sent(_together(gathered), parts)

    first = stored(texts.mapInArrow(by_anchor, ENTRIES).groupBy("part").applyInArrow(_resolve, RUNS), "shared-anchors", FEW_ROWS)
    still = first.filter(F.size("open") > 0).groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("open")).alias("open"))
    second = texts.join(still, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "open").mapInArrow(by_position, ENTRIES)
    second = stored(second.groupBy("part").applyInArrow(_resolve, RUNS), "shared-strings", FEW_ROWS)
    both = first.union(second).filter(F.size("removed") > 0)
    return both.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("removed")).alias("runs"))


def _single(key: np.ndarray, doc_id: int, text_key: int, start: np.ndarray) -> dict[str, np.ndarray]:
    """Entries of single positions of one text."""
    n = len(key)
    return {"key": key, "cover": np.zeros(n, np.uint64), "doc_id": np.full(n, doc_id), "text_key": np.full(n, text_key),
            "start": start.astype(np.int32), "more": np.zeros(n, np.uint8)}


def _together(entries: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {f: np.concatenate([e[f] for e in entries]) for f in FIELDS}


def spans(runs: np.ndarray) -> list[tuple[int, int]]:
    """Bytes covered by the strings of some runs, as (start, end) of the longest stretches."""
    if not len(runs):
        return []
    runs = np.sort(runs)
    start = runs >> 8
    end = np.maximum.accumulate(start + (runs & 255) + LENGTH)
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    return list(zip(start[new].tolist(), end[np.concatenate([new[1:], [len(runs)]]) - 1].tolist()))


def cut(texts: Column, runs: Column) -> Column:
    """The bytes that are left of each text, and the spans that were removed."""

    @F.arrow_udf("struct<kept:binary,spans:array<struct<start:long,end:long>>>")
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, run in zip(texts, runs):
            text, kept, done = text.as_py() or b"", [], 0
            gone = spans(run.values.to_numpy()) if run.is_valid else []
            for start, end in gone:
                kept.append(text[done:start])
                done = end
            out.append({"kept": b"".join(kept) + text[done:] if gone else text, "spans": [{"start": a, "end": b} for a, b in gone]})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return remove(texts.cast("binary"), runs)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, the original ``text``, the bytes ``kept`` and the removed ``spans`` of every document; null counts as empty."""
    runs = repeated_runs(docs).select(F.col("doc_id").alias("run_id"), F.col("text_key").alias("run_key"), "runs")
    docs = docs.select("doc_id", "text")
    joined = docs.join(runs, (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)) == F.col("run_id")) & (F.xxhash64("text") == F.col("run_key")), "left")
    return joined.select("doc_id", "text", cut(F.col("text"), F.col("runs")).alias("c")).select("doc_id", "text", "c.*")


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    left = remove_repeats(documents(spark, tables))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
