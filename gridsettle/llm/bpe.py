"""Byte-level BPE encoding and decoding.

A byte-level split pattern never joins a character to white space that
follows it, so every place where white space follows another character is a
boundary of pre-tokens, no matter where splitting began.  Texts are cut into
chunks that run on to the next such place, where the neighbours' boundaries
agree.  Long texts are encoded chunk by chunk in different tasks and stitched
in order; inside a task the units between such places are encoded once and
then looked up.  Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.llm.common import FEW_ROWS, documents, stored

#: The public split pattern that goes with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Unicode white space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CHUNK_CHARS = 1 << 15
#: Memory for remembered units, and what each takes besides its text and ids.
REMEMBERED_BYTES, ENTRY_BYTES = 48 << 20, 200
#: Marks that never share a token with a letter or digit before them.
MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class _Units(dict):
    """Ids of each unit as bytes; short units are remembered, up to a bound of memory."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding, self.held = encoding, 0

    def __missing__(self, unit: str) -> bytes:
        core = unit.rstrip(MARKS)
        if len(core) < len(unit) and core[-1:].isalnum():
            ids = self[core] + self[unit[len(core):]]
        else:
            ids = np.array(self.encoding.encode_ordinary(unit), np.int32).tobytes()
        if len(unit) <= 64:
            self.held += len(unit) + len(ids) + ENTRY_BYTES
            if self.held > REMEMBERED_BYTES:
                self.clear()
                self.held = 0
            self[unit] = ids
        return ids


@lru_cache(maxsize=2)
def _codec(path: str) -> tuple[_Units, pa.Array]:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return _Units(encoding), pa.array(table, pa.binary())


def encoder(path: str):
    """A column function from text to its array of token ids; null gives an empty array."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        units, _ = _codec(path)
        for texts in batches:
            ids = [b"".join(map(units.__getitem__, UNITS.findall(t.as_py() or ""))) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode


def joined_tokens(ids: pa.ListArray, table: pa.Array) -> pa.Array:
    """The bytes of each array of token ids, looked up and joined for all of them at once; null stays null."""
    tokens = pa.ListArray.from_arrays(ids.offsets, table.take(ids.values))
    return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


def decoder(path: str):
    """A column function from an array of token ids to the bytes of the text."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, table = _codec(path)
        for ids in batches:
            yield joined_tokens(ids, table)

    return decode


def chunks(text: Column, size: int) -> Column:
    """``text`` cut where white space follows another character, at the first such place after each ``size`` characters."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{{size}}}.*?[^{SPACE}](?=[{SPACE}])|.+"), F.lit(0))


def encode_documents(docs: DataFrame, path: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id and token ids of every document.

    Null and empty texts have no ids.  Texts of more than two chunks are
    encoded chunk by chunk across the cluster.  Repeated rows stay repeated.
    """
    encode = encoder(path or ranks_path())
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    long = F.length("text") > 2 * chunk_chars
    short = docs.filter(~long).select("doc_id", encode("text").alias("ids"))
    pieces = (
        docs.filter(long).groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))
        .select("doc_id", "copies", F.sha2("text", 256).alias("text_key"), F.posexplode(chunks(F.col("text"), chunk_chars)).alias("part", "piece"))
        .repartition("text_key", "part")
        .select("doc_id", "copies", "text_key", "part", encode("piece").alias("ids"))
    )
    stitched = (
        pieces.groupBy("doc_id", "text_key", "copies")
        .agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
        .select("doc_id", F.flatten("parts.ids").alias("ids"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("doc_id", "ids")
    )
    return short.unionByName(stitched)


def encoding_report(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    encoded = encode_documents(documents(spark, tables))
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(ranks_path())("ids"), 256).alias("decoded_sha256"))
    return stored(digests, "token-digests", FEW_ROWS)
