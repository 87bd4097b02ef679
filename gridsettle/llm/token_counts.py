"""Token counts without token ids.

Most words are one token.  Which ones is proven once per tokenizer: every
vocabulary string that can end a word is encoded alone, and those that come out
as a single token need no merging wherever they stand as a pre-token.  A text's
count is one for each such pre-token; only the rest is merged.

Counts hold for tokenizers that drop white space, so that a word encodes alike
wherever it stands.  Words are numbered for a whole batch at once, and each
different word is counted once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridsettle.llm.common import documents
from gridsettle.llm.token_files import tokenizer_path
from gridsettle.llm.words import Words, byte_kinds, slices

MAX_TOKENS = 2048
REMEMBERED = 500_000
LONGEST_REMEMBERED = 32
WORD_END = "</w>"
#: Marks that never share a token with a letter or digit before them, nor end a special string's name.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[]^_`{}~"
#: Words of plain Latin letters, digits and marks, and how the tokenizer's own split pattern cuts them in lower case.
LATIN = re.compile("[!-~À-ÖØ-öø-ſ]+")
LATIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+")


def byte_spelling() -> list[str]:
    """The character that byte-level vocabularies write for each byte: printable ones as they are, the others from U+0100 up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


SPELLING = byte_spelling()


def spelled(part: str) -> str:
    return part if part.isascii() else part.encode().decode("latin-1").translate(SPELLING)


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The pre-tokens, in the vocabulary's own spelling, that encode alone as one token."""
    ends = [t.removesuffix(WORD_END) for t in tokenizer.get_vocab() if t.endswith(WORD_END)]
    return frozenset(t for t in ends if t and len(tokenizer.model.tokenize(t)) == 1)


class WordCounts(dict):
    """Tokens of each word, as bytes; short words are remembered, up to a bound."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.whole = whole_tokens(self.tokenizer)

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        if "<|" in text:  # may hold a special string, which the library takes out before anything else
            count = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            if LATIN.fullmatch(text):
                parts = map(spelled, LATIN_PARTS.findall(text.lower()))
            else:
                parts = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]
            count = sum(1 if p in self.whole else len(self.tokenizer.model.tokenize(p)) for p in parts)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count


@lru_cache(maxsize=2)
def _word_counts(path: str) -> WordCounts:
    return WordCounts(path)


def token_count(text: Column, path: str | None = None) -> Column:
    """How many tokens each text has, without begin and end tokens; null and empty texts have none."""
    path = path or tokenizer_path()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts, kinds = _word_counts(path), byte_kinds(marks=MARKS)
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for texts in slices(batch):
                words = Words(texts, kinds)
                numbers, distinct = words.numbered()
                each = np.fromiter(map(counts.__getitem__, distinct.to_pylist()), np.int64, len(distinct))
                found.append(np.diff(np.concatenate([[0], np.cumsum(each[numbers])])[words.rows]))
            yield pa.array(np.concatenate(found), pa.int64())

    return count(text)


def token_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    counted = documents(spark, tables).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
