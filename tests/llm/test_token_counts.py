"""Token counts against the library's own encoding."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridsettle.llm.token_counts import token_count, token_count_report, whole_tokens
from gridsettle.llm.token_files import tokenizer_path

ODD = ["", " ", "J̌ H̱ T̈ W̊ Y̊ J̌'s", "don't WE'LL 's '", "<|endoftext|>x <|EndOfText|> a<|startoftext|>b <|", "ÅŸİſ × ÷ ª µ ² ß", "Σίσυφος ΣΑΣ", "日本語 🎉🎉 १२",
       "no spaces" * 3000, "a,b.c! (d) \"e\" f-g_h 12345", "x\x1c\x1dy\x85z\xa0w　v"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def counted(library, texts):
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark, library):
    """Made-up texts of characters that tokenizers treat specially."""
    draw = random.Random(7)
    signs = list("aAbZ '.,!<|>09éÉ̌Jß́İΣς\xa0\x85\x0b\t\n日🎉ǅ") + ["<|endoftext|>", "<|EndOfText|>", "'s", "'LL", "hello", "World"]
    texts = ODD + ["".join(draw.choices(signs, k=draw.randrange(20))) for _ in range(3000)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = dict(docs.select("doc_id", token_count(F.col("text"))).collect())
    assert [got[i] for i in range(len(texts))] == counted(library, texts)


def test_whole_tokens_encode_alone_as_one_token(library):
    whole = whole_tokens(library)
    plain = [t for t in whole if t.isascii()]
    assert len(plain) > 20_000
    assert set(counted(library, plain)) == {1}
    assert "the" in whole and "thequickbrownfox" not in whole


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report(spark, data_dir, library, folder):
    tables = os.path.join(data_dir, folder)
    texts = dict(spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect())
    rows = token_count_report(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    want = dict(zip(texts, counted(library, texts.values())))
    for r in rows:
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), want[r.doc_id], want[r.doc_id] > 2048)


def test_no_documents(no_docs):
    assert no_docs.select(token_count(F.col("text"))).count() == 0
