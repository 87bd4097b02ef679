import base64
import os
from collections import Counter

import pyarrow as pa
import tiktoken

from gridsettle.llm import bpe


def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def check(docs, chunk_chars):
    enc = reference()
    encoded = bpe.encode_documents(docs, chunk_chars=chunk_chars)
    got = Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect())
    want = Counter((r.doc_id, tuple(enc.encode_ordinary(r.text or ""))) for r in docs.collect())
    assert got == want
    decoded = encoded.select("doc_id", bpe.decoder(bpe.ranks_path())("ids").alias("b")).collect()
    assert Counter((r.doc_id, bytes(r.b)) for r in decoded) == Counter((r.doc_id, (r.text or "").encode()) for r in docs.collect())


def test_same_ids_as_the_library(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), bpe.CHUNK_CHARS)


def test_chunked_texts_give_the_same_ids(spark, data_dir, odd_docs):
    check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), 100)
    check(odd_docs, 7)


def test_tokens_are_joined_for_all_rows_at_once():
    table = pa.array([b"a", b"\xe6\x97", b"\xa5", b""], pa.binary())
    ids = pa.array([[0], [1, 2, 0], None, [], [3], [2]], pa.list_(pa.int32()))
    assert bpe.joined_tokens(ids, table).to_pylist() == [b"a", b"\xe6\x97\xa5a", None, b"", b"", b"\xa5"]
    assert bpe.joined_tokens(ids.slice(1, 3), table).to_pylist() == [b"\xe6\x97\xa5a", None, b""]
    assert bpe.joined_tokens(ids.slice(0, 0), table).to_pylist() == []


def test_empty_table(no_docs):
    assert bpe.encode_documents(no_docs).collect() == []
