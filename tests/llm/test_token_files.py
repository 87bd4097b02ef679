import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridsettle.llm import token_files as tf


def wanted(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tf.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [tf.END_ID]) for r in docs.collect()]


def test_read_back_equals_the_library(spark, data_dir, scratch_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").repartition(5)
    got = tf.read_token_files(tf.write_token_files(docs, scratch_dir)).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, ids) in zip(got, sorted(wanted(docs)), strict=True):
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_and_empty(spark, odd_docs, no_docs, scratch_dir):
    got = tf.read_token_files(tf.write_token_files(odd_docs, scratch_dir)).collect()
    want = sorted((-1 if d is None else d, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, i in wanted(odd_docs))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    by_start = sorted(got, key=lambda r: r.start)
    assert by_start[0].doc_id is None and [r.start for r in by_start] == [sum(x.n_tokens for x in by_start[:i]) for i in range(len(by_start))]
    assert tf.read_token_files(tf.write_token_files(no_docs, scratch_dir)).collect() == []


def test_accents_are_composed_before_case_is_ignored(spark, scratch_dir):
    docs = spark.createDataFrame(list(enumerate(["J\u030c H\u0331 T\u0308 W\u030a Y\u030a", "j\u030c Plain E\u0301"])), "doc_id long, text string")
    got = tf.read_token_files(tf.write_token_files(docs, scratch_dir)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.ids_crc32) for r in got] == [(len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for _, ids in sorted(wanted(docs))]


def test_one_document_is_read_alone_and_damage_is_seen(scratch_dir):
    path = os.path.join(scratch_dir, "one.zst")
    tf.write_file(path, [(7, b"abcd" * 100), (9, b"efgh")])
    with tf.TokenFile(path) as f:
        assert f.doc_ids.tolist() == [7, 9] and f.frame(1) == b"efgh"
        f.checksums = f.checksums + 1
        with pytest.raises(ValueError):
            f.frame(0)
