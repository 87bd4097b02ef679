import re

from gridsettle.llm import licenses


def base(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places, labels = [], set()
    for label, phrase in licenses.BASE_LABELS.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += at
        labels |= {label} if at else set()
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))


TEXTS = [
    "Released under the MIT License. mit license, MIT-License", "GNU General Public License, version 3 or later", "SPDX-License-Identifier: BSD-3-Clause",
    "permitlicense mit licenses MITlicense", "Licensed under the Apache License, Version 2.0 (the License); mit license", "GNU Lesser General Public License v2.1",
    "ümit license é mit license", "license", "Permission is hereby granted, free of charge, to any person obtaining a copy", "no such thing here",
]


def test_base_places(spark, data_dir, odd_docs, scratch_dir):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    stored = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    for k, docs in enumerate([texts, odd_docs, stored]):
        docs.write.parquet(f"{scratch_dir}/{k}/documents.parquet")
        rows = licenses.license_report(spark, f"{scratch_dir}/{k}").collect()
        got = sorted((str(r.doc_id), str((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in rows)
        assert got == sorted((str(r.doc_id), str(base(r.text))) for r in docs.collect())
        assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in rows)


def test_contained_names_are_suppressed(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {}
    for r in licenses.detect_licenses(docs.union(docs)).collect():
        found.setdefault(r.doc_id, set()).add(r.label)
    assert found[1] == {"gpl-3.0"} and found[2] == {"bsd-3-clause"} and found[4] == {"apache-2.0", "mit"}
    assert found[5] == {"lgpl-2.1"} and found[8] == {"mit"} and not {3, 7, 9} & set(found)


def test_hundreds_of_signatures():
    rules = licenses.signatures()
    assert len(rules) > 300 and all(re.compile(p) for _, p, _, _ in rules)


def test_every_spelling_has_a_keyword():
    for keys, pattern, _, _ in licenses.signatures():
        for text in licenses.spellings(pattern.removeprefix("(?i)(?<= )").removesuffix("(?= )")):
            assert re.search(pattern, f" {text} ") and set(keys) & set(text.split())


def test_spellings_in_several_words(spark):
    texts = ["License: Creative Commons Attribution-Share Alike 3.0 Unported", "license: Creative Commons Attribution-Non-Commercial 4.0"]
    found = licenses.detect_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.label) for r in found} == {(0, "cc-by-sa-3.0"), (1, "cc-by-nc-4.0")}


def test_names_without_the_word_license(spark):
    texts = ["available under CC BY-SA 4.0", "GPLv3 or later", "GNU GPL", "proprietary and confidential", "All Rights\nReserved"]
    found = licenses.detect_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.label) for r in found} == {(0, "cc-by-sa-4.0"), (1, "gpl-3.0"), (2, "gpl"), (3, "proprietary"), (4, "proprietary")}


def test_everyday_text_is_no_license(spark):
    texts = ["EPL 1-0 game", "AFL 3-0 win", "Apache 2 missions", "an elastic 2 fold", "License: EPL-1.0", "Apache 2.0 (open source)", "the code, Apache 2.0, keeps its copyright"]
    found = licenses.detect_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.label) for r in found} == {(4, "epl-1.0"), (5, "apache-2.0"), (6, "apache-2.0")}


def test_empty_table(no_docs):
    assert licenses.detect_licenses(no_docs).collect() == []
