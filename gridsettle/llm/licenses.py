"""License mentions in texts, by ordered signatures.

Texts are reduced to words.  A signature is a regular expression over them,
tried only where one of its keywords occurs; these are taken from the spellings
that the expression allows, so that each spelling has one.  Detections are ranked: identifiers and
full titles first, then plain names, then loose wording.  A detection inside
another of the same or a better rank is dropped, so "gnu general public
license version 3" is not also reported as some other license it contains.
Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import documents

#: Characters that separate words: ASCII other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BASE_LABELS = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
BASE_PHRASES = "(?i)(?<= )(?:" + "|".join(BASE_LABELS.values()) + ")(?= )"
V = " (?:version |v ?)?"
#: label: title, short identifier; all in lower case, as words with single spaces.
LICENSES = {
    "afl-3.0": (f"academic free license{V}3 0", "afl 3 0"),
    "agpl-3.0": (f"(?:gnu )?affero general public license{V}3(?: 0)?", "agpl(?:v3| 3 0)(?: only| or later)?"),
    "apache-1.1": (f"apache (?:software )?license{V}1 1", "apache 1 1"),
    "apache-2.0": (f"apache (?:software )?license{V}2(?: 0)?", "apache 2(?: 0)?"),
    "apache": ("apache (?:software )?license", "apache licensed"),
    "artistic-1.0": (f"artistic license{V}1 0", "artistic 1 0"),
    "artistic-2.0": (f"artistic license{V}2 0", "artistic 2 0"),
    "beerware": ("(?:the )?beer ?ware license", "beerware"),
    "bsd-2-clause": ("(?:simplified|2 clause|two clause|freebsd) bsd license", "bsd 2 clause"),
    "bsd-3-clause": ("(?:new|revised|modified|3 clause|three clause) bsd license", "bsd 3 clause"),
    "bsd-4-clause": ("(?:original|4 clause|four clause) bsd license", "bsd 4 clause"),
    "bsd-0-clause": ("(?:zero clause|0 clause|free public) bsd license", "0bsd"),
    "bsd": ("bsd(?: style)? license", "bsd licensed"),
    "bsl-1.0": (f"boost software license{V}1 0", "bsl 1 0"),
    "busl-1.1": (f"business source license{V}1 1", "busl 1 1"),
    "cc0-1.0": ("cc0 1 0 universal", "cc0(?: 1 0)?"),
    "cc-by-3.0": ("creative commons attribution 3 0(?: unported)?(?: license)?", "cc by 3 0"),
    "cc-by-4.0": ("creative commons attribution 4 0(?: international)?(?: license)?", "cc by 4 0"),
    "cc-by-sa-3.0": ("creative commons attribution share ?alike 3 0(?: unported)?(?: license)?", "cc by sa 3 0"),
    "cc-by-sa-4.0": ("creative commons attribution share ?alike 4 0(?: international)?(?: license)?", "cc by sa 4 0"),
    "cc-by-nc-4.0": ("creative commons attribution non ?commercial 4 0(?: international)?(?: license)?", "cc by nc 4 0"),
    "cc-by-nc-sa-4.0": ("creative commons attribution non ?commercial share ?alike 4 0(?: international)?(?: license)?", "cc by nc sa 4 0"),
    "cc-by-nd-4.0": ("creative commons attribution no ?derivatives 4 0(?: international)?(?: license)?", "cc by nd 4 0"),
    "creative-commons": ("creative commons(?: attribution)?(?: license)?", "creativecommons org licenses"),
    "cddl-1.0": (f"common development and distribution license{V}1 0", "cddl 1 0"),
    "cddl-1.1": (f"common development and distribution license{V}1 1", "cddl 1 1"),
    "cecill-2.1": (f"cecill(?: free software)? license(?: agreement)?{V}2 1", "cecill 2 1"),
    "cpal-1.0": (f"common public attribution license{V}1 0", "cpal 1 0"),
    "cpl-1.0": (f"common public license{V}1 0", "cpl 1 0"),
    "ecl-2.0": (f"educational community license{V}2 0", "ecl 2 0"),
    "elastic-2.0": (f"elastic license{V}2(?: 0)?", "elastic 2 0"),
    "epl-1.0": (f"eclipse public license{V}1 0", "epl 1 0"),
    "epl-2.0": (f"eclipse public license{V}2 0", "epl 2 0"),
    "eupl-1.2": (f"european union public licen[cs]e{V}1 2", "eupl 1 2"),
    "gfdl-1.3": (f"gnu free documentation license{V}1 3", "gfdl 1 3"),
    "gfdl": ("gnu free documentation license", "gfdl"),
    "gpl-1.0": (f"(?:gnu )?general public license{V}1(?: 0)?", "gpl(?:v1| 1 0)(?: only| or later)?"),
    "gpl-2.0": (f"(?:gnu )?general public license{V}2(?: 0)?", "gpl(?:v2| 2 0)(?: only| or later)?"),
    "gpl-3.0": (f"(?:gnu )?general public license{V}3(?: 0)?", "gpl(?:v3| 3 0)(?: only| or later)?"),
    "gpl": ("(?:gnu )?general public license", "gnu gpl"),
    "hpnd": ("historical permission notice and disclaimer", "hpnd"),
    "isc": ("isc license", "isc licensed"),
    "lgpl-2.0": (f"(?:gnu )?library general public license{V}2(?: 0)?", "lgpl(?:v2| 2 0)(?: only| or later)?"),
    "lgpl-2.1": (f"(?:gnu )?lesser general public license{V}2 1", "lgpl(?:v2 1| 2 1)(?: only| or later)?"),
    "lgpl-3.0": (f"(?:gnu )?lesser general public license{V}3(?: 0)?", "lgpl(?:v3| 3 0)(?: only| or later)?"),
    "lppl-1.3c": (f"latex project public license{V}1 3c", "lppl 1 3c"),
    "mit": ("(?:mit|expat) license", "mit licensed"),
    "mit-0": ("mit no attribution(?: license)?", "mit 0"),
    "mpl-1.1": (f"mozilla public license{V}1 1", "mpl 1 1"),
    "mpl-2.0": (f"mozilla public license{V}2(?: 0)?", "mpl 2 0"),
    "ms-pl": ("microsoft public license", "ms pl"),
    "ms-rl": ("microsoft reciprocal license", "ms rl"),
    "mulan-2.0": (f"mulan permissive software license{V}2", "mulanpsl 2 0"),
    "ncsa": ("university of illinois ncsa open source license", "ncsa"),
    "odbl-1.0": (f"open (?:data commons open )?database license{V}1 0", "odbl 1 0"),
    "ofl-1.1": (f"sil open font license{V}1 1", "ofl 1 1"),
    "openssl": ("openssl license", "openssl licensed"),
    "osl-3.0": (f"open software license{V}3 0", "osl 3 0"),
    "php-3.01": (f"php license{V}3 01", "php 3 01"),
    "postgresql": ("postgresql license", "postgresql licensed"),
    "psf-2.0": (f"python software foundation license{V}2", "psf 2 0"),
    "qpl-1.0": (f"q public license{V}1 0", "qpl 1 0"),
    "ruby": ("ruby license", "ruby licensed"),
    "sspl-1.0": (f"server side public license{V}1", "sspl 1 0"),
    "unlicense": ("the unlicense", "unlicense"),
    "upl-1.0": (f"universal permissive license{V}1 0", "upl 1 0"),
    "vim": ("vim license", "vim licensed"),
    "w3c": ("w3c software (?:notice and )?license", "w3c licensed"),
    "wtfpl": ("do what the fuck you want to public license", "wtfpl"),
    "zlib": ("zlib(?: libpng)? license", "zlib licensed"),
    "zpl-2.1": (f"zope public license{V}2 1", "zpl 2 1"),
}
#: Short names that also read as ordinary text ("EPL 1-0"), and the wording that must stand near these.
EVERYDAY = {"afl-3.0", "apache-1.1", "apache-2.0", "artistic-1.0", "artistic-2.0", "cpl-1.0", "ecl-2.0", "elastic-2.0", "epl-1.0", "epl-2.0", "mit-0", "osl-3.0",
            "php-3.01", "psf-2.0", "qpl-1.0", "upl-1.0", "bsl-1.0", "ms-pl", "ms-rl", "ncsa", "hpnd"}
NEARBY, NEARBY_CHARS = "(?i)(?:licen[cs]|spdx|copyright|open source)", 60
#: Wording that gives a license away without naming it.
WORDING = {
    "apache-2.0": ["apache org licenses license 2 0", "you may not use this file except in compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "gpl": ["under the terms of the gnu general public license as published by the free software foundation", "gnu org licenses"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy", "opensource org licenses mit"],
    "proprietary": ["all rights reserved", "unauthori[sz]ed (?:copying|distribution|use) (?:of this file )?is (?:strictly )?prohibited", "proprietary and confidential"],
    "public-domain": ["(?:released|dedicated|placed) (?:in|in to|into|to) the public domain", "this is free and unencumbered software"],
}
CERTAINTY = {1: 1.0, 2: 0.8, 3: 0.5}


def spellings(pattern: str) -> set[str]:
    """All strings that a pattern of letters, groups, sets of letters and question marks matches."""

    def choice(at: int) -> tuple[set[str], int]:
        found, current = set(), {""}
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, current, at = found | current, {""}, at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = choice(at + 3)
            elif pattern[at] == "[":
                part, at = set(pattern[at + 1:pattern.index("]", at)]), pattern.index("]", at)
            else:
                part = {pattern[at]}
            at += 1
            if pattern.startswith("?", at):
                part, at = part | {""}, at + 1
            current = {a + b for a in current for b in part}
        return found | current, at

    return choice(0)[0]


def keywords(pattern: str) -> list[str]:
    """The longest word that all spellings share, or else the first word of each."""
    words = [s.split() for s in spellings(pattern)]
    shared = [w for w in set(words[0]).intersection(*words) if not w.isdigit()]
    return [max(shared, key=lambda w: (len(w), w))] if shared else sorted({w[0] for w in words})


def whole(pattern: str) -> str:
    """``pattern`` as whole words in any case."""
    return f"(?i)(?<= ){pattern}(?= )"


def signatures() -> list[tuple[list[str], str, str, int]]:
    """(keywords, pattern, label, rank) of all signatures."""
    rules = []
    for label, (title, short) in LICENSES.items():
        rank = 1 if any(c.isdigit() for c in label) else 2
        rules += [
            (f"(?:spdx )?license identifier {short}", label, 1),
            (f"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?{title}", label, rank),
            (title, label, rank),
            (f"(?:licensed under|license) (?:the )?{short}", label, 2),
            (short, label, 3),
        ]
    rules += [(p, label, 3) for label, patterns in WORDING.items() for p in patterns]
    return [(keywords(p), whole(p), label, rank) for p, label, rank in sorted(set(rules), key=lambda r: (r[2], r[1], r[0]))]


def as_words(text: Column) -> Column:
    """The words with one space around each; empty texts give a single space."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), GAPS, " ")))


def spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def detect_licenses(docs: DataFrame) -> DataFrame:
    """One row per detection that stands: doc_id, text_key (a hash of the text), label, rank, start and end in the words' text.

    Repeated rows are searched once.  Null and empty texts have no detections.
    """
    spark, rules = docs.sparkSession, signatures()
    every = F.array(*map(F.lit, sorted({k for keys, *_ in rules for k in keys})))
    words = as_words(F.col("text"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("words"), F.array_intersect(every, F.split(F.lower(words), " ")).alias("known"))
    texts = texts.filter(F.size("known") > 0).groupBy("doc_id", "text_key").agg(F.any_value("words").alias("words"), F.any_value("known").alias("known"))
    by_word = spark.createDataFrame([(k, keys, (p, label, rank, i, rank == 3 and label in EVERYDAY and p == whole(LICENSES[label][1])))
                                     for i, (keys, p, label, rank) in enumerate(rules) for k in keys],
                                    "word string, keys array<string>, r struct<pattern:string,label:string,rank:int,rule:int,everyday:boolean>")
    # A signature that several words of a text call for is tried once.
    tried = texts.withColumn("word", F.explode("known")).join(F.broadcast(by_word), "word").filter(
        F.array_intersect("keys", "known")[0] == F.col("word")).select("doc_id", "text_key", "words", "r")
    found = tried.withColumn("hits", F.regexp_extract_all("words", F.col("r.pattern"), F.lit(0))).filter(F.size("hits") > 0)
    # The text between hits and the hits themselves, in turn, give each hit's place.
    found = found.withColumn("gaps", F.split("words", F.col("r.pattern"), -1))
    near = F.transform("hits", lambda _, i: F.when(F.col("r.everyday"), F.concat(
        F.right(F.get("gaps", i), F.lit(NEARBY_CHARS)), F.left(F.get("gaps", i + 1), F.lit(NEARBY_CHARS))).rlike(NEARBY)).otherwise(True))
    pieces = found.select("doc_id", "text_key", "r", F.posexplode(
        F.arrays_zip(F.transform("gaps", F.length).alias("gap"), F.transform("hits", F.length).alias("hit"), near.alias("near"))).alias("i", "p"))
    so_far = Window.partitionBy("doc_id", "text_key", "r.rule").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    hits = pieces.select("doc_id", "text_key", "r.label", "r.rank", "p.hit", "p.near", F.sum(F.col("p.gap") + F.coalesce("p.hit", F.lit(0))).over(so_far).alias("end"))
    hits = hits.filter(F.col("hit").isNotNull() & F.col("near")).select("doc_id", "text_key", "label", "rank", (F.col("end") - F.col("hit")).alias("start"), "end")
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("end"), "rank", "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("rank") <= rank, F.col("end"))).over(earlier) for rank in (1, 2, 3)]
    inside = F.when(F.col("rank") == 1, reach[0]).when(F.col("rank") == 2, reach[1]).otherwise(reach[2]) >= F.col("end")
    return hits.withColumn("inside", F.coalesce(inside, F.lit(False))).filter(~F.col("inside")).drop("inside")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts, places of the three common phrases and all license labels of every document."""
    docs = documents(spark, tables)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), as_words(F.col("text")).alias("words"))
    named = F.lower("words").contains("license")
    phrases = F.when(named, F.regexp_extract_all("words", F.lit(BASE_PHRASES), F.lit(0)))
    base = words.select(
        "doc_id", "text_key", (spaces(F.col("words")) - 1).alias("n_words"),
        phrases.alias("phrases"),
        F.when(named, F.regexp_extract("words", f"(?s)^(.*?){BASE_PHRASES}", 1)).alias("before_first"),
        F.when(named, F.regexp_extract("words", f"(?s)^(.*){BASE_PHRASES}", 1)).alias("before_last"),
    )
    some = F.size("phrases") > 0
    kinds = F.transform("phrases", lambda p: F.element_at(F.create_map(*[F.lit(x) for label, phrase in BASE_LABELS.items() for x in (phrase, label)]), F.lower(p)))
    base = base.select(
        "doc_id", "text_key", "n_words", F.greatest(F.size("phrases"), F.lit(0)).cast("long").alias("n_base"),
        F.when(some, spaces(F.col("before_first")) - 1).alias("first_word"), F.when(some, spaces(F.col("before_last")) - 1).alias("last_word"),
        F.coalesce(F.array_distinct(kinds), F.array().cast("array<string>")).alias("base"))
    found = detect_licenses(docs).groupBy("doc_id", "text_key").agg(F.collect_set("label").alias("found"), F.min("rank").alias("best"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "found", "best")
    certainty = F.element_at(F.create_map(*[F.lit(x) for pair in CERTAINTY.items() for x in pair]), F.col("best"))
    joined = base.join(found, (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.coalesce(certainty, F.when(F.size("base") > 0, F.lit(CERTAINTY[2])), F.lit(0.0)).alias("score"))
