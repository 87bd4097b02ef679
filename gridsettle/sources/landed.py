"""Landed objects: ZIP members and CSV text decoded inside Spark tasks.

Spark has no ZIP source and its CSV reader cannot sniff a dialect per file,
so decoding is the one place Python runs: ``mapInPandas`` or ``mapInArrow`` over
the landed rows, one object at a time inside each task, emitting Arrow batches of
members or lines.  Everything after decoding is built-in Spark SQL.  Each
ZIP is unsplittable and decoded by one task; the lines it yields are plain
rows that later stages partition freely.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = (
    "file_id long, member_idx int, member_name string, member_size long, ext string, "
    "content binary, error string"
)
LINE_SCHEMA = "file_id long, member string, member_idx int, row_idx int, cells array<string>"
UNIT_ERROR_SCHEMA = "file_id long, member string, error string"

BATCH_ROWS = 20_000
BATCH_BYTES = 32 << 20
#: Bytes of landed objects whose lines one task takes; decoded and typed, they can be a hundred times as large.
TASK_BYTES = 2 << 20


def _ext(name: str) -> str:
    base = name.rsplit("/", 1)[-1]
    return base.rsplit(".", 1)[-1].lower() if "." in base else ""


def iter_members(content: bytes, with_content: bool) -> Iterator[tuple[int, str, int, str, bytes | None, str | None]]:
    """(member_idx, name, size, ext, bytes, error) of each non-directory member; raises if not a ZIP."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    for i, info in enumerate(zf.infolist()):
        if info.filename.endswith("/"):
            continue
        data, err = None, None
        if with_content:
            try:
                data = zf.read(info)
            except Exception as e:  # a damaged member is reported, the others go on
                err = f"unreadable member: {e}"
        yield i, info.filename, int(info.file_size), _ext(info.filename), data, err


def _members_fn(with_content: bool):
    cols = ["file_id", "member_idx", "member_name", "member_size", "ext", "content", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        held = 0
        for pdf in batches:
            for fid, content in zip(pdf["file_id"], pdf["content"]):
                try:
                    for i, name, size, ext, data, err in iter_members(bytes(content), with_content):
                        out.append((fid, i, name, size, ext, data, err))
                        held += len(data) if data is not None else 0
                        # Member bytes are flushed by size too, so large archives never pile up in one batch.
                        if len(out) >= BATCH_ROWS or held >= BATCH_BYTES:
                            yield pd.DataFrame(out, columns=cols)
                            out, held = [], 0
                except Exception as e:
                    out.append((fid, -1, None, None, None, None, f"unreadable archive: {e}"))
        if out:
            yield pd.DataFrame(out, columns=cols)
    return run


def zip_objects(landed: DataFrame) -> DataFrame:
    return landed.filter(F.lower("filename").endswith(".zip"))


def explode_archives_with_errors(landed: DataFrame, with_content: bool = False) -> DataFrame:
    """Members of every landed ZIP; an unreadable archive yields one row with member_idx -1 and an error."""
    z = zip_objects(landed).select("file_id", "content")
    return z.mapInPandas(_members_fn(with_content), MEMBER_SCHEMA)


def explode_archives(landed: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per non-directory member of each readable landed ZIP."""
    return explode_archives_with_errors(landed, with_content).filter(F.col("member_idx") >= 0)


# ---------------------------------------------------------------------------
def decode_text(data: bytes) -> str:
    """UTF-8, else Latin-1 (which decodes any byte string)."""
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")


def choose_delimiter(text: str) -> str:
    """Comma, unless comma gives one column on the first line and semicolon gives more."""
    first = text.splitlines()[0] if text else ""
    n_comma = len(next(csv.reader([first], delimiter=","), []))
    n_semi = len(next(csv.reader([first], delimiter=";"), []))
    return ";" if n_comma <= 1 and n_semi > 1 else ","


def csv_records(data: bytes) -> list[list[str]]:
    """Records of a CSV text of unknown encoding and delimiter; trailing empty lines dropped.

    Fields may have any length.  Raises ``csv.Error`` for a quote that is never closed.
    """
    csv.field_size_limit(sys.maxsize)
    text = decode_text(data)
    if text.startswith("\ufeff"):
        text = text[1:]
    delimiter = choose_delimiter(text)
    # A last line of two empty fields comes back as such, unless an open quote takes it in.
    rows = list(csv.reader(itertools.chain(io.StringIO(text, newline=""), [delimiter]), delimiter=delimiter))
    if rows.pop() != ["", ""]:
        raise csv.Error("a quote is never closed")
    while rows and not rows[-1]:
        rows.pop()
    return rows


def csv_units(filename: str, content: bytes, include_zip: bool = True, include_bare: bool = True) -> Iterator[tuple[str | None, int, list[list[str]], str | None]]:
    """(member, member_idx, records, error) of each CSV in a landed object, one at a time.

    A unit that cannot be read has an error and no records.  An unreadable
    archive gives one unit without a name.
    """
    low = filename.lower()
    if low.endswith(".zip") and include_zip:
        try:
            members = iter_members(content, True)
            first = next(members, None)
        except Exception as e:
            yield None, -1, [], f"unreadable archive: {e}"
            return
        members = itertools.chain([] if first is None else [first], members)
        found = ((name, i, data, err) for i, name, _size, ext, data, err in members if ext == "csv")
    elif low.endswith(".csv") and include_bare:
        found = iter([(filename, -1, content, None)])
    else:
        return
    for name, i, data, err in found:
        records: list[list[str]] = []
        if data is not None:
            try:
                records = csv_records(data)
            except csv.Error as e:
                err = f"unreadable CSV: {e}"
        yield name, i, records, err


def _csv_units_fn(include_zip: bool, include_bare: bool, carry: list[str], with_errors: bool):
    def lines(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
        at, member, member_idx, row_idx, cells, error = zip(*found)
        at = pa.array(at, pa.int32())
        columns = {"file_id": batch["file_id"].take(at).cast(pa.int64()), "member": pa.array(member, pa.string()), "member_idx": pa.array(member_idx, pa.int32()),
                   "row_idx": pa.array(row_idx, pa.int32()), "cells": pa.array(cells, pa.list_(pa.string())), **{c: batch[c].take(at) for c in carry}}
        if with_errors:
            columns["error"] = pa.array(error, pa.string())
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for at, (fname, content) in enumerate(zip(batch["filename"], batch["content"])):
                for name, idx, records, error in csv_units(fname.as_py(), bytes(content.as_py()), include_zip, include_bare):
                    if with_errors and error:
                        out.append((at, name, idx, -1, None, error))
                    for r, cells in enumerate(records):
                        out.append((at, name, idx, r, cells, None))
                        if len(out) >= BATCH_ROWS:
                            yield lines(batch, out)
                            out = []
            if out:
                yield lines(batch, out)
    return run


def unreadable_csv_units(landed: DataFrame) -> DataFrame:
    """(file_id, member, error) of CSV members and files that cannot be read, so that none is lost unnoticed."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bad = [(fid, name, err) for fid, fname, content in zip(pdf["file_id"], pdf["filename"], pdf["content"])
                   for name, _i, _records, err in csv_units(fname, bytes(content)) if err and name is not None]
            yield pd.DataFrame(bad, columns=["file_id", "member", "error"])

    src = landed.filter(F.lower("filename").endswith(".zip") | F.lower("filename").endswith(".csv"))
    return src.select("file_id", "filename", "content").mapInPandas(run, UNIT_ERROR_SCHEMA)


def scan_csv_lines(landed: DataFrame, include_zip: bool = True, include_bare: bool = True,
                   carry: list[str] | None = None, with_errors: bool = False) -> DataFrame:
    """Every CSV record of CSV members of readable ZIPs and of bare CSV objects.

    ``member`` is the member's stored name, or the object's file name for a
    bare CSV (``member_idx`` -1); ``row_idx`` counts records from 0 in file order.
    ``carry`` names landed columns copied onto every line, so per-object facts
    such as the arrival time need no join back to the objects.  ``with_errors``
    adds a row with ``row_idx`` -1 and an ``error`` for each unit, or archive,
    that cannot be read, so that one pass gives both.
    """
    carry = list(carry or [])
    src = landed.filter(F.lower("filename").endswith(".zip") | F.lower("filename").endswith(".csv"))
    src = src.select("file_id", "filename", "content", *[c for c in carry if c not in ("file_id", "filename", "content")])
    schema = LINE_SCHEMA + "".join(f", {f.name} {f.dataType.simpleString()}" for f in src.schema.fields if f.name in carry)
    schema += ", error string" if with_errors else ""
    carry = [f.name for f in src.schema.fields if f.name in carry]
    return src.mapInArrow(_csv_units_fn(include_zip, include_bare, carry, with_errors), schema)


def unit_tasks(landed: DataFrame) -> int:
    """How many tasks the CSV lines of some landed objects ask for."""
    return -(-int(landed.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES)


def spread_units(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """``lines`` of the objects ``landed``, dealt by CSV unit to as many partitions as the objects' bytes ask for.

    Lines shrink so much in a shuffle that its size says little about the memory they need.
    """
    partitions = max(lines.sparkSession.sparkContext.defaultParallelism, unit_tasks(landed))
    return lines.repartition(partitions, "file_id", "member")


def with_header(lines: DataFrame, facts: dict[str, Column] | None = None) -> DataFrame:
    """Data lines of each CSV unit with its first line attached as ``raw_names``.

    A window over (file_id, member) keeps a unit's lines in one partition, so
    the decoded lines are shuffled once and every later per-unit window reuses
    that partitioning; no join of lines back to their own header.

    ``facts`` are per-unit expressions over the header line (``cells`` is the
    header there; ``member`` and ``file_id`` may be used too).  They are
    evaluated once, on the header line only, and copied to every data line,
    so rule lookups over header names and member names never run per line.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("file_id", "member")
    fields = [F.col("cells").alias("raw_names")] + [c.alias(k) for k, c in (facts or {}).items()]
    head = F.first(F.when(F.col("row_idx") == 0, F.struct(*fields)), ignorenulls=True).over(w)
    out = lines.withColumn("_head", head).filter(F.col("row_idx") > 0)
    return out.select(*lines.columns, *[F.col(f"_head.{k}").alias(k) for k in ["raw_names", *(facts or {})]])
