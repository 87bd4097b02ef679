"""Station CSV files read with a fixed schema, without Python workers.

Every file has its own header, so columns are found by name: a file's text is cut
into records and cells by expressions, the header gives each column's place once
per file, and cells are cast to the column's type.  A record that doesn't fit is
kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.functions.text import DECIMAL_RE, strip_ws, try_date
from gridsettle.operators import readings as R

COLUMNS = [
    ("date", "date"), ("time", "string"), ("block", "int"), ("freq_hz", "double"), ("actual_mwh", "double"), ("schedule_mwh", "double"),
    ("sras_mwh", "double"), ("deviation_mwh", "double"), ("dsm_payable_rs", "decimal(18,2)"), ("dsm_receivable_rs", "decimal(18,2)"),
    ("normal_rate_p_per_kwh", "double"), ("reference_dsm_rate_p_per_kwh", "double"), ("contract_rate_re_rs_per_mwh", "double"),
]
CORRUPT = "corrupt_record"
#: A field is quoted (quotes inside are doubled) or plain; one that is never closed takes the rest of the file.
FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|"(?:[^"]++|"")*+\z|[^",\r\n][^,\r\n]*+)?+'
RECORD = f"{FIELD}(?:,{FIELD})*+"


def text_of(content: Column) -> Column:
    """The bytes as UTF-8, else as Latin-1, without a byte-order mark."""
    text = F.coalesce(F.call_function("try_validate_utf8", content.cast("string")), F.decode(content, "ISO-8859-1"))
    return F.regexp_replace(text, "^﻿", "")


def cells_of(record: Column) -> Column:
    """The fields of a record, quotes removed."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), F.lit(1))
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, r'(?s)^"((?:[^"]++|"")*+)"', "$1"), F.lit('""'), F.lit('"'))).otherwise(f))


def typed(cell: Column, kind: str) -> Column:
    """``cell`` as its column's type; NULL if blank or of another type."""
    cell = strip_ws(cell)
    if kind == "string":
        return F.when(cell != "", cell)
    if kind == "date":
        return F.when(cell.rlike("^[0-9]{2}-[0-9]{2}-[0-9]{4}$"), try_date(cell, "dd-MM-yyyy"))
    return F.when(cell.rlike("^[+-]?[0-9]+$" if kind == "int" else DECIMAL_RE), cell.try_cast(kind))


def read_stations(landed: DataFrame) -> DataFrame:
    """The records of the landed CSV files: their file's ``path``, the settlement columns, and ``corrupt_record``.

    The first record is the header; columns that a file lacks are NULL, and the
    first of repeated headers counts.  A record with more or fewer cells than the
    header, or with a cell of the wrong type, is all NULL but for its path and text.
    """
    files = landed.filter(F.lower("filename").endswith(".csv")).select("path", text_of(F.col("content")).alias("text"))
    records = files.select("path", F.filter(F.regexp_extract_all("text", F.lit(RECORD), F.lit(0)), lambda r: r != "").alias("records"))
    header = records.withColumn("names", cells_of(F.get("records", F.lit(0))))
    placed = header.withColumn("targets", R.header_targets(F.col("names"))).select(
        "path", F.size("names").alias("width"), *[F.array_position("targets", name).cast("int").alias(f"at_{name}") for name, _ in COLUMNS],
        F.explode(F.slice("records", F.lit(2), F.greatest(F.size("records") - 1, F.lit(0)))).alias("record"))
    rows = placed.withColumn("cells", cells_of(F.col("record")))
    cell = {name: F.when(F.col(f"at_{name}") > 0, F.get("cells", F.col(f"at_{name}") - 1)) for name, _ in COLUMNS}
    rows = rows.select("path", "record", (F.size("cells") != F.col("width")).alias("bad"), *[cell[n].alias(f"text_{n}") for n, _ in COLUMNS], *[typed(cell[n], k).alias(n) for n, k in COLUMNS])
    bad = F.col("bad")
    for name, _ in COLUMNS:
        bad = bad | F.coalesce((strip_ws(f"text_{name}") != "") & F.col(name).isNull(), F.lit(False))
    rows = rows.withColumn("bad", bad)
    return rows.select("path", *[F.when(~F.col("bad"), F.col(n)).alias(n) for n, _ in COLUMNS], F.when(F.col("bad"), F.col("record")).alias(CORRUPT))


def read_exports(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Station CSV files that a lake job exported, by Spark's own reader.

    ``schema`` names the columns in the order of the header.  Records that don't
    fit it come with their text in ``corrupt_record``; ``source_file`` is the file.
    """
    reader = spark.read.schema(f"{schema}, {CORRUPT} string").option("header", True).option("columnNameOfCorruptRecord", CORRUPT)
    return reader.csv(path).withColumn("source_file", F.col("_metadata.file_path"))
