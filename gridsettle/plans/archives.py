"""Jobs over landed archives and CSV files: members, types, quarantine, decoded lines.

ZIP and CSV bytes are opened inside Spark tasks (``mapInPandas``), one object
at a time, so no archive ever passes through the driver.  Listing members
needs no member bytes; only the CSV scan reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.functions import rules
from gridsettle.functions.text import extension
from gridsettle.operators import manifest as M
from gridsettle.sinks import lake as K
from gridsettle.sources import landed as L
from gridsettle.sources.station_csv import read_stations
from gridsettle.sources.tables import grid, read_table


def landed(spark: SparkSession, base: str, region: str | None = None) -> DataFrame:
    """Landed objects (with bytes), optionally of one path region."""
    lf = read_table(spark, base, "landed_files")
    return lf if region is None else lf.filter(M.region_of_path("path", "filename") == region)


def explode_archives(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Members of every readable landed ZIP; archives that do not open are stored beside them under ``path``, with the error.

    Each archive is opened once for both.
    """
    members = L.explode_archives_with_errors(landed(spark, base)).drop("content").withColumn("accepted", F.col("member_idx") >= 0)
    readable, _ = K.split_outputs(members, path or K.run_folder(spark, "explode_archives"))
    return readable.select("file_id", "member_idx", "member_name", "member_size", "ext")


def quarantine_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Every unreadable input unit: ZIPs that do not open, unknown formats, sheets that failed to decode."""
    lf = landed(spark, base)
    bad_zip = L.explode_archives_with_errors(lf).filter(F.col("member_idx") < 0).select("file_id", "error")
    paths = lf.select("file_id", "path", "filename")
    files_zip = bad_zip.join(paths, "file_id").select(
        F.lit("file").alias("kind"), F.col("path").alias("unit"), F.col("error").alias("reason")
    )
    ext = extension(F.col("filename"))
    files_fmt = paths.filter(~ext.isin(*rules.RAW_FORMATS)).select(
        F.lit("file").alias("kind"), F.col("path").alias("unit"),
        F.concat(F.lit("unsupported format: '"), ext, F.lit("'")).alias("reason"),
    )
    sheets = grid(spark, base).filter(F.col("decode_error").isNotNull()).groupBy("workbook_path", "sheet_idx").agg(
        F.min("decode_error").alias("reason")
    ).select(
        F.lit("sheet").alias("kind"),
        F.concat(F.col("workbook_path"), F.lit("#"), F.col("sheet_idx").cast("string")).alias("unit"),
        "reason",
    )
    files = files_zip.unionByName(files_fmt).groupBy("kind", "unit").agg(
        F.concat_ws("; ", F.sort_array(F.collect_set("reason"))).alias("reason")
    )
    return files.unionByName(sheets)


def unreadable_csv_units(spark: SparkSession, base: str) -> DataFrame:
    """CSV members and files that cannot be read: damaged members, quotes never closed, fields without end."""
    return L.unreadable_csv_units(landed(spark, base))


def scan_csv(spark: SparkSession, base: str) -> DataFrame:
    """Readings of the bare station CSV files under a fixed schema; records that don't fit are kept as text."""
    return read_stations(landed(spark, base))


def scan_messy_csv(spark: SparkSession, base: str) -> DataFrame:
    return L.scan_csv_lines(landed(spark, base)).select("file_id", "member", "row_idx", "cells")


def members_of(spark: SparkSession, base: str, region: str) -> DataFrame:
    return L.explode_archives(landed(spark, base, region))


def tag_data_type(spark: SparkSession, base: str) -> DataFrame:
    south = members_of(spark, base, "SRPC").select(
        "file_id", "member_idx", M.data_type_south("member_name").alias("data_type")
    )
    ne = members_of(spark, base, "NERPC").select(
        "file_id", "member_idx", M.data_type_northeast("member_name").alias("data_type")
    )
    return south.unionByName(ne)


def tag_file_type(spark: SparkSession, base: str) -> DataFrame:
    members = members_of(spark, base, "SRPC").select("file_id", "member_idx", "member_name")
    rules = M.file_type_rules(spark, read_table(spark, base, "file_type_rules"))
    return M.tag_file_type(members, rules).select("file_id", "member_idx", "file_type", "pattern")


def filter_data_files(spark: SparkSession, base: str) -> DataFrame:
    m = members_of(spark, base, "SRPC")
    return m.filter(M.is_data_member(F.col("member_name"), F.col("member_size"))).select(
        "file_id", "member_idx", "member_name"
    )
