"""Reading the stored input tables of a run.

Every input is a Parquet table named after what it holds, in one folder.
Reading through ``spark.read.parquet`` keeps column pruning and filter
pushdown: jobs that select a few columns of ``landed_files`` never read its
``content`` bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "landed_files",
    "sheet_grid",
    "listing_pages",
    "url_probes",
    "file_ledger",
    "station_aliases",
    "sheet_allowlist",
    "file_type_rules",
]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def grid(spark: SparkSession, base: str, region: str | None = None) -> DataFrame:
    """Decoded sheet rows, optionally of one region only (pushed to the scan)."""
    g = read_table(spark, base, "sheet_grid")
    return g if region is None else g.filter(g.region == region)
