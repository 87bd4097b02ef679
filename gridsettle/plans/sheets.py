"""Jobs over decoded workbook sheets: recovering tables and station names.

Each job takes the Spark session and the folder of input tables and returns
a DataFrame; nothing is collected.  Sheets are small (a few thousand rows)
but there are many of them, so every per-sheet decision is a grouped
aggregate keyed by (workbook_path, sheet_idx) and joined back, never a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.functions.text import strip_ws
from gridsettle.functions import rules
from gridsettle.operators import tables as T
from gridsettle.operators.columns import holds_any
from gridsettle.operators.stations import canonical_station, filter_station_rows as _filter_station_rows
from gridsettle.operators.geography import select_mapped_stations as _select_mapped
from gridsettle.sources.tables import grid, read_table

SHEET = T.SHEET

# First header cells that mark a north table of station (or state) rows.
NORTH_NAME_HEADERS = ["Stn_Name", "Entity_Name", "Area_Code", "Seb_Name"]


def drop_blank(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base).select("grid_row_id", *SHEET, "row_idx", "cells")
    return T.drop_blank(g).select("grid_row_id", *SHEET, "row_idx", "cells")


def drop_banner_rows(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base).select("grid_row_id", *SHEET, "row_idx", "cells")
    return T.drop_banner_rows(g).select("grid_row_id", *SHEET, "row_idx")


def score_header_rows(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base).select("grid_row_id", *SHEET, "row_idx", "cells")
    return T.score_header_rows(g)


def find_anchor_header(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base).select("grid_row_id", *SHEET, "row_idx", "cells")
    return T.find_anchor_header(g)


def records(g: DataFrame) -> DataFrame:
    """Rows below each sheet's anchor header, with the header's names."""
    return T.promote_header(g, T.find_anchor_header(g))


def promote_header(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base).select("grid_row_id", *SHEET, "row_idx", "cells")
    return records(g).select("grid_row_id", *SHEET, "row_idx", "names", "cells")


def route_sheets(spark: SparkSession, base: str, include_optional: bool = False) -> DataFrame:
    sheets = grid(spark, base, "NRLDC").select(*SHEET, "sheet").distinct()
    return T.route_sheets(sheets, include_optional)


def station_from_banner(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base).select("grid_row_id", *SHEET, "row_idx", "cells")
    return T.station_from_banner(g)


def resolve_key_columns(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base, "NRLDC").select("grid_row_id", *SHEET, "row_idx", "cells")
    return T.resolve_key_columns(T.header_cells(g, T.find_anchor_header(g)))


def infer_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base).filter(F.col("region").isin("ERLDC", "NRLDC"))
    g = g.select("grid_row_id", *SHEET, "row_idx", "cells")
    return T.infer_numeric_columns(records(g))


def numeric_records(spark: SparkSession, base: str) -> DataFrame:
    """Records of east and north sheets with numeric columns as doubles, text kept elsewhere.

    ``values`` holds the cell as a double for numeric columns (unparsable
    values NULL) and ``texts`` the original text for text columns.
    """
    g = grid(spark, base).filter(F.col("region").isin("ERLDC", "NRLDC"))
    recs = records(g.select("grid_row_id", *SHEET, "row_idx", "cells"))
    verdict = T.infer_numeric_columns(recs).groupBy(*SHEET).agg(
        F.collect_list(F.when(F.col("numeric"), F.col("col_idx"))).alias("numeric_cols")
    )
    return T.apply_numeric_verdict(recs.join(verdict, SHEET, "left"))


def north_records(spark: SparkSession, base: str) -> DataFrame:
    """NRLDC records of station-and-rate sheets, with the sheet name and route."""
    g = grid(spark, base, "NRLDC").select("grid_row_id", *SHEET, "sheet", "row_idx", "cells")
    routed = T.route_sheets(g.select(*SHEET, "sheet").distinct()).filter(
        F.col("kept") & F.col("route").isin("station", "rate")
    ).select(*SHEET, "route", "rate_type")
    return records(g).join(routed, SHEET)


def filter_station_rows(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base, "NRLDC").select("grid_row_id", *SHEET, "row_idx", "cells")
    recs = records(g).filter(strip_ws(F.get("names", 0)).isin(*NORTH_NAME_HEADERS))
    named = recs.select("grid_row_id", F.get("cells", 0).alias("name"))
    return _filter_station_rows(named)


def select_mapped_stations(spark: SparkSession, base: str) -> DataFrame:
    recs = north_records(spark, base).select("grid_row_id", "sheet", F.get("cells", 0).alias("name"))
    allow = read_table(spark, base, "sheet_allowlist")
    return _select_mapped(recs, allow).select("grid_row_id", "station", "source")


def source_coverage(spark: SparkSession, base: str) -> DataFrame:
    recs = north_records(spark, base).select("sheet", F.get("cells", 0).alias("name"))
    pairs = _filter_station_rows(recs).select(
        "sheet", canonical_station(F.col("name"), "north").alias("station")
    ).distinct()
    per_sheet = pairs.groupBy("sheet").agg(
        F.count_distinct("station").alias("stations"), F.lit(1).cast("long").alias("sources")
    )
    overall = pairs.agg(
        F.lit("ALL").alias("sheet"),
        F.count_distinct("station").alias("stations"),
        F.count_distinct("sheet").alias("sources"),
    )
    return per_sheet.unionByName(overall)


# Each sheet's anchor header row, in DuckDB SQL over sheet_grid: used by the
# tests as an independent statement of find_anchor_header.
FIND_ANCHOR_HEADER_SQL = r"""
WITH r AS (
  SELECT workbook_path, sheet_idx, row_idx,
         row_number() OVER (PARTITION BY workbook_path, sheet_idx ORDER BY row_idx, grid_row_id) - 1 AS pos,
         list_transform(coalesce(cells, []), lambda c: lower(regexp_replace(c, '^\s+|\s+$', '', 'g'))) AS v
  FROM sheet_grid)
SELECT workbook_path, sheet_idx,
  CAST(min(CASE WHEN v[1] = 'date'
             OR (pos < 10 AND (list_contains(v, 'time') OR list_contains(v, 'block') OR list_contains(v, 'date')))
             OR (pos < 5 AND (list_contains(v, 'stn_name') OR list_contains(v, 'station_name') OR list_contains(v, 'entity_name')))
           THEN row_idx END) AS INTEGER) AS header_row_idx
FROM r GROUP BY workbook_path, sheet_idx
"""


def sheet_type(sheet: F.Column, header: F.Column) -> F.Column:
    """(sheet_type, basis) of a north sheet: by words in its name, else by its column names, else NULL."""
    name = F.lower(sheet)
    by_name = F.coalesce(*[
        F.when(holds_any(name, words) & (F.lit(kind not in rules.NORTH_STATION_SHEET_TYPES) | ~name.contains("state")), F.lit(kind))
        for kind, words in rules.NORTH_SHEET_TYPES])
    columns = F.transform(F.coalesce(header, F.array()), lambda c: F.lower(F.coalesce(c, F.lit(""))))

    def named(*words: str) -> F.Column:
        return F.exists(columns, lambda c: holds_any(c, list(words)))

    by_columns = (
        F.when(named("dc") & named("stn"), "DC_Stations")
        .when(named("gen") & named("inj"), "Act_Inj_Gen_Stations")
        .when(named("rate", "hpdam"), "Rate_Data")
        .when(named("deviation", "ui"), "Deviation_Charges")
        .when(named("freq", "hz"), "Frequency")
        .when(named("stn") & ~named("state"), "Other_Station"))
    return F.struct(
        F.coalesce(by_name, by_columns).alias("sheet_type"),
        F.when(by_name.isNotNull(), "name").when(by_columns.isNotNull(), "columns").otherwise("none").alias("basis"))


def tag_sheet_type(spark: SparkSession, base: str) -> DataFrame:
    """Each north sheet's type (ten types) and whether its name or its columns decided it."""
    g = grid(spark, base, "NRLDC")
    sheets_ = g.select(*SHEET, "sheet").distinct()
    rows = g.select("grid_row_id", *SHEET, "row_idx", "cells")
    hdr = T.header_cells(rows, T.find_anchor_header(rows)).select(*SHEET, "header")
    t = sheets_.join(hdr, SHEET, "left").withColumn("t", sheet_type(F.col("sheet"), F.col("header")))
    return t.select(*SHEET, "sheet", "t.sheet_type", "t.basis")
