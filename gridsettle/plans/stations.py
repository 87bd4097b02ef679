"""Jobs naming stations: canonical forms, names from files and sheets, aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.functions.text import strip_ws
from gridsettle.operators import stations as S
from gridsettle.operators import tables as T
from gridsettle.plans.reports import west_units
from gridsettle.plans.sheets import records
from gridsettle.operators import manifest as M
from gridsettle.sources import landed as L
from gridsettle.sources.tables import grid, read_table


def canonicalize_stations(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base)
    sheet_names = g.select(F.col("sheet").alias("name"))
    north = g.filter(F.col("region") == "NRLDC").select("grid_row_id", *T.SHEET, "row_idx", "cells")
    recs = records(north).filter(strip_ws(F.get("names", 0)).isin("Stn_Name", "Entity_Name"))
    first_cells = recs.select(F.get("cells", 0).alias("name"))
    return S.canonicalize_stations(sheet_names.unionByName(first_cells))


def station_from_name(spark: SparkSession, base: str) -> DataFrame:
    west = west_units(spark, base).select(F.lit("west").alias("profile"), "unit", "station")
    east = grid(spark, base, "ERLDC").select(
        F.concat(F.col("workbook_path"), F.lit("#"), F.col("sheet_idx").cast("string")).alias("unit"), "sheet"
    ).distinct().select(F.lit("east").alias("profile"), "unit", S.station_from_file_name(F.col("sheet"), "east").alias("station"))
    lf = read_table(spark, base, "landed_files").filter(M.region_of_path("path", "filename") == "NERPC")
    ne = L.explode_archives(lf).join(lf.select("file_id", "path"), "file_id").select(
        F.lit("northeast").alias("profile"),
        F.concat(F.col("path"), F.lit("#"), F.col("member_name")).alias("unit"),
        S.station_from_file_name(F.col("member_name"), "northeast").alias("station"),
    )
    return west.unionByName(east).unionByName(ne)


def apply_aliases(spark: SparkSession, base: str) -> DataFrame:
    names = grid(spark, base, "ERLDC").select(F.col("sheet").alias("name")).filter(F.col("name").isNotNull()).distinct()
    aliases = read_table(spark, base, "station_aliases")
    return S.apply_aliases(names, aliases).select("name", "station", "aliased")


def station_from_rules(spark: SparkSession, base: str) -> DataFrame:
    """Station behind each SRPC CSV member by eight ordered groups of file-name rules; ``rule`` is the group that matched."""
    lf = read_table(spark, base, "landed_files").filter(M.region_of_path("path", "filename") == "SRPC")
    members = L.explode_archives(lf).filter(F.col("ext") == "csv")
    found = members.withColumn("found", S.south_station_rule("member_name"))
    return found.select("file_id", "member_idx", "member_name", "found.station", "found.rule")


def station_from_content(spark: SparkSession, base: str) -> DataFrame:
    """A station per NERPC and SRPC CSV member from its content.

    The most frequent entity value says it; else, in the south, a column like
    ``kudgi_act``; else, in the northeast, the file name.
    """
    from gridsettle.plans.columns import csv_lines
    from gridsettle.plans.ingest import column_role

    out = None
    for region, profile in [("NERPC", "northeast"), ("SRPC", "south")]:
        # The entity column's position and the station named by a column are per-unit facts, read once off the header line.
        entity_pos = F.array_position(F.transform("cells", column_role), F.lit("entity"))
        owners = F.transform("cells", lambda c: F.regexp_extract(F.lower(strip_ws(c)), "^(.+)_act$", 1))
        owner = F.get(F.filter(owners, lambda o: ~o.isin("", "freq")), 0)
        body = L.with_header(csv_lines(spark, base, region), {"entity_pos": entity_pos, "owner": owner})
        pos = F.col("entity_pos")
        ent = strip_ws(F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int"))))
        counts = body.groupBy("file_id", "member", F.when(ent != "", ent).alias("e")).agg(F.count(F.lit(1)).alias("n"), F.first("owner").alias("owner"))
        units = counts.groupBy("file_id", "member").agg(
            F.max_by("e", F.when(F.col("e").isNotNull(), F.struct("n", "e"))).alias("modal"), F.count("e").alias("entities"), F.first("owner").alias("owner"))
        other, source = (F.col("owner"), "column") if profile == "south" else (S.station_from_file_name("member", profile), "file_name")
        raw = F.coalesce("modal", other)
        basis = F.when(F.col("modal").isNotNull(), F.lit("modal_entity")).when(raw.isNotNull(), F.lit(source))
        r = units.select("file_id", "member", F.lit(profile).alias("profile"),
                         F.when(raw.isNotNull(), S.canonical_station(raw, profile)).alias("station"), basis.alias("basis"), "entities")
        out = r if out is None else out.unionByName(r)
    return out


GENERIC_STATION_WORDS = ["DSM", "SRAS", "TRAS", "DATA", "FILE", "FREQUENCY", "SHEET1", "NR", "TOTAL", "UNKNOWN"]


def usable(c: F.Column) -> F.Column:
    t = F.upper(strip_ws(c))
    return c.isNotNull() & (t != "") & ~t.isin(*GENERIC_STATION_WORDS)


def choose_station(spark: SparkSession, base: str) -> DataFrame:
    """Per unit, the first usable station candidate.

    East sheets: the banner, then the sheet's name.  South members: the
    file-name rules, then the content, then the file name.  Northeast members:
    the content, then the file name.
    """
    east_g = grid(spark, base, "ERLDC").select("grid_row_id", *T.SHEET, "sheet", "row_idx", "cells")
    banner = T.station_from_banner(east_g.drop("sheet"))
    sheets_ = east_g.select(*T.SHEET, "sheet").distinct().join(banner, T.SHEET, "left")
    east = sheets_.select(
        F.lit("east").alias("profile"),
        F.concat(F.col("workbook_path"), F.lit("#"), F.col("sheet_idx").cast("string")).alias("unit"),
        F.array(
            F.struct(F.lit("banner").alias("source"), F.col("station").alias("c")),
            F.struct(F.lit("name").alias("source"), S.station_from_file_name(F.col("sheet"), "east").alias("c")),
        ).alias("cands"),
    )
    content = station_from_content(spark, base)
    lf = read_table(spark, base, "landed_files").select("file_id", "path")
    csv = content.join(lf, "file_id").select(
        "profile", F.concat(F.col("path"), F.lit("#"), F.col("member")).alias("unit"),
        F.array(
            F.struct(F.lit("rules").alias("source"), F.when(F.col("profile") == "south", S.south_station_rule("member")["station"]).alias("c")),
            F.struct(F.lit("content").alias("source"), F.when(F.col("basis") != "file_name", F.col("station")).alias("c")),
            F.struct(F.lit("name").alias("source"), F.when(F.col("profile") == "south", S.station_from_file_name("member", "south"))
                     .otherwise(F.when(F.col("basis") == "file_name", F.col("station"))).alias("c")),
        ).alias("cands"),
    )
    both = east.unionByName(csv)
    pick = F.get(F.filter("cands", lambda x: usable(x["c"])), 0)
    return both.select("profile", "unit", pick["c"].alias("station"), pick["source"].alias("source"))
