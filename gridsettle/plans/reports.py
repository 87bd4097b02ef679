"""Geography, catalogs and summaries over settlement readings.

Geography is mapped on *distinct* station names (a table that grows with the
number of stations, not readings) and joined back.  Summaries are grouped
aggregates, so Spark combines partial counts before the shuffle; one station
holding a large share of the readings costs no more than any other.  Per
station series numbering avoids one window over a whole station: rows are
numbered inside (station, date) and offset by the running count of earlier
dates, computed on the small per-day count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.functions.text import strip_ws
from gridsettle.operators import geography as G
from gridsettle.operators import tables as T
from gridsettle.operators.stations import canonical_station, is_state_row, station_from_file_name
from gridsettle.plans.ingest import east_parts, east_readings, west_readings
from gridsettle.plans.sheets import records
from gridsettle.sources import landed as L
from gridsettle.operators import manifest as M
from gridsettle.sinks import lake as K
from gridsettle.sources.tables import grid, read_table


# ---------------------------------------------------------------------------
# Geography.
def north_station_names(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base, "NRLDC").select("grid_row_id", *T.SHEET, "row_idx", "cells")
    recs = records(g).filter(strip_ws(F.get("names", 0)) == "Stn_Name")
    return recs.select(F.get("cells", 0).alias("name")).filter(F.col("name").isNotNull()).distinct()


def east_station_names(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base, "ERLDC").select("grid_row_id", *T.SHEET, "row_idx", "cells")
    return T.station_from_banner(g).select(F.col("station").alias("name")).filter(F.col("name").isNotNull()).distinct()


def west_station_names(spark: SparkSession, base: str) -> DataFrame:
    return west_units(spark, base).select(F.col("station").alias("name")).filter(F.col("name").isNotNull()).distinct()


def west_units(spark: SparkSession, base: str) -> DataFrame:
    """Every WRPC CSV unit (ZIP member ``path#member`` or bare CSV ``path``) with its file-name station."""
    lf = read_table(spark, base, "landed_files")
    lf = lf.filter(M.region_of_path("path", "filename") == "WRPC")
    members = L.explode_archives(lf).filter(F.col("ext") == "csv").join(lf.select("file_id", "path"), "file_id").select(
        "file_id", F.concat(F.col("path"), F.lit("#"), F.col("member_name")).alias("unit"), F.col("member_name").alias("_name"))
    bare = lf.filter(F.lower("filename").endswith(".csv")).select("file_id", F.col("path").alias("unit"), F.col("filename").alias("_name"))
    units = members.unionByName(bare)
    return units.withColumn("station", station_from_file_name(F.col("_name"), "west")).drop("_name")


def map_geography_north(spark: SparkSession, base: str) -> DataFrame:
    return G.map_geography_north(north_station_names(spark, base))


def map_geography_east(spark: SparkSession, base: str) -> DataFrame:
    return G.map_geography_east(east_station_names(spark, base))


def map_geography_west(spark: SparkSession, base: str) -> DataFrame:
    return G.map_geography_west(west_station_names(spark, base))


def geography_catalog(spark: SparkSession, base: str, profile: str = "north") -> DataFrame:
    mapped = {"north": map_geography_north, "east": map_geography_east, "west": map_geography_west}[profile](spark, base)
    return G.geography_catalog(mapped)


# ---------------------------------------------------------------------------
# Readings-level operators on east readings.
def keep_first(readings: DataFrame, data_type: str = "DSM") -> DataFrame:
    """One reading per (station, date, block, data type); rows lacking a date or block are all kept.

    Winner: highest revision, latest workbook arrival, lowest sheet_idx, lowest
    row_idx.  A grouped ``max_by`` is combined map-side, so a slot repeated
    across many revisions never gathers in one task.
    """
    r = readings.withColumn("data_type", F.lit(data_type))
    loose = F.col("date").isNull() | F.col("block").isNull()
    own = F.when(loose, F.struct("workbook_path", "sheet_idx", "row_idx")).alias("_own")
    order = F.struct(
        F.col("revision"), F.col("modified"), (-F.col("sheet_idx")).alias("s"), (-F.col("row_idx")).alias("r"),
        F.col("workbook_path"),
    )
    best = r.groupBy("station", "date", "block", "data_type", own).agg(F.max_by(F.struct(*[F.col(c) for c in r.columns]), order).alias("w"))
    return best.select("w.*")


def dedup_keep_first(spark: SparkSession, base: str) -> DataFrame:
    kept = keep_first(east_readings(grid(spark, base, "ERLDC")))
    return kept.select("workbook_path", "sheet", "row_idx", "station", "date", "block")


def sequence_within(readings: DataFrame, group: str, by: list[str], tie: list[str]) -> DataFrame:
    """Number rows within ``group`` from 1 by ``by[0]`` then the rest (nulls last), skew-safe.

    Rows are numbered within (group, by[0]) and offset by the count of the
    group's rows with an earlier ``by[0]``; the offsets come from the small
    (group, by[0]) count table.
    """
    first, rest = by[0], by[1:]
    local = Window.partitionBy(group, first).orderBy(*[F.col(c).asc_nulls_last() for c in rest + tie])
    numbered = readings.withColumn("_local", F.row_number().over(local))
    counts = readings.groupBy(group, first).agg(F.count(F.lit(1)).alias("_n"))
    cum = Window.partitionBy(group).orderBy(F.col(first).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(cum), F.lit(0))).drop("_n")
    joined = numbered.join(offsets.withColumnRenamed(group, "_g").withColumnRenamed(first, "_f"),
                           numbered[group].eqNullSafe(F.col("_g")) & numbered[first].eqNullSafe(F.col("_f")))
    return joined.withColumn("seq", (F.col("_off") + F.col("_local")).cast("long")).drop("_g", "_f", "_off", "_local")


def sort_station_series(spark: SparkSession, base: str) -> DataFrame:
    r = east_readings(grid(spark, base, "ERLDC"))
    s = sequence_within(r, "station", ["date", "time", "block", "sheet"], ["workbook_path", "row_idx"])
    return s.select("station", "seq", "workbook_path", "sheet", "row_idx")


def station_stats(readings: DataFrame) -> DataFrame:
    """Per station: distinct files and sheets, rows and date range."""
    return readings.groupBy("station").agg(
        F.count_distinct("workbook_path").alias("n_files"),
        F.count_distinct("workbook_path", "sheet").alias("n_sheets"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def attach_station_stats(spark: SparkSession, base: str) -> DataFrame:
    r = east_readings(grid(spark, base, "ERLDC")).filter(F.col("station").isNotNull())
    out = r.join(station_stats(r), "station")
    return out.select("workbook_path", "sheet", "row_idx", "n_files", "n_sheets", "n_rows", "first_date", "last_date")


def station_catalog(spark: SparkSession, base: str) -> DataFrame:
    readings, sheets = east_parts(grid(spark, base, "ERLDC"))
    r = readings.filter(F.col("station").isNotNull())
    per = r.groupBy("station").agg(
        F.sort_array(F.collect_set(F.element_at(F.split("workbook_path", "/"), -1))).alias("files"),
        F.count_distinct("workbook_path", "sheet").alias("sheets"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    cols = sheets.filter(F.col("station").isNotNull()).select("station", F.explode("names").alias("c")).filter(
        F.col("c").isNotNull()
    ).groupBy("station").agg(F.sort_array(F.collect_set("c")).alias("columns"))
    return per.join(cols, "station", "left").select(
        "station", "files", "sheets", "rows", "first_date", "last_date",
        F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
    )


def distinct_entities(spark: SparkSession, base: str) -> DataFrame:
    g = grid(spark, base, "ERLDC").select("grid_row_id", *T.SHEET, "row_idx", "cells")
    recs = records(g)
    names = F.transform("names", lambda n: strip_ws(n))
    pos = F.coalesce(
        F.when(F.array_position(names, "Constituents") > 0, F.array_position(names, "Constituents")),
        F.when(F.array_position(names, "Entity") > 0, F.array_position(names, "Entity")),
    )
    vals = recs.select(*T.SHEET, strip_ws(F.get(F.col("cells"), (pos - 1).cast("int"))).alias("entity"))
    vals = vals.filter(F.col("entity").isNotNull() & (F.col("entity") != ""))
    return vals.groupBy("entity").agg(F.count_distinct(*T.SHEET).alias("sheets"))


# ---------------------------------------------------------------------------
# Cross-region summaries.
def state_group_counts(rows: DataFrame, station: str = "station_key") -> DataFrame:
    """Records and distinct stations per state, per group and in total (rows carry state and state_group).

    One rollup over (state_group, state) yields all three levels from a single
    pass over ``rows``, so the input plan is computed once.
    """
    g = rows.rollup("state_group", "state").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(station).alias("stations"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "group").otherwise("total")
    value = F.when(F.col("_gid") == 0, F.col("state")).when(F.col("_gid") == 1, F.col("state_group")).otherwise(F.lit("ALL"))
    return g.select(
        level.alias("level"), value.alias("value"),
        F.when(F.col("_gid") < 3, F.col("state_group")).alias("state_group"),
        "records", "stations",
    )


def state_group_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and stations per state and regional group over de-duplicated east readings."""
    r = east_readings(grid(spark, base, "ERLDC"))
    r = r.filter(F.col("station").isNotNull() & ~is_state_row(F.col("station")))
    r = r.withColumn("station_key", canonical_station(F.col("station"), "common"))
    w_order = F.struct(
        F.col("revision"), F.col("modified"), (-F.col("row_idx")).alias("r"),
        (-F.col("sheet_idx")).alias("s"), F.col("workbook_path"),
    )
    slots = r.groupBy("station_key", "date", "block").agg(F.max_by("station", w_order).alias("station"))
    geo = G.map_geography_east(slots.select("station").distinct(), "station").withColumnRenamed("name", "station")
    mapped = slots.join(geo, slots["station"].eqNullSafe(geo["station"])).drop(geo["station"])
    return state_group_counts(mapped)


def weighted_region_summary(spark: SparkSession, base: str) -> DataFrame:
    """State, group and total distributions from (station, data-line count) pairs of west units."""
    lf = read_table(spark, base, "landed_files").filter(M.region_of_path("path", "filename") == "WRPC")
    lines = L.scan_csv_lines(lf).filter(F.col("row_idx") > 0)
    pairs = lines.select(station_from_file_name(F.col("member"), "west").alias("station")).groupBy("station").agg(
        F.count(F.lit(1)).alias("n")
    )
    geo = G.map_geography_west(pairs.select("station"), "station").withColumnRenamed("name", "station")
    m = pairs.join(geo, pairs["station"].eqNullSafe(geo["station"])).drop(geo["station"])
    # One grouping-sets aggregate gives the state, group and total rows in a
    # single pass over the decoded lines; the share divides by the total row,
    # found by a window over that small result (one row per state and group).
    g = m.groupingSets([["state"], ["state_group"], []], "state", "state_group").agg(
        F.sum("n").alias("records"), F.count_distinct("station").alias("stations"), F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 1, "state").when(F.col("_gid") == 2, "group").otherwise("total")
    value = F.when(F.col("_gid") == 1, F.col("state")).when(F.col("_gid") == 2, F.col("state_group")).otherwise(F.lit("ALL"))
    t = F.max(F.when(F.col("_gid") == 3, F.col("records"))).over(Window.partitionBy())
    return g.select(
        level.alias("level"), value.alias("value"), F.col("records").cast("long").alias("records"),
        F.col("stations").cast("long"), (F.col("records") / t).alias("share"),
    )


def consolidation_summary(spark: SparkSession, base: str) -> DataFrame:
    east = east_readings(grid(spark, base, "ERLDC")).select(
        "station", F.concat(F.col("workbook_path"), F.lit("#"), F.col("sheet")).alias("unit"), F.lit("east").alias("origin"))
    west = west_readings(read_table(spark, base, "landed_files")).select(
        "station", F.concat(F.col("file_id").cast("string"), F.lit("#"), F.col("member")).alias("unit"), F.lit("west").alias("origin"))
    r = east.unionByName(west).withColumn("station", canonical_station(F.col("station"), "common"))
    per = r.groupBy("station").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unit").alias("files"),
        F.max((F.col("origin") == "east").cast("int")).alias("from_east"),
        F.max((F.col("origin") == "west").cast("int")).alias("from_west"),
    )
    total = per.agg(
        F.lit("TOTAL").alias("station"), F.sum("rows").alias("rows"), F.sum("files").alias("files"),
        F.max("from_east").alias("from_east"), F.max("from_west").alias("from_west"),
    )
    return per.unionByName(total)


# ---------------------------------------------------------------------------
def top_examples(df: DataFrame, group: str, item: str, k: int = 5, buckets: int = 256) -> DataFrame:
    """The ``k`` smallest items of each group, as a sorted array, without gathering a group in one task.

    Items are first cut to ``k`` per (group, hash bucket), then to ``k`` per
    group among those few candidates.
    """
    b = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    w1 = Window.partitionBy(group, b).orderBy(item)
    cand = df.select(group, item).distinct().withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(item)
    top = cand.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k)
    return top.groupBy(group).agg(F.sort_array(F.collect_list(item)).alias("examples"))


def run_report(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """One run's outcome per category: units succeeded, failed and skipped; and how many were weekly and updated, and the stations.

    The run stores the readings of all regions under ``path``; the report reads
    only which files and stations these came from.  Units are landed objects and
    decoded workbooks, each with one outcome: failed if nothing in it can be read,
    else skipped if the ledger holds it and its name announces no update, else
    succeeded if it gave readings, else skipped.
    """
    from gridsettle.plans import archives, discovery, lake, manifests

    tables, _ = lake.rebuild(spark, base, path or K.run_folder(spark, "run_report"))
    sources = stations = None
    for name, table in tables.items():
        if name.startswith("readings/"):
            s, n = table.select(F.col("source_file").alias("unit")).distinct(), table.select(F.col("station").alias("unit")).distinct()
            sources, stations = (s, n) if sources is None else (sources.unionByName(s), stations.unionByName(n))
    landed = read_table(spark, base, "landed_files").select(F.col("path").alias("unit"), "file_id")
    units = landed.select("unit").unionByName(grid(spark, base).select(F.col("workbook_path").alias("unit"))).distinct()
    todo = K.staged(discovery.skip_processed(spark, base), "units-to-process")
    # A sheet that fails is part of a workbook whose other sheets may be fine.
    failed = archives.quarantine_inputs(spark, base).filter("kind = 'file'").select("unit").distinct()
    skipped = landed.join(todo, "file_id", "left_anti").select("unit").distinct()
    outcome = units
    for flag, some in (("failed", failed), ("skipped", skipped), ("gave", sources)):
        outcome = outcome.join(some.withColumn(flag, F.lit(True)), "unit", "left")
    category = F.when(F.col("failed"), "failed").when(F.col("skipped"), "skipped").when(F.col("gave"), "succeeded").otherwise("skipped")
    cats = outcome.select("unit", category.alias("category"))
    for name, some in (("weekly", manifests.tag_file_week(spark, base).filter(F.col("week_start").isNotNull()).select(F.col("path").alias("unit"))),
                       ("updated", todo.filter("is_update").select(F.col("path").alias("unit"))),
                       ("stations", stations.filter(F.col("unit").isNotNull()))):
        cats = cats.unionByName(some.distinct().withColumn("category", F.lit(name)))
    cats = K.staged(cats, "run-outcomes")
    counts = cats.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    names = spark.createDataFrame([(c,) for c in ["succeeded", "failed", "skipped", "weekly", "updated", "stations"]], "category string")
    return names.join(counts, "category", "left").join(top_examples(cats, "category", "unit"), "category", "left").select(
        "category", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))
