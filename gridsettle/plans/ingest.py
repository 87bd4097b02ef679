"""Regional ingests: published files to settlement readings.

Every ingest follows one shape:

1. pick the governing file of each settlement week from names and arrival
   times alone (a small manifest; losers drop before any decoding);
2. recover tables (header, station) per sheet or per CSV member;
3. project typed readings with the rename dictionary.

The sheet-grid ingests repartition the grid once by sheet; every later
window, aggregate and join is keyed by the same sheet columns, so Spark
reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.functions.text import (
    base_name,
    monday_of,
    parse_date_formats,
    strip_ws,
    try_date,
)
from gridsettle.functions import rules
from gridsettle.operators import manifest as M
from gridsettle.operators import readings as R
from gridsettle.operators import tables as T
from gridsettle.operators.stations import south_station_rule, station_from_file_name
from gridsettle.sinks import lake as K
from gridsettle.sources import landed as L
from gridsettle.sources.tables import grid, read_table

SHEET = T.SHEET

#: Sheet rows that one task takes.
TASK_ROWS = 50_000

EAST_COLUMNS = [
    ("time", "string"),
    ("block", "int"),
    ("freq_hz", "double"),
    ("actual_mwh", "double"),
    ("schedule_mwh", "double"),
    ("deviation_mwh", "double"),
    ("dsm_payable_rs", "decimal(18,2)"),
    ("dsm_receivable_rs", "decimal(18,2)"),
    ("normal_rate_p_per_kwh", "double"),
]

EAST_READING_COLUMNS = ["workbook_path", "sheet", "row_idx", "station", "date", *[c for c, _ in EAST_COLUMNS], "revision", "year", "month"]

WEST_COLUMNS = [
    ("time", "string"),
    ("block", "int"),
    ("freq_hz", "double"),
    ("actual_mwh", "double"),
    ("schedule_mwh", "double"),
    ("sras_mwh", "double"),
    ("deviation_mwh", "double"),
    ("dsm_payable_rs", "decimal(18,2)"),
    ("dsm_receivable_rs", "decimal(18,2)"),
]
WEST_RATES = [
    ("normal_rate_p_per_kwh", "double"),
    ("reference_dsm_rate_p_per_kwh", "double"),
    ("contract_rate_re_rs_per_mwh", "double"),
]
WEST_READING_COLUMNS = ["file_id", "member", "line_no", "station", "date", *[c for c, _ in WEST_COLUMNS], "year", "month"]

# Date spellings of east sheets, tried in order.
EAST_DATE_FORMATS = ["dd-MM-yyyy", "yyyy-MM-dd HH:mm:ss"]
WEST_DATE_FORMATS = ["dd-MM-yyyy"]


def sheet_tasks(sheet_grid: DataFrame) -> int:
    """How many tasks the rows of some sheets ask for."""
    return -(-sheet_grid.count() // TASK_ROWS)


def spread_sheets(rows: DataFrame, sheet_grid: DataFrame) -> DataFrame:
    """``rows`` of ``sheet_grid``, dealt by sheet to as many partitions as the grid's rows ask for.

    Cells shrink so much in a shuffle that its size says little about the memory they need.
    """
    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, sheet_tasks(sheet_grid))
    return rows.repartition(partitions, *SHEET)


# ---------------------------------------------------------------------------
# East: ERLDC station-sheet workbooks.
def east_week_start(path: Column) -> Column:
    """Start of a workbook's week: its name's yyyy-MM-dd range start, else the Monday before its single date."""
    name = base_name(path)
    rng = r"([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{4}-[0-9]{2}-[0-9]{2})"
    start = try_date(F.regexp_extract(name, rng, 1), "yyyy-MM-dd")
    single = try_date(F.regexp_extract(name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    return F.coalesce(start, monday_of(single))


def r_revision(path: Column) -> Column:
    """N of an ``_rN`` tag in a workbook name, else 0."""
    v = F.regexp_extract(base_name(path), r"(?i)_r([0-9]+)(?![0-9A-Za-z])", 1)
    return F.when(v != "", v.cast("int")).otherwise(F.lit(0))


def governing_workbooks(workbooks: DataFrame) -> DataFrame:
    """Workbooks that govern their week: highest revision, then latest arrival (ties all kept).

    ``workbooks`` has (workbook_path, modified, week_start, revision); one
    row per workbook, so this window is over the small manifest.
    """
    w = Window.partitionBy(F.coalesce(F.col("week_start").cast("string"), F.col("workbook_path")))
    ranked = workbooks.withColumn(
        "_r", F.rank().over(w.orderBy(F.col("revision").desc(), F.col("modified").desc()))
    )
    return ranked.filter(F.col("_r") == 1).drop("_r")


def east_sheet_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows with their sheet's header (row, names, dictionary targets) and banner station.

    Both are whole-sheet window aggregates over the rows' own partitioning by
    sheet, so no per-sheet table is joined back and the grid is shuffled once.
    The header is the first of the first ten rows whose first cell is 'Date';
    the banner station comes from the first fifteen rows.  Header names and
    targets are built on header rows only and then copied across the sheet.
    """
    by_pos = Window.partitionBy(*SHEET).orderBy("row_idx", "grid_row_id")
    whole = Window.partitionBy(*SHEET)
    r = rows.withColumn("pos", F.row_number().over(by_pos) - 1)
    is_header = (F.col("pos") < 10) & (strip_ws(F.get("cells", 0)) == "Date")
    names = F.transform("cells", lambda c: F.when(c.isNotNull(), strip_ws(F.regexp_replace(c, r"\s+", " "))))
    targets = R.header_targets(names)
    taken = F.concat(F.array(F.lit(0)), R.taken_positions(targets, [c for c, _ in EAST_COLUMNS]))
    header = F.when(is_header, F.struct(
        F.col("row_idx").alias("row_idx"), names.alias("names"), targets.alias("targets"), R.other_headers(names, taken).alias("others")))
    banner = F.when(F.col("pos") < 15, T.banner_station_expr(F.col("cells"), cut_at="  "))
    r = r.withColumn("_h", F.min_by(header, F.when(is_header, F.col("pos"))).over(whole))
    r = r.withColumn("banner_station", F.min_by(banner, F.when(banner.isNotNull(), F.col("pos"))).over(whole))
    r = r.filter(F.col("_h").isNotNull() & F.col("_h.row_idx").isNotNull())
    return r.select(
        *rows.columns, "banner_station", F.col("_h.row_idx").alias("header_row_idx"),
        F.col("_h.names").alias("names"), F.col("_h.targets").alias("targets"), F.col("_h.others").alias("others"),
    )


def east_parts(sheet_grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, sheets) of the governing ERLDC workbooks of each week.

    ``readings`` carries sheet_idx and the workbook's ``modified`` besides the
    published columns; ``sheets`` holds one row per kept sheet with its
    header names and station.
    """
    g = sheet_grid.filter(F.col("region") == "ERLDC")
    wb = g.groupBy("workbook_path").agg(F.max("modified").alias("modified")).select(
        "workbook_path", "modified",
        east_week_start(F.col("workbook_path")).alias("week_start"),
        r_revision(F.col("workbook_path")).alias("revision"),
    )
    return east_workbook_parts(g, governing_workbooks(wb).select("workbook_path", "revision", "modified"))


def east_workbook_parts(sheet_grid: DataFrame, workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, sheets) of the given workbooks: rows (workbook_path, revision, modified)."""
    # The workbooks are few, so they go to the grid, and it is shuffled only once.
    rows = sheet_grid.filter(F.col("decode_error").isNull()).drop("modified").join(F.broadcast(workbooks), "workbook_path")
    rows = rows.select("grid_row_id", *SHEET, "sheet", "row_idx", "cells", "revision", "modified")
    framed = east_sheet_rows(spread_sheets(rows, sheet_grid))
    sheet_name = strip_ws(F.col("sheet"))
    station = F.coalesce(
        F.when(F.col("banner_station") != "", F.col("banner_station")),
        F.when((F.length(sheet_name) > 3) & (F.lower(sheet_name) != "sheet1"), sheet_name),
    )
    body = framed.filter(F.col("row_idx") > F.col("header_row_idx"))
    dated = body.withColumn("date", parse_date_formats(F.get("cells", 0), EAST_DATE_FORMATS)).filter(
        F.col("date").isNotNull()
    ).withColumn("station", station)
    out = R.project(dated, EAST_COLUMNS, keep=["workbook_path", "sheet_idx", "sheet", "row_idx", "station", "date",
                                               "revision", "modified", R.extras(F.col("cells"), F.col("others")).alias("extras")],
                    targets="targets")
    out = R.with_period(out)
    sheets = framed.select(*SHEET, "sheet", "header_row_idx", "names", station.alias("station")).distinct()
    return out, sheets


def east_readings(sheet_grid: DataFrame) -> DataFrame:
    return east_parts(sheet_grid)[0]


def store_ingest(readings: DataFrame, unreadable: DataFrame, region: str, path: str) -> DataFrame:
    """Stores a region's readings by station and month, and its unreadable inputs (kind, unit, reason) as rows.

    The region's earlier readings under ``path`` are replaced as a whole, so
    what an earlier input gave and this one doesn't is gone.  Returns the
    readings as stored.
    """
    K.replace_region(readings, os.path.join(path, "readings"), region)
    K.append_new(unreadable, os.path.join(path, "quarantine"), ["kind", "unit"])
    return readings.sparkSession.read.schema(readings.schema).parquet(os.path.join(path, "readings", f"region={region}"))


def unreadable_sheets(sheet_grid: DataFrame) -> DataFrame:
    unit = F.concat_ws("#", "workbook_path", F.col("sheet_idx").cast("string"))
    return sheet_grid.filter(F.col("decode_error").isNotNull()).groupBy(F.lit("sheet").alias("kind"), unit.alias("unit")).agg(
        F.min("decode_error").alias("reason"))


def unreadable_units(lines: DataFrame) -> DataFrame:
    """Archives, and CSV files in or outside of them, that decoding found unreadable."""
    kind = F.when(F.col("member").isNull() | (F.col("member_idx") < 0), "file").otherwise("member")
    unit = F.when(kind == "file", F.col("path")).otherwise(F.concat_ws("#", "path", "member"))
    return lines.filter(F.col("error").isNotNull()).groupBy(kind.alias("kind"), unit.alias("unit")).agg(F.min("error").alias("reason"))


def ingest_east(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Stores the east readings, and the sheets that could not be decoded, under ``path``; returns the readings.

    The store also has what the sheets publish under other headers
    (``extras``) and when the workbook arrived.
    """
    sheet_grid = grid(spark, base, "ERLDC")
    r = east_readings(sheet_grid).withColumnRenamed("modified", "landed_at")
    stored = store_ingest(r, unreadable_sheets(sheet_grid), "ERLDC", path or K.run_folder(spark, "ingest_east"))
    return stored.select(*EAST_READING_COLUMNS)


# ---------------------------------------------------------------------------
# West: WRPC station CSVs, bare or in weekly ZIPs.
def week_from_object_name(name: Column) -> Column:
    """Monday of the week a west object's name states: dd.MM.yyyy, else week_N_yyyy."""
    dotted = try_date(F.regexp_extract(name, r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})", 1), "dd.MM.yyyy")
    m = F.regexp_extract(name, r"(?i)week_([0-9]+)_([0-9]{4})", 0)
    num = F.regexp_extract(name, r"(?i)week_([0-9]+)_([0-9]{4})", 1)
    year = F.regexp_extract(name, r"(?i)week_([0-9]+)_([0-9]{4})", 2)
    jan1 = try_date(F.concat(year, F.lit("-01-01")), "yyyy-MM-dd")
    first_monday = F.next_day(F.date_sub(jan1, 1), "Mon")
    numbered = F.when(m != "", F.date_add(first_monday, (num.cast("int") - 1) * 7))
    return monday_of(F.coalesce(dotted, numbered))


def west_lines(landed: DataFrame) -> DataFrame:
    """Every CSV line of the WRPC objects, and a row for each unit that cannot be read, decoded once and staged."""
    lf = landed.filter(M.region_of_path("path", "filename") == "WRPC")
    lines = K.staged(L.scan_csv_lines(lf, carry=["path", "filename", "modified"], with_errors=True), "west-lines")
    return L.spread_units(lines, lf)


def west_unit_rows(lines: DataFrame) -> DataFrame:
    """Data lines with their date, the facts of their header, and the week that their unit governs."""
    names = F.transform("cells", lambda c: strip_ws(F.regexp_replace(c, r"[\r\n]+", " ")))
    targets = R.header_targets(names)
    body = L.with_header(lines.filter(F.col("error").isNull()).drop("error"), {
        "names": names,
        "targets": targets,
        "others": R.other_headers(names, R.taken_positions(targets, ["date", *[c for c, _ in WEST_COLUMNS + WEST_RATES]])),
        "station": F.substring_index(base_name("member"), "_", 1),
    })
    body = body.filter(~F.coalesce(F.col("cells") == F.col("raw_names"), F.lit(False)))
    body = body.withColumn("date", parse_date_formats(R.pick(F.col("cells"), F.col("targets"), "date"), WEST_DATE_FORMATS))
    # Week per unit: the object's name, else the unit's first data row with a date.
    unit = Window.partitionBy("file_id", "member")
    first_date = F.min_by(F.col("date"), F.when(F.col("date").isNotNull(), F.col("row_idx"))).over(unit)
    return body.withColumn("week_start", F.coalesce(week_from_object_name(F.col("filename")), monday_of(first_date)))


def west_readings_of(lines: DataFrame) -> DataFrame:
    """Readings of the governing object of each week, from staged lines."""
    body = west_unit_rows(lines)
    units = body.select("file_id", "member", "modified", "week_start").distinct()
    w = Window.partitionBy(F.coalesce(F.col("week_start").cast("string"), F.concat(F.lit("#"), F.col("file_id").cast("string"))))
    latest = F.max_by("file_id", F.struct("modified", "file_id")).over(w)
    kept = units.withColumn("_latest", latest).filter(F.col("file_id") == F.col("_latest")).select("file_id", "member")
    rows = body.filter(F.col("date").isNotNull()).join(kept, ["file_id", "member"], "left_semi")
    out = R.project(rows, WEST_COLUMNS + WEST_RATES, targets="targets", keep=[
        "file_id", "member", F.col("row_idx").alias("line_no"), "station", "date", F.col("path").alias("source_file"),
        F.col("modified").alias("landed_at"), R.extras(F.col("cells"), F.col("others")).alias("extras")])
    return R.with_period(out)


def west_readings(landed: DataFrame) -> DataFrame:
    """Readings of the governing WRPC object of each week; the archives are decoded when this is called."""
    return west_readings_of(west_lines(landed))


#: A quarter hour's median above this many MWh can only be kWh: it would take a plant of 40 GW.
WEST_KWH_MEDIAN = 10_000.0


def west_in_mwh(readings: DataFrame) -> DataFrame:
    """West readings with the energies of files published in kWh divided by 1000."""
    median = F.percentile(F.abs("actual_mwh"), F.lit(0.5)).over(Window.partitionBy("file_id", "member"))
    scale = F.when(median > WEST_KWH_MEDIAN, F.lit(1000.0)).otherwise(F.lit(1.0))
    scaled = readings.withColumn("_scale", scale)
    for c in ["actual_mwh", "schedule_mwh", "sras_mwh", "deviation_mwh"]:
        scaled = scaled.withColumn(c, F.col(c) / F.col("_scale"))
    return scaled.drop("_scale")


def ingest_west(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Stores the west readings, and the archives and files that cannot be read, under ``path``; returns the readings.

    The store also has the rates, the source and arrival of each reading, and
    what the files publish under other headers (``extras``).
    """
    lines = west_lines(read_table(spark, base, "landed_files"))
    stored = store_ingest(west_readings_of(lines), unreadable_units(lines), "WRPC", path or K.run_folder(spark, "ingest_west"))
    return stored.select(*WEST_READING_COLUMNS)


# ---------------------------------------------------------------------------
# South and northeast: CSV members of weekly or daily ZIPs, columns by role.
CSV_DATE_FORMATS = ["dd-MM-yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd", "dd-MM-yy", "dd/MM/yy", "yyyy-MM-dd HH:mm:ss"]

ENERGY_ROLES = ["actual", "schedule", "deviation", "sras_up", "sras_down"]
CSV_READING_COLUMNS = [
    "file_id", "member", "line_no", "modified", "station", "data_type", "date", "time", "block",
    "actual_mwh", "schedule_mwh", "deviation_mwh", "sras_up_mwh", "sras_down_mwh", "freq_hz",
    "dsm_payable_rs", "dsm_receivable_rs", "rate", "scaled", "revision", "year", "month", "source_file", "extras",
]
#: Roles whose cells become typed columns; all other cells stay as text in ``extras``.
TYPED_ROLES = ["date", "time", "block", "frequency", "payable", "receivable", "rate", *ENERGY_ROLES]


def column_role(header: Column) -> Column:
    """Role of a published column by the first keyword rule its lower-cased header matches."""
    h = F.lower(strip_ws(F.regexp_replace(header, r"\s+", " ")))
    expr = None
    for role, words, _ in rules.COLUMN_ROLES:
        cond = F.lit(False)
        for w in words:
            cond = cond | h.contains(w)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr


ROLE_NAMES = [role for role, _, _ in rules.COLUMN_ROLES]


def role_facts() -> dict[str, Column]:
    """Per-unit header facts: each role's 1-based column position (0 if absent) and kWh flags of energies.

    Evaluated on the header line, where ``cells`` is the header and ``roles`` has the role of each of them.
    """
    from gridsettle.operators.columns import is_kwh_header

    roles = F.col("roles")
    facts: dict[str, Column] = {f"p_{r}": F.array_position(roles, F.lit(r)).cast("int") for r in ROLE_NAMES}
    for r in ENERGY_ROLES:
        header = F.when(facts[f"p_{r}"] > 0, F.get(F.col("cells"), facts[f"p_{r}"] - 1))
        facts[f"{r}_kwh"] = F.coalesce(is_kwh_header(header), F.lit(False))
    facts["others"] = R.other_headers(F.col("cells"), F.array(*[facts[f"p_{r}"] - 1 for r in TYPED_ROLES]))
    return facts


def role_cell(role: str) -> Column:
    """Cell of a line under the first header holding ``role`` (needs the ``p_`` facts)."""
    pos = F.col(f"p_{role}")
    return F.when(pos > 0, F.get(F.col("cells"), pos - 1))


def typed_roles(df: DataFrame) -> DataFrame:
    """Date, time, block and measures by role; energy values as published, with kWh-header flags."""
    from gridsettle.functions.text import parse_int, parse_number

    time_ = strip_ws(role_cell("time"))
    cols = [
        parse_date_formats(role_cell("date"), CSV_DATE_FORMATS).alias("date"),
        F.when(time_ != "", time_).alias("time"),
        parse_int(role_cell("block")).alias("block"),
        parse_number(role_cell("frequency")).alias("freq_hz"),
        parse_number(role_cell("payable")).cast("decimal(18,2)").alias("dsm_payable_rs"),
        parse_number(role_cell("receivable")).cast("decimal(18,2)").alias("dsm_receivable_rs"),
        parse_number(role_cell("rate")).alias("rate"),
    ]
    cols += [F.col("path").alias("source_file"), R.extras(F.col("cells"), F.col("others")).alias("extras")]
    for r in ENERGY_ROLES:
        cols.append(parse_number(role_cell(r)).alias(f"{r}_raw"))
    return df.select("*", *cols)


def south_station(member: Column) -> Column:
    """Station of a single-station south member: by the file-name rules, else the name itself."""
    return F.coalesce(south_station_rule(member)["station"], station_from_file_name(member, "south"))


def scale_energy(df: DataFrame, by_median: bool, group: list[str], threshold: float = 100.0) -> DataFrame:
    """``*_mwh`` from ``*_raw``: divided by 1000 when the header says kWh, or (south) when the group median exceeds 100.

    The median is a window over ``group``; callers group within a CSV unit,
    so the window reuses the unit partitioning and the lines are not
    shuffled or decoded again.
    """
    scaled_any = F.lit(False)
    w = Window.partitionBy(*group)
    for r in ENERGY_ROLES:
        cond = F.col(f"{r}_kwh")
        if by_median:
            med = F.percentile(F.col(f"{r}_raw"), F.lit(0.5)).over(w)
            df = df.withColumn(f"{r}_med", med)
            cond = cond | F.coalesce(F.col(f"{r}_med") > threshold, F.lit(False))
        df = df.withColumn(f"{r}_mwh", F.when(cond, F.col(f"{r}_raw") / 1000.0).otherwise(F.col(f"{r}_raw")))
        scaled_any = scaled_any | cond
    df = df.withColumn("scaled", scaled_any)
    return df.drop(*[f"{r}_raw" for r in ENERGY_ROLES], *[f"{r}_kwh" for r in ENERGY_ROLES],
                   *([f"{r}_med" for r in ENERGY_ROLES] if by_median else []))


def member_revision(member: Column) -> Column:
    """N of a revision tag in a member's name (``DSMR1``, ``_r1``, ``_rev1``); 1 for "revised", else 0."""
    name = base_name(member)
    tag = F.regexp_extract(name, r"(?i)(?:dsm|[_ (-])r(?:ev)?([0-9]{1,4})(?![0-9a-z])", 1)
    return F.when(tag != "", tag.cast("int")).when(F.lower(name).contains("revised"), 1).otherwise(0)


def keep_latest_slot(readings: DataFrame) -> DataFrame:
    """One reading per (station, data type, date, time, block): highest revision, latest file, then earliest line.

    Rows with no date, or with neither time nor block, are all kept: each
    gets its own line as an extra grouping key, so one aggregate (and one
    pass over the decoded lines) serves both kinds.  A grouped ``max_by``
    combines map-side, so repeated slots never gather in one task.
    """
    loose = F.col("date").isNull() | (F.col("time").isNull() & F.col("block").isNull())
    own = F.when(loose, F.struct("file_id", "member", "line_no")).alias("_own")
    order = F.struct("revision", "modified", "file_id", (-F.col("line_no")).alias("l"), "member")
    best = readings.groupBy("station", "data_type", "date", "time", "block", own).agg(
        F.max_by(F.struct(*[F.col(c) for c in readings.columns]), order).alias("w")
    )
    return best.select("w.*")


def csv_region_lines(landed: DataFrame, region: str, facts: dict[str, Column] | None = None) -> DataFrame:
    """Data lines of a region's ZIP CSV members with role facts, extra per-unit ``facts`` and arrival time."""
    lf = landed.filter(M.region_of_path("path", "filename") == region)
    lines = L.spread_units(L.scan_csv_lines(lf, include_bare=False, carry=["path", "modified"]), lf)
    lines = lines.withColumn("roles", F.when(F.col("row_idx") == 0, F.transform("cells", column_role)))
    body = L.with_header(lines, {**role_facts(), "revision": member_revision(F.col("member")), **(facts or {})}).drop("roles")
    body = body.filter(~F.coalesce(F.col("cells") == F.col("raw_names"), F.lit(False)))
    return body.withColumnRenamed("row_idx", "line_no")


def south_readings(landed: DataFrame, dedup: bool = True) -> DataFrame:
    """SRPC station readings: multi-entity files split by entity, single-station files named by rule."""
    from gridsettle.operators.stations import canonical_station, clean_entity, is_entity_row

    member = F.col("member")
    body = csv_region_lines(landed, "SRPC", {
        # Junk members (backup, old, test, ...) are matched as whole tokens, not substrings.
        "is_data": M.is_data_name(member),
        "rule_station": south_station(member),
        "data_type": M.data_type_south(member),
    })
    body = body.filter("is_data")
    multi = F.col("p_entity") > 0
    entity = clean_entity(role_cell("entity"))
    raw_station = F.when(multi, entity).otherwise(F.col("rule_station"))
    body = body.withColumn("_raw_station", raw_station).filter(
        ~multi | F.coalesce(is_entity_row(F.col("_raw_station")), F.lit(False)))
    body = body.withColumn("station", canonical_station(F.col("_raw_station"), "south"))
    typed = typed_roles(body)
    scaled = scale_energy(typed, by_median=True, group=["file_id", "member", "station"])
    out = R.with_period(scaled).select(*CSV_READING_COLUMNS)
    return keep_latest_slot(out) if dedup else out


def ingest_south(spark: SparkSession, base: str) -> DataFrame:
    return south_readings(read_table(spark, base, "landed_files"))


def northeast_readings(landed: DataFrame, dedup: bool = True) -> DataFrame:
    """NERPC station readings in MWh: one station per file (its modal entity, else its file name).

    The modal entity is two windows inside the unit (count per entity, then
    the top count), so the lines keep the partitioning of their unit.
    """
    from gridsettle.operators.stations import canonical_station

    member = F.col("member")
    body = csv_region_lines(landed, "NERPC", {
        "data_type": M.data_type_northeast(member),
        "name_station": station_from_file_name(member, "northeast"),
    })
    body = body.filter(F.col("data_type") != "FREQUENCY")
    ent = strip_ws(role_cell("entity"))
    body = body.withColumn("_e", F.when(ent != "", ent))
    n = F.count(F.lit(1)).over(Window.partitionBy("file_id", "member", "_e"))
    body = body.withColumn("_rank", F.when(F.col("_e").isNotNull(), F.struct(n.alias("n"), F.col("_e").alias("e"))))
    modal = F.max_by(F.col("_e"), F.col("_rank")).over(Window.partitionBy("file_id", "member"))
    raw = F.coalesce(modal, F.col("name_station"))
    body = body.withColumn("station", canonical_station(raw, "northeast")).drop("_e", "_rank")
    typed = typed_roles(body)
    scaled = scale_energy(typed, by_median=False, group=[])
    out = R.with_period(scaled).select(*CSV_READING_COLUMNS)
    return keep_latest_slot(out) if dedup else out


def ingest_northeast(spark: SparkSession, base: str) -> DataFrame:
    return northeast_readings(read_table(spark, base, "landed_files"))


# ---------------------------------------------------------------------------
# North: NRLDC supporting workbooks, one row per station and day, Block1..Block96 across.
def north_sheet_rows(rows: DataFrame, routes: tuple[str, ...] = ("station", "rate")) -> DataFrame:
    """Data rows of north sheets on ``routes`` with their sheet's header facts, all from sheet windows.

    The header is the first anchor row, else the first row that names Block1; from it, once per sheet, come the
    date and station columns, the Block1..Block96 positions and the sheet's
    route.  Both window aggregates run over the rows' partitioning by sheet,
    so the grid is shuffled once and no per-sheet table is joined back.
    """
    by_pos = Window.partitionBy(*SHEET).orderBy("row_idx", "grid_row_id")
    whole = Window.partitionBy(*SHEET)
    r = rows.withColumn("pos", F.row_number().over(by_pos) - 1)
    names_blocks = F.exists(F.coalesce("cells", F.array()), lambda c: F.coalesce(F.lower(strip_ws(c)) == "block1", F.lit(False)))
    r = r.withColumn("header_row_idx", F.coalesce(
        F.min(F.when(T.anchor_expr(F.col("cells"), F.col("pos")), F.col("row_idx"))).over(whole),
        F.min(F.when(names_blocks, F.col("row_idx"))).over(whole)))
    on_header = F.col("row_idx") == F.col("header_row_idx")
    date_col, stn_col = T.key_column_exprs(F.col("cells"))
    _, route, rate = T.route_exprs(F.col("sheet"))
    blocks = F.filter(
        F.transform(F.col("cells"), lambda h, i: F.struct(
            F.regexp_extract(strip_ws(h), r"(?i)^block\s*([0-9]+)$", 1).alias("b"), i.alias("i"))),
        lambda x: x["b"] != "",
    )
    facts = F.when(on_header, F.struct(
        date_col.alias("date_col"), stn_col.alias("station_col"), blocks.alias("blocks"),
        route.alias("route"), rate.alias("rate_type"),
        R.other_headers(F.col("cells"), F.concat(F.array(date_col.cast("int"), stn_col.cast("int")), blocks["i"])).alias("others"),
    ))
    r = r.withColumn("_h", F.min_by(facts, F.when(on_header, F.col("grid_row_id"))).over(whole))
    r = r.filter(
        F.col("_h.route").isin(*routes) & (F.col("_h.station_col").isNotNull() | (F.col("_h.route") == "frequency"))
        & (F.col("row_idx") > F.col("header_row_idx"))
    )
    return r.select(*rows.columns, *[F.col(f"_h.{c}").alias(c) for c in ["date_col", "station_col", "blocks", "route", "rate_type", "others"]])


def north_station_rows(sheet_grid: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows of one station and day from the given NRLDC workbooks: rows (workbook_path, revision)."""
    from gridsettle.functions.text import parse_day_first
    from gridsettle.operators.stations import is_state_row

    north = sheet_grid.filter((F.col("region") == "NRLDC") & F.col("decode_error").isNull())
    rows = north.join(F.broadcast(workbooks), "workbook_path").select("grid_row_id", *SHEET, "sheet", "row_idx", "cells", "revision", "modified")
    body = north_sheet_rows(spread_sheets(rows, north))
    body = body.withColumn("name", F.get(F.col("cells"), F.col("station_col"))).filter(~is_state_row(F.col("name")))
    # Banners and repeated headers have no date.
    return body.withColumn("date", parse_day_first(F.get(F.col("cells"), F.col("date_col")))).filter(F.col("date").isNotNull())


def governing_north_workbooks(sheet_grid: DataFrame) -> DataFrame:
    """(workbook_path, revision) of the NRLDC workbook that governs each week."""
    wb = sheet_grid.filter(F.col("region") == "NRLDC").groupBy("workbook_path", "region").agg(F.max("modified").alias("modified"))
    return M.latest_revision(wb).filter("kept").select("workbook_path", "revision")


def north_frequency(sheet_grid: DataFrame) -> DataFrame:
    """The grid's frequency per (date, block), from the Frequency sheets of the governing NRLDC workbooks.

    Their rows have a date but no station.  A block stated by several rows is
    taken from the first that has a value for it.
    """
    from gridsettle.functions.text import parse_day_first, parse_number

    rows = sheet_grid.filter((F.col("region") == "NRLDC") & F.col("decode_error").isNull() & F.lower("sheet").contains("frequency"))
    rows = rows.join(governing_north_workbooks(sheet_grid), "workbook_path").select(
        "grid_row_id", *SHEET, "sheet", "row_idx", "cells").repartition(*SHEET)
    body = north_sheet_rows(rows, ("frequency",)).withColumn("date", parse_day_first(F.get(F.col("cells"), F.col("date_col"))))
    stated = body.filter("date is not null").select("date", "row_idx", "workbook_path", "sheet", "cells", F.explode("blocks").alias("bk")).select(
        "date", F.col("bk.b").cast("int").alias("block"), parse_number(F.get(F.col("cells"), F.col("bk.i"))).alias("frequency_hz"),
        F.struct("row_idx", "workbook_path", "sheet").alias("place"))
    return stated.filter("frequency_hz is not null").groupBy("date", "block").agg(F.min_by("frequency_hz", "place").alias("frequency_hz"))


def north_readings(sheet_grid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Station readings (one per block) of the governing NRLDC workbook of each week, with geography."""
    from gridsettle.functions.text import parse_number
    from gridsettle.operators import geography as G
    from gridsettle.operators.stations import apply_aliases

    g = sheet_grid.filter(F.col("region") == "NRLDC")
    body = north_station_rows(g, governing_north_workbooks(g))
    body = body.withColumn("extras", R.extras(F.col("cells"), F.col("others")))
    ex = body.select(
        "workbook_path", "sheet", "row_idx", "name", "date", "route", "rate_type", "cells", "revision",
        F.col("modified").alias("landed_at"), "extras", F.explode("blocks").alias("bk"),
    )
    readings = ex.select(
        "workbook_path", "sheet", "row_idx", "name", "date",
        F.col("bk.b").cast("int").alias("block"),
        parse_number(F.get(F.col("cells"), F.col("bk.i"))).alias("value"),
        F.coalesce(F.col("rate_type"), F.col("sheet")).alias("data_type"),
        "revision", "landed_at", "extras",
    )
    names = body.select("name").distinct()
    aliased = apply_aliases(names, aliases).select("name", "station", "aliased")
    geo = G.map_geography_north(names, "name")
    per_name = aliased.join(geo, "name")
    named = readings.join(per_name, "name")
    # A slot stated by several rows is taken from the first row that has a value for it.
    slot = ["station", "date", "block", "data_type"]
    order = F.struct(F.col("value").isNull(), "row_idx", "workbook_path", "sheet", "name")
    first = F.min_by(F.struct(*[F.col(c) for c in named.columns if c not in slot]), order)
    out = named.groupBy(*slot).agg(first.alias("r")).select(*slot, "r.*")
    return R.with_period(out).withColumnRenamed("name", "station_name")


def ingest_north(spark: SparkSession, base: str) -> DataFrame:
    return north_readings(grid(spark, base, "NRLDC"), read_table(spark, base, "station_aliases")).select(
        "workbook_path", "sheet", "row_idx", "block", "station", "station_name", "date", "data_type", "value",
        "revision", "state", "state_group", "match_tier", "aliased", "year", "month", "landed_at", "extras",
    )


#: Columns of the north master dataset and the sheets behind them, the first of which gives a station's geography.
MASTER_SHEETS = {
    "dc": "DC_Stations", "act_inj_gen": "Act_Inj_Gen_Stations", "gs": "GS_Stations",
    "normal_rate": "Normal_Rate", "reference_rate": "Reference_Rate", "contract_rate": "Contract_Rate",
}


def side_by_side(readings: DataFrame, frequency: DataFrame) -> DataFrame:
    """North readings with one row per station, date and block, the value of each sheet in its own column.

    ``frequency`` (date, block, frequency_hz) is added where it is known and makes no rows of its own.
    """
    labels = {sheet: label for sheet, label in rules.NORTH_RATE_SHEETS}
    types = [labels.get(sheet, sheet) for sheet in MASTER_SHEETS.values()]
    place = F.array_position(F.array(*map(F.lit, types)), F.col("data_type"))
    values = [F.max(F.when(F.col("data_type") == t, F.col("value"))).alias(c) for c, t in zip(MASTER_SHEETS, types)]
    slots = readings.filter(F.col("data_type").isin(*types)).groupBy("station", "date", "block").agg(
        *values, F.min_by(F.struct("state", "state_group"), place).alias("geography"))
    sources = sum((F.col(c).isNotNull().cast("int") for c in MASTER_SHEETS), F.lit(0))
    return slots.join(frequency, ["date", "block"], "left").select(
        "station", "date", "block", *MASTER_SHEETS, "frequency_hz", sources.alias("sources"), "geography.*")


def north_master_dataset(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Writes all sheets of the north stations, with rates, grid frequency and geography, as one table; returns it.

    The table lies under ``path``, which must be new, by year and month.
    """
    sheet_grid = grid(spark, base, "NRLDC")
    master = side_by_side(north_readings(sheet_grid, read_table(spark, base, "station_aliases")), north_frequency(sheet_grid))
    stored = R.with_period(master)
    target = path or K.run_folder(spark, "north_master_dataset")
    stored.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(target)
    return spark.read.schema(stored.schema).parquet(target).select(*master.columns)
