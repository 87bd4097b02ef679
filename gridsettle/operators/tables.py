"""Table recovery from decoded sheet grids.

A grid row is one spreadsheet row: ``cells`` is an array of cell texts and
``row_idx`` its position in the sheet.  A sheet is identified by
(workbook_path, sheet_idx).  Row order carries meaning (banners sit above a
buried header), so positions are computed with windows partitioned by sheet;
a sheet is at most a few thousand rows, so no window partition can grow with
the data.  Per-sheet decisions are small aggregates joined back on the sheet
key, which adaptive execution broadcasts when they fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.functions import rules
from gridsettle.functions.text import DECIMAL_RE, literal_array, strip_ws

SHEET = ["workbook_path", "sheet_idx"]


def with_position(grid: DataFrame, name: str = "pos") -> DataFrame:
    """0-based position of each row in its sheet, by row_idx (ties by grid_row_id)."""
    w = Window.partitionBy(*SHEET).orderBy("row_idx", "grid_row_id")
    return grid.withColumn(name, F.row_number().over(w) - 1)


def row_text(cells: Column) -> Column:
    """Non-null cells joined by one blank, lower case."""
    return F.lower(F.array_join(cells, " "))


# ---------------------------------------------------------------------------
def drop_blank(grid: DataFrame) -> DataFrame:
    """Drop rows without text and column positions that hold nothing in the sheet."""
    kept = grid.filter(F.exists(F.coalesce("cells", F.array()), lambda c: strip_ws(c) != ""))
    filled = (
        kept.select(*SHEET, F.posexplode("cells").alias("p", "c"))
        .filter(strip_ws("c") != "")
        .groupBy(*SHEET)
        .agg(F.collect_set("p").alias("keep_pos"))
    )
    return kept.join(filled, SHEET, "left").withColumn(
        "cells", F.filter("cells", lambda c, i: F.array_contains("keep_pos", i))
    ).drop("keep_pos")


# ---------------------------------------------------------------------------
def banner_patterns(grid: DataFrame, first_rows: int = 5) -> DataFrame:
    """Banner texts learned from each sheet's first rows: (sheet key, patterns)."""
    phrases = literal_array(rules.BANNER_PHRASES)
    words = rules.BANNER_WORDS
    head = with_position(grid).filter(F.col("pos") < first_rows)
    text = row_text(F.coalesce("cells", F.array()))
    trimmed = strip_ws(text)
    org = F.lit(False)
    for w in words:
        org = org | text.contains(w)
    n_words = F.size(F.filter(F.split(trimmed, r"\s+"), lambda x: x != ""))
    learned = F.array_union(
        F.filter(phrases, lambda p: text.contains(p)),
        F.array_compact(
            F.array(
                F.when(trimmed.rlike(r"^[\s\-=*]+$"), trimmed),
                F.when(org & (n_words <= 10) & (trimmed != ""), trimmed),
            )
        ),
    )
    per_sheet = head.groupBy(*SHEET).agg(F.array_distinct(F.flatten(F.collect_list(learned))).alias("patterns"))
    return per_sheet.withColumn(
        "patterns",
        F.when(F.size("patterns") > 0, F.col("patterns")).otherwise(literal_array(rules.BANNER_DEFAULTS)),
    )


def drop_banner_rows(grid: DataFrame) -> DataFrame:
    """Drop every row whose text holds a banner pattern learned from its sheet's first five rows."""
    pats = banner_patterns(grid)
    text = row_text(F.coalesce("cells", F.array()))
    joined = grid.join(pats, SHEET, "left").withColumn(
        "patterns", F.coalesce("patterns", literal_array(rules.BANNER_DEFAULTS))
    )
    return joined.filter(~F.exists("patterns", lambda p: text.contains(p))).drop("patterns")


# ---------------------------------------------------------------------------
def score_rows(cells: Column) -> Column:
    """Header score of one row, by keyword hits, with a penalty for numeric rows."""
    vals = F.transform(F.filter(F.coalesce(cells, F.array()), lambda c: c.isNotNull()), lambda c: F.lower(strip_ws(c)))
    kws = literal_array(rules.HEADER_KEYWORDS)
    hits = F.aggregate(vals, F.lit(0), lambda acc, v: acc + F.size(F.filter(kws, lambda k: v.contains(k))))
    hit_vals = F.size(F.filter(vals, lambda v: F.exists(kws, lambda k: v.contains(k))))
    score = F.when(hits > 2, hits + hit_vals).otherwise(hits)
    numeric = F.size(F.filter(vals, lambda v: v.rlike(r"^[0-9]+\.?[0-9]*$")))
    return F.when(numeric > F.size(vals) * 0.5, F.greatest(score - 2, F.lit(0))).otherwise(score)


def score_header_rows(grid: DataFrame, first_rows: int = 10) -> DataFrame:
    """Best header candidate per sheet among its first rows; ties go to the earliest row."""
    head = with_position(grid).filter(F.col("pos") < first_rows).withColumn("score", score_rows(F.col("cells")))
    best = head.groupBy(*SHEET).agg(
        F.max_by(F.struct("score", (-F.col("pos")).alias("neg_pos"), "row_idx"),
                 F.struct("score", (-F.col("pos")).alias("neg_pos"))).alias("b")
    )
    return best.select(*SHEET, F.col("b.row_idx").alias("header_row_idx"), F.col("b.score").cast("int").alias("score"))


# ---------------------------------------------------------------------------
def anchor_expr(cells: Column, pos: Column) -> Column:
    """True for a row that can head its sheet: Date first; time/block/date in the first ten rows; station names in five."""
    vals = F.transform(F.coalesce(cells, F.array()), lambda c: F.lower(strip_ws(c)))
    any10 = literal_array(rules.ANCHOR_ANY_WITHIN_10)
    any5 = literal_array(rules.ANCHOR_NAMES_WITHIN_5)
    is_anchor = (
        (F.get(vals, 0) == "date")
        | ((pos < 10) & F.arrays_overlap(vals, any10))
        | ((pos < 5) & F.arrays_overlap(vals, any5))
    )
    return F.coalesce(is_anchor, F.lit(False))


def find_anchor_header(grid: DataFrame) -> DataFrame:
    """First row of each sheet holding an anchor cell (Date first; time/block/date; station names)."""
    g = with_position(grid)
    return g.groupBy(*SHEET).agg(
        F.min(F.when(anchor_expr(F.col("cells"), F.col("pos")), F.col("row_idx"))).alias("header_row_idx")
    )


def header_cells(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Attach the header row's cells to each sheet's header index: (sheet key, header_row_idx, header)."""
    h = headers.filter(F.col("header_row_idx").isNotNull())
    rows = grid.join(h, SHEET).filter(F.col("row_idx") == F.col("header_row_idx"))
    return rows.groupBy(*SHEET, "header_row_idx").agg(
        F.min_by("cells", "grid_row_id").alias("header")
    )


def promote_header(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows below each sheet's header, with the header's trimmed cells as ``names``."""
    hc = header_cells(grid, headers).withColumn(
        "names", F.transform("header", lambda c: F.when(c.isNotNull(), strip_ws(c)))
    ).drop("header")
    return grid.join(hc, SHEET).filter(F.col("row_idx") > F.col("header_row_idx"))


# ---------------------------------------------------------------------------
def cut_station(text: Column, cut_at: str) -> Column:
    t = F.regexp_replace(text, r"^\s+", "")
    return strip_ws(F.regexp_replace(t, "(?s)(" + cut_at + ").*$", ""))


def banner_station_expr(cells: Column, cut_at: str = r"\s{2,}|,|;|\|") -> Column:
    """Station named by a 'Station : NAME' cell of one row, or NULL."""
    found = F.transform(
        F.filter(F.coalesce(cells, F.array()), lambda c: c.rlike(r"(?is)station\s*:")),
        lambda c: cut_station(F.regexp_extract(c, r"(?is)station\s*:(.*)", 1), cut_at),
    )
    return F.get(F.filter(found, lambda x: x != ""), 0)


def label_station_expr(cells: Column) -> Column:
    """First non-blank cell after a cell reading Station or Station Name."""
    cs = F.coalesce(cells, F.array())
    is_label = F.transform(cs, lambda c: F.coalesce(strip_ws(c).isin("Station", "Station Name"), F.lit(False)))
    first_label = F.array_position(is_label, True)
    after = F.filter(cs, lambda c, i: (i >= first_label) & (first_label > 0) & (strip_ws(c) != ""))
    return F.when(first_label > 0, strip_ws(F.get(after, 0)))


def station_from_banner(grid: DataFrame, first_rows: int = 15) -> DataFrame:
    """Station stated in each sheet's banner rows, by 'Station : NAME' or a label cell."""
    g = with_position(grid)
    sheets = g.select(*SHEET).distinct()
    head = g.filter(F.col("pos") < first_rows).select(
        *SHEET, "pos",
        banner_station_expr(F.col("cells")).alias("s1"),
        label_station_expr(F.col("cells")).alias("s2"),
    )
    found = head.groupBy(*SHEET).agg(
        F.min_by("s1", F.when(F.col("s1").isNotNull(), F.col("pos"))).alias("s1"),
        F.min_by("s2", F.when(F.col("s2").isNotNull() & (F.col("s2") != ""), F.col("pos"))).alias("s2"),
    )
    return sheets.join(found, SHEET, "left").select(*SHEET, F.coalesce("s1", "s2").alias("station"))


# ---------------------------------------------------------------------------
def key_column_exprs(header: Column) -> tuple[Column, Column]:
    """(date column, station column) 0-based positions in a header row, by priority names then keywords."""
    names = F.transform(header, lambda c: strip_ws(c))

    def first_present(options: list[str]) -> Column:
        pos = [F.when(F.array_position(names, o) > 0, F.array_position(names, o) - 1) for o in options]
        return F.coalesce(*pos)

    def leftmost_holding(tokens: list[str]) -> Column:
        hit = F.transform(names, lambda n: F.exists(literal_array(tokens), lambda t: F.lower(n).contains(t)))
        p = F.array_position(hit, True)
        return F.when(p > 0, p - 1)

    date_col = F.coalesce(first_present(rules.NORTH_DATE_COLUMNS), leftmost_holding(["date"]))
    stn_col = F.coalesce(first_present(rules.NORTH_STATION_COLUMNS), leftmost_holding(rules.NORTH_STATION_KEYWORDS))
    return date_col.cast("int"), stn_col.cast("int")


def resolve_key_columns(headers: DataFrame) -> DataFrame:
    """Date and station column positions of each header row (``header`` holds the names)."""
    date_col, stn_col = key_column_exprs(F.col("header"))
    return headers.select(*SHEET, date_col.alias("date_col"), stn_col.alias("station_col"))


def route_exprs(s: Column, include_optional: bool = False) -> tuple[Column, Column, Column]:
    """(kept, route, rate type) of a north sheet from its name."""
    low = F.lower(s)
    rate = None
    for name, label in rules.NORTH_RATE_SHEETS:
        rate = F.when(s == name, F.lit(label)) if rate is None else rate.when(s == name, F.lit(label))
    is_station = s.isin(*rules.NORTH_STATION_SHEETS) | (low.contains("station") & ~low.contains("state"))
    is_freq = low.contains("frequency")
    is_state = s.contains("Seb") | s.contains("Drawl")
    route = (
        F.when(s.isin(*rules.NORTH_STATION_SHEETS), "station")
        .when(rate.isNotNull(), "rate")
        .when(is_freq, "frequency")
        .when(is_state, "state")
        .when(is_station, "station")
    )
    kept = (
        F.when(route.isin("station", "rate"), True)
        .when(route.isin("frequency", "state"), F.lit(include_optional))
        .otherwise(False)
    )
    return kept, route, rate


def route_sheets(sheets: DataFrame, include_optional: bool = False) -> DataFrame:
    """Which north sheets feed readings, with their route and rate type."""
    kept, route, rate = route_exprs(F.col("sheet"), include_optional)
    return sheets.select(*SHEET, "sheet", kept.alias("kept"), route.alias("route"), rate.alias("rate_type"))


# ---------------------------------------------------------------------------
def infer_numeric_columns(records: DataFrame, ratio: float = 0.6) -> DataFrame:
    """Per sheet and column position: numeric when enough values parse as numbers."""
    rows = records.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("rows"))
    cells = records.select(*SHEET, F.posexplode("cells").alias("col_idx", "v"))
    parsed = cells.groupBy(*SHEET, "col_idx").agg(
        F.count_if(strip_ws("v").rlike(DECIMAL_RE)).alias("parsed")
    )
    out = parsed.join(rows, SHEET)
    need = F.greatest(F.lit(1), F.floor(F.col("rows") * F.lit(ratio)))
    return out.select(
        *SHEET, F.col("col_idx").cast("int"), (F.col("parsed") >= need).alias("numeric"),
        F.col("rows").cast("long"), F.col("parsed").cast("long"),
    )


def apply_numeric_verdict(records: DataFrame) -> DataFrame:
    """``values``: cells of numeric columns as doubles (NULL when unparsable); ``texts``: other cells as published.

    ``numeric_cols`` holds the numeric positions of each record's table.
    """
    nums = F.coalesce("numeric_cols", F.array())
    return records.withColumn(
        "values",
        F.transform("cells", lambda c, i: F.when(
            F.array_contains(nums, i) & strip_ws(c).rlike(DECIMAL_RE), strip_ws(c).try_cast("double"))),
    ).withColumn(
        "texts", F.transform("cells", lambda c, i: F.when(~F.array_contains(nums, i), c)),
    ).drop("numeric_cols")
