"""Column operators: names, renames, units and text-safe values.

Published files carry their schema as data, so these operators work on
header names held in arrays (one row per table or per column) and only
project values out of ``cells`` at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.functions import rules
from gridsettle.functions.text import col_of, literal_map, parse_number, strip_ws


def normalise_header(h: str | Column) -> Column:
    """Line breaks as spaces, space runs folded, trimmed."""
    c = F.regexp_replace(col_of(h), "\r", "")
    c = F.regexp_replace(c, "\n", " ")
    return strip_ws(F.regexp_replace(c, " +", " "))


def _norm_py(h: str) -> str:
    return " ".join(h.replace("\r", "").replace("\n", " ").split(" ")).strip().replace("  ", " ")


def rename_target(header: str | Column) -> Column:
    """Canonical settlement column of a published header: exact first, then normalised; else NULL."""
    h = col_of(header)
    exact = literal_map(rules.SETTLEMENT_RENAMES)
    norm_pairs = []
    for k, v in rules.SETTLEMENT_RENAMES:
        nk = " ".join(part for part in k.replace("\r", "").replace("\n", " ").split(" ") if part != "")
        norm_pairs.append((nk, v))
    norm = literal_map(norm_pairs)
    return F.coalesce(F.try_element_at(exact, h), F.try_element_at(norm, normalise_header(h)))


def clean_column_name(h: str | Column) -> Column:
    """Trimmed header with each space, slash and hyphen turned into an underscore (line breaks count as spaces)."""
    c = F.regexp_replace(col_of(h), "\r\n|\r|\n", " ")
    return F.translate(strip_ws(c), " /-", "___")


# ---------------------------------------------------------------------------
def unique_columns_east(cols: DataFrame, unit: str = "unit") -> DataFrame:
    """East names: units (MWH), (KWH), (Hz) removed; repeats numbered .1, .2 in column order."""
    name = strip_ws(F.regexp_replace(F.col("header"), r"(?i)\((mwh|kwh|hz)\)", ""))
    c = cols.withColumn("_base", name)
    w = Window.partitionBy(unit, "_base").orderBy("col_idx")
    n = F.row_number().over(w) - 1
    return c.withColumn(
        "name", F.when(F.col("_base").isNull(), None).when(n == 0, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("."), n.cast("string")))
    ).withColumn("keep", F.lit(True)).drop("_base")


def unique_columns_west(cols: DataFrame, unit: str = "unit") -> DataFrame:
    """West names: a trailing .digits removed; only the leftmost of names then equal is kept."""
    c = cols.withColumn("name", F.regexp_replace(F.col("header"), r"\.[0-9]+$", ""))
    w = Window.partitionBy(unit, "name").orderBy("col_idx")
    return c.withColumn("keep", F.row_number().over(w) == 1)


# ---------------------------------------------------------------------------
def is_kwh_header(name: str | Column) -> Column:
    low = F.lower(col_of(name))
    energy = low.contains("kwh") | low.contains("kw h") | low.contains("kw-h")
    price = low.contains("p/") | low.contains("rs")
    return energy & ~price


def mwh_name(name: str | Column) -> Column:
    return F.regexp_replace(col_of(name), r"(?i)kw[ -]?h", "MWH")


# ---------------------------------------------------------------------------
def coalesce_text(values: list[Column]) -> Column:
    """First value that is neither NULL nor blank after trimming."""
    return F.coalesce(*[F.when(strip_ws(v) != "", v) for v in values]) if values else F.lit(None).cast("string")


def first_nonblank_in(cells: Column, positions: Column) -> Column:
    """First non-blank cell among the (0-based) positions, left to right."""
    vals = F.transform(positions, lambda p: F.get(cells, p))
    return F.get(F.filter(vals, lambda v: v.isNotNull() & (strip_ws(v) != "")), 0)


def positions_where(names: Column, pred) -> Column:
    """0-based positions of names satisfying ``pred``."""
    idx = F.sequence(F.lit(0), F.size(names) - 1)
    return F.filter(F.when(F.size(names) > 0, idx).otherwise(F.array().cast("array<int>")), lambda i: pred(F.get(names, i)))


# ---------------------------------------------------------------------------
def blank_missing_markers(cells: Column) -> Column:
    """Text-safe cells: missing-value markers become empty strings, other text unchanged."""
    markers = F.array(*[F.lit(m) for m in rules.MISSING_MARKERS])
    return F.transform(cells, lambda c: F.when(F.array_contains(markers, strip_ws(c)), F.lit("")).otherwise(F.coalesce(c, F.lit(""))))


def numeric_or_null(c: Column) -> Column:
    return parse_number(c)


def standard_energy_column(header: str | Column) -> Column:
    """The south energy column a header stands for (Actual, Schedule or Deviation in MWH), whatever its unit case."""
    up = F.upper(mwh_name(strip_ws(col_of(header))))
    expr = None
    for name in rules.SOUTH_ENERGY_COLUMNS:
        cond = up == name.upper()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def holds_any(text: Column, words: list[str]) -> Column:
    """True where ``text`` contains one of the words."""
    return text.rlike("|".join(words))


def column_class(header: Column) -> Column:
    """Role of a south column: the first whose keyword its lower-cased header holds, else NULL."""
    low = F.lower(header)
    return F.coalesce(*[F.when(holds_any(low, words), F.lit(role)) for role, words, _ in rules.COLUMN_CLASSES])


def without_units(header: Column) -> Column:
    """A header in upper case less bracketed units and unit suffixes."""
    bare = F.regexp_replace(F.upper(header), r"\([^)]*\)|\[[^\]]*\]", "")
    bare = F.regexp_replace(strip_ws(bare), r"(_(MWH|KWH|MW|KW|HZ|RS|INR|PER|RATES?|CHARGES?))+$", "")
    return F.when(bare == "", F.upper(header)).otherwise(bare)


def class_name(header: Column, role: Column) -> Column:
    """Name under which a column of a role is copied (NULL without a role)."""
    named = literal_map([(r, name) for r, _, name in rules.COLUMN_CLASSES if name])
    return F.when(role.isNotNull(), F.coalesce(F.try_element_at(named, role), without_units(header)))


def west_standard_name(header: Column) -> Column:
    """Standard name of a west column by keyword and unit, else NULL."""
    h = F.lower(strip_ws(header))
    energy = h.contains("mwh") | h.contains("kwh")
    price = holds_any(h, ["rate", "p/kwh"])
    measures = [F.when(h.contains(word) & energy & ~price, F.lit(word)) for word in ("actual", "schedule", "deviation", "sras")]
    return F.coalesce(
        *measures,
        F.when(h.contains("freq") & h.contains("hz"), F.lit("frequency")),
        F.when(h.isin("station", "station_name", "entity"), F.lit("station_name")),
        F.when(h.isin("date", "datetime", "timestamp"), F.lit("date")))


def north_standard_name(header: Column) -> Column:
    """Standard name of a north column: frequency, deviation, one of three rates or the entity, else NULL."""
    h = F.lower(strip_ws(F.regexp_replace(header, r"\s+", " ")))
    bare = F.regexp_replace(h, r"[ _]?\(?(hz|mwh|kwh)\)?$", "")
    rate = h.contains("rate")
    return F.coalesce(
        F.when(bare.isin("freq", "frequency"), F.lit("frequency")),
        F.when(bare.isin("deviation", "ui") & (bare != h), F.lit("deviation")),
        F.when(h.contains("normal") & rate, F.lit("Normal DSM Rate (p/KWH)")),
        F.when((h.contains("ref") & rate) | h.contains("d6"), F.lit("Reference DSM Rate (p/KWH)")),
        F.when(rate & h.contains("hybrid") & holds_any(h, ["wt", "weighted"]) & holds_any(h, ["avg", "average"]),
               F.lit("Wt.Avg. DSM Rate (Hybrid Gen) Applicable (p/KWH)")),
        F.when(h.isin("constituents", "entity", "entity code"), F.lit("Entity")))
