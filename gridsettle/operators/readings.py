"""Settlement readings: typed rows projected out of published tables.

A published table arrives as ``names`` (its header, one array per row or per
table) and ``cells`` (one array per row).  The rename dictionary turns each
header into a canonical column; every measure is then one projection
``cells[position of canonical]`` cast to its type.  The position lookup is an
array expression over a header of a few dozen names, so it runs inside
whole-stage code generation with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsettle.functions.text import parse_decimal, parse_int, parse_number, strip_ws
from gridsettle.operators.columns import rename_target

TYPED = {
    "double": parse_number,
    "decimal(18,2)": parse_decimal,
    "int": parse_int,
}


def header_targets(names: Column) -> Column:
    """Canonical column of each header name (NULL for names outside the dictionary)."""
    return F.transform(names, lambda n: rename_target(n))


def pick(cells: Column, targets: Column, canonical: str) -> Column:
    """Cell under the first header that maps to ``canonical`` (the first of repeated names wins)."""
    pos = F.array_position(targets, F.lit(canonical))
    return F.when(pos > 0, F.get(cells, (pos - 1).cast("int")))


def project(df: DataFrame, columns: list[tuple[str, str]], names: str = "names", cells: str = "cells",
            keep: list[str | Column] | None = None, targets: str | None = None) -> DataFrame:
    """Typed canonical columns of each row; ``columns`` lists (canonical, type) pairs.

    ``targets`` names a column that already holds ``header_targets`` of the
    header; tables pass it when they computed it once per table, so the
    dictionary lookup never runs per row.
    """
    t = df if targets is not None else df.withColumn("_targets", header_targets(F.col(names)))
    tcol = F.col(targets or "_targets")
    out: list[Column] = []
    for name, typ in columns:
        raw = pick(F.col(cells), tcol, name)
        if typ == "string":
            out.append(F.when(strip_ws(raw) != "", strip_ws(raw)).alias(name))
        else:
            out.append(TYPED[typ](raw).cast(typ).alias(name))
    return t.select(*(keep or []), *out)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once; named inside a lambda, it would be for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def other_headers(names: Column, taken: Column) -> Column:
    """Name and position of the headers that no typed column takes; ``taken`` holds positions from 0.

    Blank headers are left out.  A repeated name gets its column number, so that names stay apart.
    """
    def others(header: Column) -> Column:
        def named(name: Column, at: Column) -> Column:
            repeated = F.array_contains(F.slice(header["names"], F.lit(1), at), name)
            return F.struct(F.when(repeated, F.concat(name, F.lit("#"), (at + 1).cast("string"))).otherwise(name).alias("name"), at.alias("at"))

        return F.filter(F.transform(header["names"], named),
                        lambda h: (h["name"] != "") & ~h["name"].startswith("#") & ~F.array_contains(header["taken"], h["at"]))

    folded = F.transform(names, lambda n: F.coalesce(strip_ws(F.regexp_replace(n, r"\s+", " ")), F.lit("")))
    return once(F.struct(folded.alias("names"), taken.alias("taken")), others)


def taken_positions(targets: Column, columns: list[str]) -> Column:
    """Positions from 0 of the first header that maps to each of ``columns``."""
    return once(targets, lambda t: F.transform(F.array(*map(F.lit, columns)), lambda c: (F.array_position(t, c) - 1).cast("int")))


def extras(cells: Column, others: Column) -> Column:
    """The non-blank cells under ``other_headers`` as a map from header to text; NULL if there are none."""
    pairs = F.filter(
        F.transform(others, lambda h: F.struct(h["name"].alias("key"), strip_ws(F.get(cells, h["at"])).alias("value"))),
        lambda e: F.coalesce(e["value"] != "", F.lit(False)))
    return F.when(F.size(pairs) > 0, F.map_from_entries(pairs))


def with_period(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Storage year and month of each row's own date."""
    return df.withColumn("year", F.year(date_col)).withColumn("month", F.month(date_col))
