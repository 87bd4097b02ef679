"""Column expressions shared by the operators.

All of these build JVM-side Catalyst expressions (no Python UDFs), so they
stay inside whole-stage code generation wherever Spark can compile them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers as published: optional sign, digits with an optional fraction, or a bare fraction.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same with white space around, which casts to numbers ignore; far quicker than to trim each cell first.
SPACED_NUMBER_RE = r"^\s*" + NUMBER_RE[1:-1] + r"\s*$"
# Plain decimal numbers (no exponent).
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Day-first date formats of published sheets, tried in order.
DAY_FIRST_FORMATS = [
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
    "dd-MM-yy",
    "dd/MM/yy",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim every kind of white space, not only blanks."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def fold_ws(c: str | Column) -> Column:
    """Fold each white-space run to one blank and trim."""
    return strip_ws(F.regexp_replace(col_of(c), r"\s+", " "))


def blank_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(strip_ws(c) != "", c)


def parse_number(c: str | Column) -> Column:
    """Published text to double; blanks, NA and anything non-numeric become NULL."""
    c = col_of(c)
    return F.when(c.rlike(SPACED_NUMBER_RE), c.try_cast("double"))


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    c = col_of(c)
    return F.when(c.rlike(SPACED_NUMBER_RE), c.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"), c.try_cast("double").cast("int"))


def try_date(c: str | Column, fmt: str) -> Column:
    return F.call_function("try_to_date", col_of(c), F.lit(fmt))


def parse_date_formats(c: str | Column, formats: Iterable[str]) -> Column:
    """First format that yields a real date wins; anything else is NULL."""
    t = strip_ws(col_of(c))
    return F.coalesce(*[F.call_function("try_to_date", t, F.lit(f)) for f in formats])


def parse_day_first(c: str | Column) -> Column:
    return parse_date_formats(c, DAY_FIRST_FORMATS)


def any_contains(c: Column, tokens: Iterable[str]) -> Column:
    cond = F.lit(False)
    for t in tokens:
        cond = cond | c.contains(t)
    return cond


def first_match(c: Column, rules: Iterable[tuple[str, str]], default: str | None) -> Column:
    """Label of the first listed (substring, label) rule found in ``c``."""
    expr = None
    for pattern, label in rules:
        expr = F.when(c.contains(pattern), F.lit(label)) if expr is None else expr.when(c.contains(pattern), F.lit(label))
    return expr.otherwise(F.lit(default))


def base_name(c: str | Column) -> Column:
    """Last path part of a name (folder parts removed)."""
    return F.regexp_extract(col_of(c), r"([^/\\]*)$", 1)


def extension(c: str | Column) -> Column:
    """Lower-cased text after the last dot of the base name, or empty."""
    return F.lower(F.regexp_extract(base_name(c), r"\.([^.]*)$", 1))


def monday_of(d: Column) -> Column:
    """Monday on or before a date."""
    return F.date_sub(F.next_day(d, "Mon"), 7)


def week_key(start: Column, end: Column, fmt: str = "yyyyMMdd") -> Column:
    return F.concat(F.date_format(start, fmt), F.lit("-"), F.date_format(end, fmt))


def literal_map(pairs: Iterable[tuple[str, str]]) -> Column:
    """A map literal; the first entry of a repeated key wins."""
    seen: dict[str, str] = {}
    for k, v in pairs:
        seen.setdefault(k, v)
    args: list[Column] = []
    for k, v in seen.items():
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def literal_array(values: Iterable[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])
