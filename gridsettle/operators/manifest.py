"""Manifest tagging: dates, weeks, revisions, regions and types read from names.

All of these are projections over a manifest (one row per file, member or
workbook) and never look at file contents, so they run before any decoding
and let Spark prune work early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.functions import rules
from gridsettle.functions.text import (
    base_name,
    col_of,
    extension,
    first_match,
    monday_of,
    try_date,
    week_key,
)


# ---------------------------------------------------------------------------
def region_of_path(path: str | Column, filename: str | Column | None = None) -> Column:
    """Region code from path tokens, then file-name hints, else UNKNOWN."""
    p = F.lower(col_of(path))
    name = F.lower(base_name(p) if filename is None else col_of(filename))
    expr = None
    for code in rules.REGION_CODES:
        cond = p.contains(code.lower())
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    for hint, code in rules.REGION_NAME_HINTS:
        expr = expr.when(name.contains(hint), F.lit(code))
        if hint == "sum1":
            expr = expr.when(name.rlike(r"^[0-9]{6}\.zip$"), F.lit("SRPC"))
    return expr.otherwise(F.lit("UNKNOWN"))


def tag_region(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("region_tag", region_of_path("path", "filename"))


# ---------------------------------------------------------------------------
def _date_at(name: Column, pattern: str, fmt: str) -> Column:
    return try_date(F.regexp_extract(name, pattern, 1), fmt)


def file_date(name: str | Column, region: str | Column) -> tuple[Column, Column]:
    """(date, is_updated) read from a file name by its region's patterns."""
    n = col_of(name)
    r = col_of(region)
    south_range = _date_at(n, r"^([0-9]{6})-[0-9]{6}", "ddMMyy")
    south = F.coalesce(south_range, _date_at(n, r"^([0-9]{6})", "ddMMyy"))
    northeast = F.coalesce(
        _date_at(n, r"([0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})", "d.M.yyyy"),
        _date_at(n, r"([0-9]{1,2}-[A-Za-z]{3}-[0-9]{2})", "d-MMM-yy"),
    )
    generic_parts = [
        _date_at(n, r"([0-9]{6})-[0-9]{6}", "ddMMyy"),
        _date_at(n, r"^([0-9]{8})", "ddMMyyyy"),
        _date_at(n, r"([0-9]{6})", "ddMMyy"),
    ]
    north_parts = [F.when(F.year(d).between(2020, 2030), d) for d in generic_parts]
    date = (
        F.when(r == "SRPC", south)
        .when(r == "NERPC", northeast)
        .when(r == "NRLDC", F.coalesce(*north_parts))
        .otherwise(F.coalesce(*generic_parts))
    )
    updated = F.coalesce((r == "SRPC") & south_range.isNotNull(), F.lit(False))
    return date, updated


def tag_file_date(manifest: DataFrame) -> DataFrame:
    """file_date and is_updated of each landed object, by its path region."""
    region = region_of_path("path", "filename")
    d, u = file_date(F.col("filename"), region)
    return manifest.withColumn("file_date", d).withColumn("is_updated", u)


# ---------------------------------------------------------------------------
def week_start_from_name(name: str | Column) -> Column:
    """Monday on or before the first date a name holds (dd.MM.yyyy, yyyy-MM-dd, week_N_yyyy, d_M_yyyy)."""
    n = col_of(name)
    year = F.regexp_extract(n, r"(?i)week_([0-9]+)_([0-9]{4})", 2)
    num = F.regexp_extract(n, r"(?i)week_([0-9]+)_([0-9]{4})", 1)
    jan1 = try_date(F.concat(year, F.lit("-01-01")), "yyyy-MM-dd")
    first_monday = F.next_day(F.date_sub(jan1, 1), "Mon")
    week_n = F.when(num != "", F.date_add(first_monday, (num.cast("int") - 1) * 7))
    d = F.coalesce(
        _date_at(n, r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})", "dd.MM.yyyy"),
        _date_at(n, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", "yyyy-MM-dd"),
        week_n,
        _date_at(n, r"([0-9]{1,2}_[0-9]{1,2}_[0-9]{4})", "d_M_yyyy"),
    )
    return monday_of(d)


NORTH_WEEK_RE = r"([0-9]{6})-([0-9]{6})(\(WK-([0-9]+)\))?"


def north_week(path: str | Column) -> tuple[Column, Column, Column]:
    """(start, end, key) of a north supporting-file path: ddMMyy-ddMMyy(WK-n)."""
    p = col_of(path)
    start = try_date(F.regexp_extract(p, NORTH_WEEK_RE, 1), "ddMMyy")
    end = try_date(F.regexp_extract(p, NORTH_WEEK_RE, 2), "ddMMyy")
    num = F.regexp_extract(p, NORTH_WEEK_RE, 4)
    rev = revision_number(base_name(p))
    wk = F.when(num != "", F.concat(F.lit("_WK"), num)).otherwise(F.lit("_WKUNK"))
    key = F.concat(
        F.date_format(start, "ddMMyy"), F.lit("-"), F.date_format(end, "ddMMyy"), wk,
        F.when(rev.isNotNull(), F.concat(F.lit("_r"), rev.cast("string"))).otherwise(F.lit("")),
    )
    key = F.when(start.isNotNull(), key).otherwise(F.lit("unknown_week"))
    return start, end, key


def file_week(path: str | Column, region: str | Column) -> tuple[Column, Column, Column]:
    """(week_start, week_end, week_key) by region: north from its week folder, others from dates in the name."""
    p = col_of(path)
    r = col_of(region)
    ns, ne, nk = north_week(p)
    ws = week_start_from_name(base_name(p))
    start = F.when(r == "NRLDC", ns).otherwise(ws)
    end = F.when(r == "NRLDC", ne).otherwise(F.date_add(ws, 6))
    key = F.when(r == "NRLDC", nk).otherwise(week_key(ws, F.date_add(ws, 6)))
    return start, end, key


def tag_file_week(manifest: DataFrame, path_col: str = "path", region_col: str = "region") -> DataFrame:
    s, e, k = file_week(F.col(path_col), F.col(region_col))
    return manifest.withColumn("week_start", s).withColumn("week_end", e).withColumn("week_key", k)


# ---------------------------------------------------------------------------
def revision_number(name: str | Column) -> Column:
    """N of the first revision tag form in a name (_rN, _revN, ..., (revN)), any case, else NULL."""
    n = col_of(name)
    forms = []
    for tag in rules.REVISION_TAGS:
        esc = tag.replace("(", r"\(")
        v = F.regexp_extract(n, "(?i)" + esc + r"([0-9]+)(?![0-9A-Za-z])", 1)
        forms.append(F.when(v != "", v.cast("int")))
    return F.coalesce(*forms)


def is_revised(name: str | Column) -> Column:
    return F.lower(col_of(name)).rlike("r1|rev1|revised")


def tag_revision(names: DataFrame, col: str = "filename") -> DataFrame:
    return names.withColumn("revision", revision_number(F.col(col))).withColumn("revised", is_revised(F.col(col)))


def latest_revision(workbooks: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Governing workbook per (region, week_start): highest revision, then latest modified.

    ``workbooks`` holds one row per workbook (workbook_path, region, modified).
    With ``keep_ties`` every workbook tied on (revision, modified) is kept;
    otherwise the greatest workbook_path breaks the tie.  Workbooks with no
    week form their own group and are kept.
    """
    s, _, _ = file_week(F.col("workbook_path"), F.col("region"))
    wb = workbooks.withColumn("week_start", s).withColumn(
        "revision", F.coalesce(revision_number(base_name("workbook_path")), F.lit(0))
    )
    grp = F.coalesce(F.col("week_start").cast("string"), F.concat(F.lit("#"), F.col("workbook_path")))
    w = Window.partitionBy("region", grp)
    order = [F.col("revision").desc(), F.col("modified").desc()]
    if keep_ties:
        kept = F.rank().over(w.orderBy(*order)) == 1
    else:
        kept = F.row_number().over(w.orderBy(*order, F.col("workbook_path").desc())) == 1
    return wb.withColumn("kept", kept)


# ---------------------------------------------------------------------------
def data_type_south(member: str | Column) -> Column:
    return first_match(F.lower(col_of(member)), rules.SOUTH_DATA_TYPES, "UNKNOWN")


def data_type_northeast(member: str | Column) -> Column:
    up = F.upper(col_of(member))
    return first_match(up, [(t, t) for t in rules.NORTHEAST_DATA_TYPES], "GENERAL")


def file_type_rules(spark, user_rules: DataFrame | None = None) -> DataFrame:
    """Built-in (pattern, type) rules, then the user's in rule_ord order, as one ordered table."""
    builtin = spark.createDataFrame(
        [(i, p, t) for i, (p, t) in enumerate(rules.SOUTH_FILE_TYPES)], "ord int, pattern string, file_type string"
    )
    if user_rules is None:
        return builtin
    n = len(rules.SOUTH_FILE_TYPES)
    user = user_rules.select(
        (F.lit(n) + F.row_number().over(Window.orderBy("rule_ord")) - 1).cast("int").alias("ord"),
        F.col("pattern"),
        F.col("label").alias("file_type"),
    )
    return builtin.unionByName(user)


def tag_file_type(members: DataFrame, rule_table: DataFrame, name_col: str = "member_name") -> DataFrame:
    """Longest matching rule pattern wins, ties to the earlier rule; else 'unknown'.

    The rule table is small and fixed by configuration, so the theta join on
    ``contains`` is a broadcast nested loop over members; each member keeps one rule.
    """
    r = rule_table.select(F.lower("pattern").alias("_pat"), "ord", "file_type", F.col("pattern").alias("_pattern"))
    m = members.withColumn("_lname", F.lower(col_of(name_col)))
    j = m.join(F.broadcast(r), F.col("_lname").contains(F.col("_pat")) & (F.col("_pat") != ""), "left")
    keys = [c for c in members.columns]
    best = j.groupBy(*keys).agg(
        F.min_by(F.struct("file_type", "_pattern"), F.struct((-F.length("_pat")).alias("l"), F.col("ord"))).alias("b")
    )
    return best.select(
        *keys,
        F.coalesce(F.col("b.file_type"), F.lit("unknown")).alias("file_type"),
        F.col("b._pattern").alias("pattern"),
    )


# ---------------------------------------------------------------------------
def is_data_member(name: str | Column, size: str | Column, min_size: int = 1000) -> Column:
    """South station data members: CSV, big enough, and no junk word as a whole token."""
    return is_data_name(name) & (col_of(size) >= min_size)


def is_data_name(name: str | Column) -> Column:
    """Names of CSV files without a junk word as a whole token."""
    b = F.lower(base_name(name))
    stem = F.regexp_replace(b, r"\.[^.]*$", "")
    tokens = F.split(stem, r"[^a-z0-9]+")
    junk = F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in rules.SOUTH_JUNK_WORDS]))
    return b.endswith(".csv") & ~F.coalesce(junk, F.lit(False))


def filter_recent(manifest: DataFrame, as_of: str | None = None, years: list[int] | None = None,
                  name_col: str = "filename") -> DataFrame:
    """Files whose name shows a date 0-7 days before ``as_of`` or in a wanted year; all pass without as_of."""
    if as_of is None:
        return manifest
    n = F.col(name_col)
    years = years or []
    asof = F.to_date(F.lit(as_of))
    forms = [
        (r"([0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})", "d.M.yyyy"),
        (r"([0-9]{2}-[0-9]{2}-[0-9]{4})", "dd-MM-yyyy"),
        (r"([0-9]{4}-[0-9]{2}-[0-9]{2})", "yyyy-MM-dd"),
        (r"([0-9]{1,2}-[A-Za-z]{3}-[0-9]{2})", "d-MMM-yy"),
    ]
    dates = F.array_compact(F.flatten(F.array(*[
        F.transform(F.regexp_extract_all(n, F.lit(p), 1), lambda s, f=f: try_date(s, f)) for p, f in forms
    ])))
    recent = F.exists(dates, lambda d: F.datediff(asof, d).between(0, 7) | F.year(d).isin(*years) if years
                      else F.datediff(asof, d).between(0, 7))
    low = F.lower(n)
    words = low.contains("recent") | low.contains("latest")
    for y in years:
        words = words | low.contains(str(y))
    return manifest.filter(recent | words)


# ---------------------------------------------------------------------------
def storage_key(path: Column, filename: Column, region: Column, date: Column) -> Column:
    return F.when(path.startswith("dsm_data/"), path).otherwise(
        F.concat_ws("/", F.lit("dsm_data/raw"), region, F.date_format(date, "yyyy-MM-dd"), filename)
    )


def plan_storage_keys(manifest: DataFrame) -> DataFrame:
    region = region_of_path("path", "filename")
    d, _ = file_date(F.col("filename"), region)
    date = F.coalesce(d, F.to_date("modified"))
    return manifest.select(
        "file_id",
        storage_key(F.col("path"), F.col("filename"), region, date).alias("key"),
        F.date_format(date, "yyyy/MM").alias("year_month"),
    )


def top_files(manifest: DataFrame, k: int = 10) -> DataFrame:
    """The k most recently modified objects per path region (ties to the greater file_id)."""
    region = region_of_path("path", "filename")
    w = Window.partitionBy("region").orderBy(F.col("modified").desc(), F.col("file_id").desc())
    m = manifest.withColumn("region", region).withColumn("rank", F.row_number().over(w).cast("int"))
    return m.filter(F.col("rank") <= k).select("region", "rank", "file_id", "filename", "modified")


def scan_raw_files(manifest: DataFrame) -> DataFrame:
    """Region, file name, format and period read from each storage key (``path``), with a verdict.

    Keys look like ``raw/REGION/yyyy/MM/.../filename``.  Keys of under five
    parts, or with an extension other than zip, csv, xls or xlsx, are not
    accepted; ``reason`` says why.
    """
    parts = F.split("path", "/")
    fmt = extension(F.col("path"))
    short = F.size(parts) < 5
    bad_fmt = ~fmt.isin(*rules.RAW_FORMATS)
    return manifest.select(
        "*",
        F.get(parts, 1).alias("key_region"),
        F.element_at(parts, -1).alias("key_filename"),
        fmt.alias("format"),
        F.concat_ws("/", F.get(parts, 2), F.get(parts, 3)).alias("period"),
        (~short & ~bad_fmt).alias("accepted"),
        F.when(short, F.lit("storage key has fewer than 5 parts"))
        .when(bad_fmt, F.concat(F.lit("unsupported format: '"), fmt, F.lit("'"))).alias("reason"),
    ).drop("region", "filename").withColumnRenamed("key_region", "region").withColumnRenamed("key_filename", "filename")
