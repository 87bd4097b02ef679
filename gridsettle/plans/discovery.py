"""Discovery jobs: listing pages to ranked data links, expected addresses, probes and the ledger.

Run dates are never read from the clock.  Where a job needs "today" and the
caller gives none, it uses the calendar date of the latest probe in
``url_probes`` (the run date), computed by Spark as a one-row aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.functions import rules
from gridsettle.functions.text import base_name, monday_of
from gridsettle.operators import discovery as D
from gridsettle.operators import manifest as M
from gridsettle.sinks import lake as K
from gridsettle.sources.tables import read_table


def html_pages(spark: SparkSession, base: str) -> DataFrame:
    return D.unwrap_json_pages(read_table(spark, base, "listing_pages"))


def unwrap_json_pages(spark: SparkSession, base: str) -> DataFrame:
    return html_pages(spark, base).select("page_id", "url", "html")


def links(spark: SparkSession, base: str) -> DataFrame:
    return D.extract_links(html_pages(spark, base))


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    return links(spark, base).select("page_id", "link_idx", "href", "text", "filename")


def with_address(lk: DataFrame) -> DataFrame:
    """Links with the absolute address as ``url`` and that of their page as ``page_url``."""
    return lk.withColumn("page_url", F.col("url")).withColumn("url", D.resolve_url(F.col("href"), F.col("page_url")))


def resolved_links(spark: SparkSession, base: str) -> DataFrame:
    return with_address(links(spark, base))


def resolve_urls(spark: SparkSession, base: str) -> DataFrame:
    return resolved_links(spark, base).select("page_id", "link_idx", "href", "url")


def data_links(spark: SparkSession, base: str) -> DataFrame:
    return D.filter_data_links(resolved_links(spark, base).filter(F.col("url").isNotNull()))


def filter_data_links(spark: SparkSession, base: str) -> DataFrame:
    return data_links(spark, base).select("page_id", "link_idx", "url", "filename", "profile")


def rank_links(spark: SparkSession, base: str) -> DataFrame:
    return D.rank_links(data_links(spark, base))


def extract_table_links(spark: SparkSession, base: str) -> DataFrame:
    return D.extract_table_links(html_pages(spark, base))


def extract_week_options(spark: SparkSession, base: str) -> DataFrame:
    return D.extract_week_options(html_pages(spark, base))


def links_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Data links of all pages with their settlement week, inherited from the page where that is a week's own page."""
    pages = html_pages(spark, base)
    found = D.links_with_week(data_links(spark, base), D.extract_week_options(pages), pages)
    return found.select("page_id", "link_idx", "url", "filename", "week")


def mine_page_tokens(spark: SparkSession, base: str) -> DataFrame:
    return D.mine_page_tokens(html_pages(spark, base))


# ---------------------------------------------------------------------------
def run_date(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """One row, column ``as_of``: the given date, else the date of the latest probe."""
    if as_of is not None:
        return spark.range(1).select(F.to_date(F.lit(as_of)).alias("as_of"))
    return read_table(spark, base, "url_probes").agg(F.to_date(F.max("probed_at")).alias("as_of"))


def week_rows(days: DataFrame, profile: str) -> DataFrame:
    """Settlement weeks holding the ``day`` column's dates, once each."""
    w = days.select(monday_of(F.col("day")).alias("week_start")).distinct()
    w = w.withColumn("week_end", F.date_add("week_start", 6)).withColumn("week_num", F.weekofyear("week_start"))
    if profile == "north":
        key = F.concat(F.date_format("week_start", "ddMMyy"), F.lit("-"), F.date_format("week_end", "ddMMyy"),
                       F.lit("_WK"), F.col("week_num").cast("string"))
    else:
        key = F.concat(F.date_format("week_start", "yyyyMMdd"), F.lit("-"), F.date_format("week_end", "yyyyMMdd"))
    return w.withColumn("key", key)


def week_calendar(spark: SparkSession, base: str, profile: str = "east", as_of: str | None = None) -> DataFrame:
    """Settlement weeks of the seven days before the run date."""
    days = run_date(spark, base, as_of).select(
        F.explode(F.sequence(F.date_sub("as_of", 7), F.date_sub("as_of", 1))).alias("day"))
    return week_rows(days, profile).select("week_start", "week_end", F.col("week_num").cast("int"), "key")


def backfill_dates(spark: SparkSession, base: str, as_of: str | None = None,
                   years: list[int] | None = None, per_year: int = 15, horizon_days: int = 730) -> DataFrame:
    """Dates to re-check for late south files: the last 30 days, plus 1st, 15th and month end of listed years.

    Without ``years`` the run date's own year is used.
    """
    d = run_date(spark, base, as_of)
    recent = d.select("as_of", F.explode(F.sequence(F.date_sub("as_of", 30), F.date_sub("as_of", 1))).alias("date"))
    yrs = F.array(*[F.lit(int(y)) for y in years]) if years else F.array(F.year("as_of"))
    months = d.select("as_of", F.explode(yrs).alias("y")).select(
        "as_of", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"), "y"
    ).select("as_of", F.make_date("y", "m", F.lit(1)).alias("first"))
    months = months.filter(F.col("first") <= F.col("as_of"))
    marks = months.select("as_of", F.explode(F.array(
        F.col("first"), F.date_add("first", 14), F.last_day("first"))).alias("date"))
    cand = recent.unionByName(marks).filter(
        (F.col("date") <= F.col("as_of")) & (F.col("date") >= F.date_sub("as_of", horizon_days))
    ).select("date").distinct()
    by_year = Window.partitionBy(F.year("date")).orderBy(F.col("date").desc())
    kept = cand.withColumn("_n", F.row_number().over(by_year)).filter(F.col("_n") <= per_year)
    # The kept dates are at most ``per_year`` per year over a bounded horizon: a tiny table.
    return kept.select("date", F.row_number().over(Window.orderBy(F.col("date").desc())).cast("int").alias("rank"))


def fiscal_year(d: Column) -> Column:
    """April-to-March year holding a date, written yyyy-yy."""
    start = F.when(F.month(d) >= 4, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat(start.cast("string"), F.lit("-"), F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def north_site(spark: SparkSession, base: str) -> DataFrame:
    """One row, column ``site``: scheme and host of the probed north supporting-file addresses."""
    p = read_table(spark, base, "url_probes").filter(F.col("url").contains("/comm/"))
    return p.agg(F.min(D.site_of(F.col("url"))).alias("site"))


def candidate_urls(spark: SparkSession, base: str, site: str | None = None, as_of: str | None = None) -> DataFrame:
    """Expected north supporting-file addresses of each recent week, in trial order."""
    weeks = week_calendar(spark, base, "north", as_of)
    s = spark.range(1).select(F.lit(site).alias("site")) if site else north_site(spark, base)
    combos = [(b, sfx) for b in rules.NORTH_BASE_NAMES for sfx in rules.NORTH_REVISION_SUFFIXES]
    arr = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(b + sfx).alias("name")) for i, (b, sfx) in enumerate(combos)])
    # ``s`` is a single row (the site), joined on a constant key.
    w = weeks.withColumn("_k", F.lit(1)).join(F.broadcast(s.withColumn("_k", F.lit(1))), "_k")
    ex = w.select("week_start", "week_end", "week_num", "site", F.explode(arr).alias("c"))
    url = F.concat(
        F.col("site"), F.lit("/comm/"), fiscal_year(F.col("week_start")), F.lit("/"),
        F.date_format("week_start", "ddMMyy"), F.lit("-"), F.date_format("week_end", "ddMMyy"),
        F.lit("(WK-"), F.col("week_num").cast("string"), F.lit(")/"), F.col("c.name"), F.lit(".xls"),
    )
    return ex.select("week_start", F.col("c.ord").cast("int").alias("ord"), url.alias("url"))


# ---------------------------------------------------------------------------
def latest_probes(probes: DataFrame, ok_only: bool = False) -> DataFrame:
    """Latest probe of each url (greatest probed_at, then probe_id), optionally among status 200 only."""
    p = probes.filter(F.col("status") == 200) if ok_only else probes
    cols = ["probe_id", "status", "content_type", "size", "last_modified", "probed_at"]
    best = p.groupBy("url").agg(F.max_by(F.struct(*cols), F.struct("probed_at", "probe_id")).alias("b"))
    return best.select("url", *[F.col(f"b.{c}").alias(c) for c in cols])


def answered(p: DataFrame) -> Column:
    ct = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    return (F.col("status") == 200) & (
        (F.col("size") > 1000) | (F.col("size").isNull() & ~ct.startswith("text/html"))
    )


WEEK_TOKEN_RE = r"([0-9]{6}-[0-9]{6})"


def first_available(spark: SparkSession, base: str) -> DataFrame:
    """Answered addresses; for north, the first answered file per week by revision-suffix order."""
    latest = latest_probes(read_table(spark, base, "url_probes"))
    ok = latest.filter(answered(latest))
    tok = F.regexp_extract("url", WEEK_TOKEN_RE, 1)
    ok = ok.withColumn("week_token", F.when(tok != "", tok))
    north = ok.filter(F.col("url").contains("/comm/"))
    suffix = F.regexp_extract(base_name("url"), r"(?i)^supporting_files(.*)\.xls$", 1)
    order = F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in rules.NORTH_REVISION_SUFFIXES]), suffix),
        F.lit(len(rules.NORTH_REVISION_SUFFIXES) + 1),
    )
    order = F.when(order == 0, F.lit(len(rules.NORTH_REVISION_SUFFIXES) + 1)).otherwise(order)
    first = north.groupBy("week_token").agg(
        F.min_by(F.struct("url", "size", "probed_at"), F.struct(order.alias("o"), F.col("url"))).alias("b")
    ).select(F.col("b.url").alias("url"), "week_token", F.col("b.size").alias("size"), F.col("b.probed_at").alias("probed_at"))
    others = ok.filter(~F.col("url").contains("/comm/")).select("url", "week_token", "size", "probed_at")
    return first.unionByName(others)


def first_nonempty_tier(spark: SparkSession, base: str) -> DataFrame:
    """Per region, the results of the first discovery method (ranked page links, then probes) that found any."""
    t1 = rank_links(spark, base).select("profile", "url", F.lit(1).alias("tier"))
    t2 = first_available(spark, base).select(D.profile_of_host(F.col("url")).alias("profile"), "url", F.lit(2).alias("tier"))
    both = t1.unionByName(t2).filter(F.col("profile").isNotNull() & F.col("url").isNotNull()).distinct()
    best = both.groupBy("profile").agg(F.min("tier").alias("best"))
    out = both.join(best, "profile").filter(F.col("tier") == F.col("best"))
    name = F.regexp_extract(F.regexp_replace("url", r"[?#].*$", ""), r"([^/]*)$", 1)
    return out.select("profile", "url", name.alias("filename"), F.col("tier").cast("int"))


def http_date(c: Column) -> Column:
    """An HTTP date (weekday cut off) as a zone-free timestamp, or NULL when malformed."""
    core = F.regexp_extract(c, r"([0-9]{1,2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})", 1)
    ts = F.call_function("try_to_timestamp", F.when(core != "", core), F.lit("d MMM yyyy HH:mm:ss"))
    return ts.cast("timestamp_ntz")


def detect_changes(spark: SparkSession, base: str, as_of: str = "2025-10-01 00:00:00") -> DataFrame:
    """new / updated / unchanged / ignored for each probed file against the ledger."""
    latest = latest_probes(read_table(spark, base, "url_probes"), ok_only=True)
    latest = latest.withColumn("filename", F.regexp_extract("url", r"([^/]*)$", 1))
    ledger = read_table(spark, base, "file_ledger").groupBy("filename").agg(
        F.max_by(F.struct("processed_at", "size"), F.struct(F.col("processed_at").isNotNull(), F.col("processed_at"), F.col("entry_id"))).alias("e")
    )
    j = latest.join(ledger, "filename", "left")
    lm = http_date(F.col("last_modified"))
    proc = F.col("e.processed_at")
    after = F.coalesce(lm > proc, F.lit(False))
    size_diff = F.coalesce(F.col("size") != F.col("e.size"), F.lit(False))
    status = (
        F.when(F.col("size").isNull() | (F.col("size") < 1000), "ignored")
        .when(F.col("e").isNull(), "new")
        .when(after | size_diff, "updated")
        .otherwise("unchanged")
    )
    t = F.lit(dt.datetime.fromisoformat(as_of)).cast("timestamp_ntz")
    recent = F.coalesce((proc <= t) & (proc >= t - F.expr("INTERVAL 24 HOURS")), F.lit(False))
    return j.select("url", "filename", status.alias("status"), recent.alias("recent"))


def marks_update(name: Column) -> Column:
    """A name that announces an update: a ddMMyy-ddMMyy range, or an _rN, REV or R1 revision tag."""
    return name.rlike(r"[0-9]{6}-[0-9]{6}") | name.rlike(r"(?i)_r[0-9]+") | name.rlike(r"(?i)rev|r1")


def skip_processed(spark: SparkSession, base: str, path: str | None = None, processed_at: str | None = None) -> DataFrame:
    """Landed objects still to process: unrecorded ones, and recorded ones whose name marks an update.

    They are recorded in the job's own ledger under ``path``, one row per
    object however often it runs.  Objects in that ledger count as processed,
    like those of the given one.
    """
    lf = read_table(spark, base, "landed_files").select("file_id", "path", "region", "filename", "size", "modified")
    led = read_table(spark, base, "file_ledger")
    target = path or K.run_folder(spark, "skip_processed")
    if K._exists(spark, target):
        led = led.unionByName(spark.read.schema(led.schema).parquet(target))
    by_path = lf.join(led.select(F.col("file_key").alias("path")).distinct(), "path", "left_semi").select("file_id")
    by_name = lf.filter(F.col("region").isNotNull()).join(
        led.select("region", "filename").distinct(), ["region", "filename"], "left_semi").select("file_id")
    done = by_path.unionByName(by_name).distinct().withColumn("processed", F.lit(True))
    out = lf.join(done, "file_id", "left").withColumn("is_update", marks_update(F.col("filename")))
    todo = K.staged(out.filter(F.col("processed").isNull() | F.col("is_update")).drop("processed"), "to-process")
    record_processed(todo, led, target, processed_at)
    return todo.select("file_id", "path", "is_update")


def record_processed(todo: DataFrame, ledger: DataFrame, path: str, processed_at: str | None = None) -> None:
    """Appends one ledger row per object to the ledger at ``path``, unless it has one; new entry ids are above those of ``ledger``."""
    start = ledger.agg(F.coalesce(F.max("entry_id"), F.lit(-1)).alias("last"))
    when = dt.datetime.fromisoformat(processed_at) if processed_at else None
    rows = todo.dropDuplicates(["path"]).crossJoin(F.broadcast(start)).select(
        (F.col("last") + 1 + F.monotonically_increasing_id()).cast("long").alias("entry_id"),
        "region", F.col("path").alias("file_key"), "filename", F.lit(None).cast("string").alias("url"),
        "size", F.col("modified").alias("last_modified"), F.lit(when).cast("timestamp_ntz").alias("processed_at"))
    K.append_new(rows.select(*[F.col(f.name).cast(f.dataType) for f in ledger.schema.fields]), path, ["file_key"])


# ---------------------------------------------------------------------------
PROFILE_REGIONS = {"north": "NRLDC", "east": "ERLDC", "west": "WRPC", "south": "SRPC", "northeast": "NERPC"}


def storage_name(url: Column) -> Column:
    """File name that an address ends in; supporting files, whose name recurs every week, keep their week's folder."""
    path = F.regexp_replace(url, r"(?s)[?#].*$", "")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.when(F.lower(name).contains("supporting_files"), F.regexp_extract(path, r"([^/]*/[^/]*)$", 1)).otherwise(name)


def missing_files(links: DataFrame, held: DataFrame, probes: DataFrame) -> DataFrame:
    """Listed files that are not held, one row per region and name (case ignored).

    ``links`` has (region, url, page_id, link_idx, fetched_at) and ``held``
    (region, filename).  Spelling and address are those of the page fetched
    last.  Links are summed up per file before they meet the other tables.
    """
    named = links.withColumn("name", storage_name(F.col("url"))).withColumn("file", F.lower("name"))
    latest = F.struct("fetched_at", "page_id", (-F.col("link_idx")).alias("first"))
    files = named.groupBy("region", "file").agg(
        F.max_by(F.struct("name", "url"), latest).alias("last"), F.min("fetched_at").alias("first_listed"),
        F.max("fetched_at").alias("last_listed"), F.count_distinct("page_id").alias("pages"))
    have = held.select("region", F.lower("filename").alias("file")).distinct()
    missing = files.join(have, ["region", "file"], "left_anti").select("region", "last.*", "first_listed", "last_listed", "pages")
    status = latest_probes(probes).select("url", F.col("status").cast("int").alias("probe_status"))
    return missing.join(status, "url", "left").select(
        "region", "name", "url", "first_listed", "last_listed", "pages", "probe_status")


def download_queue(spark: SparkSession, base: str) -> DataFrame:
    """Settlement files that listing pages publish and that were never landed, decoded or recorded.

    Links in comments and scripts are left out.  Files whose address answered
    badly stay listed, with the status of its latest probe.
    """
    pages = D.unwrap_json_pages(read_table(spark, base, "listing_pages"), carry=("fetched_at",))
    found = D.filter_data_links(with_address(D.extract_links(pages, visible=True)).filter("url is not null"))
    regions = F.create_map(*[F.lit(x) for pair in PROFILE_REGIONS.items() for x in pair])
    landed = M.tag_region(read_table(spark, base, "landed_files").select("path", "filename"))
    held = landed.select(F.col("region_tag").alias("region"), "filename").unionByName(
        read_table(spark, base, "sheet_grid").select("region", F.col("workbook").alias("filename")).distinct()).unionByName(
        read_table(spark, base, "file_ledger").select("region", "filename"))
    return missing_files(found.withColumn("region", regions[F.col("profile")]), held, read_table(spark, base, "url_probes"))


# Answered addresses, and for north the first per week by revision suffix, in
# DuckDB SQL over url_probes: used by the tests as an independent statement of first_available.
FIRST_AVAILABLE_SQL = r"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY probed_at DESC, probe_id DESC) AS rn FROM url_probes)
  WHERE rn = 1),
ok AS (
  SELECT url, size, probed_at, regexp_extract(url, '([0-9]{6}-[0-9]{6})', 1) AS tok
  FROM latest
  WHERE status = 200
    AND (size > 1000 OR (size IS NULL AND NOT starts_with(lower(coalesce(content_type, '')), 'text/html')))),
north AS (
  SELECT *, CASE regexp_extract(regexp_extract(url, '([^/\\]*)$', 1), '(?i)^supporting_files(.*)\.xls$', 1)
              WHEN '' THEN 1 WHEN '_r1' THEN 2 WHEN '_r2' THEN 3 WHEN '_R1' THEN 4 WHEN '_rev1' THEN 5 ELSE 6 END AS o
  FROM ok WHERE contains(url, '/comm/'))
SELECT url, nullif(tok, '') AS week_token, size, probed_at
FROM (SELECT *, row_number() OVER (PARTITION BY tok ORDER BY o, url) AS rk FROM north) WHERE rk = 1
UNION ALL
SELECT url, nullif(tok, '') AS week_token, size, probed_at FROM ok WHERE NOT contains(url, '/comm/')
"""

# Each probed file's status against the ledger (as of 2025-10-01 00:00), in DuckDB
# SQL over url_probes and file_ledger: an independent statement of detect_changes.
DETECT_CHANGES_SQL = r"""
WITH p AS (
  SELECT *, regexp_extract(url, '([^/]*)$', 1) AS filename FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY probed_at DESC, probe_id DESC) AS rn
    FROM url_probes WHERE status = 200)
  WHERE rn = 1),
e AS (
  SELECT filename, processed_at, size FROM (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY processed_at DESC NULLS LAST, entry_id DESC) AS rn
    FROM file_ledger)
  WHERE rn = 1),
j AS (
  SELECT p.url, p.filename, p.size, e.filename AS matched, e.processed_at, e.size AS ledger_size,
         try_strptime(nullif(regexp_extract(p.last_modified,
           '([0-9]{1,2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1), ''), '%d %b %Y %H:%M:%S') AS lm
  FROM p LEFT JOIN e ON e.filename = p.filename)
SELECT url, filename,
  CASE WHEN size IS NULL OR size < 1000 THEN 'ignored'
       WHEN matched IS NULL THEN 'new'
       WHEN coalesce(lm > processed_at, false) OR coalesce(size <> ledger_size, false) THEN 'updated'
       ELSE 'unchanged' END AS status,
  coalesce(processed_at <= TIMESTAMP '2025-10-01 00:00:00'
           AND processed_at >= TIMESTAMP '2025-10-01 00:00:00' - INTERVAL 24 HOUR, false) AS recent
FROM j
"""

# Landed objects still to process, in DuckDB SQL over landed_files and
# file_ledger: an independent statement of skip_processed.
SKIP_PROCESSED_SQL = r"""
WITH f AS (
  SELECT file_id, path, region, filename,
    regexp_matches(filename, '[0-9]{6}-[0-9]{6}') OR regexp_matches(filename, '(?i)_r[0-9]+')
      OR regexp_matches(filename, '(?i)rev|r1') AS is_update,
    EXISTS (SELECT 1 FROM file_ledger e WHERE e.file_key = l.path)
      OR EXISTS (SELECT 1 FROM file_ledger e WHERE l.region IS NOT NULL AND e.region = l.region
                 AND e.filename = l.filename) AS processed
  FROM landed_files l)
SELECT file_id, path, is_update FROM f WHERE NOT processed OR is_update
"""
