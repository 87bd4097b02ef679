"""Station identity: canonical names, names from files and sheets, state rows, aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsettle.functions import rules
from gridsettle.functions.text import base_name, col_of, fold_ws, strip_ws

PROFILES = ["common", "south", "north", "northeast", "path"]


def canonical_station(name: str | Column, profile: str) -> Column:
    """Canonical station name under a regional profile's rule."""
    n = col_of(name)
    if profile == "common":
        s = F.regexp_replace(strip_ws(n), r"[/\\]", "_")
        return F.upper(F.regexp_replace(s, r"\s+", "_"))
    if profile == "south":
        s = F.regexp_replace(F.regexp_replace(F.upper(n), r"[^A-Z0-9]+", "_"), r"^_+|_+$", "")
        return F.when(s == "", F.lit("UNKNOWN_STATION")).otherwise(s)
    if profile == "north":
        s = F.replace(F.upper(strip_ws(n)), F.lit("&"), F.lit(" AND "))
        s = F.regexp_replace(s, r"[^A-Z0-9]+", "_")
        return F.regexp_replace(F.regexp_replace(s, r"_+", "_"), r"^_+|_+$", "")
    if profile == "northeast":
        s = F.translate(F.upper(strip_ws(n)), " /-", "___")
        s = F.regexp_replace(s, r"[^A-Z0-9_]", "")
        s = F.regexp_replace(F.regexp_replace(s, r"_+", "_"), r"^_+|_+$", "")
        s = F.regexp_replace(F.regexp_replace(s, r"^NERPC_", ""), r"_[0-9]+$", "")
        return F.when(s == "", F.lit("NERPC_UNKNOWN")).otherwise(F.concat(F.lit("NERPC_"), s))
    if profile == "path":
        return F.translate(n, "/ ", "__")
    raise ValueError(f"unknown profile {profile!r}")


def canonicalize_stations(names: DataFrame, col: str = "name") -> DataFrame:
    """One row per (profile, name) with the canonical form; NULL names give no row."""
    n = names.select(col).filter(F.col(col).isNotNull()).distinct()
    stacked = n.select(
        F.col(col).alias("name"),
        F.explode(F.array(*[F.struct(F.lit(p).alias("profile"), canonical_station(F.col(col), p).alias("canonical")) for p in PROFILES])).alias("c"),
    )
    return stacked.select("c.profile", "name", "c.canonical")


# ---------------------------------------------------------------------------
def is_state_row(name: str | Column) -> Column:
    """True for blank, 'nan' and state-level names (states, codes, utility words, totals)."""
    low = F.lower(strip_ws(col_of(name)))
    n_words = F.size(F.filter(F.split(low, r"\s+"), lambda x: x != ""))
    return (
        low.isNull()
        | (low == "")
        | (low == "nan")
        | low.isin(*rules.NORTH_STATE_NAMES)
        | low.endswith(" state")
        | low.contains("state total")
        | (low.contains(" pradesh") & (n_words <= 3))
    )


def filter_station_rows(df: DataFrame, col: str = "name") -> DataFrame:
    """Keep only station rows: drops blank names and state-level rows."""
    return df.filter(~is_state_row(F.col(col)))


# ---------------------------------------------------------------------------
def station_from_file_name(name: str | Column, profile: str) -> Column:
    """Station implied by a file or sheet name under a profile's rule, or NULL."""
    n = col_of(name)
    if profile == "west":
        return F.substring_index(base_name(n), "_", 1)
    if profile == "east":
        t = strip_ws(n)
        return F.when((F.length(t) > 3) & (F.lower(t) != "sheet1"), t)
    if profile == "south":
        stem = F.regexp_replace(base_name(n), r"\.[^.]*$", "")
        return F.nullif(F.regexp_replace(stem, r"(?i)(_(dsm|sras|data|file))+$", ""), F.lit(""))
    if profile == "northeast":
        stem = F.regexp_replace(base_name(n), r"\.[^.]*$", "")
        word = F.get(F.split(stem, r"[_ ]"), 0)
        return F.when((word != "") & ~F.upper(word).isin(*rules.NORTHEAST_GENERIC_WORDS), word)
    raise ValueError(f"unknown profile {profile!r}")


def south_station_rule(member: str | Column) -> Column:
    """(rule, station) of a south member by eight ordered groups of file-name rules; both NULL if none matches.

    Dataset names come before ``commercial_actual_``, which they also begin with.
    """
    name = F.lower(F.regexp_replace(base_name(col_of(member)), r"\.[^.]*$", ""))
    parts = F.transform(F.split(name, "_"), lambda p: F.regexp_replace(F.regexp_replace(p, "[^a-z0-9]+", "_"), "^_|_$", ""))

    def part(k: int) -> Column:
        return F.when(F.length(F.get(parts, F.lit(k))) >= 2, F.upper(F.get(parts, F.lit(k))))

    def first(options: dict[str, str], matches) -> Column:
        return F.coalesce(*[F.when(matches(word), F.lit(station)) for word, station in options.items()])

    plants = {p: p.upper() for p in rules.SOUTH_PLANTS}
    place = F.lower(part(2))
    groups = [
        first({u.lower(): u for u in rules.SOUTH_UTILITIES}, name.startswith),
        F.when(name.startswith("commercial_dev"), part(2)),
        first(rules.SOUTH_DATASETS, name.startswith),
        F.when(name.startswith("commercial_actual_"), F.coalesce(first(plants, place.contains), F.concat(F.lit("ACTUAL_"), part(2)))),
        first({s: f"{s.upper()}_MULTI_ENTITY" for s in rules.SOUTH_SERVICES}, lambda s: name == s),
        first(rules.SOUTH_STATES, name.contains),
        first(plants, name.contains),
        F.when(name.startswith("commercial_"), F.concat(F.lit("COMMERCIAL_"), part(1))),
    ]
    return F.coalesce(*[F.when(g.isNotNull(), F.struct(F.lit(k).alias("rule"), g.alias("station"))) for k, g in enumerate(groups, 1)])


# ---------------------------------------------------------------------------
def clean_entity(c: str | Column) -> Column:
    """Entity value of multi-entity files: markup removed, white space folded."""
    return fold_ws(F.replace(col_of(c), F.lit("</center>"), F.lit("")))


def is_entity_row(entity: Column) -> Column:
    low = F.lower(entity)
    bad = F.lit(False)
    for w in rules.SOUTH_ENTITY_DROP:
        bad = bad | low.contains(w)
    return entity.isNotNull() & (entity != "") & ~bad


# ---------------------------------------------------------------------------
def apply_aliases(names: DataFrame, aliases: DataFrame, col: str = "name") -> DataFrame:
    """Preferred station names, one alias hop, compared in north canonical form.

    ``aliases`` is a small, fixed-size table (alias, target); when two aliases
    canonicalise alike the one sorting first by alias text wins.
    """
    a = aliases.select(
        canonical_station(F.col("alias"), "north").alias("key"),
        F.col("alias"),
        canonical_station(F.col("target"), "north").alias("preferred"),
    ).groupBy("key").agg(F.min_by("preferred", "alias").alias("preferred"))
    n = names.withColumn("_key", canonical_station(F.col(col), "north"))
    out = n.join(a, n["_key"] == a["key"], "left")
    return out.withColumn("aliased", F.col("preferred").isNotNull()).withColumn(
        "station", F.coalesce("preferred", "_key")
    ).drop("_key", "key", "preferred")
