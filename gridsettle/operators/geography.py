"""Station -> state -> regional group, per regional profile.

The dictionaries are fixed-size literals (under a hundred keys), so the
lookups compile into map literals and array filters evaluated on the
*distinct* names only; the resulting name table grows with the number of
stations, never with the number of readings, and is joined back on the name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsettle.functions import rules
from gridsettle.functions.text import literal_array, literal_map, strip_ws

UNKNOWN = "Unknown"


def _first_containing(key: Column, keys: list[str]) -> Column:
    """First listed dictionary key that contains, or is contained in, ``key``."""
    hits = F.filter(literal_array(keys), lambda k: k.contains(key) | key.contains(k))
    return F.get(hits, 0)


def _group_of_state(state: Column, groups: list[tuple[str, list[str]]]) -> Column:
    pairs: list[tuple[str, str]] = []
    for group, states in groups:
        pairs += [(s, group) for s in states]
    return F.coalesce(F.try_element_at(literal_map(pairs), state), F.lit(UNKNOWN))


def _keyword_state(key: Column, keywords: list[tuple[str, list[str]]]) -> Column:
    expr = None
    for state, words in keywords:
        cond = F.lit(False)
        for w in words:
            cond = cond | key.contains(w)
        expr = F.when(cond, F.lit(state)) if expr is None else expr.when(cond, F.lit(state))
    return expr


def _finish(names: DataFrame, col: str, state: Column, group: Column, tier: Column, blank: Column) -> DataFrame:
    return names.select(
        F.col(col).alias("name"),
        F.when(blank | state.isNull(), F.lit(UNKNOWN)).otherwise(state).alias("state"),
        F.when(blank | state.isNull(), F.lit(UNKNOWN)).otherwise(group).alias("state_group"),
        F.when(blank | state.isNull(), F.lit(None)).otherwise(tier).cast("int").alias("match_tier"),
    )


# ---------------------------------------------------------------------------
def north_lookup_key(names: DataFrame, col: str) -> DataFrame:
    """Adds ``_key``: the north key after the first matching suffix is stripped and plant families rewritten.

    Each stage is its own projection, so later rules refer to a column
    instead of repeating the earlier expression trees.
    """
    df = names.withColumn("_upper", F.upper(strip_ws(F.col(col))))
    upper = F.col("_upper")
    stripped = None
    for sfx in rules.NORTH_SUFFIXES:
        cut = F.substring(upper, F.lit(1), F.length(upper) - len(sfx))
        stripped = F.when(upper.endswith(sfx), cut) if stripped is None else stripped.when(upper.endswith(sfx), cut)
    df = df.withColumn("_base", stripped.otherwise(upper))
    base = F.col("_base")
    scope = {"base": base, "upper": upper, "raw": F.col(col)}
    chain = None
    for where, family, extra, target, variants in rules.NORTH_FAMILY_REWRITES:
        cond = F.lit(False)
        for tok in family:
            cond = cond | scope[where].contains(tok)
        if extra:
            cond = cond & upper.contains(extra)
        value = base if target is None else F.lit(target)
        for v_where, v_tok, v_target in reversed(variants):
            value = F.when(scope[v_where].contains(v_tok), F.lit(v_target)).otherwise(value)
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    return df.withColumn("_key", chain.otherwise(base)).drop("_upper", "_base")


def _tiers(df: DataFrame, keys: list[str], states: Column, keyword: Column | None) -> DataFrame:
    """Adds _exact, _partial_key, _partial and _keyword from ``_key`` (each a plain column)."""
    key = F.col("_key")
    df = df.withColumn("_exact", F.try_element_at(states, key)).withColumn(
        "_partial_key", _first_containing(key, keys))
    df = df.withColumn("_partial", F.try_element_at(states, F.col("_partial_key")))
    return df.withColumn("_keyword", keyword if keyword is not None else F.lit(None).cast("string"))


def _tier_of() -> Column:
    return F.when(F.col("_exact").isNotNull(), 1).when(F.col("_partial").isNotNull(), 2).when(
        F.col("_keyword").isNotNull(), 3)


def map_geography_north(names: DataFrame, col: str = "name") -> DataFrame:
    """North state and group of each distinct name: exact key (tier 1), then containment (tier 2)."""
    d = north_lookup_key(names.select(col).filter(F.col(col).isNotNull()).distinct(), col)
    keys = [k for k, _ in rules.NORTH_STATIONS]
    d = _tiers(d, keys, literal_map(rules.NORTH_STATIONS), None)
    d = d.withColumn("_state", F.coalesce("_exact", "_partial"))
    blank = F.coalesce(strip_ws(F.col(col)) == "", F.lit(True))
    return _finish(d, col, F.col("_state"), _group_of_state(F.col("_state"), rules.NORTH_GROUPS), _tier_of(), blank)


def map_geography_east(names: DataFrame, col: str = "name") -> DataFrame:
    """East state and group: each suffix stripped in turn; exact, containment, then state keywords."""
    d = names.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("_key", F.upper(strip_ws(F.col(col))))
    for sfx in rules.EAST_SUFFIXES:
        key = F.col("_key")
        d = d.withColumn("_key", F.when(key.endswith(sfx), strip_ws(F.substring(key, F.lit(1), F.length(key) - len(sfx)))).otherwise(key))
    keys = [k for k, _ in rules.EAST_STATIONS]
    d = _tiers(d, keys, literal_map(rules.EAST_STATIONS), _keyword_state(F.col("_key"), rules.EAST_STATE_KEYWORDS))
    d = d.withColumn("_state", F.coalesce("_exact", "_partial", "_keyword"))
    group = F.coalesce(F.try_element_at(literal_map(rules.EAST_GROUPS), F.col("_state")), F.lit(UNKNOWN))
    blank = F.coalesce(strip_ws(F.col(col)) == "", F.lit(True))
    return _finish(d, col, F.col("_state"), group, _tier_of(), blank)


def map_geography_west(names: DataFrame, col: str = "name") -> DataFrame:
    """West state and group: exact, containment (the station's own group), then state keywords."""
    d = names.select(col).filter(F.col(col).isNotNull()).distinct().withColumn("_key", F.upper(strip_ws(F.col(col))))
    keys = [k for k, _, _ in rules.WEST_STATIONS]
    states = literal_map([(k, s) for k, s, _ in rules.WEST_STATIONS])
    groups = literal_map([(k, g) for k, _, g in rules.WEST_STATIONS])
    d = _tiers(d, keys, states, _keyword_state(F.col("_key"), rules.WEST_STATE_KEYWORDS))
    d = d.withColumn("_state", F.coalesce("_exact", "_partial", "_keyword"))
    group = (
        F.when(F.col("_exact").isNotNull(), F.try_element_at(groups, F.col("_key")))
        .when(F.col("_partial").isNotNull(), F.try_element_at(groups, F.col("_partial_key")))
        .otherwise(_group_of_state(F.col("_keyword"), rules.WEST_GROUPS))
    )
    blank = F.coalesce(strip_ws(F.col(col)) == "", F.lit(True))
    return _finish(d, col, F.col("_state"), group, _tier_of(), blank)


MAPPERS = {"north": map_geography_north, "east": map_geography_east, "west": map_geography_west}


def attach_geography(df: DataFrame, col: str, profile: str) -> DataFrame:
    """Add state, state_group and match_tier to every row, mapping each distinct name once."""
    m = MAPPERS[profile](df, col).withColumnRenamed("name", "_geo_name")
    return df.join(m, df[col].eqNullSafe(m["_geo_name"]), "left").drop("_geo_name")


# ---------------------------------------------------------------------------
def geography_catalog(mapped: DataFrame) -> DataFrame:
    """Observed stations per state and states per group, sorted, with their counts."""
    by_state = mapped.groupBy(F.col("state").alias("value")).agg(
        F.sort_array(F.collect_set("name")).alias("members")
    ).withColumn("dim", F.lit("state"))
    by_group = mapped.groupBy(F.col("state_group").alias("value")).agg(
        F.sort_array(F.collect_set("state")).alias("members")
    ).withColumn("dim", F.lit("group"))
    both = by_state.unionByName(by_group)
    return both.select("dim", "value", "members", F.size("members").cast("int").alias("n"))


def select_mapped_stations(rows: DataFrame, allowlist: DataFrame, name_col: str = "name") -> DataFrame:
    """Rows whose (north canonical station, sheet) pair is in the allowlist.

    Adds ``station`` (north canonical form) and ``source`` (the sheet).  The
    allowlist pairs are de-duplicated so that a row is never doubled by two
    spellings of one station.  The join carries no broadcast hint: the planner
    broadcasts the allowlist only while its measured size is under the
    broadcast threshold, and otherwise shuffles both sides on the pair.
    """
    from gridsettle.operators.stations import canonical_station

    allow = allowlist.select(
        canonical_station(F.col("station"), "north").alias("_key"),
        F.explode("sheets").alias("_sheet"),
    ).filter(F.col("_sheet").isNotNull()).distinct()
    r = rows.withColumn("station", canonical_station(F.col(name_col), "north"))
    out = r.join(allow, (r["station"] == allow["_key"]) & (r["sheet"] == allow["_sheet"]), "left_semi")
    return out.withColumn("source", F.col("sheet"))
