"""Station naming, state rows, aliases and geography on small invented names."""

from pyspark.sql import functions as F

from gridsettle.operators import geography as G
from gridsettle.operators import stations as S


def canon(spark, profile, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return [r[0] for r in df.select(S.canonical_station(F.col("name"), profile)).collect()]


def test_canonical_profiles(spark):
    assert canon(spark, "common", [" a b/c\\d "]) == ["A_B_C_D"]
    assert canon(spark, "south", ["__Kudgi stage-2__", "***"]) == ["KUDGI_STAGE_2", "UNKNOWN_STATION"]
    assert canon(spark, "north", ["Rihand & Singrauli  "]) == ["RIHAND_AND_SINGRAULI"]
    assert canon(spark, "northeast", ["nerpc_Loktak HEP_2", "", "a-b/c"]) == ["NERPC_LOKTAK_HEP", "NERPC_UNKNOWN", "NERPC_A_B_C"]
    assert canon(spark, "path", ["a b/c"]) == ["a_b_c"]


def test_state_rows_are_dropped(spark):
    names = ["Haryana", " up ", "Madhya Pradesh", "Alpha Pradesh Hydro Power Station", "nan", "", None,
             "Delhi State", "ALPHA STPP", "State Total North"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    kept = [r.name for r in S.filter_station_rows(df).collect()]
    assert kept == ["Alpha Pradesh Hydro Power Station", "ALPHA STPP"]


def test_aliases_follow_one_hop(spark):
    aliases = spark.createDataFrame(
        [("Alpha-1", "Alpha One"), ("Alpha One", "Alpha Prime"), ("alpha 1", "Zeta")], "alias string, target string")
    names = spark.createDataFrame([("ALPHA 1",), ("Beta",)], "name string")
    out = {r.name: (r.station, r.aliased) for r in S.apply_aliases(names, aliases).collect()}
    # "Alpha-1" and "alpha 1" canonicalise alike; the one sorting first by alias text wins.
    assert out == {"ALPHA 1": ("ALPHA_ONE", True), "Beta": ("BETA", False)}


def test_geography_blank_and_unknown(spark):
    names = spark.createDataFrame([("",), ("   ",), ("No Such Plant Xyz",)], "name string")
    for mapper in (G.map_geography_north, G.map_geography_east, G.map_geography_west):
        rows = mapper(names).collect()
        assert len(rows) == 3
        assert all(r.state == "Unknown" and r.state_group == "Unknown" and r.match_tier is None for r in rows)


def test_geography_containment_tier_east(spark):
    names = spark.createDataFrame([("DVC Plant",)], "name string")  # "DVC" is a key held inside the name
    r = G.map_geography_east(names).collect()[0]
    assert (r.state, r.state_group, r.match_tier) == ("Multi-State", "Multi-State", 2)
