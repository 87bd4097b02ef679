"""Questions a settlement desk asks of the readings: gaps, revisions, statements and deviation trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.functions.text import base_name, monday_of
from gridsettle.operators import geography as G
from gridsettle.operators import manifest as M
from gridsettle.operators.stations import canonical_station, is_state_row
from gridsettle.plans import ingest as I
from gridsettle.plans.reports import keep_first
from gridsettle.sinks import lake as K
from gridsettle.sources.tables import grid, read_table

BLOCKS_PER_DAY = 96
EPOCH = "1970-01-01"


def common_station() -> Column:
    return canonical_station(F.col("station"), "common").alias("station")


# ---------------------------------------------------------------------------
def gaps_between(slots: DataFrame) -> DataFrame:
    """Longest runs of missing quarter hours per (region, station) from filled slots (region, station, date, block).

    A station is expected in every slot from the first block of its first day
    to the last block of its last day.
    """
    slot = F.datediff("date", F.lit(EPOCH).cast("date")) * BLOCKS_PER_DAY + F.col("block") - 1
    series = Window.partitionBy("region", "station").orderBy("slot")
    filled = slots.select("region", "station", slot.alias("slot")).distinct().select(
        "*", F.lag("slot").over(series).alias("last"), F.lead("slot").over(series).alias("next"),
        (F.col("slot") - F.pmod("slot", F.lit(BLOCKS_PER_DAY))).alias("day"))
    before = F.struct((F.coalesce("last", F.col("day") - 1) + 1).alias("first"), F.col("slot").alias("end"))
    after = F.struct((F.col("slot") + 1).alias("first"), F.when(F.col("next").isNull(), F.col("day") + BLOCKS_PER_DAY).alias("end"))
    gaps = filled.select("region", "station", F.explode(F.array(before, after)).alias("gap")).filter("gap.first < gap.end")

    def moment(n: str) -> Column:
        return F.expr(f"timestamp_ntz '{EPOCH} 00:00:00' + make_dt_interval(0, 0, 15 * {n})")

    return gaps.select("region", "station", moment("gap.first").alias("gap_start"), moment("gap.end").alias("gap_end"),
                       (F.col("gap.end") - F.col("gap.first")).cast("long").alias("blocks"))


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of time for which a station's actual energy is missing, so that it can be fetched again."""
    landed = read_table(spark, base, "landed_files")
    parts = {
        "ERLDC": I.east_readings(grid(spark, base, "ERLDC")),
        "WRPC": I.west_readings(landed),
        "SRPC": I.south_readings(landed),
        "NERPC": I.northeast_readings(landed),
        "NRLDC": I.north_readings(grid(spark, base, "NRLDC"), read_table(spark, base, "station_aliases"))
        .filter(F.col("data_type") == "Act_Inj_Gen_Stations").withColumnRenamed("value", "actual_mwh"),
    }
    slots = None
    for region, readings in parts.items():
        part = readings.filter("actual_mwh is not null and station is not null and date is not null").filter(
            F.col("block").between(1, BLOCKS_PER_DAY)).select(F.lit(region).alias("region"), common_station(), "date", "block")
        slots = part if slots is None else slots.unionByName(part)
    return gaps_between(slots)


# ---------------------------------------------------------------------------
COMPARED = ["actual_mwh", "schedule_mwh", "dsm_payable_rs", "dsm_receivable_rs"]


def revised_weeks(workbooks: DataFrame) -> DataFrame:
    """The new and the old workbook of each week, from (workbook_path, region, modified).

    Versions are ordered by revision, arrival and path.  The old one is the
    last before the new one with another file name, so that a workbook landed
    twice is not compared with itself.  Weeks with one version give no row.
    """
    tagged = M.latest_revision(workbooks).filter(F.col("week_start").isNotNull())
    tagged = tagged.withColumn("version", F.struct("revision", "modified", "workbook_path"))
    tagged = tagged.withColumn("new", F.max("version").over(Window.partitionBy("week_start")))
    other = base_name("workbook_path") != base_name("new.workbook_path")
    return tagged.groupBy("week_start", "new").agg(F.max(F.when(other, F.col("version"))).alias("old")).filter("old is not null")


def revision_impact(spark: SparkSession, base: str) -> DataFrame:
    """What the latest revision of each east week changed, station by station."""
    sheet_grid = grid(spark, base, "ERLDC")
    weeks = revised_weeks(sheet_grid.groupBy("workbook_path", "region").agg(F.max("modified").alias("modified")))
    versions = weeks.select("week_start", F.col("old.workbook_path").alias("old_workbook_path"), F.col("new.workbook_path").alias("new_workbook_path"),
                            F.explode(F.array(F.struct(F.lit(False).alias("is_new"), "old.*"), F.struct(F.lit(True).alias("is_new"), "new.*"))).alias("v"))
    versions = versions.select("week_start", "old_workbook_path", "new_workbook_path", "v.*")
    readings, _ = I.east_workbook_parts(sheet_grid, versions.select("workbook_path", "revision", "modified"))
    readings = readings.filter("station is not null and block is not null").withColumn("station", common_station())
    readings = readings.join(versions.select("workbook_path", "week_start", "old_workbook_path", "new_workbook_path", "is_new"), "workbook_path")

    week = ["week_start", "station", "old_workbook_path", "new_workbook_path"]
    place = F.struct("sheet_idx", "row_idx")
    values = F.struct(*COMPARED)
    slots = readings.groupBy(*week, "date", "block").agg(
        F.min_by(values, F.when(F.col("is_new"), place)).alias("new"), F.min_by(values, F.when(~F.col("is_new"), place)).alias("old"))
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    def total(version: str, column: str) -> Column:
        return F.coalesce(F.col(f"{version}.{column}"), F.lit(0))

    net = total("new", "dsm_payable_rs") - total("new", "dsm_receivable_rs") - total("old", "dsm_payable_rs") + total("old", "dsm_receivable_rs")
    return slots.groupBy(*week).agg(
        count(F.col("old").isNull()).alias("blocks_added"),
        count(F.col("new").isNull()).alias("blocks_removed"),
        count(F.col("old").isNotNull() & F.col("new").isNotNull() & ~same).alias("blocks_changed"),
        F.round(F.sum(total("new", "actual_mwh")) - F.sum(total("old", "actual_mwh")), 3).alias("actual_change_mwh"),
        F.sum(net).cast("decimal(28,2)").alias("net_change_rs"),
    ).select("week_start", "station", "old_workbook_path", "new_workbook_path", "blocks_added", "blocks_removed", "blocks_changed",
             "actual_change_mwh", "net_change_rs")


# ---------------------------------------------------------------------------
def first_of_each_block(west: DataFrame) -> DataFrame:
    """West readings with only the first line of each date and block in a file member; lines without a block all stay."""
    own_line = F.when(F.col("block").isNull(), F.col("line_no"))
    charges = F.struct("station", "dsm_payable_rs", "dsm_receivable_rs")
    first = west.groupBy("file_id", "member", "date", "block", own_line.alias("own_line")).agg(F.min_by(charges, "line_no").alias("r"))
    return first.select("date", "r.*")


def settlement_statement(spark: SparkSession, base: str) -> DataFrame:
    """What each station owes or is owed in deviation charges per week, in the regions that publish charges."""
    landed = read_table(spark, base, "landed_files")
    parts = {
        "ERLDC": keep_first(I.east_readings(grid(spark, base, "ERLDC"))),
        "SRPC": I.south_readings(landed),
        "WRPC": first_of_each_block(I.west_readings(landed)),
    }
    charged = None
    for region, readings in parts.items():
        part = readings.filter("dsm_payable_rs is not null or dsm_receivable_rs is not null").select(
            F.lit(region).alias("region"), common_station(), monday_of(F.col("date")).alias("week_start"), "dsm_payable_rs", "dsm_receivable_rs")
        charged = part if charged is None else charged.unionByName(part)

    def exact_sum(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")

    sums = charged.groupBy("region", "station", "week_start").agg(
        F.count(F.lit(1)).alias("blocks"), exact_sum("dsm_payable_rs").alias("payable_rs"), exact_sum("dsm_receivable_rs").alias("receivable_rs"))
    return sums.withColumn("net_rs", (F.col("payable_rs") - F.col("receivable_rs")).cast("decimal(28,2)"))


# ---------------------------------------------------------------------------
def state_deviation_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each eastern state's deviation from schedule by month, with the change from the month before."""
    readings = keep_first(I.east_readings(grid(spark, base, "ERLDC"))).filter("actual_mwh is not null and schedule_mwh is not null")
    readings = readings.filter(~is_state_row(F.col("station")))
    over = F.col("actual_mwh") - F.col("schedule_mwh")
    # Summed by station first, so that only these few rows meet the geography.
    monthly = readings.groupBy("station", F.trunc("date", "month").alias("month")).agg(
        F.sum("actual_mwh").alias("actual"), F.sum("schedule_mwh").alias("schedule"),
        F.count(F.when(over > 0, 1)).alias("over"), F.count(F.when(over < 0, 1)).alias("under"))
    places = G.map_geography_east(monthly.select("station").distinct(), "station").select(F.col("name").alias("station"), "state", "state_group")
    trend = monthly.join(places, "station").groupBy("state", "state_group", "month").agg(
        F.count_distinct(canonical_station(F.col("station"), "common")).alias("stations"),
        F.sum("actual").alias("actual_mwh"), F.sum("schedule").alias("schedule_mwh"),
        F.sum("over").alias("over_blocks"), F.sum("under").alias("under_blocks"))
    trend = trend.withColumn("deviation_mwh", F.round(F.col("actual_mwh") - F.col("schedule_mwh"), 3))
    trend = trend.withColumn("deviation_pct", F.when(F.col("schedule_mwh") != 0, 100 * F.col("deviation_mwh") / F.col("schedule_mwh")))
    months = Window.partitionBy("state", "state_group").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    change = F.when(follows, F.col("deviation_pct") - F.lag("deviation_pct").over(months))
    return trend.select("state", "state_group", "month", "stations", "actual_mwh", "schedule_mwh", "deviation_mwh", "deviation_pct",
                        "over_blocks", "under_blocks", change.alias("pct_change"))


# ---------------------------------------------------------------------------
#: Energies in MWh may differ by this much from what the other columns give.
TOLERANCE_MWH = 0.01
PUBLISHED = ["date", "time", "block", "actual_mwh", "schedule_mwh", "deviation_mwh", "dsm_payable_rs", "dsm_receivable_rs"]


def contradictions() -> dict[str, Column]:
    """Checks of one reading: true if its figures contradict each other, null if it lacks one of them."""
    off = F.col("deviation_mwh") - (F.col("actual_mwh") - F.col("schedule_mwh"))
    clock = r"^([01][0-9]|2[0-3]):([0-5][0-9])"
    minute = F.regexp_extract("time", clock, 1).try_cast("int") * 60 + F.regexp_extract("time", clock, 2).try_cast("int")
    both = F.col("dsm_payable_rs").isNotNull() & F.col("dsm_receivable_rs").isNotNull()
    return {
        "deviation": F.round(F.abs(off), 6) > TOLERANCE_MWH,
        "charges": F.when(both, (F.col("dsm_payable_rs") > 0) & (F.col("dsm_receivable_rs") > 0)),
        "time": F.when(F.col("block").between(1, BLOCKS_PER_DAY), minute != (F.col("block") - 1) * 15),
    }


def check_readings(readings: DataFrame) -> DataFrame:
    """``readings`` once for each check that applies to them, as ``check_name`` and ``fails``."""
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), fails.alias("fails")) for name, fails in contradictions().items()])
    return readings.select("*", F.inline(F.filter(checks, lambda c: c["fails"].isNotNull())))


def validate_readings(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """How many readings of each station were checked for contradicting figures, and how many failed.

    Charges both owed and due, a deviation that is not actual less scheduled
    energy, and times that are not the start of their block.  The failing
    readings are written to ``path``, which must be new, with their source
    and the name of the check.
    """
    landed = read_table(spark, base, "landed_files")
    line = ["source_file", "member", F.col("line_no").cast("long").alias("line_no")]
    parts = {
        "WRPC": I.west_readings(landed).select("station", *line, *PUBLISHED),
        "SRPC": I.south_readings(landed).select("station", *line, *PUBLISHED),
        "ERLDC": I.east_readings(grid(spark, base, "ERLDC")).select(
            "station", F.col("workbook_path").alias("source_file"), F.col("sheet").alias("member"),
            F.col("row_idx").cast("long").alias("line_no"), *PUBLISHED),
    }
    readings = None
    for region, part in parts.items():
        part = part.withColumn("station", F.nullif(common_station(), F.lit(""))).withColumn("region", F.lit(region))
        readings = part if readings is None else readings.unionByName(part)
    readings = K.staged(readings, "readings-to-check")
    checked = check_readings(readings)
    checked.filter("fails").drop("fails").write.partitionBy("region", "check_name").parquet(path or K.run_folder(spark, "contradictions"))
    return checked.groupBy("region", "station", "check_name").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if("fails").alias("failed"))
