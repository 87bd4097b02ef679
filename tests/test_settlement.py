"""Settlement jobs and the north and west corrections, on readings and workbooks made up for the test."""

from datetime import date, datetime, timedelta

import pytest

from gridsettle.plans import ingest, settlement

DAY = date(2025, 3, 3)


def test_gaps_match_a_slot_by_slot_search(spark):
    filled = {("A", 0, b) for b in range(3, 96)} | {("A", 2, b) for b in range(2, 97) if b not in (7, 8)} | {("B", 0, b) for b in range(1, 97)} | {("C", 1, 50)}
    rows = [("R", s, DAY + timedelta(d), b) for s, d, b in filled] * 2
    found = settlement.gaps_between(spark.createDataFrame(rows, "region string, station string, date date, block int")).collect()
    missing = []
    for station in "ABC":
        slots = {96 * d + b - 1 for s, d, b in filled if s == station}
        start = None
        for slot in range(min(slots) // 96 * 96, max(slots) // 96 * 96 + 97):
            free = slot not in slots and slot <= max(slots) // 96 * 96 + 95
            if free and start is None:
                start = slot
            elif not free and start is not None:
                moments = [datetime(2025, 3, 3) + timedelta(minutes=15 * x) for x in (start, slot)]
                missing.append((station, *moments, slot - start))
                start = None
    assert sorted((r.station, r.gap_start, r.gap_end, r.blocks) for r in found) == sorted(missing)


GRID = "grid_row_id long, workbook_path string, workbook string, region string, sheet string, sheet_idx int, row_idx int, modified timestamp, cells array<string>, decode_error string"


def sheet_rows(path, region, modified, sheets):
    rows = []
    for k, (name, cells) in enumerate(sheets):
        rows += [(i, path, path.rsplit("/", 1)[-1], region, name, k, i, modified, c, None) for i, c in enumerate(cells)]
    return rows


def test_revision_impact_counts_changes(spark, scratch_dir):
    head = ["Date", "Time", "Block", "Freq (Hz)", "Actual (MWH)", "Schedule (MWH)", "DSM Payable (Rs.)", "DSM Receivable (Rs.)"]

    def line(block, actual, payable="0"):
        return ["03-03-2025", "", str(block), "50", str(actual), "5", payable, "0"]

    first, second = "raw/ERLDC/a/dsm_blockwise_data_2025-03-03.xlsx", "raw/ERLDC/b/dsm_blockwise_data_2025-03-03_r1.xlsx"
    old, new = [head, line(1, 5), line(2, 6), line(3, 7)], [head, line(1, 5), line(2, 8, "10.50"), line(4, 1), line(4, 9)]
    rows = sheet_rows(first, "ERLDC", datetime(2025, 3, 10), [("Alpha  TPS", old)])
    rows += sheet_rows(second, "ERLDC", datetime(2025, 3, 11), [("ALPHA TPS", new)])
    rows += sheet_rows(second.replace("/b/", "/c/"), "ERLDC", datetime(2025, 3, 12), [("ALPHA TPS", new)])
    spark.createDataFrame(rows, GRID).write.parquet(f"{scratch_dir}/sheet_grid.parquet")
    found = [tuple(r) for r in settlement.revision_impact(spark, scratch_dir).collect()]
    assert [(*r[:8], float(r[8])) for r in found] == [(DAY, "ALPHA_TPS", first, second.replace("/b/", "/c/"), 1, 1, 1, -4.0, 10.5)]


def test_west_files_in_kwh_are_scaled(spark):
    rows = [(1, "a.csv", 300_000.0), (1, "a.csv", 200_000.0), (2, "b.csv", 300.0)]
    df = spark.createDataFrame([(*r, r[2], None, None) for r in rows], "file_id long, member string, actual_mwh double, schedule_mwh double, sras_mwh double, deviation_mwh double")
    assert sorted(r.actual_mwh for r in ingest.west_in_mwh(df).collect()) == [200.0, 300.0, 300.0]


@pytest.mark.parametrize("job, region", [(ingest.ingest_east, "ERLDC"), (ingest.ingest_west, "WRPC")])
def test_ingests_store_readings_and_unreadable_inputs(spark, data_dir, scratch_dir, job, region):
    tables = f"{data_dir}/sf0.01"
    first = job(spark, tables, scratch_dir).count()
    bad = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    assert job(spark, tables, scratch_dir).count() == first == spark.read.parquet(f"{scratch_dir}/readings").filter(f"region = '{region}'").count() > 0
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == bad


def test_north_sheets_stand_side_by_side(spark, scratch_dir):
    week = "raw/NRLDC/030325-090325(WK-49)"
    blocks = ["Block1", "Block2"]
    banner = ["NORTHERN REGIONAL POWER COMMITTEE"]
    actual = [banner, ["Stn_Name", "Stn_Gen_Date", *blocks], ["Alpha STPP", "03/03/2025", "1", "NA"], ["ALPHA STPP", "04/03/2025", "3", "4"]]
    rate = [banner, ["Area_Code", "Stn_Contract_Date", *blocks], ["Alpha STPP", "03/03/2025", "7", None]]
    hertz = [banner, ["Frequency_Date", *blocks], ["03/03/2025", "NA", "50.1"], ["03/03/2025", "49.9", "50.2"], ["05/03/2025", "50", "50"]]
    rows = sheet_rows(f"{week}/Supporting_files.xls", "NRLDC", datetime(2025, 3, 20), [("Frequency", [banner, ["Frequency_Date", *blocks], ["04/03/2025", "1", "1"]])])
    rows += sheet_rows(f"{week}/Supporting_files_r1.xls", "NRLDC", datetime(2025, 3, 21), [("Contract_Rate", rate), ("Act_Inj_Gen_Stations", actual), ("Frequency", hertz)])
    spark.createDataFrame(rows, GRID).write.parquet(f"{scratch_dir}/sheet_grid.parquet")
    spark.createDataFrame([], "alias string, target string").write.parquet(f"{scratch_dir}/station_aliases.parquet")
    found = ingest.north_master_dataset(spark, scratch_dir, f"{scratch_dir}/master")
    assert sorted((r.date.day, r.block, r.act_inj_gen, r.contract_rate, r.dc, r.frequency_hz, r.sources) for r in found.collect()) == [
        (3, 1, 1.0, 7.0, None, 49.9, 2), (3, 2, None, None, None, 50.1, 0), (4, 1, 3.0, None, None, None, 1), (4, 2, 4.0, None, None, None, 1)]
    assert spark.read.parquet(f"{scratch_dir}/master").count() == 4


def test_contradicting_readings_fail_their_checks(spark):
    rows = [
        ("00:00-00:15", 1, 5.0, 3.0, 2.01, 1, 0),  # off by exactly the tolerance
        ("00:15", 3, 5.0, 3.0, 2.011, 1, 1),
        ("23:45:00", 96, 5.0, None, 2.0, None, 1),
        ("24:00", 96, None, None, None, None, None),
        ("00:00", 97, 1.0, 2.0, 1.0, 0, 0),
        (None, 1, None, None, None, 2, 3),
    ]
    readings = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                     "id int, time string, block int, actual_mwh double, schedule_mwh double, deviation_mwh double, dsm_payable_rs int, dsm_receivable_rs int")
    found = {(r.id, r.check_name): r.fails for r in settlement.check_readings(readings).collect()}
    assert found == {
        (0, "deviation"): False, (0, "charges"): False, (0, "time"): False, (1, "deviation"): True, (1, "charges"): True, (1, "time"): True,
        (2, "time"): False, (4, "deviation"): True, (4, "charges"): False, (5, "charges"): True}


def test_failing_readings_are_set_aside(spark, data_dir, scratch_dir):
    found = settlement.validate_readings(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/failed").collect()
    aside = spark.read.parquet(f"{scratch_dir}/failed").groupBy("region", "station", "check_name").count().collect()
    assert {tuple(r) for r in aside} == {(r.region, r.station, r.check_name, r.failed) for r in found if r.failed}
    assert len({(r.region, r.station, r.check_name) for r in found}) == len(found) > 0
