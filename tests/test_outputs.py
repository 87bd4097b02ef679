"""What jobs store and report, on inputs made up for the test."""

import threading
from datetime import date, datetime
from decimal import Decimal

import pytest
from gridsettle.plans import discovery, ingest, reports
from gridsettle.sources.station_csv import read_stations
from tests.test_csv_ingests import landed, zip_of
from tests.test_settlement import GRID, sheet_rows

LEDGER = "entry_id long, region string, file_key string, filename string, url string, size long, last_modified timestamp, processed_at timestamp"
WEST = b"Date,Time,Block,Actual (MWH),Plant Remark\n03-03-2025,00:00,1,5.5,tripped\n03-03-2025,00:15,2,6.5,\n"
SOUTH = "Entity,Date,Time,Block,Actual (MWH),Grade,Grade\nAlpha,03-03-2025,00:00,1,1.5,A,B\n"
NORTHEAST = "Date,Time,Block,Entity,Actual (MWH),Shift\n03-03-2025,00:00,1,Gamma,2.5,night\n"


def objects(spark):
    at = datetime(2025, 3, 10)
    return landed(spark, [
        ("raw/WRPC/2025/03/a/ALPHA_DSM_10.03.2025.csv", at, WEST.replace(b"03-03", b"10-03")),
        ("raw/WRPC/2025/03/a/week_9_2025.zip", at, zip_of([("BETA_DSM.csv", WEST)])),
        ("raw/SRPC/2025/03/a/030325.zip", at, zip_of([("dsm.csv", SOUTH)])),
        ("raw/NERPC/2025/03/a/w.zip", at, zip_of([("GAMMA_DSM.csv", NORTHEAST)])),
        ("raw/WRPC/2025/03/a/broken.zip", at, b"PK no archive"), ("raw/WRPC/2025/03/a/notes.txt", at, b"x"), ("short.csv", at, b"a\n"),
    ])


@pytest.fixture
def tables(spark, scratch_dir):
    objects(spark).write.parquet(f"{scratch_dir}/landed_files.parquet")
    cells = [["Date", "Time", "Block", "Freq (Hz)", "Actual (MWH)"], ["03-03-2025", "", "1", "50", "5"]]
    north = [["Stn_Name", "Stn_Gen_Date", "Block1"], ["Delta STPP", "03/03/2025", "1"]]
    rows = sheet_rows("raw/ERLDC/a/dsm_blockwise_data_2025-03-03.xlsx", "ERLDC", datetime(2025, 3, 10), [("Epsilon TPS", cells)])
    rows += sheet_rows("raw/NRLDC/030325-090325(WK-49)/Supporting_files.xls", "NRLDC", datetime(2025, 3, 10), [("Act_Inj_Gen_Stations", north)])
    spark.createDataFrame(rows, GRID).write.parquet(f"{scratch_dir}/sheet_grid.parquet")
    spark.createDataFrame([], "alias string, target string").write.parquet(f"{scratch_dir}/station_aliases.parquet")
    done = [(7, "WRPC", "raw/WRPC/2025/03/a/ALPHA_DSM_10.03.2025.csv", "x", None, 1, None, None)]
    spark.createDataFrame(done, LEDGER).write.parquet(f"{scratch_dir}/file_ledger.parquet")
    return scratch_dir


def test_unknown_columns_stay_with_the_readings(spark):
    """Every cell under a header outside the dictionary is found again, repeated headers included."""
    files = objects(spark)
    found = {name: {tuple(sorted((r.extras or {}).items())) for r in df.collect()} for name, df in [
        ("west", ingest.west_readings(files)), ("south", ingest.south_readings(files)), ("northeast", ingest.northeast_readings(files))]}
    assert found == {"west": {(("Plant Remark", "tripped"),), ()}, "south": {(("Entity", "Alpha"), ("Grade", "A"), ("Grade#7", "B"))},
                     "northeast": {(("Entity", "Gamma"), ("Shift", "night"))}}


def test_second_run_on_a_path_gives_its_own_readings(spark, tables):
    path = f"{tables}/out"
    assert {r.station for r in ingest.ingest_west(spark, tables, path).collect()} == {"ALPHA", "BETA"}
    stored = spark.read.parquet(f"{path}/readings").filter("extras is not null").collect()
    assert {(r.source_file.rsplit("/", 1)[1], r.extras["Plant Remark"]) for r in stored} == {("ALPHA_DSM_10.03.2025.csv", "tripped"), ("week_9_2025.zip", "tripped")}
    spark.read.parquet(f"{tables}/landed_files.parquet").filter("filename not like 'ALPHA%'").write.parquet(f"{tables}/later/landed_files.parquet")
    assert [(r.station, r.block, r.actual_mwh) for r in ingest.ingest_west(spark, f"{tables}/later", path).orderBy("block").collect()] == [("BETA", 1, 5.5), ("BETA", 2, 6.5)]
    assert [(r.kind, r.unit.rsplit("/", 1)[1]) for r in spark.read.parquet(f"{path}/quarantine").collect()] == [("file", "broken.zip")]


def test_two_runs_leave_one_ledger_row_per_object(spark, tables):
    path = f"{tables}/ledger"
    first = {r.path for r in discovery.skip_processed(spark, tables, path).collect()}
    assert len(first) == 6 and not any("ALPHA" in p for p in first)
    assert discovery.skip_processed(spark, tables, path).count() == 0
    ledger = spark.read.parquet(path).collect()
    assert {r.file_key for r in ledger} == first and len(ledger) == 6 and len({r.entry_id for r in ledger}) == 6 and min(r.entry_id for r in ledger) > 7


def test_each_unit_has_one_outcome(spark, tables):
    report = {r["category"]: r["count"] for r in reports.run_report(spark, tables).collect()}
    assert report == {"succeeded": 5, "failed": 2, "skipped": 2, "weekly": 4, "updated": 0, "stations": 5}


def test_station_csv_records(spark):
    text = ('Date,Time,Block,Actual (MWH),"Normal DSM Rate \nApplicable (p/KWH)",DSM Payable (Rs.),DSM Payable (Rs.),Note\r\n'
            '03-03-2025,00:00,1,5.5,"250.5",12.30,9,"said ""no"", twice"\r\n\r\n'
            ' , ,,,,,,\n04-03-2025,x,1.5,,,,,\n05-03-2025,x,2\nDate,Time,Block,,,,,\n06-03-2025,é,3,-1,,,,')
    files = landed(spark, [("a/b.CSV", datetime(2025, 3, 10), text.encode("latin-1")), ("c.csv", datetime(2025, 3, 10), b""), ("d.zip", datetime(2025, 3, 10), b"x")])
    rows = read_stations(files).collect()
    good = [(r.date, r.time, r.block, r.actual_mwh, r.normal_rate_p_per_kwh, r.dsm_payable_rs, r.freq_hz) for r in rows if r.corrupt_record is None]
    assert good == [(date(2025, 3, 3), "00:00", 1, 5.5, 250.5, Decimal("12.30"), None), (None,) * 7, (date(2025, 3, 6), "é", 3, -1.0, None, None, None)]
    assert [r.corrupt_record for r in rows if r.corrupt_record] == ["04-03-2025,x,1.5,,,,,", "05-03-2025,x,2", "Date,Time,Block,,,,,"]
    assert all(r.path == "a/b.CSV" and (r.corrupt_record is None or r.date is None) for r in rows)
