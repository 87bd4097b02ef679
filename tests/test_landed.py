"""Landed ZIP and CSV decoding and the west ingest, on archives built in the test."""

import io
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from gridsettle.plans.ingest import west_lines, west_readings
from gridsettle.sources import landed as L

SCHEMA = "file_id long, path string, region string, filename string, size long, modified timestamp, content binary"

HEADER = 'Date,Time,Block,"Actual\n(MWH)",Freq (Hz),Freq(Hz),Deviation (MWH),Deviation (MWH).1\n'


def zip_of(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def landed(spark, objects):
    rows = [(i, p, "WRPC", p.rsplit("/", 1)[-1], len(c), m, bytearray(c)) for i, (p, m, c) in enumerate(objects)]
    return spark.createDataFrame(rows, SCHEMA)


def station_csv(day, value, sep=","):
    body = HEADER.replace(",", sep) + f"{day}{sep}00:00-00:15{sep}1{sep}{value}{sep}50.01{sep}49.0{sep}-1.5{sep}-1.5\n"
    return body + HEADER.replace(",", sep) + f"NA{sep}{sep}{sep}{sep}{sep}{sep}{sep}\n\n"


def test_members_and_quarantine(spark):
    # Made-up archives: one good, one truncated, one with a directory entry.
    good = zip_of([("A_DSM-2025_Data.csv", station_csv("03-03-2025", "1.5")), ("readme.txt", "x"), ("dir/", "")])
    objs = [("raw/WRPC/2025/03/u0/good.zip", datetime(2025, 3, 10), good),
            ("raw/WRPC/2025/03/u0/bad.zip", datetime(2025, 3, 10), good[:40])]
    lf = landed(spark, objs)
    members = L.explode_archives_with_errors(lf).collect()
    ok = [m for m in members if m.member_idx >= 0]
    bad = [m for m in members if m.member_idx < 0]
    assert sorted(m.member_name for m in ok) == ["A_DSM-2025_Data.csv", "readme.txt"]
    assert len(bad) == 1 and bad[0].file_id == 1


def test_csv_dialects(spark):
    latin = station_csv("03-03-2025", "2.5", sep=";").replace("A", "Å").encode("latin-1")
    objs = [("raw/WRPC/2025/03/u0/B_DSM-2025_Data.csv", datetime(2025, 3, 10), latin)]
    lines = L.scan_csv_lines(landed(spark, objs)).orderBy("row_idx").collect()
    assert len(lines) == 4
    assert lines[0].cells[3] == "Åctual\n(MWH)"
    assert lines[1].cells[3] == "2.5"


def test_west_keeps_latest_object_per_week(spark):
    old = zip_of([("A_DSM-2025_Data.csv", station_csv("03-03-2025", "1.0"))])
    new = zip_of([("A_DSM-2025_Data.csv", station_csv("04-03-2025", "2.0"))])
    other = station_csv("10-03-2025", "3.0").encode()
    objs = [("raw/WRPC/2025/03/u0/wk_03.03.2025.zip", datetime(2025, 3, 10), old),
            ("raw/WRPC/2025/03/u1/wk_03.03.2025.zip", datetime(2025, 3, 12), new),
            ("raw/WRPC/2025/03/u1/B_DSM-2025_Data.csv", datetime(2025, 3, 12), other)]
    r = west_readings(landed(spark, objs)).orderBy("file_id").collect()
    assert [(x.file_id, x.station, str(x.date), x.actual_mwh) for x in r] == [
        (1, "A", "2025-03-04", 2.0), (2, "B", "2025-03-10", 3.0)]
    # the first of the two frequency spellings wins
    assert r[0].freq_hz == 50.01 and r[0].deviation_mwh == -1.5


def test_lines_of_large_objects_are_dealt_to_more_tasks(spark):
    # An archive made up for the test; only its stated size is large.
    objs = spark.createDataFrame([(1, "a.csv", 40 << 20, bytearray(b"h\n1\n2\n")), (2, "b.csv", None, bytearray(b"h\n3\n"))],
                                 "file_id long, filename string, size long, content binary")
    lines = L.spread_units(L.scan_csv_lines(objs), objs)
    assert lines.rdd.getNumPartitions() == 20
    assert sorted((r.file_id, r.row_idx, r.cells[0]) for r in lines.collect()) == [(1, 0, "h"), (1, 1, "1"), (1, 2, "2"), (2, 0, "h"), (2, 1, "3")]


def test_west_lines_are_dealt_by_the_size_of_their_objects(spark):
    # An archive made up for the test; only its stated size is large.
    objs = landed(spark, [("raw/WRPC/2025/03/u0/A_DSM-2025_Data.csv", datetime(2025, 3, 10), station_csv("03-03-2025", "1.5").encode())])
    lines = west_lines(objs.withColumn("size", F.lit(40 << 20)))
    assert lines.rdd.getNumPartitions() == 20
    assert lines.count() == 4
