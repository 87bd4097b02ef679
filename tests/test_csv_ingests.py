"""South and northeast CSV ingests on archives built in the test.

Station names, values and file names below are made up for the test.  The
expected readings are worked out by hand from the rules: entity rows split,
header echoes and pool totals dropped, kWh headers and high medians scaled,
junk members skipped, and the latest file (then the earliest line) winning
each settlement slot, while rows without a slot key are all kept.
"""

import io
import zipfile
from datetime import date, datetime

from gridsettle.plans.ingest import northeast_readings, south_readings

SCHEMA = "file_id long, path string, region string, filename string, size long, modified timestamp, content binary"


def zip_of(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def landed(spark, objects):
    rows = [(i, p, None, p.rsplit("/", 1)[-1], len(c), m, bytearray(c)) for i, (p, m, c) in enumerate(objects)]
    return spark.createDataFrame(rows, SCHEMA)


def slots_of(tuples):
    return sorted(tuples, key=lambda t: tuple("" if v is None else str(v) for v in t))


def slots(rows):
    return slots_of((r.station, r.date, r.time, r.block, r.actual_mwh, r.schedule_mwh) for r in rows)


DSM_HEADER = "Entity,Date,Time,Block,Actual (MWH),Schedule (MWH),Deviation (MWH)\n"


def test_south_splits_entities_scales_and_keeps_latest_slot(spark):
    first_dsm = DSM_HEADER + (
        "Station A</center>,03-03-2025,00:00,1,1.0,2.0,-1.0\n"
        + DSM_HEADER
        + "Total amount to the pool,03-03-2025,00:00,1,99,99,0\n"
        "Station   B,03-03-2025,00:00,1,5,5,0\n"
    )
    commercial = (
        "Date,Time,Block,Actual (KWH),Schedule (MWH)\n"
        "03-03-2025,00:00,1,1500,200\n"
        "03-03-2025,00:15,2,2500,300\n"
        ",00:30,3,3500,400\n"
        "03-03-2025,00:45\n"
        "\n"
    )
    junk = DSM_HEADER + "Station C,03-03-2025,00:00,1,4,4,0\n"
    second_dsm = DSM_HEADER + (
        "Station A,03-03-2025,00:00,1,9.0,2.0,7.0\n"
        "Station A,03-03-2025,00:00,1,7.0,2.0,5.0\n"
    )
    objs = [
        ("raw/SRPC/2025/03/u0/a.zip", datetime(2025, 3, 10),
         zip_of([("dsm.csv", first_dsm), ("commercial_actual_KUDGI.csv", commercial), ("backup_dsm_X.csv", junk)])),
        ("raw/SRPC/2025/03/u1/b.zip", datetime(2025, 3, 11), zip_of([("dsm.csv", second_dsm)])),
    ]
    rows = south_readings(landed(spark, objs)).collect()
    d = date(2025, 3, 3)
    assert slots(rows) == slots_of([
        ("KUDGI", None, "00:30", 3, 3.5, 0.4),
        ("KUDGI", d, "00:00", 1, 1.5, 0.2),
        ("KUDGI", d, "00:15", 2, 2.5, 0.3),
        ("KUDGI", d, "00:45", None, None, None),
        ("STATION_A", d, "00:00", 1, 9.0, 2.0),
        ("STATION_B", d, "00:00", 1, 5.0, 5.0),
    ])
    by_station = {r.station: r for r in rows if r.block == 1}
    assert by_station["STATION_A"].file_id == 1 and by_station["STATION_A"].line_no == 1
    assert by_station["STATION_A"].data_type == "DSM"
    assert by_station["KUDGI"].data_type == "COMMERCIAL" and by_station["KUDGI"].scaled
    assert not by_station["STATION_B"].scaled


def test_south_without_dedup_keeps_every_line(spark):
    body = DSM_HEADER + "Station A,03-03-2025,00:00,1,1,1,0\nStation A,03-03-2025,00:00,1,2,2,0\n"
    objs = [("raw/SRPC/2025/03/u0/a.zip", datetime(2025, 3, 10), zip_of([("dsm.csv", body)]))]
    assert south_readings(landed(spark, objs), dedup=False).count() == 2
    assert south_readings(landed(spark, objs)).collect()[0].actual_mwh == 1.0


NE_HEADER = "Date,Time,Block,Entity,Actual (KWH),Schedule (MWH)\n"


def test_northeast_modal_station_units_and_latest_file(spark):
    first = NE_HEADER + (
        "03-03-2025,00:00,1,AGTPP,1000,500\n"
        "03-03-2025,00:15,2,Other,2000,500\n"
        "03-03-2025,00:30,3,AGTPP,3000,500\n"
    )
    no_entity = "Date,Time,Block,Actual (MWH)\n03-03-2025,00:00,1,4.0\n"
    frequency = "Date,Time,Block,Frequency\n03-03-2025,00:00,1,50.0\n"
    later = NE_HEADER + "03-03-2025,00:00,1,AGTPP,6000,600\n"
    objs = [
        ("raw/NERPC/2025/03/u0/w.zip", datetime(2025, 3, 10),
         zip_of([("AGTPP_DSM.csv", first), ("LOKTAK_DSM.csv", no_entity), ("FREQUENCY_data.csv", frequency)])),
        ("raw/NERPC/2025/03/u1/w.zip", datetime(2025, 3, 12), zip_of([("AGTPP_DSM.csv", later)])),
    ]
    rows = northeast_readings(landed(spark, objs)).collect()
    d = date(2025, 3, 3)
    assert slots(rows) == slots_of([
        ("NERPC_AGTPP", d, "00:00", 1, 6.0, 600.0),
        ("NERPC_AGTPP", d, "00:15", 2, 2.0, 500.0),
        ("NERPC_AGTPP", d, "00:30", 3, 3.0, 500.0),
        ("NERPC_LOKTAK", d, "00:00", 1, 4.0, None),
    ])
    assert {r.data_type for r in rows} == {"DSM"}
