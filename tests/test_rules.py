"""Each group of naming rules on names made up for the test."""

from pyspark.sql import functions as F

from gridsettle.operators import columns as C
from gridsettle.operators import stations as S
from gridsettle.plans.ingest import member_revision
from gridsettle.plans.sheets import sheet_type


def applied(spark, function, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    return [r[0] for r in df.orderBy("i").select(function(F.col("name"))).collect()]


def test_south_station_rules(spark):
    names = {
        "KSEB_week.csv": (1, "KSEB"),
        "commercial_dev2022_koraput.csv": (2, "KORAPUT"),
        "commercial_actual_freq.csv": (3, "FREQUENCY_DATA"),
        "a/commercial_actual_adani7_x.csv": (4, "ADANI"),
        "commercial_actual_sove.csv": (4, "ACTUAL_SOVE"),
        "dsm.csv": (5, "DSM_MULTI_ENTITY"),
        "loss_kerala.csv": (6, "STATE_KL"),
        "x_talcher_2.csv": (7, "TALCHER"),
        "commercial_surya_1.csv": (8, "COMMERCIAL_SURYA"),
        "readings.csv": None,
    }
    assert applied(spark, S.south_station_rule, names) == list(names.values())


def test_column_classes(spark):
    headers = {
        "record_id": ("date_time", "Date_Time"), "freq_act": ("frequency", "Freq_Hz"), "kudgi_act": ("actual", "actual"),
        "Schedule (MWH)": ("schedule", "schedule"), "DSM Payable (Rs.)": ("dsm_charges", "DSM PAYABLE"), "tras_up_MWH": ("tras", "TRAS_UP"),
        "Meter no": ("meter", "Meter_Data"), "PPA": ("ppa", "PPA_Data"), "URS": ("urs", "URS_Data"), "Block": ("time_slot", "Time_Slot"), "x": (None, None),
    }
    found = applied(spark, lambda h: F.struct(C.column_class(h), C.class_name(h, C.column_class(h))), headers)
    assert [tuple(r) for r in found] == list(headers.values())


def test_standard_names(spark):
    west = {"Actual (MWH)": "actual", "SRAS (MWH)": "sras", "Freq (Hz)": "frequency", "Entity": "station_name", "Deviation Rate (p/kWh)": None}
    assert applied(spark, C.west_standard_name, west) == list(west.values())
    north = {
        "Freq (Hz)": "frequency", "UI (MWH)": "deviation", "Normal\nRate": "Normal DSM Rate (p/KWH)", "HPDAM Ref Rate": "Reference DSM Rate (p/KWH)",
        "Wt. Avg Hybrid Rate": "Wt.Avg. DSM Rate (Hybrid Gen) Applicable (p/KWH)", "Constituents": "Entity", "Contract Rate": None,
    }
    assert applied(spark, C.north_standard_name, north) == list(north.values())


def test_sheet_types(spark):
    sheets = [("DC_Stations", []), ("State_Stations", ["Stn_Name"]), ("Normal_Rate", []), ("Solar", []), ("x", ["Stn_Name", "Stn_DC_Date"]), ("y", ["a", None])]
    df = spark.createDataFrame([(i, *s) for i, s in enumerate(sheets)], "i int, sheet string, header array<string>")
    found = [tuple(r[0]) for r in df.orderBy("i").select(sheet_type(F.col("sheet"), F.col("header"))).collect()]
    assert found == [("DC_Stations", "name"), ("Other_Station", "columns"), ("Rate_Data", "name"), ("Solar_Availability", "name"), ("DC_Stations", "columns"), (None, "none")]


def test_revision_of_a_member(spark):
    names = {"AMBARI_DSMR1_30092024.csv": 1, "x_rev2.csv": 2, "STR10_DSM.csv": 0, "revised.csv": 1, "dsm.csv": 0}
    assert applied(spark, member_revision, names) == list(names.values())
