"""Table recovery from sheet grids, checked against plain-Python statements of the rules."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from gridsettle.functions import text
from gridsettle.operators import readings as R
from gridsettle.operators import tables as T
from gridsettle.plans import ingest

SCHEMA = "grid_row_id long, workbook_path string, sheet_idx int, row_idx int, cells array<string>"


def grid(spark, rows):
    return spark.createDataFrame([Row(*r) for r in rows], SCHEMA)


def sample(spark):
    # A small invented sheet: banners, a blank row, a header, data, a repeated header and odd rows.
    rows = [
        (0, "w.xlsx", 0, 0, ["NORTHERN REGIONAL POWER COMMITTEE", None]),
        (1, "w.xlsx", 0, 1, ["Station : ALPHA STPP   (Regional Entity)"]),
        (2, "w.xlsx", 0, 2, [None, "  "]),
        (3, "w.xlsx", 0, 3, ["Date", "Time", "Block", "Actual (MWH)", None]),
        (4, "w.xlsx", 0, 4, ["01-08-2024", "00:00-00:15", "1", "12.5", None]),
        (5, "w.xlsx", 0, 5, ["Date", "Time", "Block", "Actual (MWH)", None]),
        (6, "w.xlsx", 0, 6, []),
        (7, "w.xlsx", 0, 7, None),
        (8, "w.xlsx", 1, 0, ["only text"]),
        (9, "w.xlsx", 1, 1, ["1", "2"]),
    ]
    return grid(spark, rows)


def test_drop_blank_removes_empty_rows_and_columns(spark):
    out = {r.grid_row_id: r.cells for r in T.drop_blank(sample(spark)).collect()}
    assert set(out) == {0, 1, 3, 4, 5, 8, 9}
    # position 4 is empty in every remaining row of sheet 0, position 1 holds text in row 3
    assert out[3] == ["Date", "Time", "Block", "Actual (MWH)"]
    assert out[0] == ["NORTHERN REGIONAL POWER COMMITTEE", None]


def test_find_anchor_header_takes_first_anchor_row(spark):
    out = {(r.workbook_path, r.sheet_idx): r.header_row_idx for r in T.find_anchor_header(sample(spark)).collect()}
    assert out == {("w.xlsx", 0): 3, ("w.xlsx", 1): None}


def test_promote_header_keeps_rows_below_header(spark):
    g = sample(spark)
    recs = T.promote_header(g, T.find_anchor_header(g)).collect()
    assert sorted(r.row_idx for r in recs) == [4, 5, 6, 7]
    assert all(r.names == ["Date", "Time", "Block", "Actual (MWH)", None] for r in recs)


def brute_score(cells):
    kws = ["stn_name", "station_name", "entity_name", "date", "time", "block", "freq", "frequency", "actual",
           "schedule", "deviation", "rate", "dc", "gen", "inj", "sras", "ui", "hpdam", "constituent"]
    vals = [c.strip().lower() for c in (cells or []) if c is not None]
    hits = sum(1 for v in vals for k in kws if k in v)
    score = hits + sum(1 for v in vals if any(k in v for k in kws)) if hits > 2 else hits
    import re
    if sum(1 for v in vals if re.fullmatch(r"[0-9]+\.?[0-9]*", v)) > len(vals) * 0.5:
        score = max(score - 2, 0)
    return score


def test_score_header_rows_matches_brute_force(spark):
    g = sample(spark)
    got = {(r.workbook_path, r.sheet_idx): (r.header_row_idx, r.score) for r in T.score_header_rows(g).collect()}
    rows = g.collect()
    for key in got:
        sheet_rows = sorted([r for r in rows if (r.workbook_path, r.sheet_idx) == key], key=lambda r: r.row_idx)[:10]
        best = max(sheet_rows, key=lambda r: (brute_score(r.cells), -r.row_idx))
        assert got[key] == (best.row_idx, brute_score(best.cells))


def test_station_from_banner(spark):
    out = {r.sheet_idx: r.station for r in T.station_from_banner(sample(spark)).collect()}
    assert out == {0: "ALPHA STPP", 1: None}


def test_drop_banner_rows_learns_patterns(spark):
    kept = {r.grid_row_id for r in T.drop_banner_rows(sample(spark)).collect()}
    assert 0 not in kept and 3 in kept and 8 in kept


def test_sheets_are_dealt_to_as_many_tasks_as_their_rows_ask_for(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 10)
    rows = spark.range(400).selectExpr("concat('book', id % 40) as workbook_path", "0 as sheet_idx", "cast(id as int) as row_idx")
    assert ingest.spread_sheets(rows, rows).rdd.getNumPartitions() == 40


def test_other_headers_are_worked_out_once_for_a_header(spark):
    # Invented headers: a repeated one, a blank one, and one with its own number sign.
    df = grid(spark, [(0, "w", 0, 0, ["Date", " Loss ", "Loss", None, "#x", "Net  MWh"]), (1, "w", 0, 1, None)])
    found = df.orderBy("grid_row_id").select(R.other_headers(F.col("cells"), F.array(F.lit(0))).alias("o"))
    assert [r.o and [tuple(h) for h in r.o] for r in found.collect()] == [[("Loss", 1), ("Loss#3", 2), ("Net MWh", 5)], None]
    # Named again inside a lambda, the tidied headers would be made anew for every one of them.
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace") == 2


def test_numbers_with_white_space_around(spark):
    cells = ["12.5", " \t12.5\r\n", "-.5 ", "1 2", "", "  ", "NaN", "1e3", "7.0\n", "+7", "1d", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").orderBy("i")
    rows = df.select(text.parse_number("c"), text.parse_decimal("c").cast("string"), text.parse_int("c")).collect()
    assert [r[0] for r in rows] == [12.5, 12.5, -0.5, None, None, None, None, 1000.0, 7.0, 7.0, None, None]
    assert [r[1] for r in rows] == ["12.50", "12.50", "-0.50", None, None, None, None, "1000.00", "7.00", "7.00", None, None]
    assert [r[2] for r in rows] == [None] * 8 + [7, 7, None, None]
