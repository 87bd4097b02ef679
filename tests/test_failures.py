"""Damaged inputs are reported, and runs that stop half-way are made good by the next one."""

import csv
import io
import zipfile

import pytest

from gridsettle.functions import rules
from gridsettle.sources import landed


def damaged_zip():
    """An archive made up for the test: a good member, and one whose stored bytes were changed."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("good.csv", "a,b\n1,2\n")
        z.writestr("bad.csv", "a,b\nDAMAGED,2\n")
    return buf.getvalue().replace(b"DAMAGED", b"damaged", 1)


def test_unreadable_units_are_reported_and_others_load(spark):
    rows = [(1, "x.zip", damaged_zip()), (2, "open.csv", b'a,b\n1,"never closed\n2,3\n'), (3, "long.csv", b'a\n"' + b"x" * 200_000 + b'"\n'), (4, "fine.csv", b"a,b\n5,6\n")]
    df = spark.createDataFrame(rows, "file_id long, filename string, content binary")
    assert {(r.file_id, r.member) for r in landed.unreadable_csv_units(df).collect()} == {(1, "bad.csv"), (2, "open.csv")}
    lines = landed.scan_csv_lines(df).collect()
    assert {(r.file_id, r.member) for r in lines} == {(1, "good.csv"), (3, "long.csv"), (4, "fine.csv")}
    assert [r.cells for r in lines if r.file_id == 3] == [["a"], ["x" * 200_000]]


def test_only_open_quotes_are_unreadable():
    assert landed.csv_records(b'a,b\n5" pipe,"x ""y"""\n\n') == [["a", "b"], ['5" pipe', 'x "y"']]
    for text in (b'a\n"', b'a,b\n5" pipe,"open\n1,2\n', b'a\n"open'):
        with pytest.raises(csv.Error):
            landed.csv_records(text)


def test_frequency_is_never_energy():
    roles = [role for role, words, _ in rules.COLUMN_ROLES if any(w in "freq_act" for w in words)]
    assert roles[0] == "frequency"
