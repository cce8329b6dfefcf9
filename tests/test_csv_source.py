"""Raw CSV scan: header binding by name, odd headers, file selection and failures.

All file contents below are made up for the test."""

from __future__ import annotations

import contextlib
import datetime
import io
import os
import tempfile

import pytest

from callsift.schemas import RAW_HEADERS
from callsift.sources.csv_files import NoInputFiles, scan_raw_files

DAY = "2024-03-01"
ROW = {
    "Phone Number": " 0012345 ", "Account Length": "10", "VMail Message": "0", "Day Mins": "100.5",
    "Day Calls": "101", "Day Charge": "80.02", "Eve Mins": "10", "Eve Calls": "3", "Eve Charge": "27.1",
    "Night Mins": "1", "Night Calls": "2", "Night Charge": "10.1", "Intl Mins": "4.9", "Intl Calls": "11",
    "Intl Charge": "2.79", "CustServ Calls": "6", "isFraud": "TRUE",
}


def _write(folder: str, name: str, header: list[str], rows: list[dict], bom=False, crlf=False, header_only=False):
    end = "\r\n" if crlf else "\n"
    lines = [("\ufeff" if bom else "") + ",".join(header)]
    if not header_only:
        lines += [",".join(r.get(h.strip(), "") for h in header) for r in rows]
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)
    return ",".join(header) if not bom else "\ufeff" + ",".join(header)


@pytest.fixture(scope="module")
def landing():
    root = tempfile.mkdtemp(prefix="run-landing-")
    folder = os.path.join(root, "landing", DAY)
    os.makedirs(folder)
    swapped = list(RAW_HEADERS)
    swapped[0], swapped[15] = swapped[15], swapped[0]
    headers = {
        "plain.csv": _write(folder, "plain.csv", RAW_HEADERS, [ROW, ROW]),
        "bom crlf é.csv": _write(folder, "bom crlf é.csv", RAW_HEADERS, [ROW], bom=True, crlf=True),
        "swapped.csv": _write(folder, "swapped.csv", swapped, [ROW]),
        "extra.csv": _write(folder, "extra.csv", RAW_HEADERS + ["Area Code"], [dict(ROW, **{"Area Code": "415"})]),
        "nolabel.csv": _write(folder, "nolabel.csv", RAW_HEADERS[:-1], [ROW]),
        "empty.csv": _write(folder, "empty.csv", RAW_HEADERS, [], header_only=True),
    }
    _write(folder, "upper.CSV", RAW_HEADERS, [ROW])
    _write(folder, "notes.txt", RAW_HEADERS, [ROW])
    return os.path.join(root, "landing"), headers


def _catalog(spark, headers):
    return spark.createDataFrame([(f"landing/{DAY}/{n}", h) for n, h in headers.items()], "source_path string, header_line string")


@pytest.mark.parametrize("use_catalog", [True, False])
def test_binds_by_header_name(spark, landing, use_catalog):
    root, headers = landing
    batch = scan_raw_files(spark, root, [DAY], headers=_catalog(spark, headers) if use_catalog else None)
    rows = batch.rows.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_path"].split("/")[-1], []).append(r)
    assert sorted(by_file) == ["bom crlf é.csv", "extra.csv", "nolabel.csv", "plain.csv", "swapped.csv"]
    assert len(by_file["plain.csv"]) == 2
    for name, got in by_file.items():
        r = got[0]
        assert r["batch_date"] == datetime.date(2024, 3, 1)
        assert r["phone_number"] == " 0012345 "
        assert (r["day_calls"], r["custserv_calls"], r["intl_mins"]) == (101, 6, 4.9)
        assert r["is_fraud"] is (None if name == "nolabel.csv" else True)
    listed = sorted(r["source_path"].split("/")[-1] for r in batch.files.collect())
    assert listed == ["bom crlf é.csv", "empty.csv", "extra.csv", "nolabel.csv", "plain.csv", "swapped.csv"]


def test_no_files_fails(spark, landing):
    root, _ = landing
    with pytest.raises(NoInputFiles):
        scan_raw_files(spark, root, ["2024-03-02"])


def test_text_in_numeric_column_fails(spark):
    root = tempfile.mkdtemp(prefix="run-landing-")
    folder = os.path.join(root, "landing", DAY)
    os.makedirs(folder)
    _write(folder, "bad.csv", RAW_HEADERS, [dict(ROW, **{"Day Calls": "many"})])
    batch = scan_raw_files(spark, os.path.join(root, "landing"), [DAY])
    with pytest.raises(Exception, match="text in numeric column day_calls"):
        batch.rows.collect()


def test_any_width_and_names_with_brackets(spark, tmp_path):
    """A made-up file of 40 columns whose name holds pattern characters."""
    from callsift.schemas import RAW_HEADERS
    from callsift.sources.csv_files import scan_raw_files

    extra = [f"Extra {i}" for i in range(40 - len(RAW_HEADERS))]
    row = ["555-1", "10", "0", "100.5", "101", "80.02", "10", "3", "27.1", "1", "2", "10.1", "4.9", "11", "2.79", "6", "true"]
    header = ",".join([*extra, *RAW_HEADERS])
    folder = tmp_path / "landing" / "2024-03-01"
    folder.mkdir(parents=True)
    lines = [header, *[",".join(["x"] * len(extra) + row)] * 3]
    (folder / "wide [1] {a}.csv").write_text("\n".join(lines) + "\n")
    known = spark.createDataFrame([("landing/2024-03-01/wide [1] {a}.csv", header)], "source_path string, header_line string")
    for headers in (None, known):
        rows = scan_raw_files(spark, str(tmp_path / "landing"), ["2024-03-01"], headers=headers).rows
        assert rows.count() == 3
        assert {(r.phone_number, r.account_length) for r in rows.collect()} == {("555-1", 10)}


def test_common_layouts_are_read_with_types(spark, tmp_path):
    """Files of one layout are read with declared types; made-up lines that do not fit them lose nothing."""
    line = "555-{},10,0,100.5,{},80.02,10,3,27.1,1,2,10.1,4.9,11,2.79,6,true"
    short, long = line.format(3, 103).removesuffix(",6,true"), line.format(4, 104) + ",more"
    header = ",".join(RAW_HEADERS)
    (tmp_path / "landing" / DAY).mkdir(parents=True)
    (tmp_path / "landing" / DAY / "a.csv").write_text("\n".join([header, line.format(1, 101), line.format(2, " 102 "), short, long]) + "\n")
    known = _catalog(spark, {"a.csv": header})
    rows, plain = (scan_raw_files(spark, str(tmp_path / "landing"), [DAY], headers=h).rows for h in (known, None))
    assert sorted(rows.collect()) == sorted(plain.collect())
    got = {r["phone_number"]: (r["day_calls"], r["custserv_calls"], r["is_fraud"]) for r in rows.collect()}
    assert got == {"555-1": (101, 6, True), "555-2": (102, 6, True), "555-3": (103, None, None), "555-4": (104, 6, True)}
    assert rows.count() == rows.select("phone_number").distinct().count() == 4
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    assert "_c1:int" in plan.getvalue() and "_c3:double" in plan.getvalue()
