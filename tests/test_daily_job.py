"""The daily ingest job on a made-up landing folder: outputs, reruns, resume and corrections."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from callsift.plans import daily
from callsift.schemas import PROCESSED_COLUMNS, RAW_HEADERS
from callsift.sinks import csv_files as sinks

ROW = ["555-1", "10", "0", "100.5", "101", "80.02", "10", "3", "27.1", "1", "2", "10.1", "4.9", "11", "2.79", "6", "true"]


def _line(phone, calls="101"):
    r = list(ROW)
    r[0], r[4] = phone, calls
    return ",".join(r)


def _landing(files: dict[str, list[str]]) -> str:
    root = tempfile.mkdtemp(prefix="run-daily-")
    for rel, lines in files.items():
        path = os.path.join(root, "landing", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join([",".join(RAW_HEADERS), *lines]) + "\n")
    return os.path.join(root, "landing")


FILES = {
    "2024-03-01/b.csv": [_line("555-1"), _line("555-1"), _line("555-1"), _line("555-2")],
    "2024-03-01/a.csv": [_line("555-1")],
    "2024-03-01/h.csv": [],
    "2024-03-02/c.csv": [_line("555-3"), _line("555-3")],
}


def _stored(spark, layout):
    return {(r["processed_file"], r["phone_number"]) for r in daily.read_processed(spark, layout).collect()}


def test_outputs_and_rerun(spark):
    landing = _landing(FILES)
    layout = daily.OutputLayout(root=os.path.join(os.path.dirname(landing), "out"))
    run = daily.process_landing(spark, landing, ["2024-03-01", "2024-03-02"], layout)
    assert run.new_ledger_rows == 4
    want = {
        ("CDR_Processed_1_2024-03-01.csv", "555-1"),
        ("CDR_Processed_2_2024-03-01.csv", "555-1"),
        ("CDR_Processed_2_2024-03-01.csv", "555-2"),
        ("CDR_Processed_1_2024-03-02.csv", "555-3"),
    }
    assert _stored(spark, layout) == want
    audit = {r["CDR_file_name"]: tuple(r[1:4]) for r in daily.read_audit_reports(spark, layout).collect()}
    assert audit == {
        "a_2024-03-01.csv": (1, 0, 1),
        "b_2024-03-01.csv": (4, 1, 3),
        "h_2024-03-01.csv": (0, 0, 0),
        "c_2024-03-02.csv": (2, 1, 1),
    }
    rejected = spark.read.option("header", "true").csv(layout.rejections).collect()
    assert sorted((r["Phone Number"], r["count"]) for r in rejected) == [("555-1", "3"), ("555-3", "2")]
    # A second run replaces outputs and adds nothing to the ledger.
    again = daily.process_landing(spark, landing, ["2024-03-01", "2024-03-02"], layout)
    assert again.new_ledger_rows == 0
    assert daily.read_processed(spark, layout).count() == 4
    assert daily.read_ledger(spark, layout.ingest_ledger).count() == 4


def test_stopped_run_then_rerun(spark):
    landing = _landing(FILES)
    layout = daily.OutputLayout(root=os.path.join(os.path.dirname(landing), "out"))
    daily.process_landing(spark, landing, ["2024-03-01"], layout, steps=("processed",))
    assert not os.path.exists(layout.ingest_ledger)
    daily.process_landing(spark, landing, ["2024-03-01"], layout)
    assert daily.read_processed(spark, layout).count() == 3
    assert daily.read_ledger(spark, layout.ingest_ledger).count() == 3


def test_resume_reads_only_pending(spark):
    landing = _landing(FILES)
    layout = daily.OutputLayout(root=os.path.join(os.path.dirname(landing), "out"))
    daily.process_landing(spark, landing, ["2024-03-01"], layout)
    with open(os.path.join(landing, "2024-03-01", "d.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(RAW_HEADERS), _line("555-9")]) + "\n")
    run = daily.process_pending(spark, landing, ["2024-03-01"], layout)
    assert run.new_ledger_rows == 1
    names = {p for p, _ in _stored(spark, layout)}
    assert "CDR_Processed_3_2024-03-01.csv" in names and len(names) == 3


def test_corrected_file_replaces_only_its_rows(spark):
    landing = _landing(FILES)
    layout = daily.OutputLayout(root=os.path.join(os.path.dirname(landing), "out"))
    daily.process_landing(spark, landing, ["2024-03-01"], layout)
    with open(os.path.join(landing, "2024-03-01", "b.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(RAW_HEADERS), _line("555-7")]) + "\n")
    files = spark.createDataFrame([("landing/2024-03-01/b.csv", "2024-03-01")], "source_path string, batch_date string")
    daily.reprocess_files(spark, landing, files.selectExpr("source_path", "date(batch_date) AS batch_date"), layout)
    assert _stored(spark, layout) == {
        ("CDR_Processed_1_2024-03-01.csv", "555-1"),
        ("CDR_Processed_2_2024-03-01.csv", "555-7"),
    }
    ledger = {r["file_name"]: r["records_count"] for r in daily.read_ledger(spark, layout.ingest_ledger).collect()}
    assert ledger["b_2024-03-01.csv"] == 4


def test_rerun_drops_outputs_of_files_gone_from_the_date(spark):
    landing = _landing(FILES)
    layout = daily.OutputLayout(root=os.path.join(os.path.dirname(landing), "out"))
    daily.process_landing(spark, landing, ["2024-03-01"], layout)
    os.remove(os.path.join(landing, "2024-03-01", "b.csv"))
    daily.process_landing(spark, landing, ["2024-03-01"], layout)
    assert _stored(spark, layout) == {("CDR_Processed_1_2024-03-01.csv", "555-1")}


def test_replacing_many_dates_reads_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    days = [date(2024, 3, day) for day in (1, 2, 3)]
    names = [c for c in PROCESSED_COLUMNS if c != "batch_date"]
    schema = ", ".join(f"{c} string" for c in names) + ", batch_date date, processed_file string"
    rows = spark.sparkContext.parallelize([(*names, day, f"P_1_{day}.csv") for day in days], 1).map(counted)
    root = tempfile.mkdtemp(prefix="run-dates-")
    sinks.write_processed(spark.createDataFrame(rows, schema), root, [day.isoformat() for day in days])
    assert read.value == len(days)
    assert sorted(os.listdir(f"{root}/batch_date=2024-03-02")) == ["processed_file=P_1_2024-03-02.csv"]


def test_invalid_headers_are_held_back(spark):
    landing = _landing(FILES)
    with open(os.path.join(landing, "2024-03-01", "x.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(RAW_HEADERS[:-1]), ",".join(ROW[:-1])]) + "\n")
    headers = spark.createDataFrame(
        [(f"landing/2024-03-01/{n}", ",".join(RAW_HEADERS)) for n in ("a.csv", "b.csv", "h.csv")]
        + [("landing/2024-03-01/x.csv", ",".join(RAW_HEADERS[:-1]))],
        "source_path string, header_line string",
    )
    layout = daily.OutputLayout(root=os.path.join(os.path.dirname(landing), "out"))
    daily.process_landing(spark, landing, ["2024-03-01"], layout, headers=headers, hold_back_invalid=True)
    assert {p.split("_")[2] for p, _ in _stored(spark, layout)} == {"1", "2"}
    assert all(r["source_path"][-5:] != "x.csv" for r in daily.read_processed(spark, layout).collect())


def _rewrite(landing: str, rel: str, lines: list[str]) -> None:
    with open(os.path.join(landing, rel), "w", encoding="utf-8") as f:
        f.write("\n".join([",".join(RAW_HEADERS), *lines]) + "\n")


def _reports(spark, layout):
    audit = {r["CDR_file_name"]: tuple(r[1:4]) for r in daily.read_audit_reports(spark, layout).collect()}
    rejected = sorted((r["Phone Number"], r["count"]) for r in spark.read.option("header", "true").csv(layout.rejections).collect())
    return audit, rejected


def test_resume_then_correction_ends_like_one_clean_run(spark):
    """b.csv arrives late and c.csv is corrected: no rows are lost or doubled."""
    landing = _landing({"2024-03-01/a.csv": [_line("1")], "2024-03-01/c.csv": [_line("3"), _line("3")]})
    layout = daily.OutputLayout(root=os.path.join(os.path.dirname(landing), "out"))
    daily.process_landing(spark, landing, ["2024-03-01"], layout)
    _rewrite(landing, "2024-03-01/b.csv", [_line("2"), _line("2")])
    daily.process_pending(spark, landing, ["2024-03-01"], layout)
    assert _reports(spark, layout) == (
        {"a_2024-03-01.csv": (1, 0, 1), "b_2024-03-01.csv": (2, 1, 1), "c_2024-03-01.csv": (2, 1, 1)},
        [("2", "2"), ("3", "2")],
    )
    files = spark.sql("SELECT 'landing/2024-03-01/c.csv' AS source_path, DATE'2024-03-01' AS batch_date")
    _rewrite(landing, "2024-03-01/c.csv", [_line("4")])
    daily.reprocess_files(spark, landing, files, layout)
    assert sorted(phone for _, phone in _stored(spark, layout)) == ["1", "2", "4"]
    assert _reports(spark, layout)[1] == [("2", "2")]
    _rewrite(landing, "2024-03-01/c.csv", [])
    daily.reprocess_files(spark, landing, files, layout)
    assert sorted(phone for _, phone in _stored(spark, layout)) == ["1", "2"]
