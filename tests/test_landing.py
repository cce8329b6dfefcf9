"""Header validation, late and repeated landings, manifest entries, on made-up catalog rows."""

from __future__ import annotations

import datetime

from callsift.operators import landing
from callsift.schemas import RAW_HEADERS

D = datetime.date(2024, 3, 1)
SCHEMA = "file_id bigint, source_path string, batch_date date, landed_at timestamp, size_bytes bigint, " \
    "header_line string, source_url string"


def _landed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_header_issues(spark):
    plain = ",".join(RAW_HEADERS)
    swapped = list(RAW_HEADERS)
    swapped[1], swapped[2] = swapped[2], swapped[1]
    cases = {
        "a": (plain, True, []),
        "b": ("\ufeff" + plain + "\r", True, ["bom", "cr"]),
        "c": (",".join(swapped), False, ["order"]),
        "d": (",".join(RAW_HEADERS[:-1]), False, ["missing:isFraud"]),
        "e": (plain + ",Area Code", False, ["extra:Area Code"]),
    }
    t = datetime.datetime(2024, 3, 1, 8)
    rows = [(i, f"landing/2024-03-01/{k}.csv", D, t, 1, h, k) for i, (k, (h, _, _)) in enumerate(cases.items())]
    got = {r["source_path"][-5]: (r["valid"], r["issues"]) for r in landing.validate_headers(_landed(spark, rows)).collect()}
    assert got == {k: (v, i) for k, (_, v, i) in cases.items()}


def test_late_and_repeated(spark):
    rows = [
        (1, "landing/2024-03-01/a.csv", D, datetime.datetime(2024, 3, 1, 23, 59), 10, "h", "u1"),
        (2, "landing/2024-03-01/b.csv", D, datetime.datetime(2024, 3, 3, 0, 1), 10, "h", "u2"),
        (3, "landing/2024-03-01/b.csv", D, datetime.datetime(2024, 3, 4, 0, 1), 11, "h", "u2"),
    ]
    late = landing.late_files(_landed(spark, rows)).collect()
    assert [(r["source_path"][-5:], r["days_late"]) for r in late] == [("b.csv", 2)]
    again = landing.repeated_landings(_landed(spark, rows)).collect()
    assert [(r["landings"], r["file_ids"], r["same_size"]) for r in again] == [(2, [2, 3], False)]


def test_manifest_entries(spark):
    lines = spark.createDataFrame(
        [("m", 1, D, "u1\r"), ("m", 2, D, "  u1  "), ("m", 3, D, "\r"), ("m", 4, D, "u9\r\r")],
        "manifest_name string, line_no int, batch_date date, line string",
    )
    rows = [(1, "landing/2024-03-01/a.csv", D, datetime.datetime(2024, 3, 1), 1, "h", "u1")]
    got = {r["entry"]: (r["first_line_no"], r["lines"], r["landed"]) for r in landing.manifest_entries(lines, _landed(spark, rows)).collect()}
    assert got == {"u1": (1, 2, True), "u9": (4, 1, False)}
    rec = landing.manifest_reconciliation(lines, _landed(spark, rows)).collect()[0]
    assert (rec["entries"], rec["landed_entries"], rec["missing_entries"], rec["complete"]) == (2, 1, 1, False)


def test_out_of_order_landings(spark):
    t = datetime.datetime
    d2, d3 = datetime.date(2024, 3, 2), datetime.date(2024, 3, 3)
    rows = [
        (1, "landing/2024-03-01/a.csv", D, t(2024, 3, 1, 8), 1, "h", "u1"),
        # b lands twice; its first landing comes two hours after c, a file of the next date.
        (2, "landing/2024-03-01/b.csv", D, t(2024, 3, 2, 9), 1, "h", "u2"),
        (3, "landing/2024-03-01/b.csv", D, t(2024, 3, 3, 10), 1, "h", "u2"),
        (4, "landing/2024-03-02/c.csv", d2, t(2024, 3, 2, 7), 1, "h", "u3"),
        # d lands at the same moment as e of the next date: a tie is not out of order.
        (5, "landing/2024-03-02/d.csv", d2, t(2024, 3, 3, 12), 1, "h", "u4"),
        (6, "landing/2024-03-03/e.csv", d3, t(2024, 3, 3, 12), 1, "h", "u5"),
        # f is measured against the earliest landing of all later dates, which is c.
        (7, "landing/2024-03-01/f.csv", D, t(2024, 3, 4, 0), 1, "h", "u6"),
    ]
    got = {
        r["source_path"].split("/")[-1]: (r["later_date_landed_at"], r["seconds_behind"])
        for r in landing.out_of_order_landings(_landed(spark, rows)).collect()
    }
    assert got == {"b.csv": (t(2024, 3, 2, 7), 7200.0), "f.csv": (t(2024, 3, 2, 7), 41 * 3600.0)}
