from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from callsift.plans import delivered
from callsift.schemas import DATA_TYPES, NAME_TO_HEADER, RAW_HEADERS
from callsift.sources.delivered_files import file_lines, infer_schemas, parse_lines, read_inferred

KINDS = {name: kind.simpleString() for name, kind in DATA_TYPES.items()}
HEADER = ",".join(RAW_HEADERS)
GOOD = "555-1,10,0,97.0,110,20.5,1,2,3.5,4,5,6.5,7,8,9.5,1,True"


def read_value(kind: str, text: str):
    if text == "":
        return None
    if kind == "string":
        return text
    if kind == "boolean":
        return {"true": True, "1": True, "false": False, "0": False}[text.lower()]
    value = float(text)
    if kind == "int" and value != int(value):
        raise ValueError(text)
    return value


def read_file(content: str) -> tuple[Counter, int]:
    """The readable rows of a file with their multiplicity, and the number of other lines."""
    lines = [line.removesuffix("\r") for line in content.removeprefix("﻿").split("\n")]
    header, *rows = [next(csv.reader([line])) if line.count('"') % 2 == 0 else None for line in lines if line.strip()]
    found, rejected = Counter(), 0
    for row in rows:
        try:
            if row is None or len(row) != len(header):
                raise ValueError
            cells = dict(zip(header, row, strict=True))
            found[tuple(read_value(k, cells.get(NAME_TO_HEADER[n], "")) for n, k in KINDS.items())] += 1
        except (ValueError, KeyError):
            rejected += 1
    return found, rejected


@pytest.fixture(scope="module")
def staged(spark, sf001):
    return spark.read.parquet(f"{sf001}/delivered_files.parquet").orderBy("landed_at", "delivery_id").collect()


def row_values(rows) -> Counter:
    return Counter((r.source_path, *(r[n] for n in KINDS)) for r in rows)


def test_every_staged_file(spark, sf001, staged):
    latest = {r.source_path: r.content for r in staged}
    want = Counter((path, *row) for path, text in latest.items() for row in read_file(text)[0])
    assert row_values(delivered.process_delivered_files(spark, sf001).collect()) == want


def test_lines_leave_their_file_behind(spark, sf001):
    """Spreading a file's lines copies no column that holds the whole file."""
    lines = file_lines(spark.read.parquet(f"{sf001}/delivered_files.parquet"))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    (carried,) = re.findall(r"Generate explode\(.*\), \[(.*)\], false, \[line#", plan)
    assert re.findall(r"(\w+)#", carried) == ["source_path", "batch_date", "header"]


def test_store_after_all_runs(spark, sf001, staged):
    names, highest, first, runs, latest = {}, Counter(), {}, defaultdict(set), {}
    for day in sorted({r.landed_at.date() for r in staged}):
        today = {r.source_path: r for r in staged if r.landed_at.date() == day}
        for path, r in sorted(today.items()):
            rows, rejected = read_file(r.content)
            runs[path].add(day)
            first.setdefault(path, sum(rows.values()))
            if rows and path not in names:
                highest[r.batch_date] += 1
                names[path] = f"CDR_Processed_{highest[r.batch_date]}_{r.batch_date}.csv"
            latest[path] = (r.batch_date, len(rows), sum(n > 1 for n in rows.values()), rejected, sum(rows.values()))
    want = {(p, d, len(runs[p]), names.get(p), n, again, bad, audit, first[p]) for p, (d, n, again, bad, audit) in latest.items()}
    assert set(map(tuple, delivered.replay_daily_runs(spark, sf001).collect())) == want


def test_facts_after_all_runs(spark, sf001, staged):
    latest = {r.source_path: r for r in staged}
    want = Counter((path, *row) for path, r in latest.items() for row in read_file(r.content)[0] if len(row[0] or "") <= 50)
    got = delivered.maintain_fact_tables(spark, sf001).collect()
    assert row_values(got) == want
    assert len({r.cdr_id for r in got}) == len(got) and min(r.cdr_id for r in got) > 0
    assert all(r.load_date == latest[r.source_path].landed_at.date() for r in got)


def deliveries(spark, *files):
    """Made-up deliveries (id, name, landing time, lines)."""
    rows = [(i, f"landing/2024-03-15/{name}.csv", date(2024, 3, 15), datetime.fromisoformat(at), "\n".join([HEADER, *lines])) for i, name, at, lines in files]
    return spark.createDataFrame(rows, "delivery_id long, source_path string, batch_date date, landed_at timestamp, content string")


def test_repeated_and_older_runs_change_no_facts(spark, tmp_path):
    files = deliveries(
        spark,
        (1, "a", "2024-03-15T08:00:00", [GOOD, GOOD, "x" * 51 + GOOD[5:]]),
        (2, "b", "2024-03-15T09:00:00", [GOOD]),
        (3, "a", "2024-03-17T08:00:00", [GOOD.replace("97.0", "98")]),
        (4, "c", "2024-03-18T08:00:00", [GOOD]),
        (5, "c", "2024-03-19T08:00:00", []),
    )
    root = str(tmp_path)

    def stored() -> set:
        return {(r.source_path[-5], r.day_mins, r.cdr_id) for r in delivered.stored_facts(spark, root).collect()}

    days = delivered.landing_days(files)
    delivered.load_day(spark, files, root, days[0])
    before = stored()
    quarantine = delivered.stored_rows(spark, f"{root}/quarantine")
    assert [r.reasons for r in quarantine.collect()] == [["phone_length"]]
    for day in days[1:]:
        delivered.load_day(spark, files, root, day)
    after = stored()
    assert {x[:2] for x in after} == {("a", 98.0), ("b", 97.0)}
    assert {x for x in after if x[0] == "b"} == {x for x in before if x[0] == "b"}
    for day in days:
        delivered.load_day(spark, files, root, day)
    assert stored() == after


def test_reasons_of_rejected_lines(spark):
    cells = GOOD.split(",")
    lines = {
        GOOD: None,
        '"5 ""x"", 1",' + ",".join(cells[1:]): None,
        ",".join(f'"{c}"' for c in cells) + "\r": None,
        "  ": "blank",
        '"555,' + ",".join(cells[1:]): "open_quote",
        GOOD + ",": "field_count",
        "555-1,10": "field_count",
        GOOD.replace("110", "97.5"): "bad_number",
        GOOD.replace("110", "9.7e1"): None,
        GOOD.replace("110", "3000000000"): "bad_number",
        GOOD.replace("97.0", "NaN"): "bad_number",
        GOOD.replace("97.0", "1e999"): "bad_number",
        GOOD.replace("97.0", "1d"): "bad_number",
        GOOD.replace("True", "yes"): "bad_label",
        "," * 16: None,
    }
    files = deliveries(spark, (1, "a", "2024-03-15T08:00:00", list(lines)))
    rows = parse_lines(file_lines(files.withColumn("content", F.concat(F.lit("﻿"), "content")))).collect()
    assert {r.line: r.reason for r in rows} == {line.rstrip("\r"): reason for line, reason in lines.items() if reason != "blank"}
    assert {r.phone_number for r in rows if r.reason is None} == {"555-1", '5 "x", 1', None}


def test_inferred_types(spark, sf001, staged):
    content = 'a,"b",c,d,e,f\n1,97.0,3000000000,TRUE,,x\n"-2",1,5,false,\n3,1e3,6,true,,"y",9'
    files = deliveries(spark, (1, "a", "2024-03-15T08:00:00", [])).withColumn("content", F.lit(content))
    kinds = {r.column_name: r.inferred_type for r in infer_schemas(files).collect()}
    assert kinds == {"a": "int", "b": "double", "c": "bigint", "d": "boolean", "e": "string", "f": "string"}
    rows = read_inferred(files, "landing/2024-03-15/a.csv").collect()
    assert sorted(tuple(r)[:4] for r in rows) == [(-2, 1.0, 5, False), (1, 97.0, 3000000000, True), (3, 1000.0, 6, True)]
    found = delivered.infer_file_schemas(spark, sf001).collect()
    latest = {r.source_path: r.content for r in staged}
    heads = {p: re.sub('["\r﻿]', "", t.split("\n")[0]).split(",") for p, t in latest.items()}
    assert {(r.source_path, r.position, r.column_name) for r in found} == {(p, i, n) for p, h in heads.items() for i, n in enumerate(h, 1)}


def test_changes_add_up_to_the_rows(spark, sf001, staged):
    columns = ["source_path", *KINDS]
    net, changes = Counter(), delivered.publish_row_changes(spark, sf001).collect()
    for r in sorted(changes, key=lambda r: (r.run_date, r.change == "added")):
        row = tuple(r[c] for c in columns)
        net[row] += 1 if r.change == "added" else -1
        assert net[row] in (0, 1)
    latest = {r.source_path: r.content for r in staged}
    assert +net == Counter((path, *row) for path, text in latest.items() for row in read_file(text)[0])


def test_changes_of_corrected_and_emptied_files(spark, tmp_path):
    other = GOOD.replace("97.0", "98")
    files = deliveries(
        spark,
        (1, "a", "2024-03-15T08:00:00", [GOOD, GOOD, other]),
        (2, "b", "2024-03-15T09:00:00", [GOOD]),
        (3, "a", "2024-03-16T08:00:00", [GOOD.replace("97.0", "9.7e1"), GOOD.replace("97.0", "99")]),
        (4, "b", "2024-03-17T08:00:00", []),
        (5, "a", "2024-03-17T08:00:00", [GOOD.replace("97.0", "99"), GOOD]),
        (6, "a", "2024-03-18T08:00:00", [other]),
    )
    days = delivered.landing_days(files)
    want = {
        (15, "added", "a", 97.0), (15, "added", "a", 98.0), (15, "added", "b", 97.0), (16, "removed", "a", 98.0), (16, "added", "a", 99.0),
        (17, "removed", "b", 97.0), (18, "removed", "a", 97.0), (18, "removed", "a", 99.0), (18, "added", "a", 98.0),
    }
    for day in [*days, *days]:
        delivered.publish_day(spark, files, str(tmp_path), day)
    rows = spark.read.parquet(f"{tmp_path}/changes").collect()
    assert sorted((r.run_date.day, r.change, r.source_path[-5], r.day_mins) for r in rows) == sorted(want)
