"""Ledger merges, pending files, surrogate keys, constraints and the 32-bit total."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from callsift.operators import constraints, facts, keys, ledger
from callsift.schemas import INGEST_AUDIT_SCHEMA, LOAD_AUDIT_SCHEMA

D = datetime.date(2024, 3, 1)


def test_insert_if_absent_keeps_first_counts(spark):
    led = spark.createDataFrame([("f1", 6, D)], LOAD_AUDIT_SCHEMA)
    staged = spark.createDataFrame([("f1", 99, D), ("f2", 1, D), ("f2", 1, D)], LOAD_AUDIT_SCHEMA)
    once = ledger.insert_if_absent(staged, led)
    assert sorted(tuple(r[:2]) for r in once.collect()) == [("f1", 6), ("f2", 1)]
    twice = ledger.insert_if_absent(staged, once)
    assert sorted(tuple(r[:2]) for r in twice.collect()) == [("f1", 6), ("f2", 1)]


def test_pending_files(spark):
    files = spark.createDataFrame(
        [(f"landing/2024-03-01/f{i}.csv", D) for i in (1, 2, 3, 3)], "source_path string, batch_date date"
    )
    led = spark.createDataFrame([("f1_2024-03-01.csv", 1, 0, 1, D), ("f2_2024-03-01.csv", 1, 0, 1, D)], INGEST_AUDIT_SCHEMA)
    got = ledger.pending_files(files, led).collect()
    assert [(r["source_path"], r["file_name"]) for r in got] == [("landing/2024-03-01/f3.csv", "f3_2024-03-01.csv")]


def test_keys_continue_across_loads(spark):
    rows = [("CDR_Processed_1_2024-03-01.csv", f"p{i}") for i in range(3)]
    rows += [("CDR_Processed_1_2024-03-02.csv", f"q{i}") for i in range(2)]
    df = spark.createDataFrame(rows, "processed_file string, phone_number string").repartition(3)
    load = F.regexp_extract("processed_file", r"(\d{4}-\d{2}-\d{2})", 1)
    got = keys.surrogate_keys(df, load, "cdr_id").collect()
    first = sorted(r["cdr_id"] for r in got if "03-01" in r["processed_file"])
    second = sorted(r["cdr_id"] for r in got if "03-02" in r["processed_file"])
    assert (first, second) == ([1, 2, 3], [4, 5])
    more = keys.surrogate_keys(df, load, "cdr_id", start=5).collect()
    assert sorted(r["cdr_id"] for r in more) == [6, 7, 8, 9, 10]


def test_constraint_cases(spark):
    scored = spark.createDataFrame(
        [("Severe", "555"), (None, "5" * 50), ("Low", "5" * 51)], "risk_level string, phone_number string"
    )
    ingest = spark.createDataFrame(
        [("a" * 301, 1, 0, 1, D), ("x", None, 0, 1, None), ("x", 1, 0, 1, D)], INGEST_AUDIT_SCHEMA
    )
    load = spark.createDataFrame([("y", 1, None)], LOAD_AUDIT_SCHEMA)
    report = {(r[0], r[1]): r[2] for r in constraints.check_constraints(scored, ingest, load).collect()}
    assert report[("cdr_fraud_analysis", "risk_domain")] == 1
    assert report[("cdr_details", "phone_length")] == 1
    assert report[("audit_files_log", "file_name_length")] == 1
    assert report[("audit_files_log", "records_count_null")] == 1
    assert report[("audit_files_log", "file_name_unique")] == 1
    assert report[("audit_processedfiles_log", "records_count_null")] == 0
    assert len(report) == 15
    reasons = [r[0] for r in scored.select(constraints.violation_reasons()).collect()]
    assert reasons == [["risk_domain"], [], ["phone_length"]]


def test_total_charge_is_narrowed_to_float(spark):
    df = spark.createDataFrame([(75.56,), (None,)], "total_charge double")
    got = [r[0] for r in df.select(facts.narrowed_total_charge()).collect()]
    assert got == [75.55999755859375, None]
