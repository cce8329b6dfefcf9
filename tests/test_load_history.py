"""The load job on made-up scored rows, and the idempotent history merges."""

from __future__ import annotations

import datetime
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from callsift.operators import constraints, history
from callsift.plans import history as plans
from callsift.plans import loading
from callsift.schemas import scored_struct


def _scored(spark, rows):
    fields = [f.name for f in scored_struct().fields]
    base = {f: None for f in fields}
    data = []
    for name, phone, risk, total in rows:
        r = dict(base, processed_file=name, phone_number=phone, risk_level=risk, total_charge=total, day_calls=1)
        data.append(tuple(r[f] for f in fields))
    return spark.createDataFrame(data, scored_struct())


def _warehouse():
    return loading.Warehouse(namespace=f"t_{uuid.uuid4().hex[:8]}", location=tempfile.mkdtemp(prefix="run-wh-"))


def test_load_refuses_violating_batch_and_keys_are_dense(spark):
    rows = [
        ("CDR_Processed_1_2024-03-01.csv", "555-1", "High", 75.56),
        ("CDR_Processed_1_2024-03-01.csv", "555-1", "High", 75.56),
        ("CDR_Processed_1_2024-03-02.csv", "555-2", "Severe", 1.0),
        ("CDR_Processed_1_2024-03-03.csv", "555-3", None, None),
    ]
    wh = _warehouse()
    run = loading.load_batches(spark, _scored(spark, rows), wh)
    assert run.failed_dates == [datetime.date(2024, 3, 2)]
    loaded = run.loaded.collect()
    assert sorted(r["cdr_id"] for r in loaded) == [1, 2, 3]
    assert {r["total_charge"] for r in loaded if r["phone_number"] == "555-1"} == {75.55999755859375}
    joined = loading.read_facts_joined(spark, wh).collect()
    assert sorted(r["cdr_id"] for r in joined) == [1, 2, 3]
    ledger = {r["file_name"]: r["records_count"] for r in spark.table(wh.table("audit_processedfiles_log")).collect()}
    assert ledger == {"CDR_Processed_1_2024-03-01.csv": 2, "CDR_Processed_1_2024-03-03.csv": 1}
    # Reloading replaces the dates' rows instead of appending them.
    loading.load_batches(spark, _scored(spark, rows), wh)
    assert spark.table(wh.table("cdr_details")).count() == 3
    assert spark.table(wh.table("audit_processedfiles_log")).count() == 2
    # The tables survive being created again.
    loading.create_target_tables(spark, wh)
    assert spark.table(wh.table("cdr_activity")).count() == 3


def _keys(spark, wh):
    rows = spark.table(wh.table("cdr_details")).groupBy("load_date").agg(F.sort_array(F.collect_list("cdr_id")).alias("k")).collect()
    return {r["load_date"].day: r["k"] for r in rows}


def test_reloaded_and_late_rows_leave_other_keys_alone(spark):
    first = [("CDR_Processed_1_2024-03-01.csv", p, "High", 1.0) for p in ("1", "2")]
    second = [("CDR_Processed_1_2024-03-02.csv", p, "Low", 1.0) for p in ("3", "4")]
    wh = _warehouse()
    loading.load_batches(spark, _scored(spark, first + second), wh)
    loading.load_batches(spark, _scored(spark, first), wh)
    assert _keys(spark, wh) == {1: [1, 2], 2: [3, 4]}
    more = [*first, ("CDR_Processed_2_2024-03-01.csv", "5", None, None)]
    loading.load_batches(spark, _scored(spark, more), wh)
    assert _keys(spark, wh) == {1: [5, 6, 7], 2: [3, 4]}
    loading.load_batches(spark, _scored(spark, second[:1]), wh)
    assert _keys(spark, wh) == {1: [5, 6, 7], 2: [8]}
    loading.load_batches(spark, _scored(spark, more + second), wh)
    assert _keys(spark, wh) == {1: [1, 2, 3], 2: [4, 5]}
    preview = loading.preview_facts(spark, wh, 2).collect()
    assert sorted((r["table_name"], r["cdr_id"]) for r in preview) == [
        (t, k) for t in ("cdr_activity", "cdr_details", "cdr_fraud_analysis") for k in (1, 2)
    ]


def test_violations_stop_a_load(spark):
    wh = _warehouse()
    with pytest.raises(constraints.ConstraintViolation):
        loading.load_batches(spark, _scored(spark, [("undated.csv", "1", "Low", 1.0)]), wh)
    run = loading.load_batches(spark, _scored(spark, [("P_2024-03-01.csv", "1", "Severe", 1.0)]), wh)
    with pytest.raises(constraints.ConstraintViolation):
        run.require_all()
    ledger = wh.table("audit_processedfiles_log")
    spark.sql(f"INSERT INTO {ledger} VALUES ('twice.csv', 1, NULL), ('twice.csv', 1, NULL)")
    with pytest.raises(constraints.ConstraintViolation):
        loading.load_batches(spark, _scored(spark, [("P_2024-03-01.csv", "1", "Low", 1.0)]), wh)
    assert spark.table(wh.table("cdr_details")).count() == 0


def test_history_merge_is_idempotent(spark):
    states = [("2024-03-01", "Low"), ("2024-03-02", "Low"), ("2024-03-03", "High"), ("2024-03-05", "Low")]
    hist = spark.createDataFrame([], history.HISTORY_SCHEMA)
    for day, level in states:
        today = spark.createDataFrame([("555-1", level)], "phone_number string, risk_level string")
        hist = history.merge_risk_day(hist, today, day)
        hist = history.merge_risk_day(hist, today, day)
    got = sorted((str(r["valid_from"]), str(r["valid_to"]), r["risk_level"], r["is_current"]) for r in hist.collect())
    assert got == [
        ("2024-03-01", "2024-03-03", "Low", False),
        ("2024-03-03", "2024-03-05", "High", False),
        ("2024-03-05", "None", "Low", True),
    ]


def test_stored_risk_history_keeps_closed_versions_once(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="run-risk-"), "history")
    kinds = "batch_date date, phone_number string, risk_level string"
    days = [("2024-03-01", "1", "Low"), ("2024-03-01", "2", "High"), ("2024-03-02", "1", "High"), ("2024-03-03", "2", "High")]
    states = spark.createDataFrame(days, "batch_date string, phone_number string, risk_level string")
    states = states.withColumn("batch_date", F.to_date("batch_date"))
    merges = plans.merge_risk_history(spark, states, base)
    want = [("1", "2024-03-01", "2024-03-02", "Low"), ("1", "2024-03-02", "None", "High"), ("2", "2024-03-01", "None", "High")]

    def stored(upto):
        return sorted((r[0], str(r[1]), str(r[2]), r[3]) for r in plans.stored_risk_history(spark, base, upto).collect())

    assert merges == 3 and stored(merges) == want
    assert plans.stored_risk_versions(spark, base, merges).where("not is_current").count() == 0
    again = plans.merge_risk_history(spark, states, base, merges)
    assert again == 6 and stored(again) == want
    assert plans.merge_risk_history(spark, spark.createDataFrame([], kinds), base + "-none") == 0


def test_latest_usage_merge_is_order_free(spark):
    days = {"2024-03-01": (2, 10.0), "2024-03-03": (1, None), "2024-03-02": (5, 3.0)}

    def merged(order):
        state = spark.createDataFrame([], history.LATEST_SCHEMA)
        for day in order:
            rows, total = days[day]
            today = spark.createDataFrame([("555-1", rows, total)], "phone_number string, rows bigint, total_charge double")
            state = history.merge_latest_day(state, today, day)
        return state.withColumn("days_seen", F.size("seen_dates")).drop("seen_dates").collect()

    a = merged(["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-02"])
    b = merged(["2024-03-03", "2024-03-01", "2024-03-02"])
    assert a == b
    r = a[0]
    assert (str(r["first_seen"]), str(r["last_seen"]), r["days_seen"], r["last_day_rows"], r["last_day_total_charge"]) == (
        "2024-03-01", "2024-03-03", 3, 1, None)
