"""Flag, total and risk-level rules on hand-made rows, including NULLs and exact thresholds."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from callsift.functions.rules import RiskRules, parse_label, score

COLS = "day_calls int, intl_calls int, intl_mins double, custserv_calls int, " \
    "day_charge double, eve_charge double, night_charge double, intl_charge double, batch_date date"

BASE = (30.0, 15.0, 10.0, 2.7)
EDGE = (80.01, 27.1, 10.1, 2.79)
OVER = (80.02, 27.1, 10.1, 2.79)

# (day_calls, intl_calls, intl_mins, custserv_calls, charges, total, flags, risk)
CASES = [
    (50, 3, 10.0, 1, BASE, 57.7, (False, False, False, False), "High"),
    (100, 10, 4.9, 5, EDGE, 120.0, (False, False, False, False), "High"),
    (50, 11, 5.0, 6, BASE, 57.7, (False, False, True, False), "Low"),
    (101, 3, 10.0, 1, OVER, 120.01, (True, False, False, True), "Medium"),
    (101, 3, 10.0, 1, EDGE, 120.0, (True, False, False, False), "High"),
    (50, 11, 4.9, 1, BASE, 57.7, (False, True, False, False), "High"),
    (101, 11, 4.9, 6, OVER, 120.01, (True, True, True, True), "High"),
    (None, 3, 10.0, 6, BASE, 57.7, (None, False, True, False), "High"),
    (50, 3, 10.0, 6, (30.0, None, 10.0, 2.7), None, (False, False, True, None), "High"),
    (50, None, 10.0, 6, BASE, 57.7, (False, False, True, False), "Low"),
    (50, None, 4.9, 6, BASE, 57.7, (False, None, True, False), "High"),
]


def test_rule_cases(spark):
    rows = [(d, i, m, c, *ch, None) for d, i, m, c, ch, *_ in CASES]
    got = score(spark.createDataFrame(rows, COLS)).collect()
    for row, (_, _, _, _, _, total, flags, risk) in zip(got, CASES, strict=True):
        assert row["total_charge"] == total
        assert (row["high_frequency"], row["short_intl_calls"], row["high_custserv_calls"], row["high_total_charge"]) == flags
        assert row["risk_level"] == risk


def _expected_risk(hf, sic, hcs, htc):
    if hcs is True and hf is False and sic is False and htc is False:
        return "Low"
    if hf is True and htc is True and sic is False and hcs is False:
        return "Medium"
    return "High"


def test_all_81_flag_inputs(spark):
    values = [True, False, None]
    combos = list(itertools.product(values, repeat=4))
    df = spark.createDataFrame(
        combos, "high_frequency boolean, short_intl_calls boolean, high_custserv_calls boolean, high_total_charge boolean"
    )
    got = df.select("*", RiskRules().risk_level().alias("risk")).collect()
    assert len(got) == 81
    for r in got:
        assert r["risk"] == _expected_risk(*r[:4])


@pytest.mark.parametrize(
    "text,value",
    [("true", True), ("TRUE", True), ("True", True), ("1", True), ("false", False), ("FALSE", False), ("0", False),
     (None, None), ("yes", None), (" true", None)],
)
def test_label_spellings(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_label("t")).collect()[0][0] == value


def test_custom_thresholds(spark):
    df = spark.createDataFrame([(90, 3, 10.0, 1, *BASE, None)], COLS)
    row = score(df, RiskRules(day_calls=80)).collect()[0]
    assert row["high_frequency"] is True


def test_processing_date_is_batch_date(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 1, *BASE, None)], COLS).withColumn("batch_date", F.lit("2024-03-05").cast("date"))
    assert str(score(df).collect()[0]["processing_date"]) == "2024-03-05"
