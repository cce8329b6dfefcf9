"""Physical-plan checks: pruning reaches the scan, no Python runs in the daily plans, top-k limits
before the shuffle, and per-phone work aggregates before any window."""

from __future__ import annotations

import contextlib
import io

import os
import tempfile

from callsift.plans import daily, usage
from callsift.schemas import RAW_HEADERS
from callsift.sources.csv_files import scan_raw_files


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_rule_view_reads_only_its_columns(spark, sf001):
    plan = _plan(usage.flag_high_frequency(spark, sf001))
    assert "ReadSchema: struct<source_path:string,phone_number:string,day_calls:int>" in plan


def test_no_python_in_report_and_scan_plans(spark, sf001):
    for df in (usage.daily_usage_summary(spark, sf001), usage.phone_daily_usage(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    root = tempfile.mkdtemp(prefix="run-plan-")
    os.makedirs(os.path.join(root, "landing", "2024-03-01"))
    with open(os.path.join(root, "landing", "2024-03-01", "f.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(RAW_HEADERS) + "\n")
    rows = scan_raw_files(spark, os.path.join(root, "landing"), ["2024-03-01"]).rows
    plan = _plan(daily.score_unique_rows(daily.row_multiplicity(rows)))
    assert "Python" not in plan


def test_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(usage.top_charge_subscribers(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_windows_run_over_phone_days(spark, sf001):
    plan = _plan(usage.usage_change_vs_history(spark, sf001))
    window = plan.index("Window ")
    assert "HashAggregate" in plan[window:]


def test_header_screen_of_raw_scan_has_no_lambda(spark):
    """The row filter that drops each file's header line is built without lambda functions, which
    have no generated code and would take the row pipeline out of code generation."""
    root = tempfile.mkdtemp(prefix="run-plan-")
    os.makedirs(os.path.join(root, "landing", "2024-03-01"))
    with open(os.path.join(root, "landing", "2024-03-01", "f.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(RAW_HEADERS) + "\n")
    catalog = spark.createDataFrame([("landing/2024-03-01/f.csv", ",".join(RAW_HEADERS))], "source_path string, header_line string")
    rows = scan_raw_files(spark, os.path.join(root, "landing"), ["2024-03-01"], headers=catalog).rows
    filters = [line for line in _plan(rows).splitlines() if "Filter" in line and "_cells" in line]
    assert filters and not any("lambda" in line for line in filters)
    assert rows.count() == 0


def test_heavy_subscribers_count_only_candidates_at_the_scan(spark, sf001):
    from callsift.plans import estimates

    plan = _plan(estimates.approx_heavy_subscribers(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line)
    assert "phone_number" in scan and "PushedFilters: [IsNotNull(phone_number), " in scan
    assert "day_mins" not in scan


def test_tariffs_go_to_the_rows(spark, sf001):
    """A period's tariff is sent to all tasks; its rows are never gathered in one, however many there are."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(usage.rerate_usage_charges(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [period" in plan and "SortMergeJoin [period" not in plan


def test_days_ahead_are_not_shuffled(spark, sf001):
    """Sums of a phone are brought together before each is copied to the days it counts for."""
    plan = _plan(usage.build_fraud_features(spark, sf001))
    spread = plan.index("Generate explode(")
    assert "Exchange" not in plan[:spread] and "Exchange hashpartitioning(phone_number" in plan[spread:]


def test_repeated_rows_are_counted_after_the_shuffle(spark, sf001):
    """Tasks that read the input keep no table of its rows in memory."""
    plan = _plan(usage.dedup_rows(spark, sf001))
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange ") :]
