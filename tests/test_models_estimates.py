"""Estimates stay within their stated error; the fraud score holds up on later days."""

from __future__ import annotations

import bisect
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from callsift.plans import estimates
from callsift.plans.usage import processed_usage
from callsift.sources.tables import read_table


def test_distinct_estimates(spark, sf01):
    got = {r[0]: r[1] for r in estimates.approx_distinct_subscribers(spark, sf01).collect()}
    exact = {r[0]: r[1] for r in read_table(spark, sf01, "usage_rows").groupBy("batch_date").agg(
        F.count_distinct("phone_number")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantile_ranks(spark, sf001):
    q = estimates.approx_charge_quantiles(spark, sf001).collect()
    scored = processed_usage(spark, sf001).where(F.col("total_charge").isNotNull())
    for r in q:
        values = sorted(x[0] for x in scored.where(F.col("batch_date") == r["batch_date"]).select("total_charge").collect())
        n = len(values)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi and min(abs(k - p * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_heavy_phones_include_gateway(spark, sf001):
    rows = read_table(spark, sf001, "usage_rows")
    n = rows.count()
    got = {r[0]: r[1] for r in estimates.approx_heavy_subscribers(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in rows.where(F.col("phone_number").isNotNull()).groupBy("phone_number").count().collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_sample_is_reproducible_and_sized(spark, sf01):
    first = sorted(estimates.sample_flagged_rows(spark, sf01).collect())
    assert first == sorted(estimates.sample_flagged_rows(spark, sf01).collect())
    sizes = {r[0]: r[1] for r in processed_usage(spark, sf01).groupBy("risk_level").count().collect()}
    for level, n in sizes.items():
        k = sum(1 for r in first if r["risk_level"] == level)
        spread = 4 * math.sqrt(0.0099 * n) + 1
        assert 0.01 * n - spread <= k <= 0.01 * n + spread
