"""Heavy hitters against a brute-force exact count, on made-up skewed rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callsift.operators.heavy_hitters import counters_for, heavy_hitters


def _exact(df, share):
    total = df.count()
    counted = df.where(F.col("phone").isNotNull()).groupBy("phone").count()
    return {r[0]: r[1] for r in counted.where(F.col("count") >= share * total).collect()}


@pytest.mark.parametrize("share", [0.01, 0.05])
def test_matches_exact_count_on_skewed_rows(spark, share):
    # Made-up phones: one holds a third of all rows, 3000 rare ones are spread over 16 partitions,
    # some rows have no phone, one phone carries spaces and one sits just at the threshold.
    rows = [("gateway",)] * 6000
    rows += [(f"555-{i:05d}",) for i in range(3000) for _ in range(3)]
    rows += [(None,)] * 2000
    rows += [(" 555-00042 ",)] * 400
    total = len(rows)
    at_threshold = int(share * (total / (1 - share))) + 1
    rows += [("edge",)] * at_threshold
    df = spark.createDataFrame(rows, "phone string").repartition(16)
    got = {r[0]: r[1] for r in heavy_hitters(df, "phone", share).collect()}
    assert got == _exact(df, share)
    assert got["gateway"] == 6000


def test_rare_values_only_give_no_rows(spark):
    df = spark.createDataFrame([(f"p{i}",) for i in range(5000)], "phone string").repartition(8)
    assert heavy_hitters(df, "phone", 0.01).collect() == []


def test_counters_follow_share():
    assert counters_for(0.01) == 200
    with pytest.raises(ValueError):
        counters_for(0)
