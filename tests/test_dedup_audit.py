"""Per-file deduplication, repeated values and the ingest audit on hand-made files."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from callsift.operators import audit, dedup
from callsift.operators.process import score_unique_rows
from callsift.schemas import DATA_COLUMNS, usage_struct

DAY = datetime.date(2024, 3, 1)


def _row(path, phone, charge=2.7, calls=1):
    values = {c: None for c in DATA_COLUMNS}
    values.update(phone_number=phone, day_calls=calls, day_charge=10.0, eve_charge=5.0, night_charge=3.0,
                  intl_charge=charge, is_fraud=False)
    return (path, DAY, *[values[c] for c in DATA_COLUMNS])


def _frame(spark, rows):
    return spark.createDataFrame(rows, usage_struct())


def test_file_cases(spark):
    a, b, c = "555-1", "555-2", "555-3"
    rows = [
        *[_row("landing/2024-03-01/f1.csv", a)] * 3,
        *[_row("landing/2024-03-01/f1.csv", b)] * 2,
        _row("landing/2024-03-01/f1.csv", c),
        _row("landing/2024-03-01/f2.csv", a),
        *[_row("landing/2024-03-01/f3.csv", None)] * 2,
        _row("landing/2024-03-01/f4.csv", a, charge=2.7),
        _row("landing/2024-03-01/f4.csv", a, charge=2.70),
        _row("landing/2024-03-01/f5.csv", a, calls=1),
        _row("landing/2024-03-01/f5.csv", a, calls=2),
    ]
    raw = _frame(spark, rows)
    files = spark.createDataFrame(
        [(f"landing/2024-03-01/f{i}.csv", DAY) for i in range(1, 7)], "source_path string, batch_date date"
    )
    mult = dedup.row_multiplicity(raw)
    got = {r["file_name"]: (r["records_count"], r["duplicates_count"], r["final_count"]) for r in audit.ingest_audit(mult, files).collect()}
    assert got == {
        "f1_2024-03-01.csv": (6, 2, 4),
        "f2_2024-03-01.csv": (1, 0, 1),
        "f3_2024-03-01.csv": (2, 1, 1),
        "f4_2024-03-01.csv": (2, 1, 1),
        "f5_2024-03-01.csv": (2, 0, 2),
        "f6_2024-03-01.csv": (0, 0, 0),
    }
    processed = score_unique_rows(mult).groupBy("source_path").count().collect()
    assert {r[0].split("/")[-1]: r[1] for r in processed} == {"f1.csv": 3, "f2.csv": 1, "f3.csv": 1, "f4.csv": 1, "f5.csv": 2}
    groups = dedup.duplicate_groups(mult).select("source_path", "phone_number", "count").collect()
    assert sorted((r[0][-6:], r[1], r[2]) for r in groups) == [
        ("f1.csv", "555-1", 3), ("f1.csv", "555-2", 2), ("f3.csv", None, 2), ("f4.csv", "555-1", 2)
    ]


def test_cross_file_and_date(spark):
    later = datetime.date(2024, 3, 2)
    rows = [_row("landing/2024-03-01/f1.csv", "555-1"), _row("landing/2024-03-01/f2.csv", "555-1")]
    raw = _frame(spark, rows).unionByName(_frame(spark, [_row("landing/2024-03-02/f9.csv", "555-1")]).withColumn(
        "batch_date", F.lit(later)))
    cross = dedup.cross_file_duplicates(raw).collect()
    assert len(cross) == 1 and cross[0]["files"] == 2 and cross[0]["rows"] == 2
    repeats = dedup.cross_date_repeats(raw).collect()
    assert len(repeats) == 1 and repeats[0]["dates"] == 2 and repeats[0]["last_date"] == later


def test_surplus_rates(spark):
    rows = [*[_row("landing/2024-03-01/f1.csv", "555-1")] * 3, _row("landing/2024-03-01/f1.csv", "555-2")]
    files = spark.createDataFrame([("landing/2024-03-01/f1.csv", DAY), ("landing/2024-03-01/f0.csv", DAY)],
                                  "source_path string, batch_date date")
    got = {r["source_path"][-6:]: r for r in audit.file_duplicate_rates(dedup.row_multiplicity(_frame(spark, rows)), files).collect()}
    assert (got["f1.csv"]["surplus_rows"], got["f1.csv"]["surplus_share"]) == (2, 0.5)
    assert got["f0.csv"]["surplus_share"] is None
