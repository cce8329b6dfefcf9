from __future__ import annotations

from collections import defaultdict
from datetime import date

from callsift.operators.dedup import NUMBER_KEY, ROW_KEY, dedup_rows, with_fuller_rows
from callsift.plans import daily
from callsift.schemas import PROCESSED_COLUMNS
from callsift.sources.tables import usage_rows


def brute_force(rows: set[tuple]) -> set[tuple]:
    """The rows that no fuller row of their file and phone number covers."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:3]].append(row)

    def covered(a: tuple) -> bool:
        others = groups[a[:3]] if a[2] is not None else []
        return any(b != a and b.count(None) < a.count(None) and all(x is None or x == y for x, y in zip(a, b, strict=True)) for b in others)

    return {row for row in rows if not covered(row)}


def test_staged_rows(spark, sf001):
    unique = {tuple(r[c] for c in ROW_KEY) for r in dedup_rows(usage_rows(spark, sf001)).collect()}
    got = daily.drop_incomplete_copies(spark, sf001)
    assert got.columns == PROCESSED_COLUMNS
    kept = [tuple(r[c] for c in ROW_KEY) for r in got.collect()]
    assert len(kept) == len(set(kept)) < len(unique)
    assert set(kept) == brute_force(unique)


def test_made_up_rows(spark, sf001):
    """Chains of emptier copies, two copies that lack different values, and rows without a number."""
    kinds = usage_rows(spark, sf001).schema
    full = ("f", None, "1", *range(2), 1.0, 3, 1.5, 2.0, 4, 2.5, 3.0, 5, 3.5, 4.0, 6, 4.5, 7, True)

    def row(phone: str | None, *empty: int) -> tuple:
        return tuple(phone if i == 2 else None if i in empty else x for i, x in enumerate(full))

    rows = [(r[0], date(2024, 3, 1), *r[2:]) for r in (row("a"), row("a", 4), row("a", 4, 5), row("b", 4), row("b", 5), row(None), row(None, 4), row("c", 18))]
    found = with_fuller_rows(spark.createDataFrame(rows, kinds)).where("not covered").collect()
    assert {tuple(r[c] for c in ROW_KEY) for r in found} == brute_force(set(rows)) == {rows[0], *rows[3:]}


def test_rows_are_shuffled_once(spark, sf001):
    found = with_fuller_rows(dedup_rows(usage_rows(spark, sf001), NUMBER_KEY))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
