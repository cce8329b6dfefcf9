from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from callsift.llm.source_mixing import balanced_rates, document_copies, mix_documents, size_copies, source_targets


def shared_out(sizes: dict[str, int], total: float) -> dict[str, float]:
    """Share by weight again and again until no source is above twice its size."""
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sizes)}
    full: set[str] = set()
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        target = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if target[s] > 2 * sizes[s]}
        if not above:
            return {s: float(2 * sizes[s]) if s in full else target[s] for s in sizes}
        full |= above


def test_targets(spark):
    rng = random.Random(4)
    for _ in range(3):
        sizes = {f"s{i:02d}": rng.randrange(1, 10 ** rng.randrange(1, 6)) for i in range(14)}
        frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        want = shared_out(sizes, 1.5 * sum(sizes.values()))
        assert all(abs(got[s] - want[s]) < 1e-6 * want[s] + 1e-9 for s in sizes)


def test_copies_meet_targets(spark, tables):
    rows = mix_documents(spark, tables)
    assert rows.where("taken > 2 * size or taken < 0 or taken % greatest(size, 1) > 0").count() == 0
    by_source = rows.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"), F.min(F.expr("nullif(size, 0)")).alias("least"))
    for r in by_source.collect():
        assert r.size == r.source_size
        assert abs(r.taken - r.target) <= max(r.least, 0.005 * r.target)
    assert sorted(rows.collect()) == sorted(mix_documents(spark, tables).collect())


def test_odd_rows(spark):
    rows = [(1, None, "a b", 0), (1, None, "a b", 0), (2, "x", None, 0), (3, "x", "", 0), (4, "x", "a" * 9, 0), (None, "", "c d e", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = document_copies(docs).collect()
    assert len(got) == 6
    assert all(r.copies == 0 for r in got if r.size == 0)
    assert document_copies(docs.limit(0)).count() == 0


def test_copies_of_very_many_lengths(spark):
    groups = spark.range(1, 60_001).selectExpr("1 as slot", "id as size", "id % 3 + 1 as docs", "0.7D as rate")
    owed, want = 0.0, {}
    for size in range(60_000, 0, -1):
        docs = size % 3 + 1
        owed += size * docs * 0.7
        want[size] = max(0, min(2 * docs, int(owed / size + 0.5)))
        owed -= want[size] * size
    got = {r["size"]: r["copies"] for r in size_copies(groups).collect()}
    assert len(got) == len(want) and sum(got[s] != want[s] for s in want) == 0


def test_rates_against_bisection(spark):
    """Three sources with documents of many lengths: exact rates per document, from bisection on the tilt."""
    rng = random.Random(8)
    docs = [(slot, int(10 ** rng.uniform(0, 4 + slot / 20)), rng.randrange(1, 4)) for slot in (1, 2, 3) for _ in range(200)]
    size = {s: sum(n * k for slot, n, k in docs if slot == s) for s in (1, 2, 3)}
    target = {1: 1.2 * size[1], 2: 0.8 * size[2], 3: 1.0 * size[3]}
    score = {n: min(1.0, math.log10(n) / 3 - 1) for _, n, _ in docs}

    def rates(tilt: float) -> list[float]:
        pull = {s: min(1.0, math.log(2 * size[s] / target[s]) / 2) for s in size}
        raw = [math.exp(tilt * pull[s] * score[n]) for s, n, _ in docs]
        held = {x: sum(r * n * k for r, (s, n, k) in zip(raw, docs, strict=True) if s == x) for x in size}
        return [r * target[s] / held[s] for r, (s, _, _) in zip(raw, docs, strict=True)]

    def mean_score(found: list[float]) -> float:
        words = [r * n * k for r, (_, n, k) in zip(found, docs, strict=True)]
        return sum(w * score[n] for w, (_, n, _) in zip(words, docs, strict=True)) / sum(words)

    low, high, want = -1.0, 1.0, mean_score([1.0] * len(docs))
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean_score(rates(middle)) < want else (low, middle)
    assert -0.99 < low < 0.99 and abs(mean_score(rates(low)) - want) < 1e-9
    groups = spark.createDataFrame(docs, "slot int, size long, docs long")
    sources = spark.createDataFrame([(s, size[s], float(target[s])) for s in size], "slot int, source_size long, target double")
    got = sorted(map(tuple, balanced_rates(groups, sources).collect()))
    exact = sorted((*d, r) for d, r in zip(docs, rates(low), strict=True))
    assert all(g[:3] == e[:3] and abs(g[3] - e[3]) < 1e-5 for g, e in zip(got, exact, strict=True))
    assert max(g[3] for g in got) <= 2 and len({round(g[3], 6) for g in got if g[0] == 2}) > 10
