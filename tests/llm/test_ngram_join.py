from __future__ import annotations

import random
import re

import pytest

from callsift.llm.ngram_join import link_components, near_duplicate_classes


def shingles(text: str | None, size: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))}


def brute_force(rows: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {d: shingles(t, size) for d, t in rows.items()}
    parent = {d: d for d in rows}

    def root(d: int) -> int:
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: root(d) for d in rows}


def varied_texts() -> dict[int, str | None]:
    """Texts made up for the test: chains of near copies at all sizes, copies, blank and short texts."""
    rng = random.Random(5)
    pool = [f"w{i}" for i in range(400)]
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: "é à", 7: "é à"}
    for n in (4, 9, 12, 21, 40, 90, 200, 600, 2000):
        for _ in range(3):
            text = [rng.choice(pool) for _ in range(n)]
            for _ in range(9):
                rows[len(rows)] = rng.choice(" \t\n").join(text)
                text = list(text)
                for _ in range(rng.choice([0, 1, max(1, n // 60), max(1, n // 25)])):
                    text[rng.randrange(n)] = rng.choice(pool)
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_same_components_as_brute_force(spark, size, percent):
    rows = varied_texts()
    docs = spark.createDataFrame([(t, 1, d) for d, t in rows.items()], "text string, signature int, doc_id long")
    got = {d: d for d in rows} | {r.doc_id: r.component_id for r in link_components(docs, size, percent).collect()}
    want = brute_force(rows, size, percent)
    assert len(set(want.values())) < len(want) - 100
    assert got == want


def test_links_beside_a_smaller_document_are_found(spark):
    """Made-up texts: a text of the smallest id shares parts with pairs that link with each other, not with it."""
    rng = random.Random(8)
    rows: dict[int, str | None] = {}
    for n in (60, 150, 400):
        base = [f"b{n}-{i}" for i in range(n)]
        rows[len(rows)] = " ".join(base)
        for share in (0.3, 0.5, 0.6, 0.7, 0.75):
            text = base[: int(n * share)] + [f"x{rng.random()}" for _ in range(n - int(n * share))]
            for _ in range(3):
                rows[len(rows)] = " ".join(text)
                text = list(text)
                for _ in range(max(1, n // 50)):
                    text[rng.randrange(n)] = f"y{rng.random()}"
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {d: d for d in rows} | {r.doc_id: r.component_id for r in link_components(docs).collect()}
    assert got == brute_force(rows, 5, 80)


def test_no_documents(spark):
    assert link_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_classes_of_a_table(spark, tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    want = brute_force(docs, 3, 90)
    got = near_duplicate_classes(spark, tables).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {
        (d, len(shingles(t, 3)), want[d]) for d, t in docs.items()
    }
