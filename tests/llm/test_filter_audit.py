from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from callsift.llm.filter_audit import filter_interactions

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failing(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = set()
    if len(words) < 200:
        found.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        found.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
        found.add("C")
    if re.search(r"[#$%&*|]", text):
        found.add("D")
    return found


def brute_force(docs: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    """Filter every part's documents one by one in all orders."""
    least: dict[str, int] = {}
    for doc, text, _ in docs:
        if doc is not None:
            least[text or ""] = min(doc, least.get(text or "", doc))
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, toxic in labels if toxic == 1}
    parts: dict[str, list] = {}
    for doc, text, lang in docs:
        fails = failing(text or "")
        if doc is not None and least[text or ""] < doc:
            fails.add("E")
        parts.setdefault(lang or "", []).append((doc, fails))
    want, total = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                fails = sum(name in r[1] for r in rows)
                alone = sum(r[1] == {name} for r in rows)
                lost = [sum(r[0] in marked for r in gone) for marked in (good, toxic)]
                want[part, "".join(order), step] = (len(left), len(gone), fails - len(gone), alone, *lost)
                total[part, name] += len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def check(spark, root: str) -> int:
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()]
    got = filter_interactions(spark, root).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in got}
    assert len(found) == len(got)
    assert found == brute_force(docs, labels)
    return len(got)


def test_staged_documents(spark, tables, odd):
    assert check(spark, tables) % 600 == 0
    check(spark, odd)


def test_made_up_rows(spark, tmp_path):
    """Nulls, repeated rows and ids, very long and blank texts, copies across parts, clashing columns."""
    long = "word Other " * 200_000
    fine = " ".join(f"w{i}" for i in range(250))
    rows = [(1, fine, "en"), (2, fine, "de"), (2, fine, "de"), (3, fine, None), (None, fine, "en"), (4, None, "en"), (5, "", ""), (6, "A|\x0bB\x85c", "en")]
    rows += [(7, long, "en"), (8, long + "#", "en"), (0, "é" * 300, "de")]
    named = [(*r, "x", True) for r in rows]
    spark.createDataFrame(named, "doc_id long, text string, lang string, part string, good boolean").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(1, 1, None), (2, 0, 1), (2, 1, 0), (None, 1, 1), (9, 1, 1), (7, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert check(spark, str(tmp_path)) == 3 * 600


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_interactions(spark, str(tmp_path)).count() == 0
