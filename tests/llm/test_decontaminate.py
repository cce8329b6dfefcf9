from __future__ import annotations

import os
import random

from callsift.llm.decontaminate import common_subsequence, contaminated_documents, find_leaks


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(a, b) == table[-1][-1]


def test_finds_passages_and_no_other_documents(spark):
    """Every item that stands word for word in a document is found, and most of any found item is there."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = {r.doc_id: " ".join((r.text or "").lower().split()) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    items = {r.item_id: " ".join(r.text.lower().split()) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    whole = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    rows = contaminated_documents(spark, root).collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    assert len(whole) > 50
    assert len(whole - got) <= 0.01 * len(whole), sorted(whole - got)[:5]
    for doc, item in got - whole:
        terms = items[item].split()
        assert sum(t in set(docs[doc].split()) for t in terms) > 0.55 * len(terms)
    assert len({d for d, _ in got} - {d for d, _ in whole}) <= 0.05 * len(whole), sorted(got - whole)[:9]


def test_paraphrases_and_odd_rows(spark):
    # Texts made up for the test.
    rng = random.Random(9)
    pool = [f"word{i}" for i in range(3000)]
    items = [[rng.choice(pool) for _ in range(n)] for n in (12, 25, 60)]
    docs = [" ".join(rng.choice(pool) for _ in range(200)) for _ in range(60)]
    for k, item in enumerate(items):
        changed = [w if i % 6 else rng.choice(pool) for i, w in enumerate(item)]
        docs[k] = f"{docs[k]} {' '.join(changed).title()}\n{docs[k + 9]}"
    rows = [(i, t, 0) for i, t in enumerate(docs)] + [(90, None, 0), (91, "", 0), (0, docs[0], 0)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, ""), (None, "x")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(texts, bench).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert find_leaks(texts, bench.where("item_id > 5")).count() == 0
    assert find_leaks(texts.limit(0), bench).count() == 0


def test_paraphrase_after_a_stray_quote(spark):
    """A few words of an item early in a text do not hide the paraphrase that follows much later."""
    # Texts made up for the test.
    rng = random.Random(4)
    pool = [f"word{i}" for i in range(3000)]
    items = [[rng.choice(pool) for _ in range(160)] for _ in range(12)]
    docs = []
    for item in items:
        around = [[rng.choice(pool) for _ in range(400)] for _ in range(3)]
        changed = [f"new{rng.randrange(3000)}" for _ in range(50)] + item[50:]
        docs.append(" ".join([*around[0], *item[40:56], *around[1], *changed, *around[2]]))
    texts = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(texts, bench).collect()} == {(i, i) for i in range(len(items))}


def test_short_paraphrases(spark):
    """Short items with a fifth of their words replaced are found wherever windows fall on them."""
    # Texts made up for the test.
    rng = random.Random(12)
    pool, common = [f"word{i}" for i in range(4000)], [f"the{i}" for i in range(40)]

    def text(n: int) -> list[str]:
        return [rng.choice(common if rng.random() < 0.4 else pool) for _ in range(n)]

    items = [text(rng.randrange(15, 23)) for _ in range(200)]
    docs = []
    for i, item in enumerate(items):
        for offset in range(8):
            replaced = set(rng.sample(range(len(item)), len(item) // 5))
            changed = [f"new{rng.randrange(9000)}" if k in replaced else w for k, w in enumerate(item)]
            docs.append((i * 8 + offset, " ".join([*text(80 + offset), *changed, *text(80)])))
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(texts, bench).collect()}
    missed = [doc for doc, _ in docs if (doc, doc // 8) not in found]
    assert len(missed) <= 0.001 * len(docs), missed
