from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from callsift.llm.phrase_mining import Trie, collocations, frequent_phrases, top_collocations

COLUMNS = ("lang", "phrase", "a", "l", "r", "n", "score")


def brute_force(rows: list[tuple], least: int) -> set[tuple]:
    """Collocations of (lang, text) rows, counted phrase by phrase."""
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    found = set()
    for lang, seen in counts.items():
        n = totals[lang]
        frequent = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        covered = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        for p, a in frequent.items():
            if 100 * covered[p] < 100 * a:
                cuts = [(1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.add((lang, " ".join(p), a, seen[p[:k]], seen[p[k:]], n, score))
    return found


def made_up_rows() -> list[tuple]:
    """Made-up texts: set phrases, overlapping repeats, signs, odd letters, one very long text."""
    rng = random.Random(4)
    phrases = ["new York city", "a a a", "once upon a time there", "été chaud", "x\x00y z", "ice\tcream", "end. Of line", "one, two"]
    rows = []
    for number in range(300):
        words = [rng.choice(phrases) if rng.random() < 0.4 else f"w{rng.randint(0, 12)}" for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice([" ", "  ", "\t"]).join(words)))
    return [*rows, ("en", None), (None, ""), ("fr", "seul"), ("de", "ha " * 50_000), rows[0], rows[0]]


@pytest.mark.parametrize("limit", [1_000_000, 7])
def test_equals_brute_force(spark, limit):
    rows = made_up_rows()
    texts = spark.createDataFrame(rows, "lang string, text string").fillna({"lang": "und", "text": ""})
    got = collocations(*frequent_phrases(texts, least=12 if limit > 7 else 150, limit=limit)).collect()
    found = {tuple(r[c] for c in COLUMNS) for r in got}
    assert len(found) == len(got) > 3
    assert found == brute_force(rows, 12 if limit > 7 else 150)


def test_every_document(spark, tables):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    want = defaultdict(list)
    for row in brute_force(rows, 100):
        want[row[0]].append(row)
    ranked = set()
    for found in want.values():
        found.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked |= {(*row, rank) for rank, row in enumerate(found[:2000], 1)}
    got = top_collocations(spark, tables).collect()
    assert {(*(r[c] for c in COLUMNS), r["rank"]) for r in got} == ranked


def test_large_counts_stay_exact(spark):
    n = 10**14 + 7
    counts = spark.createDataFrame([("en", "a b", 2, 10**12), ("en", "a", 1, 10**13 + 1), ("en", "b", 1, 10**12 + 3)], "lang string, phrase string, size int, a long")
    row = collocations(counts, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row.score == 1000 * 10**12 * n // ((10**13 + 1) * (10**12 + 3))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert top_collocations(spark, str(tmp_path)).count() == 0


def test_trie_stays_short():
    """A trie's array is a few times as long as its nodes, though some words have very many followers."""
    rng = np.random.default_rng(1)
    lengths = rng.integers(2, 6, 100_000)
    words = np.minimum(rng.zipf(1.2, lengths.sum()), 20_000)
    trie = Trie(words, lengths, np.arange(len(lengths)))
    assert len(trie.base) < 8 * (trie.check >= 0).sum()
