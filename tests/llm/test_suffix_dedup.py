from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from callsift.llm.suffix_dedup import Shard, common_prefixes, repeated_bytes_report, repeated_spans, suffix_array, with_spans


def brute_force(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for r in raw:
        for i in range(len(r) - length + 1):
            seen[r[i : i + length]] = seen.get(r[i : i + length], 0) + 1
    out = []
    for r in raw:
        spans: list[tuple[int, int]] = []
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + length)
                else:
                    spans.append((i, i + length))
        out.append(spans)
    return out


def varied_texts() -> list[str | None]:
    """Texts made up for the test: passages at random places, periodic runs, copies, blanks."""
    rng = random.Random(3)
    letters = "abcdefgh é\n"
    passages = ["".join(rng.choice(letters) for _ in range(n)) for n in (30, 47, 48, 49, 60, 120, 400)]
    out: list[str | None] = [None, "", "ab", "ab" * 200, "xyz" * 90, "ab" * 30]
    for _ in range(120):
        text = ""
        for _ in range(rng.randrange(5)):
            text += "".join(rng.choice(letters) for _ in range(rng.randrange(90))) + rng.choice(passages)
        out.append(text)
    return out + out[-3:]


@pytest.mark.parametrize("shard_bytes", [1_000_000, 300])
def test_spans_match_brute_force(spark, shard_bytes):
    texts = varied_texts()
    docs = spark.createDataFrame([(t, "k", i) for i, t in enumerate(texts)], "text string, key string, doc_id long")
    got = {r.doc_id: [tuple(s) for s in r.spans or []] for r in with_spans(docs, repeated_spans(docs, 48, shard_bytes)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 48)


def test_rows_sharing_an_id(spark):
    text = "".join(random.Random(1).choice("abcdef") for _ in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text[:150]), (None, "x")], "doc_id long, text string")
    got = sorted(len(r.spans or []) for r in with_spans(docs, repeated_spans(docs)).collect())
    assert got == [0, 0, 1, 1]


def test_suffix_array_and_common_prefixes():
    text = np.array([random.Random(2).choice(b"ab") for _ in range(3000)], np.uint8)
    raw = text.tobytes()
    order = suffix_array(text, 3000)
    assert order.tolist() == sorted(range(3000), key=lambda i: raw[i:])
    shared = common_prefixes(text, order, 64)
    for k in range(1, 3000):
        a, b = raw[order[k - 1] :], raw[order[k] :]
        n = next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))
        assert shared[k] == min(n, 64)


def test_passages_longer_than_the_strings():
    """Rows made up for the test share passages of varied length; only strings that occur twice are repeats."""
    for seed in range(60):
        rng = random.Random(seed)

        def letters(low: int, high: int, rng=rng) -> str:
            return "".join(rng.choice("ab") for _ in range(rng.randrange(low, high)))

        passages = [letters(190, 300), letters(190, 300)]
        texts = [letters(10, 60) + rng.choice(passages) + letters(10, 60) for _ in range(8)]
        spans = Shard([(i, 0, t.encode()) for i, t in enumerate(texts)], 200).spans().to_pylist()
        want = [(i, *span) for i, found in enumerate(brute_force(texts, 200)) for span in found]
        got: list[tuple[int, int, int]] = []
        for s in spans:
            if got and got[-1][0] == s["key"] and s["start"] <= got[-1][2]:
                got[-1] = (s["key"], got[-1][1], s["stop"])
            else:
                got.append((s["key"], s["start"], s["stop"]))
        assert got == want


def test_report_of_a_table(spark, tables):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect())
    spans = brute_force([t for _, t in docs], 200)
    want = set()
    for (doc, text), cuts in zip(docs, spans, strict=True):
        raw, kept, at = (text or "").encode(), b"", 0
        for a, b in cuts:
            kept, at = kept + raw[at:a], b
        removed = sum(b - a for a, b in cuts)
        want.add((doc, len(raw), removed, len(cuts), hashlib.sha256(kept + raw[at:]).hexdigest()))
    assert {tuple(r) for r in repeated_bytes_report(spark, tables).collect()} == want
