from __future__ import annotations

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from callsift.llm import hidden_markov as hmm


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def test_counts_and_base_scores(spark, tables):
    docs = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = {d for d in docs if zlib.crc32(str(d).encode()) % 7 == 2}
    count = Counter(t for d, ts in docs.items() if d not in held for t in ts)
    total, kinds = sum(count.values()), len(count)
    rows = hmm.document_likelihoods(spark, tables).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ts = docs[r.doc_id]
        base = sum(math.log10((count[t] + 1) / (total + kinds + 1)) for t in ts)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(ts), sum(t in count for t in ts), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base) + 1e-9
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def small_model(random: np.random.Generator) -> hmm.Model:
    def share(*shape: int) -> np.ndarray:
        x = random.random(shape)
        return x / x.sum(-1, keepdims=True)

    return hmm.Model(share(3), share(3, 3), share(3, hmm.CLASSES), share(3))


def test_likelihood_and_counts_match_all_paths():
    model = small_model(np.random.default_rng(3))
    classes, lengths = np.array([5, 9, 9, 0, 7, 7, 1]), np.array([4, 1, 2])
    got = hmm.log_likelihood(model, classes, lengths)
    counts = hmm.expected_counts(model, classes, np.array([0, 4, 5]), lengths, np.ones(3, bool))
    starts, moves = np.zeros(3), np.zeros((3, 3))
    for a, n, log in zip((0, 4, 5), lengths, got, strict=True):
        paths = {}
        for p in itertools.product(range(3), repeat=int(n)):
            steps = math.prod(model.move[x, y] for x, y in itertools.pairwise(p))
            paths[p] = model.start[p[0]] * steps * math.prod(model.emit[s, classes[a + i]] for i, s in enumerate(p))
        assert abs(log - math.log10(sum(paths.values()))) < 1e-9
        for p, w in paths.items():
            starts[p[0]] += w / sum(paths.values())
            for x, y in itertools.pairwise(p):
                moves[x, y] += w / sum(paths.values())
    assert np.allclose(counts[:3], starts)
    assert np.allclose(counts[3:12].reshape(3, 3), moves)
    assert np.isclose(counts[12:].sum(), lengths.sum())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "a B b", 0), (3, "a zz", 1)], "doc_id long, text string, held int")
    got = {(r.doc_id, r.n_tokens): r for r in hmm.score_texts(docs, F.col("held") == 1).collect()}
    assert set(got) == {(1, 1), (None, 4), (3, 3)}
    assert got[(3, 3)].n_known == 2
    assert all(r.score < 0 and r.train_tokens == 6 for r in got.values())
    assert all(r.n_known == 0 for r in hmm.score_texts(docs, F.lit(True)).collect())
    assert hmm.score_texts(docs.limit(0), F.lit(False)).count() == 0
