from __future__ import annotations

import itertools
import os

import numpy as np

from callsift.llm.language_id import document_languages, fit, label_documents, marginals


def test_forward_backward_matches_all_paths():
    random = np.random.default_rng(2)
    emission, transitions = random.normal(size=(9, 3)), random.normal(size=(3, 3))
    first, length = np.array([0, 4, 5]), np.array([4, 1, 4])
    got, pairs = marginals(emission, transitions, first, length)
    want, want_pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for a, n in zip(first, length, strict=True):
        paths = list(itertools.product(range(3), repeat=int(n)))
        weight = np.array([np.exp(sum(emission[a + i, s] for i, s in enumerate(p)) + sum(transitions[x, y] for x, y in itertools.pairwise(p))) for p in paths])
        for p, w in zip(paths, weight / weight.sum(), strict=True):
            for i, s in enumerate(p):
                want[a + i, s] += w
            for x, y in itertools.pairwise(p):
                want_pairs[x, y] += w
    assert np.allclose(got, want)
    assert np.allclose(pairs, want_pairs)


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, root).join(langs, "doc_id").where("held_out and lang is not null").toPandas()
    assert len(rows) > 1000
    assert (rows.lang_pred == rows.lang).mean() > 0.98, (rows.lang_pred == rows.lang).mean()


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(i, "the cat and the dog" if i % 2 else "le chat et le chien", "en" if i % 2 else "fr", 0) for i in range(40)]
    rows += [(50, None, "en", 0), (51, "12 %%", "fr", 0), (52, "", None, 0), (None, "the dog", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r.lang_pred for r in label_documents(docs, fit(docs), "doc_id").collect()}
    assert (got[1], got[2], got[50], got[51], got[52], got[None]) == ("en", "fr", "und", "und", "und", "en")
    assert fit(docs.where("lang is null")) is None
    assert {r.lang_pred for r in label_documents(docs, None, "doc_id").collect()} == {"und"}
