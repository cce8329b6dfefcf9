from __future__ import annotations

import os

import numpy as np

from callsift.llm.quality_classifier import fit, fit_temperature, quality_scores, score


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = quality_scores(spark, root).join(labels, "doc_id").where("held_out and quality is not null").toPandas()
    bad, good = rows[rows.quality == 0], rows[rows.quality == 1]
    assert len(bad) > 50
    assert (bad.predicted == 0).mean() > 0.9, (bad.predicted == 0).mean()
    assert (good.predicted == 1).mean() > 0.98, (good.predicted == 1).mean()


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(i, "a b c d" if i % 2 else "x!! y!! z!!", i % 2) for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, None, 1), (99, "", 1)], "doc_id long, text string, score int")
    labels = docs.selectExpr("doc_id", "score as label")
    scores = {r.doc_id: r.score for r in score(docs, fit(docs, labels)).collect()}
    assert len(scores) == 62
    assert scores[1] > 0.5 > scores[2]
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in score(docs, fit(docs, labels.limit(0))).collect()} == {0.5}
    assert {r.score for r in score(docs, fit(docs, labels.where("label = 1"))).collect()} == {1.0}


def test_temperature():
    random = np.random.default_rng(1)
    logit = random.normal(0, 2, 20_000)
    y = random.random(20_000) < 1 / (1 + np.exp(-logit))
    assert 2.7 < fit_temperature(logit * 3, y) < 3.4
