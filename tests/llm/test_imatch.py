from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from callsift.llm.imatch import fingerprint_documents


def test_every_document(spark, tables):
    docs = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").collect()), reverse=True)
    want = {}
    for (doc, text), (_, after) in zip(docs, docs[1:] + docs[:1], strict=True):
        n = len(text)
        want[doc] = (n, hashlib.sha256((text[: n - n // 3] + after[: n // 3]).encode()).hexdigest())
    got = fingerprint_documents(spark, tables).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want
    by_text: dict[str, set] = {}
    for r in got:
        by_text.setdefault(dict(docs)[r.doc_id], set()).add(r.fingerprint)
    assert all(len(v) == 1 for v in by_text.values())


def test_edits_stay_closer_than_other_texts(spark, odd):
    rows = fingerprint_documents(spark, odd)
    assert rows.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    edited, after = rows.where("n_chars > 300").agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert edited > 0.2 > 0.02 > after, (edited, after)


def test_few_rows(spark, tmp_path):
    spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "a b")], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    got = fingerprint_documents(spark, str(tmp_path)).collect()
    assert sorted(r.n_chars for r in got) == [0, 0, 0, 3]
