"""Per-file invariants of the daily job's outputs over the staged tables, and manifest
resolution for the end-to-end run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from callsift.operators import audit, dedup
from callsift.operators.process import score_unique_rows
from callsift.plans.run import resolve_manifests
from callsift.sources.tables import landed_files, manifest_lines, usage_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_processed_rows_follow_audit(spark, root):
    mult = dedup.row_multiplicity(usage_rows(spark, root))
    processed = score_unique_rows(mult).groupBy("source_path").agg(F.count(F.lit(1)).alias("processed"))
    surplus = mult.groupBy("source_path").agg(F.sum(F.col("count") - 1).alias("surplus"), F.max("count").alias("most"))
    audited = audit.ingest_audit(mult, landed_files(spark, root))
    per_file = {r["source_path"]: r for r in processed.join(surplus, "source_path").collect()}
    records = {r[0]: r[1] for r in mult.groupBy("source_path").agg(F.sum("count")).collect()}
    for path, r in per_file.items():
        assert r["processed"] == records[path] - r["surplus"]
    finals = {r["file_name"]: r["final_count"] for r in audited.collect()}
    names = {p: p.split("/")[-1].removesuffix(".csv") for p in per_file}
    for path, r in per_file.items():
        day = [k for k in finals if k.startswith(names[path] + "_")]
        final = finals[day[0]]
        assert final >= r["processed"]
        assert (final == r["processed"]) == (r["most"] <= 2)


def test_manifests_resolve_to_landed_files(spark, root):
    files, failed = resolve_manifests(manifest_lines(spark, root), landed_files(spark, root))
    failed_names = {r[0] for r in failed.select("manifest_name").distinct().collect()}
    assert failed_names, "the staged manifests list files that never landed"
    resolved = {r[0] for r in files.select("source_path").collect()}
    landed = {r[0] for r in landed_files(spark, root).select("source_path").collect()}
    assert resolved and resolved <= landed
