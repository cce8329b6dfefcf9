"""The end-to-end daily run: resolve fetch manifests to landed files, process the files of every
manifest that fully resolved, then load the processed rows and audit them.

A manifest with an entry that never landed fails as a whole and none of its files is processed;
the failures are reported, not raised, so complete manifests still go through.  Only the resolved
files are read from the landing folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators import landing
from callsift.plans import daily, loading
from callsift.schemas import FILE_COLUMNS
from callsift.sources import csv_files as sources


@dataclass
class DailyRun:
    """`processed` holds the rows of this run's files, None if they have none."""

    processed: DataFrame | None
    failed_manifests: list[tuple[str, list[str]]]
    load: loading.LoadRun | None


def resolve_manifests(lines: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(files of fully resolved manifests, unresolved entries of failed manifests)."""
    entries = landing.manifest_entries(lines, landed)
    failed = entries.where(~F.col("landed")).select("manifest_name", "entry")
    complete = entries.join(failed.select("manifest_name").distinct(), "manifest_name", "left_anti").select("entry")
    urls = landed.select(F.col("source_url").alias("entry"), *FILE_COLUMNS).distinct()
    files = complete.join(urls, "entry", "inner").select(*FILE_COLUMNS).distinct()
    return files, failed


def run_daily(
    spark: SparkSession,
    landing_root: str,
    lines: DataFrame,
    landed: DataFrame,
    layout: daily.OutputLayout,
    warehouse: loading.Warehouse,
) -> DailyRun:
    files, failed = resolve_manifests(lines, landed)
    problems: dict[str, list[str]] = {}
    for r in failed.collect():
        problems.setdefault(r["manifest_name"], []).append(r["entry"])
    days = sorted({r[0].isoformat() for r in files.select("batch_date").distinct().collect()})
    if not days:
        return DailyRun(processed=None, failed_manifests=sorted(problems.items()), load=None)
    listed = sources.file_listing(spark, sources.list_raw_files(spark, landing_root, days), landing_root)
    chosen = [r["path"] for r in listed.join(files, FILE_COLUMNS, "left_semi").select("path").collect()]
    batch = sources.read_raw_files(spark, chosen, landing_root, headers=daily.recorded_headers(landed))
    daily.process_batch(spark, batch.rows, batch.files, layout)
    filled = [day for day in days if sources.has_processed_files(spark, layout.processed, day)]
    if not filled:  # only files without rows
        return DailyRun(processed=None, failed_manifests=sorted(problems.items()), load=None)
    # A load replaces whole dates, so it takes all files stored for them, other manifests' included.
    stored = daily.read_processed(spark, layout, filled)
    load = loading.load_batches(spark, stored, warehouse, audit_root=f"{layout.root}/load_audit")
    return DailyRun(processed=stored.join(files, FILE_COLUMNS, "left_semi"), failed_manifests=sorted(problems.items()), load=load)


def run_daily_from_manifest_files(
    spark: SparkSession,
    landing_root: str,
    manifest_paths: list[str] | str,
    landed: DataFrame,
    layout: daily.OutputLayout,
    warehouse: loading.Warehouse,
) -> DailyRun:
    """The daily run starting from manifest text files rather than a staged manifest table."""
    from callsift.sources.manifests import read_manifests

    return run_daily(spark, landing_root, read_manifests(spark, manifest_paths), landed, layout, warehouse)
