"""The daily ingest job: raw usage files to processed rows, rejected repeats, audit and ledger.

One scan of the raw files feeds one aggregate, the multiplicity of every full row within its file.
That aggregate is persisted and serves all three outputs: processed rows (its keys, scored),
rejections (keys seen more than once, with their count) and the ingest audit (its counts summed per
file).  Each batch date is its own batch: deduplication, numbering and audit are keyed by file and
date, so running many dates in one job gives the same outputs as running them one by one.

Outputs are replaced, never appended: a rerun of a date rewrites that date's files (dynamic
partition overwrite), and the ledger is written last and only gains names it lacks, so a run that
died midway leaves its files pending and a rerun produces exactly one clean run's outputs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.names import date_from_file_name
from callsift.functions.rules import RiskRules
from callsift.operators import audit, landing, ledger
from callsift.operators.dedup import NUMBER_KEY, dedup_rows, duplicate_groups, row_multiplicity, with_fuller_rows
from callsift.operators.process import score_unique_rows
from callsift.schemas import FILE_COLUMNS, INGEST_AUDIT_SCHEMA, PROCESSED_COLUMNS
from callsift.session import cut_lineage, work_dir
from callsift.sinks import csv_files as sinks
from callsift.sources import csv_files as sources
from callsift.sources.tables import usage_rows


@dataclass(frozen=True)
class OutputLayout:
    """Where the daily job keeps its outputs, all below one root folder."""

    root: str

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    @property
    def names(self) -> str:
        return f"{self.root}/processed_names"

    @property
    def rejections(self) -> str:
        return f"{self.root}/rejections"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def ingest_ledger(self) -> str:
        return f"{self.root}/ledgers/audit_files_log"


def ensure_ledger(spark: SparkSession, path: str, schema=INGEST_AUDIT_SCHEMA, seed: DataFrame | None = None) -> None:
    """Create an empty ledger (or one holding `seed`) at `path` if none exists there yet."""
    if _has_table(spark, path):
        return
    start = seed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if seed is not None else spark.createDataFrame([], schema)
    start.coalesce(1).write.mode("errorifexists").parquet(path)


def read_ledger(spark: SparkSession, path: str, schema=INGEST_AUDIT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _has_table(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).inputFiles()
        return True
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return False
        raise


def recorded_file_offsets(ledger_df: DataFrame) -> DataFrame:
    """Per batch date, how many files with rows the ledger already records (their processed
    outputs are numbered 1..n, so new files of that date are numbered after them)."""
    return (
        ledger_df.where(F.col("records_count") > 0)
        .select(date_from_file_name("file_name").alias("batch_date"))
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("offset"))
    )


NAMES_SCHEMA = "source_path string, processed_file string, batch_date date"


def output_names(spark: SparkSession, files: DataFrame, layout: OutputLayout, offsets: DataFrame | None) -> DataFrame:
    """Processed-file names for a run over some files of their dates.

    A file keeps the name it was stored under.  Others are numbered after the highest number stored
    for their date (or recorded in `offsets`), so no run takes another file's name."""
    if not _has_table(spark, layout.names):
        return landing.processed_file_names(files, offsets)
    stored = spark.read.schema(NAMES_SCHEMA).parquet(layout.names).select(*FILE_COLUMNS, "processed_file")
    number = F.regexp_extract("processed_file", "_([0-9]+)_[^_]*$", 1).cast("int")
    highest = stored.groupBy("batch_date").agg(F.max(number).alias("offset"))
    if offsets is not None:
        highest = highest.unionByName(offsets).groupBy("batch_date").agg(F.max("offset").alias("offset"))
    new = files.join(stored, FILE_COLUMNS, "left_anti")
    return stored.unionByName(landing.processed_file_names(new, highest))


def store_names(names: DataFrame, layout: OutputLayout) -> None:
    """Record the names, replacing those of their dates."""
    rows = names.select("source_path", "processed_file", "batch_date").repartition("batch_date")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(layout.names)


def merged_audit(spark: SparkSession, run_audit: DataFrame, layout: OutputLayout) -> DataFrame:
    """This run's audit rows with the other files' rows of the same days' stored reports."""
    if not _has_csv(spark, layout.audit):
        return run_audit
    days = run_audit.select("processed_date").distinct()
    stored = read_audit_reports(spark, layout).toDF(*[f.name for f in INGEST_AUDIT_SCHEMA.fields])
    others = stored.join(days, "processed_date", "left_semi").join(run_audit, "file_name", "left_anti")
    return cut_lineage(run_audit.unionByName(others.select(*run_audit.columns)))


def _has_csv(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.text(path).inputFiles())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


@dataclass
class BatchRun:
    processed: DataFrame
    audit: DataFrame
    new_ledger_rows: int


def process_batch(
    spark: SparkSession,
    raw: DataFrame,
    files: DataFrame,
    layout: OutputLayout,
    rules: RiskRules | None = None,
    numbering_offsets: DataFrame | None = None,
    steps: tuple[str, ...] = ("processed", "rejections", "audit", "ledger"),
    replace_dates: list[str] | None = None,
) -> BatchRun:
    """Run the daily job over typed raw rows and the listing of their files.

    `steps` lets a caller run a prefix of the job (the outputs are written in this order, the
    ledger last).  With `replace_dates` (a full run of those dates), files are numbered afresh and
    all that is stored of each date's processed rows and rejections is replaced.  Otherwise the run covers some
    files only: stored names are kept, and the outputs and audit rows of other files stay.
    Returns the processed rows and the audit as computed."""
    multiplicity = row_multiplicity(raw).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per file, joined into every per-date write: computed once, not once per write.
    filled = multiplicity.select(*FILE_COLUMNS).distinct()
    partial = replace_dates is None
    names = output_names(spark, filled, layout, numbering_offsets) if partial else landing.processed_file_names(filled)
    days = files.select("batch_date").distinct()
    names = cut_lineage(names.join(F.broadcast(days), "batch_date", "left_semi").select(*FILE_COLUMNS, "processed_file"))
    store_names(names, layout)
    listed = names.join(files, FILE_COLUMNS, "left_semi")
    try:
        processed = score_unique_rows(multiplicity, rules).join(names, FILE_COLUMNS, "inner")
        run_audit = audit.ingest_audit(multiplicity, files)
        if "processed" in steps:
            sinks.write_processed(processed, layout.processed, replace_dates)
            if partial:
                sinks.empty_outputs(processed, listed, layout.processed)
        if "rejections" in steps:
            rejected = duplicate_groups(multiplicity).join(names, FILE_COLUMNS, "inner")
            sinks.write_rejections(rejected, layout.rejections, replace_dates)
            if partial:
                sinks.empty_outputs(rejected, listed, layout.rejections)
        if "audit" in steps:
            sinks.write_audit_report(merged_audit(spark, run_audit, layout) if partial else run_audit, layout.audit)
        added = 0
        if "ledger" in steps:
            dates = [r[0] for r in run_audit.select("processed_date").distinct().collect()]
            report_paths = [f"{layout.audit}/report_date={d.isoformat()}" for d in dates if d is not None]
            staged = sources.scan_audit_report(spark, report_paths) if report_paths else spark.createDataFrame([], INGEST_AUDIT_SCHEMA)
            added = merge_ledger(spark, staged, layout.ingest_ledger)
        return BatchRun(processed=processed, audit=run_audit, new_ledger_rows=added)
    finally:
        multiplicity.unpersist()


def merge_ledger(spark: SparkSession, staged: DataFrame, path: str, schema=INGEST_AUDIT_SCHEMA) -> int:
    """Append the staged rows whose file name the ledger at `path` lacks; return how many."""
    ensure_ledger(spark, path, schema)
    current = read_ledger(spark, path, schema)
    fresh = ledger.new_ledger_rows(staged.select(*[f.name for f in schema.fields]), current).persist()
    try:
        count = fresh.count()
        if count:
            fresh.coalesce(1).write.mode("append").parquet(path)
        return count
    finally:
        fresh.unpersist()


def process_landing(
    spark: SparkSession,
    landing_root: str,
    batch_dates: list[str],
    layout: OutputLayout,
    rules: RiskRules | None = None,
    steps: tuple[str, ...] = ("processed", "rejections", "audit", "ledger"),
    headers: DataFrame | None = None,
    hold_back_invalid: bool = False,
) -> BatchRun:
    """Process the given dates of a landing folder (`<landing_root>/<date>/*.csv`) in one job.

    `headers` may give each file's recorded header line (see `read_raw_files`).  With
    `hold_back_invalid`, files whose header misses or adds columns or reorders them are not read
    (a byte-order mark or trailing carriage return is fine).  Each date's outputs are replaced
    as a whole."""
    listed = sources.list_raw_files(spark, landing_root, batch_dates)
    if hold_back_invalid:
        listed = _valid_only(spark, listed, landing_root, headers)
    batch = sources.read_raw_files(spark, listed, landing_root, headers=headers)
    return process_batch(spark, batch.rows, batch.files, layout, rules, steps=steps, replace_dates=list(batch_dates))


def _valid_only(spark: SparkSession, listed: list[str], landing_root: str, headers: DataFrame | None) -> list[str]:
    """The listed files whose recorded header passes validation (file list is driver metadata)."""
    if headers is None:
        raise ValueError("holding back invalid files needs the recorded header lines")
    issues = headers.select("source_path", landing.header_issues(F.col("header_line")).alias("issues"))
    valid = issues.where(F.forall("issues", lambda x: x.isin("bom", "cr"))).select("source_path")
    listing = sources.file_listing(spark, listed, landing_root)
    return [r["path"] for r in listing.join(valid, "source_path", "left_semi").select("path").collect()]


def process_pending(
    spark: SparkSession,
    landing_root: str,
    batch_dates: list[str],
    layout: OutputLayout,
    rules: RiskRules | None = None,
    headers: DataFrame | None = None,
) -> BatchRun | None:
    """Incremental run: read only the files the ingest ledger has not recorded.  New files are
    numbered after the ones already recorded for their date; other outputs stay untouched."""
    listed = sources.file_listing(spark, sources.list_raw_files(spark, landing_root, batch_dates), landing_root)
    ensure_ledger(spark, layout.ingest_ledger)
    recorded = read_ledger(spark, layout.ingest_ledger)
    pending = ledger.pending_files(listed, recorded).join(listed, FILE_COLUMNS, "inner")
    # The batch's file list is driver-side metadata already; only pending paths are read.
    paths = [r["path"] for r in pending.select("path").collect()]
    if not paths:
        return None
    batch = sources.read_raw_files(spark, paths, landing_root, headers=headers)
    offsets = recorded_file_offsets(recorded)
    return process_batch(spark, batch.rows, batch.files, layout, rules, numbering_offsets=offsets)


def backfill(
    spark: SparkSession,
    landing_root: str,
    first: str,
    last: str,
    layout: OutputLayout,
    rules: RiskRules | None = None,
    headers: DataFrame | None = None,
) -> list[str]:
    """Process every date from `first` to `last` (inclusive) as its own batch, the date given
    explicitly, never read from the clock.  Rerunning a date replaces its outputs."""
    days = [r[0].isoformat() for r in spark.sql(
        f"SELECT explode(sequence(DATE'{first}', DATE'{last}', INTERVAL 1 DAY))"
    ).collect()]
    for day in days:
        process_landing(spark, landing_root, [day], layout, rules, headers=headers)
    return days


def reprocess_files(
    spark: SparkSession,
    landing_root: str,
    files: DataFrame,
    layout: OutputLayout,
    rules: RiskRules | None = None,
    headers: DataFrame | None = None,
) -> None:
    """Process the listed files (`source_path`, `batch_date`) again after corrected copies landed.

    Only their processed rows and rejections are replaced, under the names they were stored with.  The ledger keeps its first
    entry for each file, and the day's audit report is left as first written."""
    days = sorted({r[0].isoformat() for r in files.select("batch_date").distinct().collect()})
    if not days:
        return
    batch = sources.scan_raw_files(spark, landing_root, days, headers=headers)
    targets = files.select(*FILE_COLUMNS).distinct()
    rows = batch.rows.join(targets, FILE_COLUMNS, "left_semi")
    listed = batch.files.join(targets, FILE_COLUMNS, "left_semi")
    process_batch(spark, rows, listed, layout, rules, steps=("processed", "rejections", "ledger"))


def reprocess_relanded(spark: SparkSession, landing_root: str, landed: DataFrame, layout: OutputLayout) -> None:
    """Treat the latest landing of every file delivered more than once as a corrected copy."""
    again = landing.repeated_landings(landed).select("source_path")
    files = landed.select(*FILE_COLUMNS).distinct().join(again, "source_path", "left_semi")
    reprocess_files(spark, landing_root, files, layout, headers=recorded_headers(landed))


def recorded_headers(landed: DataFrame) -> DataFrame:
    """Each landed file's header line as the landing catalog recorded it (latest landing)."""
    return landing.latest_landing(landed).select("source_path", "header_line")


def read_processed(spark: SparkSession, layout: OutputLayout, batch_dates: list[str] | None = None) -> DataFrame:
    """Processed rows stored by the job, with their processed-file name."""
    return sources.scan_processed_files(spark, layout.processed, batch_dates).select(*PROCESSED_COLUMNS, "processed_file")


def read_audit_reports(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """All stored ingest audit reports, read under their report header."""
    return (
        spark.read.option("header", "true")
        .option("mode", "FAILFAST")
        .schema(
            "CDR_file_name string, records_count int, duplicates_count int, final_count int, "
            "Processed_Date date, report_date date"
        )
        .csv(layout.audit)
        .drop("report_date")
    )


def layout_for(root: str) -> OutputLayout:
    return OutputLayout(root=root.rstrip("/") if "://" in root else os.path.abspath(root))


def drop_incomplete_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Processed rows of all staged usage rows without those that repeat a fuller row of their file.

    The removed rows are written to the rejections of the run."""
    rows = cut_lineage(with_fuller_rows(dedup_rows(usage_rows(spark, tables), NUMBER_KEY)))
    rows.where("covered").drop("covered").write.partitionBy("batch_date").parquet(f"{work_dir(spark, 'incomplete')}/rejections")
    return score_unique_rows(rows.where("not covered"))
