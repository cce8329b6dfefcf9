"""CSV sinks of the daily job: processed rows, rejected repeats and the ingest audit report.

Outputs are laid out as `<root>/batch_date=<day>/processed_file=<name>/part-*.csv`, so each source
file's rows sit in their own output inside the folder of their batch date.  Before writing, rows
are redistributed with a REBALANCE hint on (date, file): adaptive execution then coalesces small
files' rows into one task and splits a very large file across several, so no single writer holds
a hot file and small files do not fan out into many parts.  Dynamic partition overwrite replaces
exactly the outputs that a run writes.  A full run of some dates also empties what else is stored for
them; a partial run (pending files, corrected files) leaves every other file alone.
Nothing is staged on the driver.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.schemas import INGEST_REPORT_HEADER, NAME_TO_HEADER, PROCESSED_COLUMNS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "partitionOverwriteMode": "dynamic",
}
PARTITION_COLUMNS = ["batch_date", "processed_file"]


def _write(df: DataFrame, path: str, partition_by: list[str]) -> None:
    rebalanced = df.hint("rebalance", *partition_by)
    writer = rebalanced.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy(*partition_by)
    writer.csv(path)


def _replace_dates(df: DataFrame, root: str, dates: list[str]) -> None:
    """Replace all outputs of the dates in one job, however many dates there are.

    Outputs that an earlier run stored for them and that get no rows now are left empty."""
    spark = df.sparkSession
    stored = _stored_outputs(spark, root, dates)
    _write(df.where(F.col("batch_date").isin([date.fromisoformat(day) for day in dates])), root, PARTITION_COLUMNS)
    if stored:
        empty_outputs(df, spark.createDataFrame(stored, "batch_date date, processed_file string"), root)


def _stored_outputs(spark: SparkSession, root: str, dates: list[str]) -> list[tuple[date, str]]:
    """Date and name of each output stored for the dates."""
    try:
        files = spark.read.option("basePath", root).text(f"{root}/batch_date={{{','.join(dates)}}}").inputFiles()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    found = {output for file in files for output in re.findall("/batch_date=([^/]+)/processed_file=([^/]+)/", file)}
    return [(date.fromisoformat(day), name) for day, name in sorted(found)]


def write_processed(processed: DataFrame, root: str, replace_dates: list[str] | None = None) -> None:
    """Processed rows (with `processed_file`) as header CSV, one output per source file.

    With `replace_dates`, everything stored for those dates is replaced, so a file that no longer
    lands loses its old rows; otherwise only the written files' outputs are replaced."""
    cols = [c for c in PROCESSED_COLUMNS if c != "batch_date"] + PARTITION_COLUMNS
    if replace_dates is None:
        _write(processed.select(*cols), root, PARTITION_COLUMNS)
    else:
        _replace_dates(processed.select(*cols), root, replace_dates)


def write_rejections(rejected: DataFrame, root: str, replace_dates: list[str] | None = None) -> None:
    """Repeated rows with their multiplicity, under the raw header names, one output per file."""
    renamed = [F.col(c).alias(NAME_TO_HEADER[c]) for c in NAME_TO_HEADER]
    cols = [F.col("source_path"), *renamed, F.col("count"), *[F.col(c) for c in PARTITION_COLUMNS]]
    if replace_dates is None:
        _write(rejected.select(*cols), root, PARTITION_COLUMNS)
    else:
        _replace_dates(rejected.select(*cols), root, replace_dates)


def empty_outputs(written: DataFrame, names: DataFrame, root: str) -> None:
    """Replace the stored outputs of listed files that got no rows this time by empty ones.

    A dynamic overwrite leaves the folders of such files as they were.  `names` has one row per file
    of the run; those without rows are few."""
    spark = written.sparkSession
    bare = names.join(written.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti")
    for row in bare.select(*PARTITION_COLUMNS).toLocalIterator():
        # The name as Spark escapes it in a folder name: stored names hold no character it changes.
        folder = f"{root}/batch_date={row['batch_date'].isoformat()}/processed_file={row['processed_file']}"
        try:
            stored = spark.read.text(folder)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        stored.limit(0).write.mode("overwrite").text(folder)


def write_audit_report(audit: DataFrame, root: str) -> None:
    """The ingest audit under its report header, one report per processed date.  A rerun replaces
    that date's report.  The audit has one row per file, so one task per date writes it."""
    names = dict(zip(["file_name", "records_count", "duplicates_count", "final_count", "processed_date"], INGEST_REPORT_HEADER, strict=True))
    report = audit.select(*[F.col(c).alias(h) for c, h in names.items()], F.col("processed_date").alias("report_date"))
    (
        report.repartition("report_date")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("report_date")
        .csv(root)
    )


def write_load_audit_report(audit: DataFrame, root: str) -> None:
    """The load audit (`file_name`, `records_count`, `processed_date`), one report per date."""
    report = audit.select("file_name", "records_count", "processed_date", F.col("processed_date").alias("report_date"))
    (
        report.repartition("report_date")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("report_date")
        .csv(root)
    )
