"""Readers of the staged tables a deployment keeps next to its landing area.

`usage_rows` holds one row per data line of every landed CSV file, already bound by header name,
with the label as spelled in the file.  `landed_files` records each arrival of a file,
`manifest_lines` the fetch lists, `ingest_ledger` and `load_ledger` the audit ledgers left by
earlier runs, and `scored_rows` the processed files of earlier dates.  All are Parquet, so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.names import is_csv_name
from callsift.functions.rules import parse_label
from callsift.schemas import DATA_COLUMNS, FILE_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One staged table, `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def typed_usage(rows: DataFrame, csv_only: bool = True) -> DataFrame:
    """Raw usage rows as the jobs see them: the 17 data columns in declared order and the label
    read as a boolean; other values stay as written.  With `csv_only`, only files named '*.csv'
    (lower case) are kept, as the daily job reads no other files."""
    if csv_only:
        rows = rows.where(is_csv_name("source_path"))
    return rows.select(
        *FILE_COLUMNS,
        *[c for c in DATA_COLUMNS if c != "is_fraud"],
        parse_label("is_fraud").alias("is_fraud"),
    )


def usage_rows(spark: SparkSession, root: str, csv_only: bool = True) -> DataFrame:
    """Typed raw usage rows of every landed file, all dates, repeats kept."""
    return typed_usage(read_table(spark, root, "usage_rows"), csv_only)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def landed_sources(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct landed source path with its batch date."""
    return landed_files(spark, root).select("source_path", "batch_date").distinct()


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_rows")


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_ledger")


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_ledger")


def manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifest_lines")


def raw_label_text(spark: SparkSession, root: str) -> DataFrame:
    """The label column exactly as written, with the file identity."""
    return read_table(spark, root, "usage_rows").select(*FILE_COLUMNS, F.col("is_fraud").alias("raw_label"))
