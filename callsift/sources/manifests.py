"""Fetch manifests: text files listing one file location per line.

Manifests are small (one per feed and day), so each is read whole and split into numbered lines,
which keeps the line numbers exact.  The result has the shape of the `manifest_lines` table, so
the manifest operators work on either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.names import date_from_file_name


def read_manifests(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """One row per line of each manifest: `manifest_name`, `line_no` (from 1), `batch_date` (the
    YYYY-MM-DD date in the manifest's name) and the raw `line` (carriage returns kept)."""
    whole = spark.read.text(paths, wholetext=True).select(
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("manifest_name"), "value"
    )
    # A trailing newline ends the last line; it does not start another.
    body = F.regexp_replace("value", r"\n$", "")
    lines = whole.select("manifest_name", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"))
    name_date = F.regexp_extract("manifest_name", r"(\d{4}-\d{2}-\d{2})", 1)
    return lines.select(
        F.url_decode(F.regexp_replace("manifest_name", r"\+", "%2B")).alias("manifest_name"),
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.when(name_date != "", F.to_date(name_date, "yyyy-MM-dd")).alias("batch_date"),
        "line",
    )


def manifest_date(name_column: str = "manifest_name") -> F.Column:
    return date_from_file_name(name_column)
