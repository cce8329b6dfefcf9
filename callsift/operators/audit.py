"""Per-file audit counts, as the ingest and load audits record them, and reconciliations.

The ingest audit's `duplicates_count` counts distinct repeated values, not surplus rows, so a row
seen three times gives records 3, duplicates 1, final 2.  The processed file still holds one copy;
`file_duplicate_rates` gives the true surplus.  Files without rows keep an audit row of zeros, so
every count is taken from the file listing, left-joined to the row aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.names import date_from_file_name, is_csv_name, source_file_name
from callsift.schemas import FILE_COLUMNS


def file_counts(multiplicity: DataFrame) -> DataFrame:
    """Per file (source path): all rows, distinct rows, and distinct values occurring more than
    once.  A file is its path; every row read from it counts, whatever date the row carries."""
    return multiplicity.groupBy("source_path").agg(
        F.sum("count").alias("records"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("count") > 1).alias("repeated_values"),
    )


def ingest_audit(multiplicity: DataFrame, files: DataFrame) -> DataFrame:
    """Ingest audit: one row per listed '*.csv' file, header-only files included with zeros.

    `files` holds `source_path` and `batch_date` of the files of the run; `multiplicity` is
    :func:`callsift.operators.dedup.row_multiplicity` of their rows."""
    listed = files.where(is_csv_name("source_path")).select(*FILE_COLUMNS).distinct()
    counts = file_counts(multiplicity)
    joined = listed.join(counts, "source_path", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("int")
    duplicates = F.coalesce(F.col("repeated_values"), F.lit(0)).cast("int")
    return joined.select(
        source_file_name("source_path", "batch_date").alias("file_name"),
        records.alias("records_count"),
        duplicates.alias("duplicates_count"),
        (records - duplicates).alias("final_count"),
        F.col("batch_date").alias("processed_date"),
    )


def load_audit(scored: DataFrame, file_column: str = "processed_file") -> DataFrame:
    """Load audit: rows present in each processed file (repeats counted), dated from its name."""
    return scored.groupBy(file_column).agg(F.count(F.lit(1)).cast("int").alias("records_count")).select(
        F.col(file_column).alias("file_name"),
        "records_count",
        date_from_file_name(file_column).alias("processed_date"),
    )


def file_duplicate_rates(multiplicity: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: rows, distinct rows, surplus copies and their share of the rows."""
    listed = files.select(*FILE_COLUMNS).distinct()
    joined = listed.join(file_counts(multiplicity), "source_path", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    distinct_rows = F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_path",
        "batch_date",
        records.alias("records_count"),
        distinct_rows.alias("distinct_rows"),
        (records - distinct_rows).alias("surplus_rows"),
        F.when(records > 0, (records - distinct_rows) / records).alias("surplus_share"),
    )


def ledger_drift(ledger: DataFrame, audit: DataFrame) -> DataFrame:
    """Files in both the ledger and a fresh audit whose recorded counts differ."""
    led = ledger.select(
        "file_name",
        F.col("records_count").alias("ledger_records"),
        F.col("duplicates_count").alias("ledger_duplicates"),
        F.col("final_count").alias("ledger_final"),
    )
    aud = audit.select(
        "file_name",
        F.col("records_count").alias("audit_records"),
        F.col("duplicates_count").alias("audit_duplicates"),
        F.col("final_count").alias("audit_final"),
    )
    differs = (
        ~F.col("ledger_records").eqNullSafe(F.col("audit_records"))
        | ~F.col("ledger_duplicates").eqNullSafe(F.col("audit_duplicates"))
        | ~F.col("ledger_final").eqNullSafe(F.col("audit_final"))
    )
    return (
        led.join(aud, "file_name", "inner")
        .where(differs)
        .select(
            "file_name",
            "ledger_records",
            "audit_records",
            "ledger_duplicates",
            "audit_duplicates",
            "ledger_final",
            "audit_final",
        )
    )


def load_reconciliation(scored: DataFrame, ledger: DataFrame, file_column: str = "processed_file") -> DataFrame:
    """Processed files against the load ledger: `match`, `differs`, `not_recorded` or `no_file`."""
    present = scored.groupBy(F.col(file_column).alias("file_name")).agg(F.count(F.lit(1)).alias("file_rows"))
    recorded = ledger.select("file_name", F.col("records_count").alias("ledger_records"))
    joined = present.join(recorded, "file_name", "full_outer")
    status = (
        F.when(F.col("file_rows").isNull(), F.lit("no_file"))
        .when(F.col("ledger_records").isNull(), F.lit("not_recorded"))
        .when(F.col("file_rows") == F.col("ledger_records"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "file_name",
        F.coalesce(F.col("file_rows"), F.lit(0)).cast("bigint").alias("file_rows"),
        "ledger_records",
        status.alias("status"),
    )
