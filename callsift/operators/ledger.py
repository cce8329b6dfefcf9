"""Audit ledgers: insert-if-absent merges and the pending-file check.

A ledger holds one row per file name and the first write wins: later runs never change an
existing row, even when their counts differ.  Both operations are anti joins on the name, which
Spark plans as a broadcast or shuffled hash join depending on the ledger's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.names import is_csv_name, source_file_name


def one_row_per_key(staged: DataFrame, key: str = "file_name") -> DataFrame:
    """Keep one staged row per key: the first by the other columns, NULLs first."""
    others = [c for c in staged.columns if c != key]
    order = [F.col(c).asc_nulls_first() for c in others] or [F.lit(1)]
    w = Window.partitionBy(key).orderBy(*order)
    return staged.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def new_ledger_rows(staged: DataFrame, ledger: DataFrame, key: str = "file_name") -> DataFrame:
    """Staged rows whose key is not yet in the ledger, one per key."""
    fresh = one_row_per_key(staged.where(F.col(key).isNotNull()), key)
    return fresh.join(ledger.select(key).where(F.col(key).isNotNull()), key, "left_anti").select(*ledger.columns)


def insert_if_absent(staged: DataFrame, ledger: DataFrame, key: str = "file_name") -> DataFrame:
    """The ledger after the merge: every existing row unchanged plus the new keys' rows."""
    return ledger.unionByName(new_ledger_rows(staged, ledger, key))


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed '*.csv' files whose ledger name is not recorded; a file listed twice appears once."""
    named = (
        files.where(is_csv_name("source_path"))
        .select("source_path", "batch_date")
        .distinct()
        .withColumn("file_name", source_file_name("source_path", "batch_date"))
    )
    return named.join(ledger.select("file_name"), "file_name", "left_anti").select(
        "source_path", "batch_date", "file_name"
    )
