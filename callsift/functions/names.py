"""File naming rules: ledger names of source files and names of processed outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_csv_name(path: Column | str) -> Column:
    """The file name ends in '.csv' in lower case; '.CSV' and other files are never read."""
    return _col(path).endswith(".csv")


def source_file_name(path: Column | str, batch_date: Column | str) -> Column:
    """Ingest-ledger name of a source file: base name less one trailing lower-case '.csv', then
    '_', the batch date as YYYY-MM-DD and '.csv'.  The same base name on two dates gives two names.
    Names keep spaces, case and non-ASCII letters exactly as written."""
    stem = F.regexp_replace(base_name(path), r"\.csv$", "")
    return F.concat(stem, F.lit("_"), F.date_format(_col(batch_date), "yyyy-MM-dd"), F.lit(".csv"))


def processed_file_name(rank: Column | str, batch_date: Column | str) -> Column:
    """Name of the processed output of the `rank`-th source file of a batch date."""
    return F.format_string(
        "CDR_Processed_%d_%s.csv", _col(rank), F.date_format(_col(batch_date), "yyyy-MM-dd")
    )


def date_from_file_name(name: Column | str) -> Column:
    """The YYYY-MM-DD date just before the final '.csv' of a file name (NULL if there is none)."""
    text = F.regexp_extract(_col(name), r"(\d{4}-\d{2}-\d{2})\.csv$", 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))
