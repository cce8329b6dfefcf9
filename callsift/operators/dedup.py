"""Deduplication and repeated-row reports.

Everything here starts from one aggregate: the multiplicity of each full row within its file,
`groupBy(source_path, batch_date, 17 data columns).count()`.  Dropping `count` gives the
deduplicated rows, filtering `count > 1` gives the repeated values, and aggregating `count` again
per file gives the ingest audit.  Spark groups NULLs together, so NULLs compare equal, and texts
compare exactly.  Rows are shuffled by all their columns first and counted where they meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.schemas import DATA_COLUMNS, FILE_COLUMNS

ROW_KEY = FILE_COLUMNS + DATA_COLUMNS
# Rows of one file and phone number.
NUMBER_KEY = [*FILE_COLUMNS, "phone_number"]


def row_multiplicity(raw: DataFrame, meet_by: list[str] = ROW_KEY) -> DataFrame:
    """One row per distinct full row of a file with `count`, its number of occurrences.

    Few rows are repeated, so counting before the shuffle would only fill the memory of the tasks that
    read the input with nearly all of their rows.  A later step that needs rows together by some of the
    key columns names them in `meet_by` and saves a shuffle of its own."""
    return raw.repartition(*meet_by).groupBy(*ROW_KEY).count()


def dedup_rows(raw: DataFrame, meet_by: list[str] = ROW_KEY) -> DataFrame:
    """Keep one copy of each full row within its file.  Copies in other files stay."""
    return row_multiplicity(raw, meet_by).select(*ROW_KEY)


def duplicate_groups(multiplicity: DataFrame) -> DataFrame:
    """Full-row values seen more than once in a file, with how often (the kept copy included)."""
    return multiplicity.where(F.col("count") > 1)


def dedup_per_date(raw: DataFrame) -> DataFrame:
    """One row per distinct full row of a batch date, whichever files hold it.

    `files` counts the distinct files holding it that day and `rows` its input rows.  The file
    count is taken from the per-file multiplicities, so no distinct aggregate is needed."""
    return (
        row_multiplicity(raw)
        .groupBy("batch_date", *DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("count").alias("rows"))
    )


def cross_file_duplicates(raw: DataFrame) -> DataFrame:
    """Full rows found in two or more files of the same day, which per-file dedup keeps twice."""
    return dedup_per_date(raw).where(F.col("files") >= 2)


def cross_date_repeats(raw: DataFrame) -> DataFrame:
    """Full-row values present on at least two distinct batch dates."""
    per_date = raw.select("batch_date", *DATA_COLUMNS).distinct()
    return (
        per_date.groupBy(*DATA_COLUMNS)
        .agg(
            F.min("batch_date").alias("first_date"),
            F.max("batch_date").alias("last_date"),
            F.count(F.lit(1)).alias("dates"),
        )
        .where(F.col("dates") >= 2)
    )


def with_fuller_rows(unique: DataFrame) -> DataFrame:
    """Distinct usage rows with `covered`: another row of the file and phone number has the same
    values wherever this one has any, and more of them.

    Each row is also written down once for every set of filled columns that occurs under its number
    and is smaller than its own, with the other columns emptied.  A row that meets such a copy of
    another one is covered, so rows need not be compared in pairs.  Rows without a number never are.
    All steps work on rows that met by `NUMBER_KEY`, so the rows are shuffled once at most."""
    cells = [c for c in DATA_COLUMNS if c != "phone_number"]
    filled = reduce(Column.__add__, (F.col(c).isNotNull().cast("int") * (1 << i) for i, c in enumerate(cells)))
    sets = F.collect_set("filled").over(Window.partitionBy(*NUMBER_KEY))
    known = unique.withColumn("filled", filled).withColumn("sets", F.when(F.col("phone_number").isNotNull(), sets).otherwise(F.array("filled")))
    # Its own set is among them and gives the row itself.
    within = F.filter("sets", lambda s: s.bitwiseAND(F.col("filled")) == s)
    written = known.select(*NUMBER_KEY, *cells, "filled", F.explode(within).alias("set"))
    parts = [F.when(F.col("set").bitwiseAND(1 << i) != 0, F.col(c)).alias(c) for i, c in enumerate(cells)]
    both = written.select(*NUMBER_KEY, *parts, (F.col("set") != F.col("filled")).alias("copy"))
    met = both.groupBy(*NUMBER_KEY, *cells).agg(F.bool_and("copy").alias("only_copies"), F.bool_or("copy").alias("covered"))
    return met.where("not only_copies").select(*ROW_KEY, "covered")
