"""Operators over the landing catalog: file names, headers, arrivals and fetch manifests.

These work on file-level metadata (one row per landing or manifest line), which is orders of
magnitude smaller than the usage rows, so windows over a batch date are cheap here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.names import is_csv_name, processed_file_name, source_file_name
from callsift.schemas import FILE_COLUMNS, HEADER_TO_NAME, RAW_HEADERS

BOM = "\ufeff"  # byte-order mark some exporters put before the header


def latest_landing(landed: DataFrame) -> DataFrame:
    """One row per source path: its latest landing (ties broken by the larger file id)."""
    return landed.groupBy("source_path").agg(
        F.max_by(F.struct(*[c for c in landed.columns if c != "source_path"]), F.struct("landed_at", "file_id")).alias(
            "_last"
        )
    ).select("source_path", "_last.*")


def source_file_names(landed: DataFrame) -> DataFrame:
    """Ledger name of every distinct landed source path."""
    return (
        landed.select("source_path", "batch_date")
        .distinct()
        .select("source_path", "batch_date", source_file_name("source_path", "batch_date").alias("file_name"))
    )


def processed_file_names(files_with_rows: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """Number each date's files by source path (code-point order) from 1, or after `offsets`.

    `files_with_rows` lists `source_path`, `batch_date` of '*.csv' files holding at least one row;
    `offsets` may give per `batch_date` the number of files already numbered that day."""
    files = files_with_rows.where(is_csv_name("source_path")).select(*FILE_COLUMNS).distinct()
    rank = F.row_number().over(Window.partitionBy("batch_date").orderBy("source_path"))
    ranked = files.withColumn("_rank", rank)
    if offsets is not None:
        ranked = ranked.join(offsets.select("batch_date", F.col("offset").alias("_offset")), "batch_date", "left")
        ranked = ranked.withColumn("_rank", F.col("_rank") + F.coalesce(F.col("_offset"), F.lit(0)))
    return ranked.select("source_path", "batch_date", processed_file_name("_rank", "batch_date").alias("processed_file"))


def _name_map() -> Column:
    pairs = []
    for header, name in HEADER_TO_NAME.items():
        pairs += [F.lit(header), F.lit(name)]
    return F.create_map(*pairs)


def header_names(landed: DataFrame) -> DataFrame:
    """Each source path's header (latest landing) split at every comma, nothing trimmed, with the
    snake-case name of every exactly matching raw header name; other names pass through."""
    last = latest_landing(landed)
    exploded = last.select("source_path", F.posexplode(F.split(F.col("header_line"), ",", -1)).alias("_pos", "raw_name"))
    return exploded.select(
        "source_path",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.coalesce(F.try_element_at(_name_map(), F.col("raw_name")), F.col("raw_name")).alias("column_name"),
    )


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def header_issues(header: Column) -> Column:
    """Issues of a raw header line against the declared layout, in a fixed order:
    'bom', 'cr', 'missing:<name>' in declared order, 'extra:<name>' in header order, 'order'."""
    has_bom = header.startswith(BOM)
    no_bom = F.regexp_replace(header, "^" + BOM, "")
    has_cr = no_bom.endswith("\r")
    clean = F.regexp_replace(no_bom, "\r$", "")
    names = F.split(clean, ",", -1)
    declared = F.array(*[F.lit(h) for h in RAW_HEADERS])
    missing = F.transform(F.filter(declared, lambda x: ~F.array_contains(names, x)), lambda x: F.concat(F.lit("missing:"), x))
    extra = F.transform(F.filter(names, lambda x: ~F.array_contains(declared, x)), lambda x: F.concat(F.lit("extra:"), x))
    order = F.when(
        (F.size(missing) == 0) & (F.size(extra) == 0) & (names != declared), F.array(F.lit("order"))
    ).otherwise(_empty_strings())
    return F.concat(
        F.when(has_bom, F.array(F.lit("bom"))).otherwise(_empty_strings()),
        F.when(has_cr, F.array(F.lit("cr"))).otherwise(_empty_strings()),
        missing,
        extra,
        order,
    )


def validate_headers(landed: DataFrame) -> DataFrame:
    """One row per source path: header issues and whether the file may be processed.  A header
    is valid when its only issues are a byte-order mark or a trailing carriage return."""
    last = latest_landing(landed)
    issues = header_issues(F.col("header_line"))
    return last.select("source_path", "batch_date", issues.alias("issues")).select(
        "source_path",
        "batch_date",
        F.forall("issues", lambda x: x.isin("bom", "cr")).alias("valid"),
        "issues",
    )


def late_files(landed: DataFrame) -> DataFrame:
    """Paths whose first landing fell on a calendar day after their batch date."""
    first = landed.groupBy("source_path", "batch_date").agg(F.min("landed_at").alias("first_landed_at"))
    days = F.datediff(F.to_date("first_landed_at"), F.col("batch_date"))
    return first.withColumn("days_late", days.cast("int")).where(F.col("days_late") > 0)


def repeated_landings(landed: DataFrame) -> DataFrame:
    """Paths delivered more than once, with their ids in ascending order and a size check."""
    return (
        landed.groupBy("source_path")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.array_sort(F.collect_list("file_id")).alias("file_ids"),
            (F.min("size_bytes") == F.max("size_bytes")).alias("same_size"),
        )
        .where(F.col("landings") > 1)
    )


def out_of_order_landings(landed: DataFrame) -> DataFrame:
    """Files whose first landing came after a file of a later batch date had already landed.

    A stream that takes files in landing order has moved on to a later date when such a file
    arrives, so its date is processed in more than one piece.  Per file the first landing counts.
    Per batch date, `later_date_landed_at` is the earliest first landing of any file of a later
    date: a running minimum over the dates, one row per date, so the single window holds as many
    rows as there are days.  `seconds_behind` is how long after that moment the file landed."""
    first = landed.groupBy("source_path", "batch_date").agg(F.min("landed_at").alias("first_landed_at"))
    per_date = first.groupBy("batch_date").agg(F.min("first_landed_at").alias("_date_first"))
    later_dates = Window.orderBy(F.col("batch_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    moved_on = per_date.select("batch_date", F.min("_date_first").over(later_dates).alias("later_date_landed_at"))
    behind = F.timestamp_diff("MICROSECOND", F.col("later_date_landed_at"), F.col("first_landed_at")) / F.lit(1_000_000.0)
    return (
        first.join(moved_on, "batch_date", "inner")
        .where(F.col("later_date_landed_at") < F.col("first_landed_at"))
        .select("source_path", "batch_date", "first_landed_at", "later_date_landed_at", behind.alias("seconds_behind"))
    )


def manifest_entry(line: Column | str) -> Column:
    """A manifest line without its trailing carriage returns and surrounding white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def manifest_entries(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per distinct (manifest, entry) with its first line, line count and landing."""
    entries = lines.withColumn("entry", manifest_entry("line")).where(F.col("entry") != "")
    grouped = entries.groupBy("manifest_name", "entry").agg(
        F.min("batch_date").alias("batch_date"),
        F.min("line_no").alias("first_line_no"),
        F.count(F.lit(1)).alias("lines"),
    )
    urls = landed.select(F.col("source_url").alias("entry")).distinct().withColumn("_landed", F.lit(True))
    return grouped.join(urls, "entry", "left").select(
        "manifest_name",
        "batch_date",
        "entry",
        F.col("first_line_no").cast("int").alias("first_line_no"),
        "lines",
        F.coalesce(F.col("_landed"), F.lit(False)).alias("landed"),
    )


def manifest_reconciliation(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Per manifest: distinct entries, how many landed or are missing, completeness, and the
    landed files of its date that no manifest of that date lists."""
    entries = manifest_entries(lines, landed)
    per_manifest = entries.groupBy("manifest_name").agg(
        F.min("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if("landed").alias("landed_entries"),
    )
    listed = entries.select("batch_date", F.col("entry").alias("source_url")).distinct()
    landed_urls = landed.select("batch_date", "source_url").distinct()
    unlisted = (
        landed_urls.join(listed, ["batch_date", "source_url"], "left_anti")
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("unlisted_files"))
    )
    return per_manifest.join(unlisted, "batch_date", "left").select(
        "manifest_name",
        "batch_date",
        "entries",
        "landed_entries",
        (F.col("entries") - F.col("landed_entries")).alias("missing_entries"),
        (F.col("entries") == F.col("landed_entries")).alias("complete"),
        F.coalesce(F.col("unlisted_files"), F.lit(0)).cast("bigint").alias("unlisted_files"),
    )


def file_lineage(landed: DataFrame, multiplicity: DataFrame, processed_names: DataFrame) -> DataFrame:
    """Each landed path with its ledger name, processed name, landings and row counts."""
    paths = landed.groupBy("source_path", "batch_date").agg(F.count(F.lit(1)).alias("landings"))
    counts = multiplicity.groupBy("source_path").agg(
        F.sum("count").alias("records_count"), F.count(F.lit(1)).alias("processed_rows")
    )
    return (
        paths.join(counts, "source_path", "left")
        .join(processed_names.select(*FILE_COLUMNS, "processed_file"), FILE_COLUMNS, "left")
        .select(
            "source_path",
            "batch_date",
            source_file_name("source_path", "batch_date").alias("file_name"),
            "processed_file",
            "landings",
            F.coalesce(F.col("records_count"), F.lit(0)).cast("bigint").alias("records_count"),
            F.coalesce(F.col("processed_rows"), F.lit(0)).cast("bigint").alias("processed_rows"),
        )
    )

