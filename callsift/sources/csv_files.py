"""CSV sources: raw usage files of a landing folder, processed files, and audit reports.

Raw files differ in layout: columns may be swapped, an extra column may appear, the label may be
missing, and a header may carry a byte-order mark or a trailing carriage return.  A multi-file CSV
scan with one schema binds columns by position, which would silently misread such files.  So the
raw scan reads all files of the batch in one pass as positional text cells, recognises each file's
header row among them, and binds every cell to its column by the header name of its file.  The
header table has one row per file; it joins back to the rows as a broadcast when the file count
is within a fixed bound and as a shuffled join beyond it.  Text in a numeric column fails the scan.

Most files of a feed share a few layouts.  Where headers are recorded, the files of the most frequent ones
are read with declared column types in their own column order, which costs a fraction of binding cells.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.functions.rules import parse_label
from callsift.schemas import (
    DATA_TYPES,
    FILE_COLUMNS,
    INGEST_AUDIT_SCHEMA,
    NAME_TO_HEADER,
    RAW_HEADERS,
    processed_struct,
)

# Largest number of files whose header table (a few hundred bytes per file) is broadcast to the
# row scan; beyond it the table is joined by a shuffle, where adaptive execution splits a hot file.
HEADER_BROADCAST_FILES = 50_000
# A row with at least this many known header names is a header row (data rows hold numbers).
HEADER_MIN_NAMES = 3
# Number of layouts whose files are read with declared types; files of all others are bound cell by cell.
TYPED_LAYOUTS = 4


class NoInputFiles(Exception):
    """A batch was asked to read a folder or list that holds no input file."""


@dataclass
class RawBatch:
    """Rows of a raw scan and the files listed for it (header-only files included)."""

    rows: DataFrame
    files: DataFrame
    file_count: int


def _decoded_path(col: Column) -> Column:
    # File paths arrive as URIs; decode them so names keep spaces and non-ASCII letters.
    return F.url_decode(F.regexp_replace(col, r"\+", "%2B"))


def _path_key(col: Column) -> Column:
    # A listed URI with an empty authority (file:///x) is spelled file:/x by the scan's metadata.
    return F.regexp_replace(col, r"^([A-Za-z][A-Za-z0-9+.-]*:)///", "$1/")


def _relative_source_path(path: Column, landing_root: str) -> Column:
    """`<landing folder name>/<day>/<file>`: the path below the landing folder's parent."""
    folder = landing_root.rstrip("/").split("/")[-1]
    tail = F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)
    return F.concat(F.lit(folder + "/"), tail)


def _cell_schema(width: int) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])


def _clean_name(cell: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(cell, "^\\ufeff", ""), "\r$", "")


def _list_csv(spark: SparkSession, folders: list[str]) -> list[str]:
    files: list[str] = []
    for folder in folders:
        probe = spark.read.format("text").option("pathGlobFilter", "*.csv").load(folder)
        files += probe.inputFiles()
    return files


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.IntegerType | T.LongType | T.DoubleType)


def _converted(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return parse_label(text)
    if _is_numeric(dtype):
        return text.try_cast(dtype)
    return text


def _checked(text: Column, value: Column, name: str, where: Column) -> Column:
    """Fail on a numeric cell whose text is not a number."""
    message = F.concat(F.lit(f"text in numeric column {name}: '"), text, F.lit("' in "), where)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)


def list_raw_files(spark: SparkSession, landing_root: str, batch_dates: list[str]) -> list[str]:
    """Every '*.csv' file (lower case) directly in `<landing_root>/<date>/` for each date.
    Raises :class:`NoInputFiles` for a date without files."""
    listed: list[str] = []
    for day in batch_dates:
        folder = f"{landing_root.rstrip('/')}/{day}"
        found = _list_csv(spark, [folder]) if _exists(spark, folder) else []
        if not found:
            raise NoInputFiles(f"no CSV files for batch date {day} in {folder}")
        listed += found
    return listed


def file_listing(spark: SparkSession, paths: list[str], landing_root: str) -> DataFrame:
    """`source_path` and `batch_date` of listed files (one row per file)."""
    decoded = _decoded_path(F.col("_path"))
    return spark.createDataFrame([(p,) for p in paths], "_path string").select(
        _relative_source_path(decoded, landing_root).alias("source_path"),
        F.to_date(F.regexp_extract(decoded, r"/([^/]+)/[^/]+$", 1), "yyyy-MM-dd").alias("batch_date"),
        F.col("_path").alias("path"),
    )


def scan_raw_files(
    spark: SparkSession,
    landing_root: str,
    batch_dates: list[str],
    headers: DataFrame | None = None,
) -> RawBatch:
    """Read every '*.csv' file (lower case) directly in `<landing_root>/<date>/` for each date.

    Returns typed rows (`source_path`, `batch_date`, the 17 data columns) bound by header name, and
    the listed files.  Raises :class:`NoInputFiles` for a date without files."""
    listed = list_raw_files(spark, landing_root, batch_dates)
    return read_raw_files(spark, listed, landing_root, headers)


def read_raw_files(
    spark: SparkSession,
    listed: list[str],
    landing_root: str,
    headers: DataFrame | None = None,
) -> RawBatch:
    """Read the given raw files of a landing folder, binding columns by each file's header.

    `headers` may give each file's raw first line (`source_path`, `header_line`), as a landing
    catalog records it; the files are then read in a single pass.  Without it, header rows are
    recognised among the rows, which costs a second pass over the files."""
    if not listed:
        raise NoInputFiles(f"no CSV files to read in {landing_root}")
    width = _widest(spark, listed, landing_root, headers)
    listing = file_listing(spark, listed, landing_root)
    files = listing.withColumn("_path", _path_key(F.col("path"))).drop("path")
    layouts = _frequent_layouts(listing, headers) if headers is not None else []
    parts = [_read_typed(spark, paths, names, width, _for_join(files, len(listed))) for names, paths in layouts]
    typed = {path for _, paths in layouts for path in paths}
    others = [path for path in listed if path not in typed]
    if others:
        parts.append(_read_cells(spark, others, width, files, headers, len(listed)))
    return RawBatch(rows=reduce(DataFrame.unionByName, parts), files=files.drop("_path"), file_count=len(listed))


def _for_join(per_file: DataFrame, files: int) -> DataFrame:
    """Mark a table of `files` rows for broadcast if their number is within the bound."""
    return F.broadcast(per_file) if files <= HEADER_BROADCAST_FILES else per_file


def _patterns(listed: list[str]) -> list[str]:
    """Listed names are URIs (percent-encoded); the reader takes them decoded, as patterns."""
    return [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(p)) for p in listed]


def _frequent_layouts(listing: DataFrame, headers: DataFrame) -> list[tuple[list[str], list[str]]]:
    """Column names and files of the most frequent layouts that have a numeric column."""
    names = F.transform(F.split("header_line", ",", -1), _clean_name)
    numeric = F.array(*[F.lit(NAME_TO_HEADER[n]) for n, t in DATA_TYPES.items() if _is_numeric(t)])
    layouts = (
        listing.join(headers, "source_path")
        .groupBy(names.alias("names"))
        .agg(F.collect_set("path").alias("paths"))
        .where(F.arrays_overlap("names", numeric))
        .orderBy(F.size("paths").desc(), "names")
    )
    return [(r["names"], r["paths"]) for r in layouts.limit(TYPED_LAYOUTS).collect()]


def _read_typed(spark: SparkSession, listed: list[str], names: list[str], width: int, files: DataFrame) -> DataFrame:
    """Typed rows of files that all have the columns `names`.

    The reader keeps the text of each line that does not fit the types or the number of columns: the
    header and unusual lines, such as numbers with spaces around them.  Those are bound cell by cell."""
    at = {n: names.index(NAME_TO_HEADER[n]) for n in DATA_TYPES if NAME_TO_HEADER[n] in names}
    fields = _cell_schema(len(names)).fields
    for n, i in at.items():
        if _is_numeric(DATA_TYPES[n]):
            fields[i] = T.StructField(f"_c{i}", DATA_TYPES[n])
    lines = (
        spark.read.schema(T.StructType([*fields, T.StructField("_unread_cells", T.StringType())]))
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_unread_cells")
        .csv(_patterns(listed))
        .withColumn("_path", F.col("_metadata.file_path"))
        .withColumn("_cells", F.from_csv("_unread_cells", ", ".join(f"_c{i} string" for i in range(width))))
    )
    header = F.array(*[F.lit(name) for name in names], *[F.lit(None).cast("string")] * (width - len(names)))
    cleaned = F.array(*[_clean_name(F.col(f"_cells._c{i}")) for i in range(width)])
    # The reader checks only columns that are asked for: a number is, so that it keeps every header line.
    number = next(F.col(f"_c{i}") for n, i in at.items() if _is_numeric(DATA_TYPES[n]))
    data = lines.where(number.isNotNull() | F.col("_unread_cells").isNull() | (cleaned != header)).join(files, "_path")

    def value(name: str, dtype: T.DataType) -> Column:
        if name not in at:
            return F.lit(None).cast(dtype)
        cell, text = F.col(f"_c{at[name]}"), F.col(f"_cells._c{at[name]}")
        if not _is_numeric(dtype):
            return _converted(F.when(F.col("_unread_cells").isNull(), cell).otherwise(text), dtype)
        return F.when(F.col("_unread_cells").isNull(), cell).otherwise(_checked(text, _converted(text, dtype), name, F.col("_path")))

    return data.select(*FILE_COLUMNS, *[value(n, t).alias(n) for n, t in DATA_TYPES.items()])


def _read_cells(
    spark: SparkSession, listed: list[str], width: int, files: DataFrame, headers: DataFrame | None, file_count: int
) -> DataFrame:
    """Typed rows of files of any layout, each cell bound by the header of its file."""
    cells = (
        spark.read.schema(_cell_schema(width))
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(_patterns(listed))
        .select(
            F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("_cells"),
            F.col("_metadata.file_path").alias("_path"),
        )
    )
    if headers is not None:
        known = headers.select("source_path", F.split(F.col("header_line"), ",", -1).alias("_raw_names"))
        per_file = files.join(known, "source_path", "left").select(
            "_path",
            "source_path",
            "batch_date",
            F.col("_raw_names"),
            F.transform("_raw_names", _clean_name).alias("_names"),
        )
    else:
        per_file = files.join(_detected_headers(cells, width), "_path", "left").withColumn("_raw_names", F.col("_names"))
    per_file = per_file.select(
        "_path",
        "source_path",
        "batch_date",
        "_raw_names",
        F.col("_raw_names")[0].alias("_first_raw"),
        F.col("_names")[0].alias("_first_clean"),
        *[(F.array_position("_names", NAME_TO_HEADER[n]) - 1).cast("int").alias(f"_at_{n}") for n in DATA_TYPES],
    )
    data = cells.join(_for_join(per_file, file_count), "_path", "left")
    data = data.where(~_is_header_row(F.col("_cells"), width, detected=headers is None))
    found = F.when(
        F.col("_raw_names").isNull(), F.raise_error(F.concat(F.lit("no header known for "), F.col("_path")))
    ).otherwise(F.col("source_path"))
    # Three projections, so each cell is extracted once and cast once: Spark does not share
    # repeated subexpressions across the branches of a conditional.
    texts = data.select(
        found.alias("source_path"),
        "batch_date",
        "_path",
        *[F.when(F.col(f"_at_{n}") >= 0, F.get(F.col("_cells"), F.col(f"_at_{n}"))).alias(n) for n in DATA_TYPES],
    )
    cast = texts.select(
        "source_path",
        "batch_date",
        "_path",
        *[F.col(n).alias(f"_text_{n}") for n, t in DATA_TYPES.items() if _is_numeric(t)],
        *[_converted(F.col(n), t).alias(n) for n, t in DATA_TYPES.items()],
    )
    return cast.select(
        "source_path",
        "batch_date",
        *[_checked(F.col(f"_text_{n}"), F.col(n), n, F.col("_path")).alias(n) if _is_numeric(t) else F.col(n) for n, t in DATA_TYPES.items()],
    )


def _known_names_in(cells: Column) -> Column:
    known = F.array(*[F.lit(h) for h in RAW_HEADERS])
    return F.size(F.array_intersect(cells, known))


def _widest(spark: SparkSession, listed: list[str], landing_root: str, headers: DataFrame | None) -> int:
    """Number of cells to read: the widest recorded header of the files, or else their widest line."""
    if headers is None:
        lines = spark.read.text(_patterns(listed)).select(F.col("value").alias("header_line"))
    else:
        lines = headers.join(F.broadcast(file_listing(spark, listed, landing_root)), "source_path", "left_semi")
    commas = F.length("header_line") - F.length(F.replace(F.col("header_line"), F.lit(","), F.lit("")))
    return max(len(DATA_TYPES), (lines.agg(F.max(commas)).first()[0] or 0) + 1)


def _is_header_row(cells: Column, width: int, detected: bool) -> Column:
    """The row is its file's header line.  With a recorded header, a data row's first cell can
    only equal the header's first name if the row is the header, so one string comparison per row
    screens the rows before the full comparison.  Without one, a header is the row holding the
    declared names (a data row holds numbers, so at most its two text fields could match)."""
    if detected:
        return _known_names_in(cells) >= HEADER_MIN_NAMES
    first = F.get(cells, 0)
    screen = F.coalesce((first == F.col("_first_raw")) | (first == F.col("_first_clean")), F.lit(False))
    return screen & (_cleaned_cells(cells, width) == _cleaned_cells(F.col("_raw_names"), width))


def _cleaned_cells(cells: Column, width: int) -> Column:
    """The first `width` cells, cleaned, padded with NULLs.  Built cell by cell rather than with
    a lambda, so the row filter stays inside whole-stage code generation."""
    return F.array(*[_clean_name(F.get(cells, i)) for i in range(width)])


def _detected_headers(cells: DataFrame, width: int) -> DataFrame:
    """Each file's header, recognised among its rows (one pass over the files)."""
    headers = (
        cells.where(_known_names_in(F.col("_cells")) >= HEADER_MIN_NAMES)
        .groupBy("_path")
        .agg(F.count(F.lit(1)).alias("_headers"), F.max(F.transform("_cells", _clean_name)).alias("_names"))
    )
    checked = (
        F.when(F.col("_headers") > 1, F.raise_error(F.concat(F.lit("repeated header row in "), F.col("_path"))))
        .otherwise(F.col("_names"))
    )
    return headers.select("_path", checked.alias("_names"))


def _exists(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.format("text").load(folder).inputFiles()
        return True
    except Exception as err:  # Spark reports a missing path as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def has_processed_files(spark: SparkSession, processed_root: str, day: str) -> bool:
    folder = f"{processed_root.rstrip('/')}/batch_date={day}"
    return _exists(spark, folder) and bool(_list_csv_recursive(spark, folder))


def scan_processed_files(spark: SparkSession, processed_root: str, batch_dates: list[str] | None = None) -> DataFrame:
    """Read processed files back with declared types.  Files sit under
    `<root>/batch_date=<day>/processed_file=<name>/`; the two folder levels become columns.
    Raises :class:`NoInputFiles` for a requested date without files."""
    schema = processed_struct()
    data_fields = [f for f in schema.fields if f.name != "batch_date"]
    full = T.StructType(data_fields + [T.StructField("batch_date", T.DateType()), T.StructField("processed_file", T.StringType())])
    root = processed_root.rstrip("/")
    paths = [f"{root}/batch_date={d}" for d in batch_dates] if batch_dates else [root]
    for p, d in zip(paths, batch_dates or [None], strict=False):
        if not _exists(spark, p) or not _list_csv_recursive(spark, p):
            raise NoInputFiles(f"no processed files for batch date {d} in {p}")
    reader = spark.read.schema(full).option("header", "true").option("mode", "FAILFAST").option("basePath", root)
    return reader.csv(paths)


def _list_csv_recursive(spark: SparkSession, path: str) -> list[str]:
    return spark.read.format("text").load(path).inputFiles()


def scan_audit_report(spark: SparkSession, path: str, schema: T.StructType = INGEST_AUDIT_SCHEMA) -> DataFrame:
    """Stage an audit report: header line skipped, fields bound by position and typed like the
    ledger, whatever the header says.  A line that does not parse fails the read."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )

