"""File-level reports over the landing catalog, the usage rows and the ledgers, each
`(spark, tables_root)`: audits, names, headers, arrivals, manifests and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.names import is_csv_name
from callsift.operators import audit, landing, ledger
from callsift.operators.dedup import row_multiplicity
from callsift.sources import tables

# Ledger name of a source path, as DuckDB SQL over a `source_path` and a `batch_date` column.
LEDGER_NAME_SQL = (
    "regexp_replace(regexp_extract(source_path, '[^/]*$'), '\\.csv$', '') || '_' "
    "|| strftime(batch_date, '%Y-%m-%d') || '.csv'"
)

TYPED_CSV_USAGE_SQL = """
SELECT source_path, batch_date, phone_number, account_length, vmail_message,
       day_mins, day_calls, day_charge, eve_mins, eve_calls, eve_charge,
       night_mins, night_calls, night_charge, intl_mins, intl_calls, intl_charge, custserv_calls,
       CASE WHEN lower(is_fraud) IN ('true', '1') THEN true
            WHEN lower(is_fraud) IN ('false', '0') THEN false END AS is_fraud
FROM usage_rows WHERE source_path LIKE '%.csv'
"""


def _multiplicity(spark: SparkSession, root: str, csv_only: bool = True) -> DataFrame:
    return row_multiplicity(tables.usage_rows(spark, root, csv_only))


def ingest_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ingest audit of every landed '*.csv' file, as the daily job records it."""
    return audit.ingest_audit(_multiplicity(spark, root), tables.landed_files(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest_audit_rows(spark, root)


INGEST_AUDIT_SQL = f"""
WITH typed AS ({TYPED_CSV_USAGE_SQL}),
per_file AS (
  SELECT source_path, sum(c) AS records, count(*) FILTER (WHERE c > 1) AS dups
  FROM (SELECT source_path, count(*) AS c FROM typed
        GROUP BY source_path, batch_date, phone_number, account_length, vmail_message, day_mins, day_calls,
                 day_charge, eve_mins, eve_calls, eve_charge, night_mins, night_calls, night_charge,
                 intl_mins, intl_calls, intl_charge, custserv_calls, is_fraud)
  GROUP BY source_path
),
files AS (SELECT DISTINCT source_path, batch_date FROM landed_files WHERE source_path LIKE '%.csv')
SELECT {LEDGER_NAME_SQL} AS file_name,
       CAST(coalesce(records, 0) AS INTEGER) AS records_count,
       CAST(coalesce(dups, 0) AS INTEGER) AS duplicates_count,
       CAST(coalesce(records, 0) - coalesce(dups, 0) AS INTEGER) AS final_count,
       batch_date AS processed_date
FROM files LEFT JOIN per_file USING (source_path)
"""


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.load_audit(tables.scored_rows(spark, root))


LOAD_AUDIT_SQL = """
SELECT processed_file AS file_name, CAST(count(*) AS INTEGER) AS records_count,
       CAST(strptime(regexp_extract(processed_file, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1), '%Y-%m-%d') AS DATE)
         AS processed_date
FROM scored_rows GROUP BY processed_file
"""


def file_duplicate_rates(spark: SparkSession, root: str) -> DataFrame:
    return audit.file_duplicate_rates(_multiplicity(spark, root, csv_only=False), tables.landed_files(spark, root))


FILE_DUPLICATE_RATES_SQL = """
WITH per_file AS (
  SELECT source_path, count(*) AS records, count(DISTINCT (
           batch_date, phone_number, account_length, vmail_message, day_mins, day_calls, day_charge, eve_mins,
           eve_calls, eve_charge, night_mins, night_calls, night_charge, intl_mins, intl_calls, intl_charge,
           custserv_calls, lower(is_fraud) IN ('true', '1'), lower(is_fraud) IN ('false', '0'))) AS uniq
  FROM usage_rows GROUP BY source_path
), files AS (SELECT DISTINCT source_path, batch_date FROM landed_files)
SELECT source_path, batch_date, coalesce(records, 0) AS records_count, coalesce(uniq, 0) AS distinct_rows,
       coalesce(records, 0) - coalesce(uniq, 0) AS surplus_rows,
       CASE WHEN coalesce(records, 0) > 0 THEN (records - uniq) / records END AS surplus_share
FROM files LEFT JOIN per_file USING (source_path)
"""


def processed_names(spark: SparkSession, root: str) -> DataFrame:
    """Processed-file names of the '*.csv' files holding at least one usage row.

    A file belongs to the date of its folder, whatever dates its rows carry."""
    folder = F.to_date(F.element_at(F.split("source_path", "/"), -2))
    files = tables.usage_rows(spark, root).select("source_path", folder.alias("batch_date")).distinct()
    return landing.processed_file_names(files)


def processed_file_name(spark: SparkSession, root: str) -> DataFrame:
    return processed_names(spark, root)


PROCESSED_FILE_NAME_SQL = """
SELECT source_path, batch_date,
       'CDR_Processed_' || CAST(row_number() OVER (PARTITION BY batch_date ORDER BY source_path) AS VARCHAR)
       || '_' || strftime(batch_date, '%Y-%m-%d') || '.csv' AS processed_file
FROM (SELECT DISTINCT source_path, CAST(string_split(source_path, '/')[-2] AS DATE) AS batch_date
      FROM usage_rows WHERE source_path LIKE '%.csv')
"""


def source_file_name(spark: SparkSession, root: str) -> DataFrame:
    return landing.source_file_names(tables.landed_files(spark, root))


SOURCE_FILE_NAME_SQL = f"""
SELECT source_path, batch_date, {LEDGER_NAME_SQL} AS file_name
FROM (SELECT DISTINCT source_path, batch_date FROM landed_files)
"""


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    return landing.file_lineage(
        tables.landed_files(spark, root), _multiplicity(spark, root, csv_only=False), processed_names(spark, root)
    )


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    return landing.header_names(tables.landed_files(spark, root))


def validate_file_headers(spark: SparkSession, root: str) -> DataFrame:
    return landing.validate_headers(tables.landed_files(spark, root))


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    return landing.late_files(tables.landed_files(spark, root)).select(
        "source_path", "batch_date", "first_landed_at", "days_late"
    )


LATE_FILE_REPORT_SQL = """
SELECT source_path, batch_date, first_landed_at,
       CAST(datediff('day', batch_date, CAST(first_landed_at AS DATE)) AS INTEGER) AS days_late
FROM (SELECT source_path, batch_date, min(landed_at) AS first_landed_at FROM landed_files GROUP BY ALL)
WHERE CAST(first_landed_at AS DATE) > batch_date
"""


def out_of_order_landings(spark: SparkSession, root: str) -> DataFrame:
    return landing.out_of_order_landings(tables.landed_files(spark, root))


OUT_OF_ORDER_LANDINGS_SQL = """
WITH first AS (
  SELECT source_path, batch_date, min(landed_at) AS first_landed_at FROM landed_files GROUP BY ALL
), per_date AS (
  SELECT batch_date, min(first_landed_at) AS date_first FROM first GROUP BY batch_date
), moved_on AS (
  SELECT d.batch_date,
         (SELECT min(p.date_first) FROM per_date p WHERE p.batch_date > d.batch_date) AS later_date_landed_at
  FROM per_date d
)
SELECT f.source_path, f.batch_date, f.first_landed_at, m.later_date_landed_at,
       (epoch_us(f.first_landed_at) - epoch_us(m.later_date_landed_at)) / 1000000.0 AS seconds_behind
FROM first f JOIN moved_on m ON f.batch_date = m.batch_date
WHERE m.later_date_landed_at < f.first_landed_at
"""


def repeated_landings(spark: SparkSession, root: str) -> DataFrame:
    return landing.repeated_landings(tables.landed_files(spark, root))


REPEATED_LANDINGS_SQL = """
SELECT source_path, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       list_sort(list(file_id)) AS file_ids, min(size_bytes) = max(size_bytes) AS same_size
FROM landed_files GROUP BY source_path HAVING count(*) > 1
"""


def scan_manifest(spark: SparkSession, root: str) -> DataFrame:
    return landing.manifest_entries(tables.manifest_lines(spark, root), tables.landed_files(spark, root))


MANIFEST_ENTRIES_SQL = """
WITH e AS (
  SELECT manifest_name, batch_date, line_no,
         regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS entry
  FROM manifest_lines
), g AS (
  SELECT manifest_name, entry, min(batch_date) AS batch_date, CAST(min(line_no) AS INTEGER) AS first_line_no,
         count(*) AS lines
  FROM e WHERE entry <> '' GROUP BY manifest_name, entry
)
SELECT g.*, entry IN (SELECT source_url FROM landed_files) AS landed FROM g
"""
SCAN_MANIFEST_SQL = MANIFEST_ENTRIES_SQL


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return landing.manifest_reconciliation(tables.manifest_lines(spark, root), tables.landed_files(spark, root))


MANIFEST_RECONCILIATION_SQL = f"""
WITH entries AS ({MANIFEST_ENTRIES_SQL}),
per_manifest AS (
  SELECT manifest_name, min(batch_date) AS batch_date, count(*) AS entries,
         count(*) FILTER (WHERE landed) AS landed_entries
  FROM entries GROUP BY manifest_name
),
unlisted AS (
  SELECT batch_date, count(*) AS unlisted_files FROM (
    SELECT DISTINCT batch_date, source_url FROM landed_files l
    WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.batch_date = l.batch_date AND e.entry = l.source_url)
  ) GROUP BY batch_date
)
SELECT manifest_name, batch_date, entries, landed_entries, entries - landed_entries AS missing_entries,
       entries = landed_entries AS complete, coalesce(unlisted_files, 0) AS unlisted_files
FROM per_manifest LEFT JOIN unlisted USING (batch_date)
"""


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return ledger.pending_files(tables.landed_files(spark, root), tables.ingest_ledger(spark, root))


PENDING_FILES_SQL = f"""
SELECT source_path, batch_date, file_name FROM (
  SELECT DISTINCT source_path, batch_date, {LEDGER_NAME_SQL} AS file_name
  FROM landed_files WHERE source_path LIKE '%.csv'
) WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger WHERE file_name IS NOT NULL)
"""


def ledger_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return audit.ledger_drift(tables.ingest_ledger(spark, root), ingest_audit_rows(spark, root))


LEDGER_DRIFT_REPORT_SQL = f"""
WITH a AS ({INGEST_AUDIT_SQL})
SELECT l.file_name, l.records_count AS ledger_records, a.records_count AS audit_records,
       l.duplicates_count AS ledger_duplicates, a.duplicates_count AS audit_duplicates,
       l.final_count AS ledger_final, a.final_count AS audit_final
FROM ingest_ledger l JOIN a USING (file_name)
WHERE l.records_count IS DISTINCT FROM a.records_count OR l.duplicates_count IS DISTINCT FROM a.duplicates_count
   OR l.final_count IS DISTINCT FROM a.final_count
"""


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audit.load_reconciliation(tables.scored_rows(spark, root), tables.load_ledger(spark, root))


LOAD_RECONCILIATION_SQL = """
WITH f AS (SELECT processed_file AS file_name, count(*) AS file_rows FROM scored_rows GROUP BY 1)
SELECT file_name, coalesce(file_rows, 0) AS file_rows, l.records_count AS ledger_records,
       CASE WHEN file_rows IS NULL THEN 'no_file' WHEN l.file_name IS NULL THEN 'not_recorded'
            WHEN file_rows = l.records_count THEN 'match' ELSE 'differs' END AS status
FROM f FULL OUTER JOIN load_ledger l USING (file_name)
"""


def preview_ledger(ledger_df: DataFrame, table_name: str, n: int = 5) -> DataFrame:
    """The `n` rows with the smallest file names, in code-point order."""
    return (
        ledger_df.orderBy(F.col("file_name").asc_nulls_first())
        .limit(n)
        .select(F.lit(table_name).alias("table_name"), "file_name", "records_count", "processed_date")
    )


def preview_tables(spark: SparkSession, root: str) -> DataFrame:
    return preview_ledger(tables.ingest_ledger(spark, root), "ingest_ledger").unionByName(
        preview_ledger(tables.load_ledger(spark, root), "load_ledger")
    )


PREVIEW_TABLES_SQL = """
(SELECT 'ingest_ledger' AS table_name, file_name, records_count, processed_date FROM ingest_ledger
 ORDER BY file_name NULLS FIRST LIMIT 5)
UNION ALL
(SELECT 'load_ledger', file_name, records_count, processed_date FROM load_ledger
 ORDER BY file_name NULLS FIRST LIMIT 5)
"""


def landed_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return tables.landed_files(spark, root).where(is_csv_name("source_path"))


FILE_LINEAGE_SQL = f"""
WITH typed AS (
  SELECT source_path, batch_date, phone_number, account_length, vmail_message, day_mins, day_calls, day_charge,
         eve_mins, eve_calls, eve_charge, night_mins, night_calls, night_charge, intl_mins, intl_calls,
         intl_charge, custserv_calls,
         CASE WHEN lower(is_fraud) IN ('true', '1') THEN true WHEN lower(is_fraud) IN ('false', '0') THEN false END
           AS is_fraud
  FROM usage_rows
), counts AS (
  SELECT source_path, count(*) AS records, (SELECT count(*) FROM (SELECT DISTINCT * FROM typed t2
         WHERE t2.source_path = t.source_path)) AS uniq
  FROM typed t GROUP BY source_path
), names AS ({PROCESSED_FILE_NAME_SQL}),
paths AS (SELECT source_path, batch_date, count(*) AS landings FROM landed_files GROUP BY ALL)
SELECT p.source_path, p.batch_date, {LEDGER_NAME_SQL.replace('source_path', 'p.source_path').replace('batch_date', 'p.batch_date')} AS file_name,
       n.processed_file, p.landings, coalesce(c.records, 0) AS records_count, coalesce(c.uniq, 0) AS processed_rows
FROM paths p LEFT JOIN counts c USING (source_path) LEFT JOIN names n USING (source_path, batch_date)
"""

NORMALIZE_COLUMN_NAMES_SQL = """
WITH last AS (
  SELECT source_path, arg_max(header_line, (landed_at, file_id)) AS header_line FROM landed_files GROUP BY ALL
), cells AS (
  SELECT source_path, CAST(generate_subscripts(string_split(header_line, ','), 1) AS INTEGER) AS position,
         unnest(string_split(header_line, ',')) AS raw_name
  FROM last
)
SELECT source_path, position, raw_name,
       CASE raw_name
         WHEN 'Phone Number' THEN 'phone_number' WHEN 'Account Length' THEN 'account_length'
         WHEN 'VMail Message' THEN 'vmail_message' WHEN 'Day Mins' THEN 'day_mins'
         WHEN 'Day Calls' THEN 'day_calls' WHEN 'Day Charge' THEN 'day_charge'
         WHEN 'Eve Mins' THEN 'eve_mins' WHEN 'Eve Calls' THEN 'eve_calls' WHEN 'Eve Charge' THEN 'eve_charge'
         WHEN 'Night Mins' THEN 'night_mins' WHEN 'Night Calls' THEN 'night_calls'
         WHEN 'Night Charge' THEN 'night_charge' WHEN 'Intl Mins' THEN 'intl_mins'
         WHEN 'Intl Calls' THEN 'intl_calls' WHEN 'Intl Charge' THEN 'intl_charge'
         WHEN 'CustServ Calls' THEN 'custserv_calls' WHEN 'isFraud' THEN 'is_fraud'
         ELSE raw_name END AS column_name
FROM cells
"""
