"""The load job: processed rows of a date into three typed fact tables sharing one key, with
constraint checks, the load audit and its ledger.

Target tables are Parquet tables in a catalog namespace with an explicit location.  The fact
tables are partitioned by the load's batch date (taken from the processed file's name) and carry
the table option `partitionOverwriteMode=dynamic`, so a reload replaces exactly its own date.
Parquet enforces no CHECK or UNIQUE, so constraints are counted before anything is written and a
date with any violation loads nothing.  Keys are assigned once, before the vertical split, so the
three tables rejoin one-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.names import date_from_file_name
from callsift.operators import audit, constraints, facts, keys, ledger
from callsift.schemas import (
    ACTIVITY_COLUMNS,
    DETAILS_COLUMNS,
    FACT_TABLES,
    FRAUD_ANALYSIS_COLUMNS,
    LOAD_AUDIT_SCHEMA,
    scored_struct,
)
from callsift.sinks import csv_files as sinks
from callsift.sources import csv_files as sources
from callsift.sources import tables

LOAD_DATE = "load_date"
KEY = "cdr_id"

_FACT_DDL = {
    "cdr_details": (
        "cdr_id BIGINT, phone_number STRING, account_length INT, vmail_message INT, day_mins DOUBLE, "
        "day_charge DOUBLE, eve_mins DOUBLE, eve_charge DOUBLE, night_mins DOUBLE, night_charge DOUBLE, "
        "intl_mins DOUBLE, intl_charge DOUBLE, is_fraud BOOLEAN, processing_date DATE, load_date DATE"
    ),
    "cdr_activity": (
        "activity_id BIGINT, phone_number STRING, day_calls INT, eve_calls INT, night_calls INT, intl_calls INT, "
        "custserv_calls INT, total_charge DOUBLE, processing_date DATE, load_date DATE"
    ),
    "cdr_fraud_analysis": (
        "fraud_id BIGINT, phone_number STRING, processing_date DATE, high_frequency BOOLEAN, "
        "short_intl_calls BOOLEAN, high_custserv_calls BOOLEAN, high_total_charge BOOLEAN, risk_level STRING, "
        "load_date DATE"
    ),
}
_LEDGER_DDL = {
    "audit_files_log": (
        "file_name STRING, records_count INT, duplicates_count INT, final_count INT, processed_date DATE"
    ),
    "audit_processedfiles_log": "file_name STRING, records_count INT, processed_date DATE",
}


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace whose tables live below `location`."""

    namespace: str
    location: str

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"


def create_target_tables(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Create the three fact tables and the two ledgers if absent; existing rows stay.  Tables
    re-attached over existing data recover their partitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {warehouse.namespace} LOCATION '{warehouse.location}/_catalog'")
    made = []
    for name, ddl in _FACT_DDL.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.table(name)} ({ddl}) USING parquet "
            f"PARTITIONED BY ({LOAD_DATE}) LOCATION '{warehouse.location}/{name}' "
            "OPTIONS ('partitionOverwriteMode'='dynamic')"
        )
        _recover_partitions(spark, warehouse.table(name))
        made.append(warehouse.table(name))
    for name, ddl in _LEDGER_DDL.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.table(name)} ({ddl}) USING parquet "
            f"LOCATION '{warehouse.location}/{name}'"
        )
        made.append(warehouse.table(name))
    return made


def _recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partitions already present under a re-attached table's location."""
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Exception as err:  # a new table's folder does not exist until its first write
        if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err):
            raise


def with_load_date(scored: DataFrame, file_column: str = "processed_file") -> DataFrame:
    """The load a scored row belongs to: the date at the end of its processed file's name."""
    return scored.withColumn(LOAD_DATE, date_from_file_name(file_column))


def batch_violations(scored: DataFrame, with_rows: bool = False) -> DataFrame:
    """Per load date, the rows breaking a fact-table constraint (long phone, unknown risk)."""
    extra = [F.count(F.lit(1)).alias("rows")] if with_rows else []
    return scored.groupBy(LOAD_DATE).agg(
        *extra,
        F.count_if(F.coalesce(constraints.phone_too_long(), F.lit(False))).alias("phone_length"),
        F.count_if(F.coalesce(constraints.risk_out_of_domain(), F.lit(False))).alias("risk_domain"),
        F.count_if(F.coalesce(constraints.risk_too_long(), F.lit(False))).alias("risk_length"),
    )


def key_before(spark: SparkSession, warehouse: Warehouse, rows: dict) -> int:
    """The key before the first one of a load of these dates (date to number of rows).

    The load goes right behind the dates before it, so dates loaded in order have dense, rising keys
    and a reloaded date takes back its own.  Where keys of other dates are in the way, as with late
    rows, the load goes behind the highest key instead.  Other dates always keep their keys."""
    if not rows:
        return 0
    details = spark.table(warehouse.table("cdr_details")).where(~F.col(LOAD_DATE).isin(*rows))
    # One row per stored date; the keys of a date lie together.
    others = details.groupBy(LOAD_DATE).agg(F.min(KEY).alias("low"), F.max(KEY).alias("high")).collect()
    start = max((r["high"] for r in others if r[LOAD_DATE] < min(rows)), default=0)
    taken = any(r["high"] > start and r["low"] <= start + sum(rows.values()) for r in others)
    return max(r["high"] for r in others) if taken else start


def write_facts(keyed: DataFrame, warehouse: Warehouse) -> None:
    """Split keyed rows into the three fact tables, replacing the loaded dates' partitions.
    The keyed rows are a checkpoint, so the three writes see the same keys."""
    keep = [KEY, LOAD_DATE]
    splits = {
        "cdr_details": facts.project_details(keyed, keep).select(KEY, *DETAILS_COLUMNS, LOAD_DATE),
        "cdr_activity": facts.project_activity(keyed, keep).select(
            F.col(KEY).alias("activity_id"), *ACTIVITY_COLUMNS, LOAD_DATE
        ),
        "cdr_fraud_analysis": facts.project_fraud_analysis(keyed, keep).select(
            F.col(KEY).alias("fraud_id"), *FRAUD_ANALYSIS_COLUMNS, LOAD_DATE
        ),
    }
    for name, frame in splits.items():
        frame.write.insertInto(warehouse.table(name), overwrite=True)


@dataclass
class LoadRun:
    loaded: DataFrame
    report: DataFrame
    failed_dates: list

    def require_all(self) -> None:
        """Raise if a date was refused.  A scheduled job calls this last, so that it ends as a failure
        although the other dates are loaded."""
        if self.failed_dates:
            refused = ", ".join(map(str, self.failed_dates))
            raise constraints.ConstraintViolation(f"dates refused for constraint violations: {refused}")


def load_batches(
    spark: SparkSession,
    scored: DataFrame,
    warehouse: Warehouse,
    audit_root: str | None = None,
    enforce: bool = True,
) -> LoadRun:
    """Load processed rows (with `processed_file`) into the fact tables, one batch per date.

    Dates with a constraint violation load nothing and are reported in `failed_dates`.  A violation in
    the load ledger, or a file name without a date, stops the load before anything is written.  Keys
    run 1..n over all loaded rows in date order (see `key_before`).
    Then the load audit is written (as a report under `audit_root` when given), staged back with
    its columns bound by position, and merged into the load ledger, inserting only new names."""
    create_target_tables(spark, warehouse)
    dated = with_load_date(scored)
    report = batch_violations(dated, with_rows=True)
    # One row per load date: the refused dates and the loaded ones come from one pass.
    per_date = report.collect()
    if any(r[LOAD_DATE] is None for r in per_date):
        raise constraints.ConstraintViolation("processed files without a date at the end of their name")
    if enforce:
        stored = spark.table(warehouse.table("audit_processedfiles_log"))
        constraints.enforce(constraints.ledger_violations(stored, "audit_processedfiles_log", ["records_count"]))
    failed = [r[LOAD_DATE] for r in per_date if enforce and r["phone_length"] + r["risk_domain"] + r["risk_length"] > 0]
    good = dated.where(~F.col(LOAD_DATE).isin(*failed)) if failed else dated
    dates = {r[LOAD_DATE]: r["rows"] for r in per_date if r[LOAD_DATE] not in failed}
    start = key_before(spark, warehouse, dates)
    keyed = keys.surrogate_keys(good, LOAD_DATE, KEY, start=start)
    write_facts(keyed, warehouse)
    # Counted from the checkpointed rows, so the processed files are not read a second time.
    load_audit = audit.load_audit(keyed)
    if audit_root:
        sinks.write_load_audit_report(load_audit, audit_root)
        paths = [f"{audit_root}/report_date={d.isoformat()}" for d in dates]
        staged = sources.scan_audit_report(spark, paths, LOAD_AUDIT_SCHEMA) if paths else load_audit
    else:
        staged = load_audit
    merge_into_ledger(spark, staged, warehouse.table("audit_processedfiles_log"))
    loaded = keyed.withColumn("total_charge", facts.narrowed_total_charge())
    return LoadRun(loaded=loaded, report=report, failed_dates=failed)


def merge_into_ledger(spark: SparkSession, staged: DataFrame, table: str) -> None:
    """Insert-if-absent of staged audit rows into a ledger table."""
    current = spark.table(table)
    fresh = ledger.new_ledger_rows(staged.select(*current.columns), current)
    fresh.write.insertInto(table)


def read_facts_joined(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """All loaded rows rebuilt from the three fact tables."""
    details = spark.table(warehouse.table("cdr_details"))
    activity = spark.table(warehouse.table("cdr_activity")).withColumnRenamed("activity_id", KEY)
    fraud = spark.table(warehouse.table("cdr_fraud_analysis")).withColumnRenamed("fraud_id", KEY)
    return facts.rejoin_facts(details, activity, fraud, KEY)


def preview_facts(spark: SparkSession, warehouse: Warehouse, n: int = 5) -> DataFrame:
    """The `n` rows with the smallest keys of each fact table, for a quick look after a load."""
    parts = []
    for name, (key, columns) in FACT_TABLES.items():
        first = spark.table(warehouse.table(name)).orderBy(key).limit(n)
        parts.append(first.select(F.lit(name).alias("table_name"), F.col(key).alias(KEY), *columns))
    shown = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return shown.select("table_name", KEY, *[f.name for f in scored_struct().fields if f.name != "processed_file"])


def load_with_quarantine(spark: SparkSession, scored: DataFrame, warehouse: Warehouse, quarantine_path: str) -> DataFrame:
    """Load the rows that meet the constraints and set the others aside with their reasons.

    Returns every input row with `loaded` and `reasons`."""
    from callsift.session import cut_lineage

    annotated = cut_lineage(scored.withColumn("reasons", constraints.violation_reasons()))
    good = annotated.where(F.size("reasons") == 0).drop("reasons")
    rejected = annotated.where(F.size("reasons") > 0)
    run = load_batches(spark, good, warehouse, enforce=False)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    loaded = run.loaded.select(
        "processed_file", "phone_number", "risk_level", F.lit(True).alias("loaded"), F.array().cast("array<string>").alias("reasons")
    )
    quarantined = spark.read.parquet(quarantine_path).select(
        "processed_file", "phone_number", "risk_level", F.lit(False).alias("loaded"), "reasons"
    )
    return loaded.unionByName(quarantined)


# ---------------------------------------------------------------------------------------------
# Table-level views of the scored rows, each (spark, tables_root).


def project_activity(spark: SparkSession, root: str) -> DataFrame:
    return facts.project_activity(tables.scored_rows(spark, root))


PROJECT_ACTIVITY_SQL = """
SELECT phone_number, day_calls, eve_calls, night_calls, intl_calls, custserv_calls,
       CAST(CAST(total_charge AS FLOAT) AS DOUBLE) AS total_charge, processing_date
FROM scored_rows
"""


def project_details(spark: SparkSession, root: str) -> DataFrame:
    return facts.project_details(tables.scored_rows(spark, root))


PROJECT_DETAILS_SQL = f"SELECT {', '.join(DETAILS_COLUMNS)} FROM scored_rows"


def project_fraud_analysis(spark: SparkSession, root: str) -> DataFrame:
    return facts.project_fraud_analysis(tables.scored_rows(spark, root))


PROJECT_FRAUD_ANALYSIS_SQL = f"SELECT {', '.join(FRAUD_ANALYSIS_COLUMNS)} FROM scored_rows"


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return constraints.check_constraints(
        tables.scored_rows(spark, root), tables.ingest_ledger(spark, root), tables.load_ledger(spark, root)
    )


CHECK_CONSTRAINTS_SQL = """
WITH s AS (
  SELECT count(*) FILTER (WHERE length(phone_number) > 50) AS phone,
         count(*) FILTER (WHERE risk_level IS NOT NULL AND risk_level NOT IN ('Low', 'Medium', 'High')) AS domain,
         count(*) FILTER (WHERE length(risk_level) > 20) AS rlen
  FROM scored_rows
), i AS (
  SELECT count(*) FILTER (WHERE file_name IS NULL) AS n, count(*) FILTER (WHERE length(file_name) > 300) AS l,
         count(file_name) - count(DISTINCT file_name) AS u, count(*) FILTER (WHERE records_count IS NULL) AS r,
         count(*) FILTER (WHERE duplicates_count IS NULL) AS d, count(*) FILTER (WHERE final_count IS NULL) AS f
  FROM ingest_ledger
), p AS (
  SELECT count(*) FILTER (WHERE file_name IS NULL) AS n, count(*) FILTER (WHERE length(file_name) > 300) AS l,
         count(file_name) - count(DISTINCT file_name) AS u, count(*) FILTER (WHERE records_count IS NULL) AS r
  FROM load_ledger
)
SELECT 'cdr_details' AS table_name, 'phone_length' AS "check", phone AS violations FROM s
UNION ALL SELECT 'cdr_activity', 'phone_length', phone FROM s
UNION ALL SELECT 'cdr_fraud_analysis', 'phone_length', phone FROM s
UNION ALL SELECT 'cdr_fraud_analysis', 'risk_domain', domain FROM s
UNION ALL SELECT 'cdr_fraud_analysis', 'risk_length', rlen FROM s
UNION ALL SELECT 'audit_files_log', 'file_name_null', n FROM i
UNION ALL SELECT 'audit_files_log', 'file_name_length', l FROM i
UNION ALL SELECT 'audit_files_log', 'file_name_unique', u FROM i
UNION ALL SELECT 'audit_files_log', 'records_count_null', r FROM i
UNION ALL SELECT 'audit_files_log', 'duplicates_count_null', d FROM i
UNION ALL SELECT 'audit_files_log', 'final_count_null', f FROM i
UNION ALL SELECT 'audit_processedfiles_log', 'file_name_null', n FROM p
UNION ALL SELECT 'audit_processedfiles_log', 'file_name_length', l FROM p
UNION ALL SELECT 'audit_processedfiles_log', 'file_name_unique', u FROM p
UNION ALL SELECT 'audit_processedfiles_log', 'records_count_null', r FROM p
"""


def load_batch_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per load (processed-file date): rows and constraint violations, and whether the batch
    would load, so a refused batch can be found and fixed before the load runs."""
    dated = with_load_date(tables.scored_rows(spark, root))
    report = batch_violations(dated, with_rows=True)
    bad = F.col("phone_length") + F.col("risk_domain") + F.col("risk_length")
    return report.select(LOAD_DATE, "rows", "phone_length", "risk_domain", "risk_length", (bad == 0).alias("loadable"))


LOAD_BATCH_VIOLATIONS_SQL = """
SELECT load_date, count(*) AS rows,
       count(*) FILTER (WHERE length(phone_number) > 50) AS phone_length,
       count(*) FILTER (WHERE risk_level IS NOT NULL AND risk_level NOT IN ('Low', 'Medium', 'High')) AS risk_domain,
       count(*) FILTER (WHERE length(risk_level) > 20) AS risk_length,
       count(*) FILTER (WHERE length(phone_number) > 50
                          OR (risk_level IS NOT NULL AND risk_level NOT IN ('Low', 'Medium', 'High'))
                          OR length(risk_level) > 20) = 0 AS loadable
FROM (SELECT *, CAST(strptime(regexp_extract(processed_file, '(\\d{4}-\\d{2}-\\d{2})\\.csv$', 1), '%Y-%m-%d') AS DATE)
                  AS load_date FROM scored_rows)
GROUP BY load_date
"""


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    scored = with_load_date(tables.scored_rows(spark, root))
    return keys.surrogate_keys(scored, LOAD_DATE, KEY).select("processed_file", "phone_number", KEY)

