"""Usage analytics over the staged tables, one function per report, each `(spark, tables_root)`.

Row-level rule views annotate every raw row; the reports run over the processed rows of the daily
job (deduplicated per file and scored), computed from `usage_rows` with the same operators the job
uses.  Each report has a reference SQL statement beside it that states its result over the same
tables for an independent engine; tests compare the two.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import rules
from callsift.operators import dedup, release, reports, subscribers, tariffs
from callsift.operators.process import process_rows
from callsift.sources.tables import landed_files, read_table, usage_rows

# Processed rows of the daily job: typed '*.csv' rows, deduplicated per file, flagged, scored.
PROCESSED_ROWS_SQL = """
WITH typed AS (
  SELECT source_path, batch_date, phone_number, account_length, vmail_message,
         day_mins, day_calls, day_charge, eve_mins, eve_calls, eve_charge,
         night_mins, night_calls, night_charge, intl_mins, intl_calls, intl_charge, custserv_calls,
         CASE WHEN lower(is_fraud) IN ('true', '1') THEN true
              WHEN lower(is_fraud) IN ('false', '0') THEN false END AS is_fraud
  FROM usage_rows WHERE source_path LIKE '%.csv'
), uniq AS (
  SELECT DISTINCT * FROM typed
), charged AS (
  SELECT *, round(day_charge + eve_charge + night_charge + intl_charge, 2) AS total_charge FROM uniq
), flagged AS (
  SELECT *, day_calls > 100 AS high_frequency,
         intl_calls > 10 AND intl_mins < 5 AS short_intl_calls,
         custserv_calls > 5 AS high_custserv_calls,
         total_charge > 120 AS high_total_charge,
         batch_date AS processing_date
  FROM charged
)
SELECT source_path, batch_date, phone_number, account_length, vmail_message,
       day_mins, day_calls, day_charge, eve_mins, eve_calls, eve_charge,
       night_mins, night_calls, night_charge, intl_mins, intl_calls, intl_charge, custserv_calls,
       is_fraud, high_frequency, short_intl_calls, high_custserv_calls, total_charge,
       high_total_charge, processing_date,
       CASE WHEN high_custserv_calls AND NOT high_frequency AND NOT short_intl_calls
                 AND NOT high_total_charge THEN 'Low'
            WHEN high_frequency AND high_total_charge AND NOT short_intl_calls
                 AND NOT high_custserv_calls THEN 'Medium'
            ELSE 'High' END AS risk_level
FROM flagged
"""

# Typed raw rows of all files, label read as a boolean.
TYPED_USAGE_SQL = """
SELECT source_path, batch_date, phone_number, account_length, vmail_message,
       day_mins, day_calls, day_charge, eve_mins, eve_calls, eve_charge,
       night_mins, night_calls, night_charge, intl_mins, intl_calls, intl_charge, custserv_calls,
       CASE WHEN lower(is_fraud) IN ('true', '1') THEN true
            WHEN lower(is_fraud) IN ('false', '0') THEN false END AS is_fraud
FROM usage_rows
"""

DATA_COLUMNS_SQL = (
    "phone_number, account_length, vmail_message, day_mins, day_calls, day_charge, eve_mins, eve_calls, "
    "eve_charge, night_mins, night_calls, night_charge, intl_mins, intl_calls, intl_charge, custserv_calls, is_fraud"
)


def _with_processed(body: str) -> str:
    return f"WITH processed AS ({PROCESSED_ROWS_SQL})\n{body}"


def _with_typed(body: str) -> str:
    return f"WITH typed AS ({TYPED_USAGE_SQL})\n{body}"


def processed_usage(spark: SparkSession, root: str, rule_set: rules.RiskRules | None = None) -> DataFrame:
    """Processed rows of every date, as the daily job produces them from `usage_rows`."""
    return process_rows(usage_rows(spark, root), rule_set)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_rows")


# ---------------------------------------------------------------------------------------------
# Rule views over every raw row (repeats kept, values as given).


def flag_high_frequency(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).select(
        "source_path", "phone_number", "day_calls", rules.high_frequency().alias("high_frequency")
    )


FLAG_HIGH_FREQUENCY_SQL = "SELECT source_path, phone_number, day_calls, day_calls > 100 AS high_frequency FROM usage_rows"


def flag_short_intl_calls(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).select(
        "source_path", "phone_number", "intl_calls", "intl_mins", rules.short_intl_calls().alias("short_intl_calls")
    )


FLAG_SHORT_INTL_CALLS_SQL = (
    "SELECT source_path, phone_number, intl_calls, intl_mins, intl_calls > 10 AND intl_mins < 5 AS short_intl_calls "
    "FROM usage_rows"
)


def flag_high_custserv_calls(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).select(
        "source_path", "phone_number", "custserv_calls", rules.high_custserv_calls().alias("high_custserv_calls")
    )


FLAG_HIGH_CUSTSERV_CALLS_SQL = (
    "SELECT source_path, phone_number, custserv_calls, custserv_calls > 5 AS high_custserv_calls FROM usage_rows"
)


def compute_total_charge(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).select(
        "source_path",
        "phone_number",
        "day_charge",
        "eve_charge",
        "night_charge",
        "intl_charge",
        rules.total_charge().alias("total_charge"),
    )


COMPUTE_TOTAL_CHARGE_SQL = (
    "SELECT source_path, phone_number, day_charge, eve_charge, night_charge, intl_charge, "
    "round(day_charge + eve_charge + night_charge + intl_charge, 2) AS total_charge FROM usage_rows"
)


def flag_high_total_charge(spark: SparkSession, root: str) -> DataFrame:
    return (
        _raw(spark, root)
        .select("source_path", "phone_number", rules.total_charge().alias("total_charge"))
        .withColumn("high_total_charge", rules.high_total_charge())
    )


FLAG_HIGH_TOTAL_CHARGE_SQL = """
SELECT source_path, phone_number, total_charge, total_charge > 120 AS high_total_charge
FROM (SELECT source_path, phone_number,
             round(day_charge + eve_charge + night_charge + intl_charge, 2) AS total_charge FROM usage_rows)
"""


def assign_risk_level(spark: SparkSession, root: str) -> DataFrame:
    scored = rules.score(_raw(spark, root))
    return scored.select(
        "source_path",
        "phone_number",
        "high_frequency",
        "short_intl_calls",
        "high_custserv_calls",
        "high_total_charge",
        "risk_level",
    )


ASSIGN_RISK_LEVEL_SQL = """
WITH f AS (
  SELECT source_path, phone_number, day_calls > 100 AS high_frequency,
         intl_calls > 10 AND intl_mins < 5 AS short_intl_calls,
         custserv_calls > 5 AS high_custserv_calls,
         round(day_charge + eve_charge + night_charge + intl_charge, 2) > 120 AS high_total_charge
  FROM usage_rows
)
SELECT *, CASE WHEN high_custserv_calls AND NOT high_frequency AND NOT short_intl_calls
                    AND NOT high_total_charge THEN 'Low'
               WHEN high_frequency AND high_total_charge AND NOT short_intl_calls
                    AND NOT high_custserv_calls THEN 'Medium'
               ELSE 'High' END AS risk_level
FROM f
"""


def stamp_processing_date(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).select("source_path", "phone_number", F.col("batch_date").alias("processing_date"))


STAMP_PROCESSING_DATE_SQL = "SELECT source_path, phone_number, batch_date AS processing_date FROM usage_rows"


def label_spelling_report(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root).select(F.col("is_fraud").alias("raw_label"))
    return raw.groupBy("raw_label").agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_label",
        rules.parse_label("raw_label").alias("is_fraud"),
        rules.label_readable("raw_label").alias("readable"),
        "rows",
    )


LABEL_SPELLING_REPORT_SQL = """
SELECT is_fraud AS raw_label,
       CASE WHEN lower(is_fraud) IN ('true', '1') THEN true
            WHEN lower(is_fraud) IN ('false', '0') THEN false END AS is_fraud,
       is_fraud IS NULL OR lower(is_fraud) IN ('true', '1', 'false', '0') AS readable,
       count(*) AS rows
FROM usage_rows GROUP BY is_fraud
"""


# ---------------------------------------------------------------------------------------------
# Deduplication views.


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_rows(usage_rows(spark, root, csv_only=False))


DEDUP_ROWS_SQL = _with_typed("SELECT DISTINCT * FROM typed")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_groups(dedup.row_multiplicity(usage_rows(spark, root, csv_only=False)))


DUPLICATE_GROUPS_SQL = _with_typed(
    f"SELECT source_path, batch_date, {DATA_COLUMNS_SQL}, count(*) AS count FROM typed "
    f"GROUP BY ALL HAVING count(*) > 1"
)


def dedup_per_date(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_per_date(usage_rows(spark, root, csv_only=False))


DEDUP_PER_DATE_SQL = _with_typed(
    f"SELECT batch_date, {DATA_COLUMNS_SQL}, count(DISTINCT source_path) AS files, count(*) AS rows "
    f"FROM typed GROUP BY ALL"
)


def cross_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dedup.cross_file_duplicates(usage_rows(spark, root, csv_only=False))


CROSS_FILE_DUPLICATES_SQL = _with_typed(
    f"SELECT batch_date, {DATA_COLUMNS_SQL}, count(DISTINCT source_path) AS files, count(*) AS rows "
    f"FROM typed GROUP BY ALL HAVING count(DISTINCT source_path) >= 2"
)


def cross_date_repeats(spark: SparkSession, root: str) -> DataFrame:
    return dedup.cross_date_repeats(usage_rows(spark, root, csv_only=False))


CROSS_DATE_REPEATS_SQL = _with_typed(
    f"SELECT {DATA_COLUMNS_SQL}, min(batch_date) AS first_date, max(batch_date) AS last_date, "
    f"count(DISTINCT batch_date) AS dates FROM typed GROUP BY ALL HAVING count(DISTINCT batch_date) >= 2"
)


# ---------------------------------------------------------------------------------------------
# Reports over the processed rows.


def risk_level_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_level_counts(processed_usage(spark, root))


RISK_LEVEL_COUNTS_SQL = _with_processed("SELECT risk_level, count(*) AS rows FROM processed GROUP BY risk_level")


def risk_counts_by_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_counts_by_date(processed_usage(spark, root))


RISK_COUNTS_BY_DATE_SQL = _with_processed(
    "SELECT batch_date, risk_level, count(*) AS rows, "
    "count(*) / sum(count(*)) OVER (PARTITION BY batch_date) AS share FROM processed GROUP BY batch_date, risk_level"
)


def flag_combination_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.flag_combination_counts(processed_usage(spark, root))


FLAG_COMBINATION_COUNTS_SQL = _with_processed(
    "SELECT high_frequency, short_intl_calls, high_custserv_calls, high_total_charge, risk_level, count(*) AS rows "
    "FROM processed GROUP BY ALL"
)


def daily_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_usage_summary(processed_usage(spark, root))


DAILY_USAGE_SUMMARY_SQL = _with_processed(
    """SELECT batch_date, count(*) AS rows, count(DISTINCT source_path) AS files,
       count(DISTINCT phone_number) AS phones, sum(total_charge) AS total_charge_sum,
       avg(total_charge) AS mean_total_charge,
       count(*) FILTER (WHERE coalesce(high_frequency, false) OR coalesce(short_intl_calls, false)
                          OR coalesce(high_custserv_calls, false) OR coalesce(high_total_charge, false))
         AS flagged_rows,
       count(*) FILTER (WHERE is_fraud) AS fraud_rows
FROM processed GROUP BY batch_date"""
)


def period_usage_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_usage_mix(processed_usage(spark, root))


PERIOD_USAGE_MIX_SQL = _with_processed(
    """SELECT batch_date, d AS day_mins, e AS eve_mins, n AS night_mins, i AS intl_mins,
       d / t AS day_share, e / t AS eve_share, n / t AS night_share, i / t AS intl_share
FROM (SELECT batch_date, sum(day_mins) AS d, sum(eve_mins) AS e, sum(night_mins) AS n, sum(intl_mins) AS i,
             coalesce(sum(day_mins), 0) + coalesce(sum(eve_mins), 0) + coalesce(sum(night_mins), 0)
             + coalesce(sum(intl_mins), 0) AS t
      FROM processed GROUP BY batch_date)"""
)


def fraud_label_confusion(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_label_confusion(processed_usage(spark, root))


FRAUD_LABEL_CONFUSION_SQL = _with_processed(
    "SELECT risk_level, is_fraud, count(*) AS rows FROM processed GROUP BY risk_level, is_fraud"
)


def flag_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    return reports.flag_precision_recall(processed_usage(spark, root))


FLAG_PRECISION_RECALL_SQL = _with_processed(
    """, labelled AS (SELECT * FROM processed WHERE is_fraud IS NOT NULL),
long AS (
  SELECT 'high_frequency' AS flag, coalesce(high_frequency, false) AS f, is_fraud FROM labelled
  UNION ALL SELECT 'short_intl_calls', coalesce(short_intl_calls, false), is_fraud FROM labelled
  UNION ALL SELECT 'high_custserv_calls', coalesce(high_custserv_calls, false), is_fraud FROM labelled
  UNION ALL SELECT 'high_total_charge', coalesce(high_total_charge, false), is_fraud FROM labelled
), c AS (
  SELECT flag, count(*) FILTER (WHERE f) AS flagged, count(*) FILTER (WHERE f AND is_fraud) AS flagged_fraud,
         count(*) FILTER (WHERE is_fraud) AS fraud_rows
  FROM long GROUP BY flag
)
SELECT flag, flagged, flagged_fraud, fraud_rows,
       CASE WHEN flagged <> 0 THEN flagged_fraud / flagged END AS precision,
       CASE WHEN fraud_rows <> 0 THEN flagged_fraud / fraud_rows END AS recall
FROM c"""
)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return reports.threshold_sweep(processed_usage(spark, root))


THRESHOLD_SWEEP_SQL = _with_processed(
    """, labelled AS (SELECT * FROM processed WHERE is_fraud IS NOT NULL),
grid AS (
  SELECT 'high_frequency' AS flag, CAST(t AS DOUBLE) AS threshold FROM range(80, 151, 10) r(t)
  UNION ALL SELECT 'high_custserv_calls', CAST(t AS DOUBLE) FROM range(1, 10) r(t)
  UNION ALL SELECT 'high_total_charge', CAST(t AS DOUBLE) FROM range(60, 161, 10) r(t)
  UNION ALL SELECT 'short_intl_calls', CAST(t AS DOUBLE) FROM range(2, 21, 2) r(t)
), marks AS (
  SELECT g.flag, g.threshold, l.is_fraud,
         coalesce(CASE g.flag WHEN 'high_frequency' THEN l.day_calls > g.threshold
                              WHEN 'high_custserv_calls' THEN l.custserv_calls > g.threshold
                              WHEN 'high_total_charge' THEN l.total_charge > g.threshold
                              ELSE l.intl_calls > g.threshold AND l.intl_mins < 5 END, false) AS f
  FROM grid g CROSS JOIN labelled l
), c AS (
  SELECT flag, threshold, count(*) FILTER (WHERE f) AS flagged,
         count(*) FILTER (WHERE f AND is_fraud) AS flagged_fraud, count(*) FILTER (WHERE is_fraud) AS fraud_rows
  FROM marks GROUP BY flag, threshold
)
SELECT flag, threshold, flagged, flagged_fraud,
       CASE WHEN flagged <> 0 THEN flagged_fraud / flagged END AS precision,
       CASE WHEN fraud_rows <> 0 THEN flagged_fraud / fraud_rows END AS recall
FROM c"""
)


def subscriber_daily_risk(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.subscriber_daily_risk(processed_usage(spark, root))


SUBSCRIBER_DAILY_RISK_SQL = _with_processed(
    """SELECT batch_date, phone_number, count(*) AS rows,
       count(*) FILTER (WHERE risk_level = 'Low') AS low_rows,
       count(*) FILTER (WHERE risk_level = 'Medium') AS medium_rows,
       count(*) FILTER (WHERE risk_level = 'High') AS high_rows,
       count(*) FILTER (WHERE coalesce(high_frequency, false) OR coalesce(short_intl_calls, false)
                          OR coalesce(high_custserv_calls, false) OR coalesce(high_total_charge, false))
         AS flagged_rows
FROM processed WHERE phone_number IS NOT NULL GROUP BY batch_date, phone_number"""
)


def repeat_flagged_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.repeat_flagged_subscribers(processed_usage(spark, root))


REPEAT_FLAGGED_SUBSCRIBERS_SQL = _with_processed(
    """SELECT phone_number, count(DISTINCT batch_date) AS flagged_dates, min(batch_date) AS first_flagged,
       max(batch_date) AS last_flagged
FROM processed
WHERE phone_number IS NOT NULL
  AND (coalesce(high_frequency, false) OR coalesce(short_intl_calls, false)
       OR coalesce(high_custserv_calls, false) OR coalesce(high_total_charge, false))
GROUP BY phone_number HAVING count(DISTINCT batch_date) >= 3"""
)


def wangiri_suspects(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.wangiri_suspects(processed_usage(spark, root))


WANGIRI_SUSPECTS_SQL = _with_processed(
    """SELECT phone_number, count(DISTINCT batch_date) AS flagged_dates,
       CAST(sum(intl_calls) AS BIGINT) AS intl_calls_total, sum(intl_mins) AS intl_mins_total
FROM processed WHERE phone_number IS NOT NULL AND short_intl_calls
GROUP BY phone_number HAVING count(DISTINCT batch_date) >= 2"""
)


def top_charge_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.top_charge_subscribers(processed_usage(spark, root))


TOP_CHARGE_SUBSCRIBERS_SQL = _with_processed(
    """SELECT * FROM (
  SELECT batch_date, phone_number, max(total_charge) AS max_total_charge,
         CAST(rank() OVER (PARTITION BY batch_date ORDER BY max(total_charge) DESC) AS INTEGER) AS charge_rank
  FROM processed WHERE phone_number IS NOT NULL AND total_charge IS NOT NULL
  GROUP BY batch_date, phone_number
) WHERE charge_rank <= 10"""
)


def phone_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.phone_daily_usage(processed_usage(spark, root))


PHONE_DAILY_USAGE_SQL = _with_processed(
    """SELECT batch_date, phone_number, count(*) AS rows,
       sum(day_mins) AS day_mins, sum(eve_mins) AS eve_mins, sum(night_mins) AS night_mins,
       sum(intl_mins) AS intl_mins, CAST(sum(day_calls) AS BIGINT) AS day_calls,
       CAST(sum(eve_calls) AS BIGINT) AS eve_calls, CAST(sum(night_calls) AS BIGINT) AS night_calls,
       CAST(sum(intl_calls) AS BIGINT) AS intl_calls, CAST(sum(custserv_calls) AS BIGINT) AS custserv_calls,
       sum(total_charge) AS total_charge
FROM processed WHERE phone_number IS NOT NULL GROUP BY batch_date, phone_number"""
)


def usage_change_vs_history(spark: SparkSession, root: str) -> DataFrame:
    return subscribers.usage_change_vs_history(processed_usage(spark, root))


USAGE_CHANGE_VS_HISTORY_SQL = _with_processed(
    """, daily AS (
  SELECT phone_number, batch_date, sum(total_charge) AS daily_charge FROM processed
  WHERE phone_number IS NOT NULL AND total_charge IS NOT NULL GROUP BY phone_number, batch_date
), stats AS (
  SELECT *, count(daily_charge) OVER w AS prior_days, avg(daily_charge) OVER w AS prior_mean,
         stddev_pop(daily_charge) OVER w AS prior_std
  FROM daily
  WINDOW w AS (PARTITION BY phone_number ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT phone_number, batch_date, daily_charge, prior_days, prior_mean, prior_std,
       (daily_charge - prior_mean) / prior_std AS z
FROM stats WHERE prior_days >= 3 AND prior_std > 0 AND (daily_charge - prior_mean) / prior_std > 3"""
)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Set aside raw rows that cannot be valid records, written to their own quarantine table
    (apart from processed output) and read back."""
    from callsift.operators.constraints import quarantine_rows
    from callsift.session import work_dir

    path = work_dir(spark, "quarantine")
    quarantined = quarantine_rows(_raw(spark, root)).select("source_path", "batch_date", "phone_number", "reasons")
    quarantined.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_INVALID_ROWS_SQL = """
SELECT * FROM (
  SELECT source_path, batch_date, phone_number, list_concat(
    CASE WHEN phone_number IS NULL THEN ['phone_null'] ELSE [] END,
    CASE WHEN length(phone_number) > 50 THEN ['phone_length'] ELSE [] END,
    CASE WHEN coalesce(account_length < 0, false) OR coalesce(vmail_message < 0, false)
           OR coalesce(day_mins < 0, false) OR coalesce(day_calls < 0, false) OR coalesce(day_charge < 0, false)
           OR coalesce(eve_mins < 0, false) OR coalesce(eve_calls < 0, false) OR coalesce(eve_charge < 0, false)
           OR coalesce(night_mins < 0, false) OR coalesce(night_calls < 0, false)
           OR coalesce(night_charge < 0, false) OR coalesce(intl_mins < 0, false)
           OR coalesce(intl_calls < 0, false) OR coalesce(intl_charge < 0, false)
           OR coalesce(custserv_calls < 0, false) THEN ['negative_value'] ELSE [] END,
    CASE WHEN is_fraud IS NOT NULL AND lower(is_fraud) NOT IN ('true', 'false', '1', '0')
         THEN ['label_unreadable'] ELSE [] END) AS reasons
  FROM usage_rows
) WHERE len(reasons) > 0
"""


def subscriber_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One fraud profile per subscriber across all spellings of its phone number."""
    return subscribers.subscriber_profiles(processed_usage(spark, root))


SUBSCRIBER_PROFILES_SQL = f"""
WITH known AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(phone_number, '^\\s+|\\s+$', '', 'g'), '^(\\+1|00)', ''),
                           '[^0-9]', '', 'g') AS subscriber
  FROM ({PROCESSED_ROWS_SQL})
), once AS (
  SELECT DISTINCT * EXCLUDE (phone_number, source_path) FROM known WHERE length(subscriber) BETWEEN 1 AND 15
), names AS (SELECT subscriber, count(DISTINCT phone_number) AS spellings FROM known GROUP BY subscriber)
SELECT subscriber, any_value(spellings) AS spellings, count(*) AS rows, min(batch_date) AS first_seen,
       max(batch_date) AS last_seen, count(DISTINCT batch_date) AS days_seen,
       count(DISTINCT batch_date) FILTER (WHERE high_frequency OR short_intl_calls OR high_custserv_calls OR high_total_charge)
         AS flagged_days,
       count(DISTINCT batch_date) FILTER (WHERE is_fraud) AS fraud_days, sum(total_charge) AS total_charge
FROM once JOIN names USING (subscriber) GROUP BY subscriber
"""


def build_fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """History table for learning to foresee fraud: what was known of a subscriber before each day."""
    return subscribers.fraud_features(processed_usage(spark, root), landed_files(spark, root))


BUILD_FRAUD_FEATURES_SQL = _with_processed(
    """, arrival AS (SELECT source_path, min(landed_at) AS landed_at FROM landed_files GROUP BY source_path
), days AS (
  SELECT phone_number, batch_date, bool_or(is_fraud) AS is_fraud FROM processed WHERE phone_number IS NOT NULL GROUP BY ALL
), past AS (SELECT p.*, a.landed_at FROM processed p JOIN arrival a USING (source_path))
SELECT d.phone_number, d.batch_date, any_value(d.is_fraud) AS is_fraud, count(p.source_path) AS rows_7d,
       count(DISTINCT p.batch_date) AS days_7d,
       count(DISTINCT p.batch_date) FILTER (
         WHERE p.high_frequency OR p.short_intl_calls OR p.high_custserv_calls OR p.high_total_charge) AS flagged_days_7d,
       count(DISTINCT p.batch_date) FILTER (WHERE p.is_fraud) AS fraud_days_7d, sum(p.total_charge) AS total_charge_7d,
       sum(p.intl_calls)::BIGINT AS intl_calls_7d, sum(p.custserv_calls)::BIGINT AS custserv_calls_7d,
       (d.batch_date - max(p.batch_date))::INTEGER AS days_since_seen
FROM days d LEFT JOIN past p ON p.phone_number = d.phone_number AND p.batch_date < d.batch_date
  AND p.batch_date >= d.batch_date - 7 AND p.landed_at < d.batch_date
GROUP BY d.phone_number, d.batch_date"""
)


def rerate_usage_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charges that do not fit their minutes at the period's usual tariff."""
    return tariffs.misrated_charges(processed_usage(spark, root))


RERATE_USAGE_CHARGES_SQL = _with_processed(
    """, periods AS (
  SELECT source_path, batch_date, phone_number, unnest(['day', 'eve', 'night', 'intl']) AS period,
         unnest([day_mins, eve_mins, night_mins, intl_mins]) AS minutes,
         unnest([day_charge, eve_charge, night_charge, intl_charge]) AS charge
  FROM processed
), tariffs AS (
  SELECT period, round(median(charge / minutes), 3) AS tariff FROM periods WHERE minutes > 0 AND charge IS NOT NULL GROUP BY period
)
SELECT *, minutes * tariff AS expected_charge, round(charge - minutes * tariff, 4) AS difference
FROM periods JOIN tariffs USING (period) WHERE abs(round(charge - minutes * tariff, 4)) > 0.01"""
)


def pseudonymize_usage(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Scored usage without phone numbers.  Pass the same secret key to get the same tokens again; without
    one, a new random key is used and forgotten."""
    return release.pseudonymize_usage(processed_usage(spark, root), key or secrets.token_bytes(32))
