"""Per-subscriber tables kept across batches, merged date by date, each `(spark, tables_root)`.

Each merge writes a new version of the state table under the run folder and the next merge reads
it, so lineage stays one merge deep and a lost executor recomputes at most one merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.operators import history, subscribers
from callsift.plans.usage import PROCESSED_ROWS_SQL, processed_usage
from callsift.session import work_dir


def _dates(df: DataFrame) -> list[str]:
    return [r[0].isoformat() for r in df.select("batch_date").distinct().orderBy("batch_date").collect()]


def merge_dates_in_order(spark: SparkSession, state: DataFrame, per_day: DataFrame, merge, base: str) -> DataFrame:
    """Merge `per_day` (with `batch_date`) into `state` one date at a time, oldest first,
    writing every version of the state under `base`."""
    for i, day in enumerate(_dates(per_day)):
        merged = merge(state, per_day.where(F.col("batch_date") == F.lit(day).cast("date")).drop("batch_date"), day)
        path = f"{base}/v{i:05d}"
        merged.write.mode("errorifexists").parquet(path)
        state = spark.read.parquet(path)
    return state


def merge_risk_history(spark: SparkSession, states: DataFrame, base: str, merges: int = 0) -> int:
    """Merge the dates of `states` (with `batch_date`) into the risk history stored under `base`.

    `merges` is how many merges it holds already; the new number is returned.  Each merge is a folder of
    its own with the current versions and those that it closed.  Closed versions are never read or
    written again, so a merge costs as much as there are phones, however long the history is."""
    for day in _dates(states):
        current = stored_risk_versions(spark, base, merges).where("is_current")
        today = states.where(F.col("batch_date") == F.lit(day).cast("date")).drop("batch_date")
        versions = history.risk_day_versions(current, today, day)
        versions.write.partitionBy("is_current").parquet(f"{base}/merge={merges + 1}")
        merges += 1
    return merges


def stored_risk_versions(spark: SparkSession, base: str, merges: int) -> DataFrame:
    """Versions that the last of `merges` merges wrote."""
    if merges == 0:
        return spark.createDataFrame([], history.HISTORY_SCHEMA)
    stored = spark.read.schema(history.HISTORY_SCHEMA).parquet(f"{base}/merge={merges}")
    return stored.select(*history.HISTORY_SCHEMA.names)


def stored_risk_history(spark: SparkSession, base: str, merges: int) -> DataFrame:
    """The whole history: versions closed by any merge, and the current ones of the last."""
    if merges == 0:
        return stored_risk_versions(spark, base, 0)
    schema = T.StructType([*history.HISTORY_SCHEMA.fields, T.StructField("merge", T.IntegerType())])
    kept = (~F.col("is_current") & (F.col("merge") <= merges)) | (F.col("merge") == merges)
    return spark.read.schema(schema).parquet(base).where(kept).select(*history.HISTORY_SCHEMA.names)


def risk_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    states = subscribers.phone_day_state(processed_usage(spark, root)).cache()
    base = work_dir(spark, "risk_history")
    merges = merge_risk_history(spark, states, base)
    states.unpersist()
    return stored_risk_history(spark, base, merges).drop("last_seen")


RISK_HISTORY_SCD2_SQL = f"""
WITH processed AS ({PROCESSED_ROWS_SQL}),
days AS (
  SELECT phone_number, batch_date,
         CASE max(CASE risk_level WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 ELSE 1 END)
              WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS risk_level
  FROM processed WHERE phone_number IS NOT NULL GROUP BY phone_number, batch_date
), marked AS (
  SELECT *, lag(risk_level) OVER (PARTITION BY phone_number ORDER BY batch_date) AS prev FROM days
), starts AS (
  SELECT phone_number, batch_date AS valid_from, risk_level FROM marked
  WHERE prev IS NULL OR prev <> risk_level
)
SELECT phone_number, valid_from,
       lead(valid_from) OVER (PARTITION BY phone_number ORDER BY valid_from) AS valid_to, risk_level,
       lead(valid_from) OVER (PARTITION BY phone_number ORDER BY valid_from) IS NULL AS is_current
FROM starts
"""


def subscriber_latest_usage_upsert(spark: SparkSession, root: str) -> DataFrame:
    totals = subscribers.phone_day_totals(processed_usage(spark, root)).cache()
    start = spark.createDataFrame([], history.LATEST_SCHEMA)
    final = merge_dates_in_order(spark, start, totals, history.merge_latest_day, work_dir(spark, "latest_usage"))
    totals.unpersist()
    return final.select(
        "phone_number",
        "first_seen",
        "last_seen",
        F.size("seen_dates").cast("bigint").alias("days_seen"),
        "last_day_rows",
        "last_day_total_charge",
    )


SUBSCRIBER_LATEST_USAGE_UPSERT_SQL = f"""
WITH processed AS ({PROCESSED_ROWS_SQL}),
days AS (
  SELECT phone_number, batch_date, count(*) AS rows, sum(total_charge) AS total
  FROM processed WHERE phone_number IS NOT NULL GROUP BY phone_number, batch_date
)
SELECT phone_number, first_seen, last_seen, days_seen, rows AS last_day_rows, total AS last_day_total_charge
FROM (
  SELECT *, min(batch_date) OVER w AS first_seen, max(batch_date) OVER w AS last_seen, count(*) OVER w AS days_seen
  FROM days WINDOW w AS (PARTITION BY phone_number)
) WHERE batch_date = last_seen
"""
