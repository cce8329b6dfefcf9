"""Daily runs over delivered files kept as text: late and corrected files update what is stored.

A run takes one day's deliveries.  Of a file delivered more than once that day the last delivery
counts, and a delivery that is already stored, or older than the stored one, is left out.  So
repeating a run changes nothing, and repeating an old run does not bring old rows back.

Everything stored for a file is replaced when it is delivered again, even if it now has no rows;
other files stay as they are.  Each store keeps a log of the deliveries in it, written last, so a
run that died midway is done anew and leaves the outputs of one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.names import source_file_name
from callsift.functions.rules import RiskRules
from callsift.operators import constraints, facts, keys
from callsift.operators.process import process_rows
from callsift.plans import daily
from callsift.schemas import FACT_TABLES, FILE_COLUMNS, NAME_TO_HEADER, PROCESSED_COLUMNS
from callsift.session import cut_lineage, work_dir
from callsift.sources.delivered_files import file_lines, infer_schemas, latest_deliveries, parse_lines
from callsift.sources.tables import read_table

KEY = "cdr_id"
_LOG = "source_path string, batch_date date, landed_at timestamp, delivery_id long, run_date date, last_key long"


def replace_files(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Replace the stored rows of the listed files, and of no others, by `rows`.

    Each file also gets a row that only marks it, so files left without rows are replaced as well."""
    marks = files.select(*FILE_COLUMNS, F.lit(False).alias("is_row"))
    full = rows.withColumn("is_row", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    writer = full.hint("rebalance", *FILE_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*FILE_COLUMNS).parquet(path)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("is_row").drop("is_row")


@dataclass(frozen=True)
class DeliveryLog:
    """The deliveries whose rows a store holds or held, one row per run and file."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        # An empty frame stands in for a log that has no entry yet.
        return spark.read.schema(_LOG).parquet(self.path) if daily._has_table(spark, self.path) else spark.createDataFrame([], _LOG)

    def new_deliveries(self, deliveries: DataFrame, day: date) -> DataFrame:
        """The last delivery of each file that landed on `day`, if it is newer than the stored one."""
        chosen = latest_deliveries(deliveries.where(F.to_date("landed_at") == F.lit(day)))
        order = F.struct("landed_at", "delivery_id")
        stored = self.read(deliveries.sparkSession).groupBy("source_path").agg(F.max(order).alias("stored"))
        newer = F.col("stored").isNull() | (order > F.col("stored"))
        return chosen.join(stored, "source_path", "left").where(newer).drop("stored")

    def add(self, files: DataFrame, day: date, last_key: Column) -> None:
        """Record the files as stored by the run of `day`."""
        entry = files.select(*FILE_COLUMNS, "landed_at", "delivery_id", F.lit(day).alias("run_date"), last_key.cast("long").alias("last_key"))
        entry.coalesce(1).write.mode("append").parquet(self.path)


def landing_days(deliveries: DataFrame) -> list[date]:
    """The days on which files landed, in order."""
    return sorted(r.day for r in deliveries.select(F.to_date("landed_at").alias("day")).distinct().collect())


def process_deliveries(spark: SparkSession, files: DataFrame, root: str, rules: RiskRules | None = None) -> None:
    """Write the outputs of the given deliveries below `root`: processed rows, repeated rows, lines
    that cannot be read, the audit reports of their dates, and new ledger entries."""
    # A checkpoint, so that the many outputs neither parse the text nor plan its parsing again.
    lines, listed = cut_lineage(parse_lines(file_lines(files))), cut_lineage(files.select(*FILE_COLUMNS))
    replace_files(lines.where("reason is not null").select(*FILE_COLUMNS, "line", "reason"), listed, f"{root}/rejected_lines")
    daily.process_batch(spark, lines.where("reason is null"), listed, daily.OutputLayout(root), rules)


def process_delivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Process the latest delivery of every file into a new store and return its processed rows."""
    root = work_dir(spark, "delivered")
    process_deliveries(spark, latest_deliveries(read_table(spark, tables, "delivered_files")), root)
    return daily.read_processed(spark, daily.OutputLayout(root)).select(*PROCESSED_COLUMNS)


def run_day(spark: SparkSession, deliveries: DataFrame, root: str, day: date) -> None:
    """Update the store below `root` with the files delivered on `day`."""
    log = DeliveryLog(f"{root}/deliveries")
    files = log.new_deliveries(deliveries, day)
    entries = cut_lineage(files.drop("content"))
    if not entries.isEmpty():
        process_deliveries(spark, files, root)
        log.add(entries, day, F.lit(None))


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """What the store below `root` holds of each file, counted from the stored outputs."""
    layout = daily.OutputLayout(root)

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("source_path").agg(F.count("*").alias(name))

    runs = DeliveryLog(f"{root}/deliveries").read(spark).groupBy(*FILE_COLUMNS).agg(F.count_distinct("run_date").alias("runs"))
    raw = ", ".join(f"`{header}` string" for header in NAME_TO_HEADER.values())
    repeated = spark.read.schema(f"source_path string, {raw}, count long").option("header", "true").csv(layout.rejections)
    reported = daily.read_audit_reports(spark, layout).select(F.col("CDR_file_name").alias("file_name"), F.col("records_count").cast("long").alias("audit_records"))
    ledger = daily.read_ledger(spark, layout.ingest_ledger).select("file_name", F.col("records_count").cast("long").alias("ledger_records"))
    named = runs.withColumn("file_name", source_file_name("source_path", "batch_date"))
    named = named.join(spark.read.schema(daily.NAMES_SCHEMA).parquet(layout.names), FILE_COLUMNS, "left")
    for part in (
        count(daily.read_processed(spark, layout), "processed_rows"),
        count(repeated, "repeated_values"),
        count(stored_rows(spark, f"{root}/rejected_lines"), "rejected_lines"),
    ):
        named = named.join(part, "source_path", "left")
    counts = ["processed_rows", "repeated_values", "rejected_lines"]
    summary = named.fillna(0, counts).join(reported, "file_name", "left").join(ledger, "file_name", "left")
    return summary.select(*FILE_COLUMNS, "runs", "processed_file", *counts, "audit_records", "ledger_records")


def replay_daily_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily job once per landing day on one kept store, and sum up the store per file."""
    deliveries, root = read_table(spark, tables, "delivered_files"), work_dir(spark, "daily-runs")
    for day in landing_days(deliveries):
        run_day(spark, deliveries, root, day)
    return store_summary(spark, root)


def load_day(spark: SparkSession, deliveries: DataFrame, root: str, day: date) -> None:
    """Load the files delivered on `day` into the three fact tables below `root`.

    Their earlier facts are replaced, and all their rows get new keys, above every key ever given.
    Rows that break a table constraint go to `quarantine` with the reasons."""
    log = DeliveryLog(f"{root}/deliveries")
    files = log.new_deliveries(deliveries, day)
    entries = cut_lineage(files.drop("content"))
    if entries.isEmpty():
        return
    lines = cut_lineage(parse_lines(file_lines(files)))
    scored = process_rows(lines.where("reason is null")).withColumn("reasons", constraints.violation_reasons())
    highest = log.read(spark).agg(F.max("last_key")).first()[0] or 0
    keyed = keys.surrogate_keys(scored, F.size("reasons") > 0, KEY, start=highest).withColumn("load_date", F.lit(day))
    loaded = keyed.where(F.size("reasons") == 0)
    kept = [*FILE_COLUMNS, KEY, "load_date"]
    for name, rows in facts.project_all(loaded, kept).items():
        replace_files(rows.withColumnRenamed(KEY, FACT_TABLES[name][0]), entries, f"{root}/{name}")
    replace_files(keyed.where(F.size("reasons") > 0).drop(KEY), entries, f"{root}/quarantine")
    last = keyed.agg(F.max(KEY)).first()[0] or highest
    log.add(entries, day, F.lit(last))


def stored_facts(spark: SparkSession, root: str) -> DataFrame:
    """The scored rows in the fact tables below `root`, joined on their key, with file and load date."""
    tables = [stored_rows(spark, f"{root}/{name}").withColumnRenamed(key, KEY) for name, (key, _) in FACT_TABLES.items()]
    return tables[0].select(KEY, "source_path", "load_date").join(facts.rejoin_facts(*tables, KEY), KEY)


def maintain_fact_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Load each landing day's files into fact tables that late and corrected files update."""
    deliveries, root = read_table(spark, tables, "delivered_files"), work_dir(spark, "facts")
    for day in landing_days(deliveries):
        load_day(spark, deliveries, root, day)
    return stored_facts(spark, root)


def infer_file_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """The column types of the latest delivery of every file, inferred from its text."""
    return infer_schemas(latest_deliveries(read_table(spark, tables, "delivered_files")))


def publish_day(spark: SparkSession, deliveries: DataFrame, root: str, day: date) -> None:
    """Add to the change table below `root` what the files delivered on `day` change.

    The table holds every row ever added or removed, so the rows that earlier runs left are its sum, and a
    run writes nothing else but its log entry.  Only runs that had the same files are read."""
    log, changes = DeliveryLog(f"{root}/deliveries"), f"{root}/changes"
    files = log.new_deliveries(deliveries, day)
    entries = cut_lineage(files.drop("content"))
    if entries.isEmpty():
        return
    rows = process_rows(parse_lines(file_lines(files)).where("reason is null")).select(*PROCESSED_COLUMNS, F.lit(1).alias("sign"))
    earlier = [r.run_date for r in log.read(spark).join(entries, "source_path", "left_semi").select("run_date").distinct().collect()]
    if earlier:
        past = spark.read.parquet(changes).where(F.col("run_date").isin(earlier)).join(entries, "source_path", "left_semi")
        rows = rows.unionByName(past.select(*PROCESSED_COLUMNS, F.when(F.col("change") == "added", -1).otherwise(1).alias("sign")))
    found = rows.groupBy(*PROCESSED_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign != 0")
    change = F.when(F.col("sign") > 0, "added").otherwise("removed")
    # A run that died before its log entry is done anew, and its changes take the place of the old ones.
    found.select(*PROCESSED_COLUMNS, change.alias("change")).write.mode("overwrite").parquet(f"{changes}/run_date={day}")
    log.add(entries, day, F.lit(None))


def publish_row_changes(spark: SparkSession, tables: str) -> DataFrame:
    """The processed rows that came or went with each landing day's files."""
    deliveries, root = read_table(spark, tables, "delivered_files"), work_dir(spark, "changes")
    for day in landing_days(deliveries):
        publish_day(spark, deliveries, root, day)
    return spark.read.parquet(f"{root}/changes").select("run_date", "change", *PROCESSED_COLUMNS)
