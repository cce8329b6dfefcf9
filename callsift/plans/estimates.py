"""Estimates and samples over usage rows, each `(spark, tables_root)`.

Distinct subscribers use HyperLogLog++ (`approx_count_distinct`) and charge quantiles the
Greenwald-Khanna summary behind `percentile_approx`; both merge partial sketches map-side, so
neither shuffles the rows.  Heavy subscribers come from mergeable per-partition summaries and an
exact count of the few candidates they leave.  The review sample is a hash of each row's full key
against the seed, so it keeps every row independently with the requested probability and draws
the same rows whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.dedup import ROW_KEY
from callsift.operators.heavy_hitters import heavy_hitters
from callsift.plans.usage import processed_usage
from callsift.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank error of the quantile summary is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_subscribers(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "usage_rows")
    return rows.groupBy("batch_date").agg(
        F.approx_count_distinct("phone_number", rsd=DISTINCT_RSD).cast("bigint").alias("phones_estimate")
    )


def approx_charge_quantiles(spark: SparkSession, root: str) -> DataFrame:
    scored = processed_usage(spark, root).where(F.col("total_charge").isNotNull())
    q = F.percentile_approx("total_charge", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return scored.groupBy("batch_date").agg(q.alias("q")).select(
        "batch_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_phones(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Phones holding at least `share` of all rows (repeats counted), with their exact row counts.

    Candidates come from per-partition heavy-hitter summaries, so neither the rows nor one count
    per distinct phone are shuffled; a phone holding a third of all rows costs no more than any
    other candidate."""
    return heavy_hitters(rows, "phone_number", share, count_name="rows_estimate")


def approx_heavy_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return heavy_phones(read_table(spark, root, "usage_rows"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row with probability `fraction`, decided by a seeded hash of its `key` columns."""
    bits = 1 << 52
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(bits)) / F.lit(float(bits))
    return df.where(u < F.lit(fraction))


def sample_flagged_rows(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240301) -> DataFrame:
    """About one percent of each risk level's processed rows, reproducible from the seed."""
    scored = processed_usage(spark, root)
    sample = bernoulli_sample(scored, fraction, seed, ROW_KEY)
    return sample.select("risk_level", "source_path", "batch_date", "phone_number", "total_charge")
