"""Monitoring and rule-quality reports over scored usage rows.

All reports aggregate with Spark's built-in functions.  Per-date and per-level results are tiny,
so windows over them (for shares) run after the aggregation.  Figures that need several distinct
counts are computed as separate narrow aggregates over the same input and joined on the date,
rather than one aggregate with several DISTINCTs (which would expand every row once per distinct).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.rules import any_flag
from callsift.schemas import FLAG_COLUMNS, MINUTES_COLUMNS


def risk_level_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("rows"))


def risk_counts_by_date(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("batch_date", "risk_level").agg(F.count(F.lit(1)).alias("rows"))
    day_total = F.sum("rows").over(Window.partitionBy("batch_date"))
    return counts.withColumn("share", F.col("rows") / day_total)


def flag_combination_counts(scored: DataFrame) -> DataFrame:
    """Rows per combination of the four flags (NULL its own value) with its risk level."""
    return scored.groupBy(*FLAG_COLUMNS, "risk_level").agg(F.count(F.lit(1)).alias("rows"))


def daily_usage_summary(scored: DataFrame) -> DataFrame:
    totals = scored.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_charge").alias("total_charge_sum"),
        F.avg("total_charge").alias("mean_total_charge"),
        F.count_if(any_flag()).alias("flagged_rows"),
        F.count_if(F.col("is_fraud")).alias("fraud_rows"),
    )
    files = scored.select("batch_date", "source_path").distinct().groupBy("batch_date").agg(F.count(F.lit(1)).alias("files"))
    phones = (
        scored.where(F.col("phone_number").isNotNull())
        .select("batch_date", "phone_number")
        .distinct()
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("phones"))
    )
    return (
        totals.join(files, "batch_date", "left")
        .join(phones, "batch_date", "left")
        .select(
            "batch_date",
            "rows",
            "files",
            F.coalesce(F.col("phones"), F.lit(0)).cast("bigint").alias("phones"),
            "total_charge_sum",
            "mean_total_charge",
            "flagged_rows",
            "fraud_rows",
        )
    )


def period_usage_mix(scored: DataFrame) -> DataFrame:
    sums = scored.groupBy("batch_date").agg(*[F.sum(c).alias(c) for c in MINUTES_COLUMNS])
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in MINUTES_COLUMNS[1:]), F.coalesce(F.col(MINUTES_COLUMNS[0]), F.lit(0.0)))
    shares = {c.replace("_mins", "_share"): F.col(c) / F.when(total != 0, total) for c in MINUTES_COLUMNS}
    return sums.withColumns(shares)


def fraud_label_confusion(scored: DataFrame) -> DataFrame:
    return scored.groupBy("risk_level", "is_fraud").agg(F.count(F.lit(1)).alias("rows"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def flag_precision_recall(scored: DataFrame) -> DataFrame:
    """Per flag: flagged rows, flagged fraud, fraud rows, precision and recall over labelled rows.
    One pass computes all counts; the single result row is then unpivoted."""
    labelled = scored.where(F.col("is_fraud").isNotNull())
    fraud = F.col("is_fraud")
    aggs = [F.count_if(fraud).alias("fraud_rows")]
    for c in FLAG_COLUMNS:
        flagged = F.coalesce(F.col(c), F.lit(False))
        aggs += [F.count_if(flagged).alias(f"{c}__flagged"), F.count_if(flagged & fraud).alias(f"{c}__hit")]
    wide = labelled.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("flag"),
                    F.col(f"{c}__flagged").alias("flagged"),
                    F.col(f"{c}__hit").alias("flagged_fraud"),
                )
                for c in FLAG_COLUMNS
            ]
        )
    )
    long = wide.select(rows.alias("r"), "fraud_rows").select("r.*", "fraud_rows")
    return long.select(
        "flag",
        "flagged",
        "flagged_fraud",
        "fraud_rows",
        _ratio(F.col("flagged_fraud"), F.col("flagged")).alias("precision"),
        _ratio(F.col("flagged_fraud"), F.col("fraud_rows")).alias("recall"),
    )


# Threshold grids of the sweep: flag name -> thresholds tried.
SWEEP_GRIDS: dict[str, list[float]] = {
    "high_frequency": [float(t) for t in range(80, 151, 10)],
    "high_custserv_calls": [float(t) for t in range(1, 10)],
    "high_total_charge": [float(t) for t in range(60, 161, 10)],
    "short_intl_calls": [float(t) for t in range(2, 21, 2)],
}


def _sweep_condition(flag: str, t: float, intl_mins: float = 5) -> Column:
    if flag == "high_frequency":
        cond = F.col("day_calls") > F.lit(t)
    elif flag == "high_custserv_calls":
        cond = F.col("custserv_calls") > F.lit(t)
    elif flag == "high_total_charge":
        cond = F.col("total_charge") > F.lit(t)
    else:
        cond = (F.col("intl_calls") > F.lit(t)) & (F.col("intl_mins") < F.lit(intl_mins))
    return F.coalesce(cond, F.lit(False))


def threshold_sweep(scored: DataFrame, grids: dict[str, list[float]] | None = None) -> DataFrame:
    """Precision and recall of each flag over a grid of thresholds, all in a single pass."""
    grids = grids or SWEEP_GRIDS
    labelled = scored.where(F.col("is_fraud").isNotNull())
    fraud = F.col("is_fraud")
    aggs = [F.count_if(fraud).alias("fraud_rows")]
    cells = []
    for flag, ts in grids.items():
        for i, t in enumerate(ts):
            cond = _sweep_condition(flag, t)
            name = f"{flag}__{i}"
            aggs += [F.count_if(cond).alias(f"{name}__f"), F.count_if(cond & fraud).alias(f"{name}__h")]
            cells.append(
                F.struct(
                    F.lit(flag).alias("flag"),
                    F.lit(t).cast("double").alias("threshold"),
                    F.col(f"{name}__f").alias("flagged"),
                    F.col(f"{name}__h").alias("flagged_fraud"),
                )
            )
    wide = labelled.agg(*aggs)
    long = wide.select(F.explode(F.array(*cells)).alias("r"), "fraud_rows").select("r.*", "fraud_rows")
    return long.select(
        "flag",
        "threshold",
        "flagged",
        "flagged_fraud",
        _ratio(F.col("flagged_fraud"), F.col("flagged")).alias("precision"),
        _ratio(F.col("flagged_fraud"), F.col("fraud_rows")).alias("recall"),
    )
