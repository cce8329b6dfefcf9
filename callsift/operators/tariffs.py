"""Charges compared with what the minutes should have cost.

A period's tariff is the exact median of charge per minute.  To find it no single task sorts the whole
column: rates are first counted in steps of a thousandth, and only those in the steps around the middle
are counted one by one.

Defined cases: rows with no minutes, fewer than none, or no charge do not count for the tariff; a period
without any rate has no tariff, and so no differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ("day", "eve", "night", "intl")
# Rates beyond this many thousandths share the outermost steps, which bounds the number of steps.
_OUTERMOST = 100_000


def usage_periods(processed: DataFrame) -> DataFrame:
    """One row per usage row and period that has both minutes and a charge."""
    parts = [F.struct(F.lit(p).alias("period"), F.col(f"{p}_mins").alias("minutes"), F.col(f"{p}_charge").alias("charge")) for p in PERIODS]
    rows = processed.select("source_path", "batch_date", "phone_number", F.inline(F.array(*parts)))
    return rows.where("minutes is not null and charge is not null")


def _around_middle(counts: DataFrame, value: str, below: Column, total: Column) -> DataFrame:
    """The one or two values that hold the middle ranks of a period, from the rows per value."""
    upto = below + F.sum("rows").over(Window.partitionBy("period").orderBy(value))
    ranked = counts.withColumns({"upto": upto, "total": total})
    return ranked.where((2 * F.col("upto") >= F.col("total")) & (2 * (F.col("upto") - F.col("rows")) <= F.col("total")))


def period_tariffs(periods: DataFrame) -> DataFrame:
    """(period, tariff): the median charge per minute, rounded to 3 decimals."""
    rate = F.col("charge") / F.col("minutes")
    rates = periods.where("minutes > 0").select("period", rate.alias("rate"))
    step = F.greatest(F.least(F.floor(F.col("rate") * 1000), F.lit(_OUTERMOST)), F.lit(-_OUTERMOST))
    rates = rates.withColumn("step", step)
    steps = rates.groupBy("period", "step").agg(F.count("*").alias("rows"))
    middle = _around_middle(steps, "step", F.lit(0), F.sum("rows").over(Window.partitionBy("period")))
    middle = middle.groupBy("period").agg(
        F.min(F.col("upto") - F.col("rows")).alias("below"), F.first("total").alias("all_rows"), F.min("step").alias("first"), F.max("step").alias("last")
    )
    near = rates.join(F.broadcast(middle), "period").where("step = first or step = last")
    values = near.groupBy("period", "rate", "below", "all_rows").agg(F.count("*").alias("rows"))
    return _around_middle(values, "rate", F.col("below"), F.col("all_rows")).groupBy("period").agg(F.round(F.avg("rate"), 3).alias("tariff"))


def misrated_charges(processed: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """The periods of usage rows whose charge is more than `tolerance` away from minutes times tariff."""
    periods = usage_periods(processed)
    expected = F.col("minutes") * F.col("tariff")
    # One row per period goes to all tasks: a shuffled join would bring all rows of a period to one of them.
    rated = periods.join(F.broadcast(period_tariffs(periods)), "period").withColumn("expected_charge", expected)
    rated = rated.withColumn("difference", F.round(F.col("charge") - F.col("expected_charge"), 4)).where(F.abs("difference") > tolerance)
    return rated.select(
        "source_path", "batch_date", "phone_number", "period", "minutes", "charge", "tariff", "expected_charge", "difference"
    )
