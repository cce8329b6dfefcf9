"""Per-subscriber views of scored usage rows.

Phone numbers compare as exact text and NULL phones are left out.  One gateway number can hold a
large share of all rows, so every per-phone computation first aggregates to one row per phone and
day with decomposable aggregates (partial aggregation collapses the hot key map-side); windows
then run over at most one row per phone and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.rules import any_flag
from callsift.schemas import CALLS_COLUMNS, DATA_COLUMNS, MINUTES_COLUMNS


def with_phone(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("phone_number").isNotNull())


def phone_daily_usage(scored: DataFrame) -> DataFrame:
    """Per phone and day: rows and the sums of minutes, calls and charges per period."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(c).alias(c) for c in MINUTES_COLUMNS]
    aggs += [F.sum(c).cast("bigint").alias(c) for c in CALLS_COLUMNS + ["custserv_calls"]]
    aggs += [F.sum("total_charge").alias("total_charge")]
    return with_phone(scored).groupBy("batch_date", "phone_number").agg(*aggs)


def subscriber_daily_risk(scored: DataFrame) -> DataFrame:
    level = F.col("risk_level")
    return with_phone(scored).groupBy("batch_date", "phone_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(level == "Low").alias("low_rows"),
        F.count_if(level == "Medium").alias("medium_rows"),
        F.count_if(level == "High").alias("high_rows"),
        F.count_if(any_flag()).alias("flagged_rows"),
    )


def repeat_flagged_subscribers(scored: DataFrame, min_dates: int = 3) -> DataFrame:
    flagged_days = with_phone(scored).where(any_flag()).select("phone_number", "batch_date").distinct()
    return (
        flagged_days.groupBy("phone_number")
        .agg(
            F.count(F.lit(1)).alias("flagged_dates"),
            F.min("batch_date").alias("first_flagged"),
            F.max("batch_date").alias("last_flagged"),
        )
        .where(F.col("flagged_dates") >= min_dates)
    )


def wangiri_suspects(scored: DataFrame, min_dates: int = 2) -> DataFrame:
    """Phones with the short-international-calls flag on `min_dates` or more days."""
    daily = (
        with_phone(scored)
        .where(F.col("short_intl_calls"))
        .groupBy("phone_number", "batch_date")
        .agg(F.sum("intl_calls").alias("calls"), F.sum("intl_mins").alias("mins"))
    )
    return (
        daily.groupBy("phone_number")
        .agg(
            F.count(F.lit(1)).alias("flagged_dates"),
            F.sum("calls").cast("bigint").alias("intl_calls_total"),
            F.sum("mins").alias("intl_mins_total"),
        )
        .where(F.col("flagged_dates") >= min_dates)
    )


def top_charge_subscribers(scored: DataFrame, k: int = 10) -> DataFrame:
    """Per date, phones whose largest single total charge ranks in the top `k`, ties kept.

    A rank filter over a window lets Spark insert a partial group limit before the shuffle, so
    each map task sends at most k (plus ties) rows per date."""
    best = (
        with_phone(scored)
        .where(F.col("total_charge").isNotNull())
        .groupBy("batch_date", "phone_number")
        .agg(F.max("total_charge").alias("max_total_charge"))
    )
    rank = F.rank().over(Window.partitionBy("batch_date").orderBy(F.col("max_total_charge").desc()))
    return best.withColumn("charge_rank", rank.cast("int")).where(F.col("charge_rank") <= k)


def daily_charge(scored: DataFrame) -> DataFrame:
    """A phone's summed non-NULL total charge per day; days with no total are left out."""
    return (
        with_phone(scored)
        .where(F.col("total_charge").isNotNull())
        .groupBy("phone_number", "batch_date")
        .agg(F.sum("total_charge").alias("daily_charge"))
    )


def usage_change_vs_history(scored: DataFrame, min_prior_days: int = 3, z_limit: float = 3.0) -> DataFrame:
    """Phone-days whose charge lies more than `z_limit` population deviations above the mean of
    the phone's earlier days (at least `min_prior_days` of them)."""
    prior = Window.partitionBy("phone_number").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily_charge(scored)
    stats = daily.select(
        "phone_number",
        "batch_date",
        "daily_charge",
        F.count("daily_charge").over(prior).alias("prior_days"),
        F.avg("daily_charge").over(prior).alias("prior_mean"),
        F.stddev_pop("daily_charge").over(prior).alias("prior_std"),
    )
    z = (F.col("daily_charge") - F.col("prior_mean")) / F.col("prior_std")
    return (
        stats.where((F.col("prior_days") >= min_prior_days) & (F.col("prior_std") > 0))
        .withColumn("z", z)
        .where(F.col("z") > z_limit)
    )


def phone_day_state(scored: DataFrame) -> DataFrame:
    """A phone's risk state per day with rows: High if any row is High, else Medium if any is
    Medium, else Low."""
    level = F.col("risk_level")
    agg = with_phone(scored).groupBy("phone_number", "batch_date").agg(
        F.max(F.when(level == "High", 3).when(level == "Medium", 2).otherwise(1)).alias("_s")
    )
    state = F.when(F.col("_s") == 3, "High").when(F.col("_s") == 2, "Medium").otherwise("Low")
    return agg.select("phone_number", "batch_date", state.alias("risk_level"))


def phone_day_totals(scored: DataFrame) -> DataFrame:
    """Per phone and day: rows and summed non-NULL total charge (NULL if all are NULL)."""
    return with_phone(scored).groupBy("phone_number", "batch_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_charge").alias("total_charge")
    )


def subscriber_number(phone: Column) -> Column:
    """The digits of a phone text without outer white space and one leading '+1' or '00'; NULL unless
    there are 1 to 15 of them."""
    bare = F.regexp_replace(F.regexp_replace(phone, r"^\s+|\s+$", ""), r"^(\+1|00)", "")
    digits = F.regexp_replace(bare, "[^0-9]", "")
    return F.when(F.length(digits).between(1, 15), digits)


def subscriber_profiles(processed: DataFrame) -> DataFrame:
    """One row per subscriber, all spellings of its phone number taken together.

    A record that came in several files or spellings on one day counts once.  Rows are reduced to
    subscriber-days before they are grouped by subscriber, so a number with very many rows is not one
    task's work."""
    known = processed.withColumn("subscriber", subscriber_number(F.col("phone_number"))).where("subscriber is not null")
    measures = [c for c in DATA_COLUMNS if c != "phone_number"]
    days = (
        known.dropDuplicates(["batch_date", "subscriber", *measures])
        .groupBy("subscriber", "batch_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(any_flag()).alias("flagged"),
            F.max(F.coalesce("is_fraud", F.lit(False))).alias("fraud"),
            F.sum("total_charge").alias("total_charge"),
        )
    )
    spellings = known.select("subscriber", "phone_number").distinct().groupBy("subscriber").agg(F.count(F.lit(1)).alias("spellings"))
    profiles = days.groupBy("subscriber").agg(
        F.sum("rows").alias("rows"),
        F.min("batch_date").alias("first_seen"),
        F.max("batch_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.count_if("flagged").alias("flagged_days"),
        F.count_if("fraud").alias("fraud_days"),
        F.sum("total_charge").alias("total_charge"),
    )
    joined = spellings.join(profiles, "subscriber")
    return joined.select("subscriber", "spellings", *[c for c in profiles.columns if c != "subscriber"])


def fraud_features(processed: DataFrame, landed: DataFrame, days: int = 7) -> DataFrame:
    """What was known of each phone before each day on which it has rows, with that day's label.

    A row counts for the `days` days after its own, from the first that began after its file had landed;
    rows of files that never landed count for none.  Rows are summed per phone, day and file before a
    phone's sums are brought together, so a number with very many rows stays small, and only then are they
    spread over those days, so the copies are never shuffled.  Distinct days are kept as
    bits, one per day back."""
    arrival = landed.groupBy("source_path").agg(F.to_date(F.min("landed_at")).alias("landed_on"))
    parts = (
        with_phone(processed)
        .groupBy("phone_number", "batch_date", "source_path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("is_fraud").alias("is_fraud"),
            F.max(any_flag()).alias("flagged"),
            *(F.sum(c).alias(c) for c in ("total_charge", "intl_calls", "custserv_calls")),
        )
        .join(F.broadcast(arrival), "source_path", "left")
        .repartition("phone_number")
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .withColumn("day", F.date_add("batch_date", F.col("back")))
        .where("back = 0 or day > landed_on")
    )
    before, bit = F.col("back") > 0, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("back"))

    def days_with(condition: Column) -> Column:
        return F.coalesce(F.bit_count(F.bit_or(F.when(before & condition, bit))), F.lit(0)).cast("bigint")

    features = parts.groupBy("phone_number", F.col("day").alias("batch_date")).agg(
        F.count_if(~before).alias("own"),
        F.max(F.when(~before, F.col("is_fraud"))).alias("is_fraud"),
        F.coalesce(F.sum(F.when(before, F.col("rows"))), F.lit(0)).alias(f"rows_{days}d"),
        days_with(F.lit(True)).alias(f"days_{days}d"),
        days_with(F.col("flagged")).alias(f"flagged_days_{days}d"),
        days_with(F.col("is_fraud")).alias(f"fraud_days_{days}d"),
        *(F.sum(F.when(before, F.col(c))).alias(f"{c}_{days}d") for c in ("total_charge", "intl_calls", "custserv_calls")),
        F.min(F.when(before, F.col("back"))).alias("days_since_seen"),
    )
    return features.where("own > 0").drop("own")
