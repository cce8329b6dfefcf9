"""Subscriber state kept across daily batches: a versioned risk history and a current-usage table.

Both are merged one batch date at a time.  A merge is a full outer join of the stored state with
the day's per-phone figures on the phone number (one row per phone on each side, so no key is hot
after the per-day aggregation), and every merge is idempotent: merging a date again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("phone_number", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("last_seen", T.DateType()),
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("phone_number", T.StringType()),
        T.StructField("first_seen", T.DateType()),
        T.StructField("last_seen", T.DateType()),
        T.StructField("seen_dates", T.ArrayType(T.DateType())),
        T.StructField("last_day_rows", T.LongType()),
        T.StructField("last_day_total_charge", T.DoubleType()),
    ]
)


def _version(phone: Column, start: Column, end: Column, level: Column, current: Column, seen: Column) -> Column:
    return F.struct(
        phone.alias("phone_number"),
        start.alias("valid_from"),
        end.cast("date").alias("valid_to"),
        level.alias("risk_level"),
        current.alias("is_current"),
        seen.alias("last_seen"),
    )


def merge_risk_day(history: DataFrame, states: DataFrame, day: str) -> DataFrame:
    """The whole history after one date's phone states (`phone_number`, `risk_level`)."""
    is_current = F.col("is_current")
    return history.where(~is_current).unionByName(risk_day_versions(history.where(is_current), states, day))


def risk_day_versions(current: DataFrame, states: DataFrame, day: str) -> DataFrame:
    """Current versions after one date's phone states, and those that the date closes.

    A phone's current version continues while its state stays the same; a different state closes
    it (valid_to = the day) and opens a new version.  Days already merged for a phone are ignored,
    so a rerun of a date closes nothing and leaves the current versions unchanged."""
    d = F.lit(day).cast("date")
    current = current.alias("c")
    today = states.select("phone_number", F.col("risk_level").alias("s_level")).alias("s")
    j = current.join(today, "phone_number", "full_outer")
    phone = F.col("phone_number")
    has_cur = F.col("c.valid_from").isNotNull()
    has_day = F.col("s_level").isNotNull()
    keep_cur = _version(phone, F.col("c.valid_from"), F.col("c.valid_to"), F.col("c.risk_level"), F.lit(True), F.col("c.last_seen"))
    extend = _version(phone, F.col("c.valid_from"), F.lit(None), F.col("c.risk_level"), F.lit(True), d)
    close = _version(phone, F.col("c.valid_from"), d, F.col("c.risk_level"), F.lit(False), F.col("c.last_seen"))
    open_new = _version(phone, d, F.lit(None), F.col("s_level"), F.lit(True), d)
    stale = has_cur & (~has_day | (F.col("c.last_seen") >= d))
    rows = (
        F.when(~has_cur, F.array(open_new))
        .when(stale, F.array(keep_cur))
        .when(F.col("c.risk_level") == F.col("s_level"), F.array(extend))
        .otherwise(F.array(close, open_new))
    )
    return j.select(F.explode(rows).alias("v")).select("v.*")


def merge_latest_day(state: DataFrame, day_totals: DataFrame, day: str) -> DataFrame:
    """Upsert one date's per-phone figures (`phone_number`, `rows`, `total_charge`).

    The result does not depend on the order dates are merged in, and merging a date twice gives
    the same table: the seen dates are a set, and the last day's figures come from the latest
    date seen."""
    d = F.lit(day).cast("date")
    s = state.alias("o")
    t = day_totals.select("phone_number", F.col("rows").alias("t_rows"), F.col("total_charge").alias("t_total"))
    j = s.join(t, "phone_number", "full_outer")
    has_old = F.col("o.last_seen").isNotNull()
    has_day = F.col("t_rows").isNotNull()
    dates = F.when(~has_old, F.array(d)).when(has_day, F.array_union(F.col("o.seen_dates"), F.array(d))).otherwise(
        F.col("o.seen_dates")
    )
    newer = ~has_old | (has_day & (d >= F.col("o.last_seen")))
    return j.select(
        "phone_number",
        F.when(~has_old, d).when(has_day, F.least(F.col("o.first_seen"), d)).otherwise(F.col("o.first_seen")).alias("first_seen"),
        F.when(~has_old, d).when(has_day, F.greatest(F.col("o.last_seen"), d)).otherwise(F.col("o.last_seen")).alias("last_seen"),
        F.array_sort(dates).alias("seen_dates"),
        F.when(newer, F.col("t_rows")).otherwise(F.col("o.last_day_rows")).cast("bigint").alias("last_day_rows"),
        F.when(newer, F.col("t_total")).otherwise(F.col("o.last_day_total_charge")).alias("last_day_total_charge"),
    )
