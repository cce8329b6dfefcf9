"""The three fact tables: a vertical split of the scored row, and its inverse.

Each projection is one `select` of typed columns.  `total_charge` travels as a 32-bit float in the
activity table, so it is narrowed and widened back (75.56 becomes 75.55999755859375).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.schemas import ACTIVITY_COLUMNS, DATA_COLUMNS, DATA_TYPES, DETAILS_COLUMNS, FRAUD_ANALYSIS_COLUMNS

FACT_TYPES = {
    **{c: t.simpleString() for c, t in DATA_TYPES.items()},
    "high_frequency": "boolean",
    "short_intl_calls": "boolean",
    "high_custserv_calls": "boolean",
    "high_total_charge": "boolean",
    "total_charge": "double",
    "processing_date": "date",
    "risk_level": "string",
}


def _typed(columns: list[str], keep: list[str]) -> list:
    return [F.col(c) for c in keep] + [F.col(c).cast(FACT_TYPES[c]).alias(c) for c in columns]


def narrowed_total_charge() -> F.Column:
    """The total charge rounded to the nearest 32-bit float and widened back to double."""
    return F.col("total_charge").cast("float").cast("double")


def project_activity(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    cols = _typed([c for c in ACTIVITY_COLUMNS if c != "total_charge"], keep or [])
    out = scored.select(*cols, narrowed_total_charge().alias("total_charge"))
    return out.select(*(keep or []), *ACTIVITY_COLUMNS)


def project_all(scored: DataFrame, keep: list[str] | None = None) -> dict[str, DataFrame]:
    """The three fact projections of the same rows."""
    return {
        "cdr_details": project_details(scored, keep),
        "cdr_activity": project_activity(scored, keep),
        "cdr_fraud_analysis": project_fraud_analysis(scored, keep),
    }


def project_details(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return scored.select(*_typed(DETAILS_COLUMNS, keep or []))


def project_fraud_analysis(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return scored.select(*_typed(FRAUD_ANALYSIS_COLUMNS, keep or []))


def rejoin_facts(details: DataFrame, activity: DataFrame, fraud: DataFrame, key: str = "cdr_id") -> DataFrame:
    """Full scored rows rebuilt from the three fact tables sharing `key`.  The key is unique per
    row, so each join is one-to-one; Spark shuffles all three sides on the key (or broadcasts a
    side AQE finds small)."""
    a = activity.select(key, *[c for c in ACTIVITY_COLUMNS if c not in ("phone_number", "processing_date")])
    f = fraud.select(key, *[c for c in FRAUD_ANALYSIS_COLUMNS if c not in ("phone_number", "processing_date")])
    joined = details.join(a, key, "inner").join(f, key, "inner")
    order = [key, *DATA_COLUMNS]
    order += ["high_frequency", "short_intl_calls", "high_custserv_calls", "total_charge", "high_total_charge"]
    order += ["processing_date", "risk_level"]
    return joined.select(*order)
