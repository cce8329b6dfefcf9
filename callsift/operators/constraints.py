"""Table constraints checked before anything is written: keys, NOT NULL, lengths and domains.

Parquet tables do not enforce CHECK, UNIQUE or NOT NULL, so the load job counts violations itself,
one aggregate pass per source table, and fails the load when any count is nonzero.  Lengths count
characters.  A NULL risk level passes its CHECK, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.schemas import FILE_NAME_MAX_LENGTH, PHONE_MAX_LENGTH, RISK_LEVELS, RISK_MAX_LENGTH


class ConstraintViolation(Exception):
    """A load was refused because rows violate a target table's constraints."""


def phone_too_long() -> Column:
    return F.length("phone_number") > PHONE_MAX_LENGTH


def risk_out_of_domain() -> Column:
    return F.col("risk_level").isNotNull() & ~F.col("risk_level").isin(*RISK_LEVELS)


def risk_too_long() -> Column:
    return F.length("risk_level") > RISK_MAX_LENGTH


def _unpivot(wide: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    cells = [
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("check"), F.col(f"{t}__{c}").cast("bigint").alias("violations"))
        for t, c in checks
    ]
    return wide.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def fact_violations(scored: DataFrame) -> DataFrame:
    """Violations of the three fact tables fed by scored rows, one row per (table, check)."""
    aggs = [
        F.count_if(phone_too_long()).alias("_phone"),
        F.count_if(risk_out_of_domain()).alias("_domain"),
        F.count_if(risk_too_long()).alias("_rlen"),
    ]
    wide = scored.agg(*aggs).select(
        F.col("_phone").alias("cdr_details__phone_length"),
        F.col("_phone").alias("cdr_activity__phone_length"),
        F.col("_phone").alias("cdr_fraud_analysis__phone_length"),
        F.col("_domain").alias("cdr_fraud_analysis__risk_domain"),
        F.col("_rlen").alias("cdr_fraud_analysis__risk_length"),
    )
    return _unpivot(
        wide,
        [
            ("cdr_details", "phone_length"),
            ("cdr_activity", "phone_length"),
            ("cdr_fraud_analysis", "phone_length"),
            ("cdr_fraud_analysis", "risk_domain"),
            ("cdr_fraud_analysis", "risk_length"),
        ],
    )


def ledger_violations(ledger: DataFrame, table_name: str, not_null: list[str]) -> DataFrame:
    """Violations of a ledger: file name NULL, over-long or repeated, and NULL counts."""
    name = F.col("file_name")
    aggs = [
        F.count_if(name.isNull()).alias(f"{table_name}__file_name_null"),
        F.count_if(F.length(name) > FILE_NAME_MAX_LENGTH).alias(f"{table_name}__file_name_length"),
        (F.count(name) - F.count_distinct(name)).alias(f"{table_name}__file_name_unique"),
    ]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{table_name}__{c}_null") for c in not_null]
    checks = [(table_name, c) for c in ["file_name_null", "file_name_length", "file_name_unique"]]
    checks += [(table_name, f"{c}_null") for c in not_null]
    return _unpivot(ledger.agg(*aggs), checks)


def check_constraints(scored: DataFrame, ingest: DataFrame, load: DataFrame) -> DataFrame:
    """All checks of the five target tables, listed even at zero."""
    return (
        fact_violations(scored)
        .unionByName(ledger_violations(ingest, "audit_files_log", ["records_count", "duplicates_count", "final_count"]))
        .unionByName(ledger_violations(load, "audit_processedfiles_log", ["records_count"]))
    )


def enforce(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any check of `report` counts a violation."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['check']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"constraint violations: {detail}")


def violation_reasons() -> Column:
    """Per row, the reasons it cannot be loaded, in a fixed order (empty when it can)."""
    empty = F.array().cast("array<string>")
    return F.concat(
        F.when(F.coalesce(phone_too_long(), F.lit(False)), F.array(F.lit("phone_length"))).otherwise(empty),
        F.when(F.coalesce(risk_out_of_domain(), F.lit(False)), F.array(F.lit("risk_domain"))).otherwise(empty),
    )


def invalid_row_reasons() -> Column:
    """Why a raw usage row cannot be a valid record, in a fixed order (empty when valid):
    'phone_null', 'phone_length', 'negative_value', 'label_unreadable'.  NULL numbers are not
    a reason."""
    from callsift.functions.rules import label_readable
    from callsift.schemas import NUMERIC_COLUMNS

    empty = F.array().cast("array<string>")
    negative = F.lit(False)
    for c in NUMERIC_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return F.concat(
        F.when(F.col("phone_number").isNull(), F.array(F.lit("phone_null"))).otherwise(empty),
        F.when(F.coalesce(phone_too_long(), F.lit(False)), F.array(F.lit("phone_length"))).otherwise(empty),
        F.when(negative, F.array(F.lit("negative_value"))).otherwise(empty),
        F.when(~label_readable("is_fraud"), F.array(F.lit("label_unreadable"))).otherwise(empty),
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (label as written) with at least one reason, with their reasons."""
    return raw.withColumn("reasons", invalid_row_reasons()).where(F.size("reasons") > 0)
