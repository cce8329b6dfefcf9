"""Scoring of deduplicated usage rows: the processed rows of the daily batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callsift.functions.rules import RiskRules, score
from callsift.operators.dedup import ROW_KEY, row_multiplicity
from callsift.schemas import PROCESSED_COLUMNS


def score_unique_rows(multiplicity: DataFrame, rules: RiskRules | None = None) -> DataFrame:
    """Processed rows from the per-file row multiplicities: one row per distinct full row of a
    file, with flags, total charge, processing date and risk level."""
    return score(multiplicity.select(*ROW_KEY), rules).select(*PROCESSED_COLUMNS)


def process_rows(raw: DataFrame, rules: RiskRules | None = None) -> DataFrame:
    """Typed raw usage rows to processed rows (dedup per file, then scoring)."""
    return score_unique_rows(row_multiplicity(raw), rules)
