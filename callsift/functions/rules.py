"""Fraud flags, the total charge and the risk level, as Spark Column builders.

Every rule is a plain comparison evaluated by Spark with SQL NULL logic: a NULL input yields a
NULL flag unless the other side of an AND is false.  Flags only annotate rows; none removes one.
The thresholds are defaults that callers can change through :class:`RiskRules`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.schemas import CHARGE_COLUMNS, FLAG_COLUMNS


def parse_label(col: Column | str) -> Column:
    """Read a fraud label spelled true/false or 1/0 in any case; anything else is NULL."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.when(c.isin("true", "1"), F.lit(True)).when(c.isin("false", "0"), F.lit(False))


def label_readable(col: Column | str) -> Column:
    """False only for a non-NULL label text that is none of true, false, 1 or 0."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.lower(c).isin("true", "1", "false", "0")


def high_frequency(calls: float = 100) -> Column:
    """More than `calls` daytime calls; other periods do not count."""
    return F.col("day_calls") > F.lit(calls)


def short_intl_calls(calls: float = 10, mins: float = 5) -> Column:
    """More than `calls` international calls in under `mins` international minutes in total."""
    return (F.col("intl_calls") > F.lit(calls)) & (F.col("intl_mins") < F.lit(mins))


def high_custserv_calls(calls: float = 5) -> Column:
    """More than `calls` customer-service calls."""
    return F.col("custserv_calls") > F.lit(calls)


def total_charge() -> Column:
    """Day + evening + night + international charge, added in that order, rounded half-up to 2
    places.  NULL when any part is NULL."""
    day, eve, night, intl = (F.col(c) for c in CHARGE_COLUMNS)
    return F.round(day + eve + night + intl, 2)


def high_total_charge(amount: float = 120) -> Column:
    """The rounded total charge is above `amount`."""
    return F.col("total_charge") > F.lit(amount)


def any_flag() -> Column:
    """True when at least one of the four flags is true (NULL flags count as not set)."""
    hf, sic, hcs, htc = (F.coalesce(F.col(c), F.lit(False)) for c in FLAG_COLUMNS)
    return hf | sic | hcs | htc


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the four flags and the ordered risk-level rules.

    `levels` is a list of (level, condition) pairs tried in order; the first whose condition is
    true wins, and rows matching none (including rows whose condition is NULL) get `default`.
    With no levels given, the standard rules apply: `Low` when only the customer-service flag is
    set, `Medium` when exactly the frequency and charge flags are set, otherwise `High`.
    """

    day_calls: float = 100
    intl_calls: float = 10
    intl_mins: float = 5
    custserv_calls: float = 5
    total_charge: float = 120
    default: str = "High"
    levels: tuple[tuple[str, Column], ...] | None = field(default=None, compare=False)

    def flag_columns(self) -> dict[str, Column]:
        return {
            "high_frequency": high_frequency(self.day_calls),
            "short_intl_calls": short_intl_calls(self.intl_calls, self.intl_mins),
            "high_custserv_calls": high_custserv_calls(self.custserv_calls),
        }

    def risk_level(self) -> Column:
        levels = self.levels if self.levels is not None else standard_levels()
        expr = None
        for level, cond in levels:
            expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
        return F.lit(self.default) if expr is None else expr.otherwise(F.lit(self.default))


def standard_levels() -> tuple[tuple[str, Column], ...]:
    hf, sic, hcs, htc = (F.col(c) for c in FLAG_COLUMNS)
    return (
        ("Low", hcs & ~hf & ~sic & ~htc),
        ("Medium", hf & htc & ~sic & ~hcs),
    )


def risk_level(rules: RiskRules | None = None) -> Column:
    """Risk level from the four flag columns already present on the row."""
    return (rules or RiskRules()).risk_level()


def score(df: DataFrame, rules: RiskRules | None = None, run_date: Column | None = None) -> DataFrame:
    """Add the four flags, `total_charge`, `processing_date` and `risk_level` to usage rows.

    `processing_date` is the batch's own date (`batch_date`) unless `run_date` is given, never the
    clock.  All columns are added in one projection so Catalyst sees a single Project.
    """
    rules = rules or RiskRules()
    flags = rules.flag_columns()
    staged = df.withColumns(
        {
            "high_frequency": flags["high_frequency"],
            "short_intl_calls": flags["short_intl_calls"],
            "high_custserv_calls": flags["high_custserv_calls"],
            "total_charge": total_charge(),
        }
    )
    staged = staged.withColumns(
        {
            "high_total_charge": high_total_charge(rules.total_charge),
            "processing_date": run_date if run_date is not None else F.col("batch_date"),
        }
    )
    return staged.withColumn("risk_level", rules.risk_level())
