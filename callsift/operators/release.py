"""Scored usage without phone numbers, for analysts outside the fraud team.

Each subscriber gets a token made from its number with a secret key (HMAC-SHA256), so its rows stay
linkable while nobody without the key can compute or test a number.  Rows whose account details few
subscribers share are left out, because they could single one out.

The key goes to the tasks inside the function that uses it.  It is never part of a column, a query plan
or a file.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.subscribers import subscriber_number
from callsift.schemas import DATA_COLUMNS, FLAG_COLUMNS

_DETAILS = ["account_band", "vmail_message"]
_MEASURES = [c for c in DATA_COLUMNS if c not in ("phone_number", "account_length", "vmail_message")]


def subscriber_token(number: Column, key: bytes) -> Column:
    """A number's token under the key, as lower-case hex."""

    @F.pandas_udf("string")
    def token(numbers: pd.Series) -> pd.Series:
        return numbers.map({n: hmac.digest(key, n.encode(), "sha256").hex() for n in numbers.unique()})

    return token(number)


def pseudonymize_usage(processed: DataFrame, key: bytes, min_subscribers: int = 5, band: int = 30) -> DataFrame:
    """Usage rows with a token for the phone number and the account length rounded down to a `band`.

    Left out are rows without a subscriber, and rows whose account band and voicemail count fewer than
    `min_subscribers` subscribers have.  NULLs count as one value."""
    if not key:
        raise ValueError("an empty key protects nothing")
    known = processed.withColumns(
        {"subscriber": subscriber_number(F.col("phone_number")), "account_band": (F.floor(F.col("account_length") / band) * band).cast("int")}
    ).where("subscriber is not null")
    common = known.groupBy(*_DETAILS).agg(F.count_distinct("subscriber").alias("subscribers")).where(F.col("subscribers") >= min_subscribers)
    common = common.select(*(F.col(c).alias(f"common_{c}") for c in _DETAILS))
    same = [F.col(c).eqNullSafe(F.col(f"common_{c}")) for c in _DETAILS]
    flags = [c for c in FLAG_COLUMNS if c != "high_total_charge"]
    return known.join(common, same, "left_semi").select(
        subscriber_token(F.col("subscriber"), key).alias("subscriber_token"),
        "batch_date", *_DETAILS, *_MEASURES, *flags, "total_charge", "high_total_charge", "risk_level",
    )
