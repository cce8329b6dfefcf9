from __future__ import annotations

import hmac
from collections import defaultdict

import pytest

from callsift.operators.release import pseudonymize_usage
from callsift.operators.subscribers import subscriber_number
from callsift.plans.usage import processed_usage

KEY = b"made up for the test"


def test_tokens_and_groups(spark, sf001):
    processed = processed_usage(spark, sf001)
    groups, rows = defaultdict(set), []
    for r in processed.withColumn("subscriber", subscriber_number(processed.phone_number)).where("subscriber is not null").collect():
        band = None if r.account_length is None else r.account_length // 30 * 30
        groups[band, r.vmail_message].add(r.subscriber)
        rows.append((r.subscriber, band, r.vmail_message, r.batch_date, r.day_mins, r.total_charge, r.risk_level))
    want = [(hmac.digest(KEY, r[0].encode(), "sha256").hex(), *r[1:]) for r in rows if len(groups[r[1], r[2]]) >= 5]
    released = pseudonymize_usage(processed, KEY)
    assert not {"phone_number", "source_path", "account_length"} & set(released.columns)
    got = released.select("subscriber_token", "account_band", "vmail_message", "batch_date", "day_mins", "total_charge", "risk_level").collect()
    assert 0 < len(want) < len(rows)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert KEY.decode() not in released._jdf.queryExecution().toString()


def test_empty_key(spark, sf001):
    with pytest.raises(ValueError, match="empty key"):
        pseudonymize_usage(processed_usage(spark, sf001), b"")
