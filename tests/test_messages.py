"""Meter topic payloads and micro-batch partials."""

from __future__ import annotations

import pytest
from kiln.plans import messages
from oracle import assert_same

ORACLES = [
    ("message_decode", messages.MESSAGE_DECODE_SQL),
    ("message_hourly_means", messages.MESSAGE_HOURLY_MEANS_SQL),
    ("rerun_batches", messages.RERUN_BATCHES_SQL),
    ("partial_merge_hourly", messages.PARTIAL_MERGE_HOURLY_SQL),
    ("published_topic_hourly_means", messages.PUBLISHED_TOPIC_HOURLY_MEANS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb(spark, sf, name, sql):
    assert_same(getattr(messages, name)(spark, sf), sql, sf)


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(messages, name)(spark, odd), sql, odd)
