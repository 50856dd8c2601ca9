"""Hourly usage: alert fixtures, exactness, oracles, quantile error bounds."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kiln.operators import usage as U
from kiln.plans import usage
from kiln.sources.tables import HOURLY_USAGE
from oracle import assert_same, duckdb_rows

ORACLES = [
    ("hour_of_day_stats", usage.HOUR_OF_DAY_STATS_SQL),
    ("peer_hour_stats", usage.PEER_HOUR_STATS_SQL),
    ("history_alerts", usage.HISTORY_ALERTS_SQL),
    ("peer_alerts", usage.PEER_ALERTS_SQL),
    ("history_alerts_spec", usage.HISTORY_ALERTS_SPEC_SQL),
    ("peer_alerts_spec", usage.PEER_ALERTS_SPEC_SQL),
    ("late_hourly_rows", usage.LATE_HOURLY_ROWS_SQL),
    ("alert_stream_batch_diff", usage.ALERT_STREAM_BATCH_DIFF_SQL),
    ("household_alert_rates", usage.HOUSEHOLD_ALERT_RATES_SQL),
    ("usage_forecast", usage.USAGE_FORECAST_SQL),
    ("alert_incidents", usage.ALERT_INCIDENTS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb(spark, sf, name, sql):
    assert assert_same(getattr(usage, name)(spark, sf), sql, sf) > 0


@pytest.mark.parametrize("name,sql", [*ORACLES[2:6], *ORACLES[-2:]], ids=[o[0] for o in [*ORACLES[2:6], *ORACLES[-2:]]])
def test_matches_duckdb_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(usage, name)(spark, odd), sql, odd)


VALUES = [10.0, 20.0, 30.0, 20.0, 0.0]
LOADED = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _history(spark):
    rows = [(1, 1, dt.date(2026, 1, d + 1), 7, v, LOADED + dt.timedelta(days=d)) for d, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, HOURLY_USAGE)


def _peers(spark):
    rows = [(h, 0, dt.date(2026, 1, 1), 7, v, LOADED) for h, v in enumerate(VALUES, start=1)]
    return spark.createDataFrame(rows, HOURLY_USAGE)


def _alerts(df, order):
    return [r.alert for r in df.orderBy(*order).collect()]


def test_history_alert_fixture(spark):
    assert _alerts(U.history_alerts(_history(spark)), ["usage_date"]) == [0, 0, 1, 0, 1]
    assert _alerts(U.history_alerts(_history(spark), frame="prior", side="high"), ["usage_date"]) == [0, 1, 1, 0, 0]


def test_peer_alert_fixture(spark):
    assert _alerts(U.peer_alerts(_peers(spark)), ["house_id"]) == [0, 0, 1, 0, 1]
    assert _alerts(U.peer_alerts(_peers(spark), frame="all", side="high"), ["house_id"]) == [0, 0, 1, 0, 0]


def test_identical_values_never_alert(spark):
    rows = [(1, 1, dt.date(2026, 1, d + 1), 3, 0.1, LOADED) for d in range(6)]
    df = spark.createDataFrame(rows, HOURLY_USAGE)
    assert set(_alerts(U.history_alerts(df), ["usage_date"])) == {0}


def test_alert_id_format(spark):
    ids = {r.id for r in U.history_alerts(_history(spark)).collect()}
    assert "1_1_03-01-2026_7" in ids


def _exact_running(values):
    out, seen = [], []
    for x in values:
        seen.append(Fraction(x))
        n = len(seen)
        m = sum(seen) / n
        var = sum((v - m) ** 2 for v in seen) / n
        out.append(1 if (x - m) ** 2 > var else 0)
    return out


def test_end_to_end_alerts_are_exact(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = usage.meter_alerts_end_to_end(spark, folder).collect()
    raw = duckdb_rows(
        "SELECT house_id, household_id, epoch - epoch % 3600 AS h, list(coalesce(value, 0.0)) AS v "
        "FROM (SELECT DISTINCT ON (reading_id) * FROM readings) GROUP BY ALL", folder)
    means = {}
    for r in raw.itertuples():
        vals = [Fraction(round(v * 1000), 1000) for v in r.v]
        means[(r.house_id, r.household_id, r.h)] = sum(vals) / len(vals)
    hist, peer = {}, {}
    for (h, hh, t), x in sorted(means.items(), key=lambda kv: kv[0][2]):
        hist.setdefault((h, hh, (t % 86400) // 3600), []).append(((h, hh, t), x))
    for (h, hh, t), x in sorted(means.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        peer.setdefault(t, []).append(((h, hh, t), x))
    expected = {}
    for groups, col in ((hist, 0), (peer, 1)):
        for members in groups.values():
            for (key, _), a in zip(members, _exact_running([x for _, x in members])):
                expected.setdefault(key, [None, None])[col] = a
    for r in got:
        key = (r.house_id, r.household_id, int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()))
        assert expected[key] == [r.history_alert, r.peer_alert], key


def test_quantiles_within_rank_error(spark, sf):
    got = {r.usage_hour: r for r in usage.hourly_usage_quantiles(spark, sf).collect()}
    u = U.distinct_hours(spark.read.parquet(f"{sf}/hourly_usage.parquet"))
    values = {}
    for r in u.select("usage_hour", "consumption").collect():
        values.setdefault(r.usage_hour, []).append(r.consumption)
    for hour, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[hour].n == n
        for q, p in ((0.5, got[hour].p50), (0.9, got[hour].p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_late_rows_brute_force(spark, odd):
    got = {(r.house_id, r.household_id, r.usage_date, r.usage_hour): r.overtaken for r in usage.late_hourly_rows(spark, odd).collect()}
    rows = U.distinct_hours(spark.read.parquet(f"{odd}/hourly_usage.parquet"), drop_null=False).collect()
    by = {}
    for r in rows:
        by.setdefault((r.house_id, r.household_id), []).append(r)
    exp = {}
    for rs in by.values():
        for a in rs:
            k = sum(1 for b in rs if (b.usage_date, b.usage_hour) > (a.usage_date, a.usage_hour) and b.loaded_at < a.loaded_at)
            if k:
                exp[(a.house_id, a.household_id, a.usage_date, a.usage_hour)] = k
    assert got == exp


def test_merge_is_idempotent(spark, sf):
    u = spark.read.parquet(f"{sf}/hourly_usage.parquet")
    once = U.merge_hours(u)
    twice = U.merge_hours(u.unionByName(u))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.groupBy("house_id", "household_id", "usage_date", "usage_hour").count().where(F.col("count") > 1).count() == 0


def test_forecasts_beat_the_latest_value(spark, sf):
    """Against the household's latest value at that hour delivered before the day, as a plain statement finds it."""
    latest = duckdb_rows("""
        WITH k AS (SELECT DISTINCT * FROM hourly_usage WHERE consumption IS NOT NULL AND NOT isnan(consumption))
        SELECT a.house_id, a.household_id, a.usage_date, a.usage_hour, arg_max(b.consumption, b.usage_date) AS latest
        FROM k a JOIN k b ON a.house_id = b.house_id AND a.household_id = b.household_id AND a.usage_hour = b.usage_hour
             AND b.usage_date < a.usage_date AND (b.loaded_at AT TIME ZONE 'UTC') < a.usage_date GROUP BY ALL""", sf)
    plain = {(r.house_id, r.household_id, r.usage_date.date(), r.usage_hour): r.latest for r in latest.itertuples()}
    rows = [r for r in usage.usage_forecast(spark, sf).collect() if r.consumption is not None and tuple(r[:4]) in plain]
    assert sum(abs(r.forecast - r.consumption) for r in rows) < 0.9 * sum(abs(plain[tuple(r[:4])] - r.consumption) for r in rows)


def test_late_values_change_no_earlier_forecast(spark):
    """A value loaded at midnight counts from the next day on; an hour never seen takes the day's other hours."""
    at = lambda day, hour=5: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 1, dt.date(2026, 1, 1), 3, 10.0, at(1)), (1, 1, dt.date(2026, 1, 2), 3, 30.0, at(2)), (1, 1, dt.date(2026, 1, 1), 4, float("nan"), at(1)),
            (1, 1, dt.date(2026, 1, 1), 5, 90.0, at(3, 0))]
    got = {(r.usage_date.day, r.usage_hour): (r.consumption, r.forecast) for r in U.forecast_hours(spark.createDataFrame(rows, HOURLY_USAGE)).collect()}
    assert sorted({day for day, _ in got}) == [2, 3] and len(got) == 48
    assert got[2, 3] == (30.0, 10.0) and got[3, 3] == (None, 20.0) and got[3, 5] == (None, 20.0) and got[2, 4] == (None, 10.0)
