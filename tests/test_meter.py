"""Meter readings: oracles at scale 0.01, the gap-filling fixture, and the laws of each job."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kiln.operators import readings as R
from kiln.plans import meter
from kiln.sources.tables import READINGS, read_table
from oracle import assert_same

T0 = 1377986400  # 2013-08-31 22:00:00 UTC

ORACLES = [
    ("hourly_partials", meter.HOURLY_PARTIALS_SQL),
    ("hourly_means", meter.HOURLY_MEANS_SQL),
    ("reading_validation", meter.READING_VALIDATION_SQL),
    ("reading_gaps", meter.READING_GAPS_SQL),
    ("gap_summary", meter.GAP_SUMMARY_SQL),
    ("filled_readings_hourly", meter.FILLED_READINGS_HOURLY_SQL),
    ("filled_hourly_means", meter.FILLED_HOURLY_MEANS_SQL),
    ("reading_ingest_publish", meter.READING_INGEST_PUBLISH_SQL),
    ("filled_readings_legacy", meter.FILLED_READINGS_LEGACY_SQL),
    ("household_hour_coverage", meter.HOUSEHOLD_HOUR_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_duckdb(spark, sf, name, sql):
    assert assert_same(getattr(meter, name)(spark, sf), sql, sf) > 0


@pytest.mark.parametrize("name,sql", ORACLES[:5], ids=[o[0] for o in ORACLES[:5]])
def test_matches_duckdb_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(meter, name)(spark, odd), sql, odd)


def _fixture(spark):
    rows = [
        (1, 1, 0, T0, 10.0), (2, 1, 0, T0 + 60, 20.0), (3, 1, 0, T0 + 240, 30.0), (4, 1, 0, T0 + 300, 40.0),
        (5, 1, 1, T0 + 60, 5.0), (6, 1, 1, T0 + 60, 7.0), (7, 1, 1, T0 + 120, 9.0),
    ]
    return spark.createDataFrame([(*r, None) for r in rows], READINGS)


def _sums(df):
    agg = df.groupBy("house_id", "household_id").agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    return {(r.house_id, r.household_id): (r.s, r.n) for r in agg.collect()}


def test_fill_keeps_gap_ending_reading(spark):
    assert _sums(R.fill_gaps(_fixture(spark))) == {(1, 0): (100.0, 6), (1, 1): (21.0, 3)}


def test_legacy_fill_reproduces_dropped_readings(spark):
    assert _sums(R.fill_gaps_legacy(_fixture(spark))) == {(1, 0): (70.0, 5), (1, 1): (14.0, 3)}


def test_partials_merge_to_total_over_count(spark):
    df = spark.createDataFrame([(1, 0, "2026-03-01_00_1_0", 10.0, 1), (2, 0, "2026-03-01_00_1_0", 6.0, 3)],
                               "batch_id long, x long, hour_key string, s double, c long")
    merged = df.groupBy("hour_key").agg((F.sum("s") / F.sum("c")).alias("m")).first().m
    assert merged == 4.0


def test_outages_match_statement(spark, data_root):
    folder = f"{data_root}/sf0.1"  # the smaller tables hold no outage
    assert assert_same(meter.house_outages(spark, folder), meter.HOUSE_OUTAGES_SQL, folder) > 0


@pytest.mark.parametrize("window_rows", [1, 1_000_000])
def test_outages_need_two_silent_households(spark, monkeypatch, window_rows):
    """One faulty plug, a home that joins late and a house with one home are no outages; buckets change nothing."""
    monkeypatch.setattr("kiln.operators.series.WINDOW_ROWS", window_rows)
    minutes = {(1, 0): [0, 1, 5, 6, 9], (1, 1): [0, 1, 2, 5, 9], (1, 2): [5, 6], (2, 0): [0, 9], (3, 0): [0, 1], (3, 1): [8, 9]}
    rows = [(i, h, hh, T0 + 60 * m + m, None, None) for i, (h, hh, m) in enumerate((h, hh, m) for (h, hh), ms in minutes.items() for m in ms)]
    df = spark.createDataFrame(rows + rows[:3], READINGS)
    got = sorted((r.house_id, r.outage_start.timestamp() - T0, r.outage_end.timestamp() - T0, r.minutes, r.households)
                 for r in R.house_outages(df, bucket_seconds=180).collect())
    assert got == [(1, 180, 300, 2, 2), (1, 420, 540, 2, 2)]


def _random_readings(spark, seed, n=300):
    """Made-up readings with gaps, repeated epochs, off-grid times, nulls and replays."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    for hh in range(3):
        t = T0 + rnd.randint(0, 50) * 60
        for _ in range(n // 3):
            t += rnd.choice([0, 60, 60, 60, 120, 59, 600, 7200])
            rid += 1
            rows.append((rid, 2, hh, t, None if rnd.random() < 0.05 else round(rnd.random() * 100, 3), None))
            if rnd.random() < 0.05:
                rows.append(rows[-1])
    return spark.createDataFrame(rows, READINGS)


@pytest.mark.parametrize("seed", [3, 4])
def test_gaps_match_brute_force_with_small_buckets(spark, seed):
    df = _random_readings(spark, seed)
    got = sorted(tuple(r) for r in R.reading_gaps(df, bucket_seconds=900).collect())
    by_house = {}
    for r in {r.reading_id: r for r in df.collect()}.values():
        by_house.setdefault((r.house_id, r.household_id), []).append(r.epoch)
    exp = []
    for (h, hh), ts in by_house.items():
        ts.sort()
        for a, b in zip(ts, ts[1:]):
            if b - a != 60:
                exp.append((h, hh, a, b, b - a, max((b - b % 60 - (a - a % 60)) // 60 - 1, 0)))
    assert got == sorted(exp)


def test_fill_laws(spark):
    df = _random_readings(spark, 5)
    filled = R.fill_gaps(df, step=60, bucket_seconds=900)
    real = filled.where(~F.col("filled")).select("house_id", "household_id", "epoch", "value")
    dedup = R.distinct_readings(df).select("house_id", "household_id", "epoch", "value")
    assert sorted(map(tuple, real.collect())) == sorted(map(tuple, dedup.collect()))
    slots = {}
    for r in filled.collect():
        slots.setdefault((r.house_id, r.household_id), set()).add(r.epoch - r.epoch % 60)
    for s in slots.values():
        assert len(s) == (max(s) - min(s)) // 60 + 1
    hourly = R.fill_gaps(df, step=3600)
    again = R.fill_gaps(
        hourly.select(F.monotonically_increasing_id().alias("reading_id"), "house_id", "household_id", "epoch", "value"),
        step=3600,
    )
    assert again.where("filled").count() == 0


def test_partials_independent_of_split(spark):
    df = _random_readings(spark, 6)
    whole = {(r.house_id, r.household_id, r.hour_start): (round(r.value_sum, 6), r.readings)
             for r in R.hourly_partials(df).collect()}
    parts = [R.hourly_partials(df.where(F.col("reading_id") % 2 == k)) for k in (0, 1)]
    merged = parts[0].unionByName(parts[1]).groupBy("house_id", "household_id", "hour_start").agg(
        F.sum("value_sum").alias("s"), F.sum("readings").alias("n"))
    assert {(r.house_id, r.household_id, r.hour_start): (round(r.s, 6), r.n) for r in merged.collect()} == whole


def test_active_households_within_five_percent(spark, sf):
    got = {r.usage_date: (r.households, r.reading_rows) for r in meter.approx_active_households(spark, sf).collect()}
    from kiln.sources.tables import read_table
    from kiln.functions.keys import epoch_date
    exact = read_table(spark, sf, "readings").groupBy(epoch_date("epoch").alias("d")).agg(
        F.count_distinct("house_id", "household_id").alias("h"), F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        est, rows = got[r.d]
        assert rows == r.n
        assert abs(est - r.h) <= 0.05 * r.h


def test_gaps_and_filling_shuffle_the_readings_once(spark, sf, capsys):
    # One more exchange holds a row per household and day, and the summary's third one row per household.
    for job, exchanges in ((R.reading_gaps, 2), (R.gap_summary, 3), (R.fill_gaps, 2), (R.fill_gaps_legacy, 2)):
        job(read_table(spark, sf, "readings")).explain()
        plan = capsys.readouterr().out
        assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == exchanges, job


def test_more_readings_make_more_partitions_not_larger_ones(spark, monkeypatch):
    rows = [(i, 1, i % 7, T0 + 60 * i, 1.0 * i, dt.datetime(2026, 3, 1)) for i in range(600)]
    readings = spark.createDataFrame(rows, READINGS)
    expected = sorted(map(tuple, R.filled_hourly_means(readings).collect()))
    monkeypatch.setattr(R, "PARTITION_ROWS", 20)
    dealt = R._dealt_by_hour(readings.withColumn("hour_epoch", F.expr("epoch - epoch % 3600")))
    assert dealt.rdd.getNumPartitions() == 30
    assert sorted(map(tuple, R.filled_hourly_means(readings).collect())) == expected
