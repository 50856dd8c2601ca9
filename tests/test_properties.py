"""Property tests: generated readings keep the laws of filling, partial sums and gap stitching."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators import readings as R
from kiln.operators.series import with_previous
from kiln.sources.tables import READINGS

T0 = 1_772_000_000 - 1_772_000_000 % 3600

steps = st.lists(st.sampled_from([0, 1, 59, 60, 60, 60, 61, 120, 3600, 7260]), min_size=1, max_size=40)
households = st.lists(steps, min_size=1, max_size=3)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, series, replay_every=7):
    rows, rid = [], 0
    for hh, gaps in enumerate(series):
        t = T0
        for k, g in enumerate(gaps):
            t += g
            rid += 1
            rows.append((rid, 9, hh, t, float(k % 5), None))
            if rid % replay_every == 0:
                rows.append(rows[-1])
    return spark.createDataFrame(rows, READINGS)


@SETTINGS
@given(series=households, bucket=st.sampled_from([60, 300, 3600]))
def test_previous_reading_is_stitched_across_any_bucket_size(spark, series, bucket):
    df = R.distinct_readings(_frame(spark, series), fill=None)
    got = with_previous(df, ["household_id"], ["epoch", "reading_id"], ["epoch"], F.floor(F.col("epoch") / bucket))
    w = Window.partitionBy("household_id").orderBy("epoch", "reading_id")
    exp = df.select("reading_id", F.lag("epoch").over(w).alias("prev_epoch"))
    assert sorted(map(tuple, got.select("reading_id", "prev_epoch").collect())) == sorted(map(tuple, exp.collect()))


@SETTINGS
@given(series=households)
def test_filling_keeps_sums_and_is_idempotent(spark, series):
    df = _frame(spark, series)
    filled = R.fill_gaps(df, step=60, bucket_seconds=600)
    real_sum = R.distinct_readings(df).agg(F.sum("value")).first()[0]
    assert filled.agg(F.sum("value")).first()[0] == real_sum
    again = R.fill_gaps(
        filled.select(F.monotonically_increasing_id().alias("reading_id"), "house_id", "household_id", "epoch", "value"),
        step=60, bucket_seconds=600,
    )
    assert again.where("filled").count() == 0


@SETTINGS
@given(series=households, parts=st.integers(min_value=2, max_value=4))
def test_any_split_of_partials_merges_to_the_same_mean(spark, series, parts):
    df = _frame(spark, series)
    whole = {(r.household_id, r.hour_start): (r.value_sum, r.readings) for r in R.hourly_partials(df).collect()}
    pieces = [R.hourly_partials(df.where(F.col("reading_id") % parts == k)) for k in range(parts)]
    merged = pieces[0]
    for p in pieces[1:]:
        merged = merged.unionByName(p)
    merged = merged.groupBy("household_id", "hour_start").agg(F.sum("value_sum").alias("s"), F.sum("readings").alias("n"))
    assert {(r.household_id, r.hour_start): (r.s, r.n) for r in merged.collect()} == whole
