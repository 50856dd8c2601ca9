"""Column helpers: hour keys, composite keys, padding, export ids and value parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kiln.functions import keys as K


def test_hour_key_and_hour_start_are_utc(spark):
    row = spark.range(1).select(
        K.hour_key(F.lit(1377986400 + 59), F.lit(1), F.lit(12)).alias("k"),
        F.unix_seconds(K.hour_start(F.lit(1377986400 + 3599))).alias("h"),
        K.epoch_date(F.lit(1377986400)).alias("d"),
    ).first()
    assert row.k == "2013-08-31_22_1_12"
    assert row.h == 1377986400
    assert row.d == dt.date(2013, 8, 31)


def test_composite_keys_and_padding(spark):
    row = spark.range(1).select(
        K.join_key(F.lit("a"), F.lit(1), F.lit("b")).alias("j"),
        K.join_key(F.lit("a"), F.lit(None).cast("string")).alias("null_join"),
        K.split_key(F.lit("2026-03-01_05_7_1"), 2).alias("house"),
        K.split_key(F.lit("short"), 3).alias("missing"),
        K.pad_id(F.lit(7)).alias("p7"),
        K.pad_id(F.lit(123)).alias("p123"),
        K.alert_id(F.lit(3), F.lit(0), F.lit(dt.date(2026, 3, 9)), F.lit(7)).alias("id"),
    ).first()
    assert (row.j, row.null_join, row.house, row.missing) == ("a_1_b", None, "7", None)
    assert (row.p7, row.p123) == ("07", "123")
    assert row.id == "3_0_09-03-2026_7"
