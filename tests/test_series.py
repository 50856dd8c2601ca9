"""The bucketed window helpers agree with plain windows, however small the buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators import series
from kiln.operators.series import expand_range, with_previous, with_running_sums


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    return [(rnd.randint(0, 3), rnd.randint(0, 2000), i, rnd.randint(-5, 9)) for i in range(n)]


def test_with_previous_matches_lag_across_buckets(spark):
    df = spark.createDataFrame(_rows(1), "k long, t long, id long, v long")
    got = with_previous(df, ["k"], ["t", "id"], ["t", "v"], F.floor(F.col("t") / 37)).select("id", "prev_t", "prev_v")
    w = Window.partitionBy("k").orderBy("t", "id")
    exp = df.select("id", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


@pytest.mark.parametrize("most", [10, 1000])
def test_running_sums_match_plain_window_with_levels(spark, monkeypatch, most):
    monkeypatch.setattr(series, "WINDOW_ROWS", most)
    df = spark.createDataFrame(_rows(2), "k long, t long, id long, v long")
    levels = [F.floor(F.col("t") / 500), F.floor(F.col("t") / 50), F.col("t")]
    got = with_running_sums(df, ["k"], ["t", "id"], {"s": F.col("v"), "n": F.lit(1)}, levels).select("id", "s", "n")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exp = df.select("id", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))


def test_running_sums_without_group(spark, monkeypatch):
    monkeypatch.setattr(series, "WINDOW_ROWS", 10)
    df = spark.createDataFrame([(i, i % 7) for i in range(300)], "t long, v long")
    got = with_running_sums(df, [], ["t"], {"s": F.col("v")}, [F.floor(F.col("t") / 16)])
    expected, acc = {}, 0
    for t in range(300):
        acc += t % 7
        expected[t] = acc
    assert {r.t: r.s for r in got.collect()} == expected


def test_expand_range_is_chunked_and_exact(spark):
    df = spark.createDataFrame([(1, 0, 600), (2, 60, 0), (3, 120, 120)], "k long, a long, b long")
    got = expand_range(df, F.col("a"), F.col("b"), 60, "x", chunk=3).groupBy("k").agg(F.sort_array(F.collect_list("x")).alias("x"))
    rows = {r.k: r.x for r in got.collect()}
    assert rows[1] == list(range(0, 601, 60))
    assert 2 not in rows
    assert rows[3] == [120]
