"""Hourly consumption as delivered by the metering service.

A household-hour is ``(house_id, household_id, usage_date, usage_hour)``;
rows equal on it are copies of one delivery.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.keys import alert_id, date_hour_start
from kiln.operators.alerts import group_stray, peer_levels, running_stray, whole_units
from kiln.operators.series import expand_range, one_per_key

HOUSEHOLD = ["house_id", "household_id"]
HOUR_KEY = ["house_id", "household_id", "usage_date", "usage_hour"]
ALERT_COLUMNS = [*HOUR_KEY, "consumption", "alert", "id"]


def distinct_hours(usage: DataFrame, drop_null: bool = True) -> DataFrame:
    """One row per household-hour; rows without consumption dropped unless asked."""
    u = one_per_key(usage, HOUR_KEY)
    return u.where(F.col("consumption").isNotNull()) if drop_null else u


def merge_hours(usage: DataFrame) -> DataFrame:
    """Clean table: one row per household-hour with the first delivery's values."""
    return usage.groupBy(*HOUR_KEY).agg(
        F.min_by("consumption", "loaded_at").alias("consumption"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def _stats(df: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg("consumption").alias("mean_consumption"),
        F.var_pop("consumption").alias("var_pop"),
        F.stddev_pop("consumption").alias("sd_pop"),
    )


def hour_of_day_stats(usage: DataFrame) -> DataFrame:
    """Per household and hour of day: days, mean, population variance and deviation."""
    return _stats(distinct_hours(usage), [*HOUSEHOLD, "usage_hour"], "days")


def peer_hour_stats(usage: DataFrame) -> DataFrame:
    """Per date and hour: households, mean, population variance and deviation."""
    return _stats(distinct_hours(usage), ["usage_date", "usage_hour"], "households")


def _middle(values: Column) -> Column:
    """The median of an array, null if it is empty; it doesn't depend on the order of the values."""
    ranked, n = F.array_sort(values), F.size(values)
    return (F.get(ranked, F.floor((n - 1) / 2).cast("int")) + F.get(ranked, F.floor(n / 2).cast("int"))) / 2


def forecast_hours(usage: DataFrame, days: int = 28) -> DataFrame:
    """Consumption expected for every household, day and hour from what had been delivered before that day.

    The forecast is the median of the household's values at that hour which
    arrived in the last ``days`` days, or else the latest one. An hour never
    seen before gets the median of the day's other hours. A value counts from
    the first midnight (UTC) after both its own day and its delivery, so
    later deliveries change no earlier forecast. Null and NaN are missing.
    Days run from the first with a forecast to the day after the last value.
    """
    delivered = usage.select(*HOUR_KEY, F.when(~F.isnan("consumption"), F.col("consumption")).alias("consumption"), "loaded_at")
    day, arrived = F.unix_date("usage_date"), F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")
    known = distinct_hours(delivered).select(
        *HOUSEHOLD, "usage_hour", day.alias("day"), "consumption", (F.greatest(day, arrived) + 1).alias("at"))
    spans = known.groupBy(*HOUSEHOLD).agg(F.min("at").alias("first"), (F.max("day") + 1).alias("last"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("usage_hour")
    wanted = expand_range(spans, F.col("first"), F.col("last"), 1, "at").select(*HOUSEHOLD, hours, "at", F.lit(True).alias("wanted"))
    along = Window.partitionBy(*HOUSEHOLD, "usage_hour").orderBy("at")
    value = F.when(F.col("consumption").isNotNull(), F.struct("day", "consumption"))
    seen = known.unionByName(wanted, allowMissingColumns=True).select(
        *HOUSEHOLD, "usage_hour", "at", "wanted",
        _middle(F.collect_list("consumption").over(along.rangeBetween(1 - days, 0))).alias("recent"),
        F.max(value).over(along.rangeBetween(Window.unboundedPreceding, 0))["consumption"].alias("latest"),
    ).where("wanted").withColumn("forecast", F.coalesce("recent", "latest"))
    others = _middle(F.collect_list("forecast").over(Window.partitionBy(*HOUSEHOLD, "at")))
    actual = known.select(*HOUSEHOLD, "usage_hour", F.col("day").alias("at"), "consumption")
    return seen.withColumn("forecast", F.coalesce("forecast", others)).join(actual, on=[*HOUSEHOLD, "usage_hour", "at"], how="left").select(
        *HOUSEHOLD, F.date_from_unix_date("at").alias("usage_date"), "usage_hour", "consumption", "forecast")


def _with_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", alert_id("house_id", "household_id", "usage_date", "usage_hour")).select(*ALERT_COLUMNS)


def history_alerts(usage: DataFrame, frame: str = "running", side: str = "both", scale: int = 1000) -> DataFrame:
    """Each hour against the same household's values at that hour of day, in date order.

    ``frame="running", side="both"`` is the alert as first coded: the
    current value is part of its own baseline and both sides alert.
    ``frame="prior", side="high"`` is the alert as specified: only earlier
    days count and only high values alert.
    """
    u = distinct_hours(usage).withColumn("_x", whole_units("consumption", scale))
    flagged = running_stray(u, [*HOUSEHOLD, "usage_hour"], ["usage_date"], "_x", frame, side)
    return _with_id(flagged)


def peer_alerts(usage: DataFrame, frame: str = "running", side: str = "both", scale: int = 1000) -> DataFrame:
    """Each household-hour against the other households reporting that hour.

    ``frame="running"`` (as first coded) compares with the households sorted
    before it, itself included; ``frame="all"`` with every household of the
    hour. Running sums are bucketed along the household order, so a busy
    hour is spread over many tasks.
    """
    u = distinct_hours(usage).withColumn("_x", whole_units("consumption", scale))
    group = ["usage_date", "usage_hour"]
    if frame == "all":
        flagged = group_stray(u, group, "_x", side)
    else:
        flagged = running_stray(u, group, HOUSEHOLD, "_x", frame, side, levels=peer_levels(), sized=usage)
    return _with_id(flagged)


def arrival_history_alerts(usage: DataFrame, scale: int = 1000) -> DataFrame:
    """History alerts scored in delivery order (loaded_at, then date), as a stream scores them."""
    u = distinct_hours(usage).withColumn("_x", whole_units("consumption", scale))
    flagged = running_stray(u, [*HOUSEHOLD, "usage_hour"], ["loaded_at", "usage_date"], "_x")
    return _with_id(flagged)


def _overtaken(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per household: for each hour, how many later hours were delivered before it."""
    pdf = pdf.sort_values("_hour", kind="stable").reset_index(drop=True)
    loaded = pdf["_loaded"].to_numpy()
    counts = np.zeros(len(pdf), dtype=np.int64)
    seen: list[int] = []
    for i in range(len(pdf) - 1, -1, -1):
        counts[i] = bisect_left(seen, loaded[i])
        insort(seen, loaded[i])
    pdf["overtaken"] = counts
    return pdf[pdf["overtaken"] > 0]


def late_rows(usage: DataFrame) -> DataFrame:
    """Household-hours delivered after a later hour of the same household.

    ``overtaken`` counts the later hours delivered strictly earlier; it is a
    dominance count, computed per household with a sorted sweep, so a
    household's rows (one per hour of its history) are handled together.
    """
    u = one_per_key(usage, HOUR_KEY).select(
        *HOUR_KEY,
        "loaded_at",
        F.unix_seconds(date_hour_start("usage_date", "usage_hour")).alias("_hour"),
        F.unix_micros("loaded_at").alias("_loaded"),
    )
    schema = "house_id long, household_id long, usage_date date, usage_hour int, loaded_at timestamp, _hour long, _loaded long, overtaken long"
    late = u.groupBy(*HOUSEHOLD).applyInPandas(_overtaken, schema)
    lateness = F.floor((F.col("_loaded") - (F.col("_hour") + 3600) * 1_000_000) / 1_000_000).cast("long")
    return late.select(*HOUR_KEY, "loaded_at", lateness.alias("lateness_s"), "overtaken")


def usage_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per hour of day (rank error n/accuracy)."""
    u = distinct_hours(usage)
    return u.groupBy("usage_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("consumption", [0.5, 0.9], accuracy).alias("_p"),
    ).select("usage_hour", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def alert_rates(usage: DataFrame, scale: int = 1000) -> DataFrame:
    """Per household: hours scored and how many raised each alert type as first coded, with rates.

    Both alert flags are computed on one deduplicated lineage (history first,
    then peers over the same rows), so the input is deduplicated once.
    """
    u = distinct_hours(usage).withColumn("_x", whole_units("consumption", scale))
    history = running_stray(u, [*HOUSEHOLD, "usage_hour"], ["usage_date"], "_x", out="_h")
    both = running_stray(history, ["usage_date", "usage_hour"], HOUSEHOLD, "_x", out="_p", levels=peer_levels(), sized=usage)
    counts = both.groupBy(*HOUSEHOLD).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("_h").cast("long").alias("history_alerts"),
        F.sum("_p").cast("long").alias("peer_alerts"),
        F.sum(F.col("_h") * F.col("_p")).cast("long").alias("both_alerts"),
    )
    return counts.withColumns({
        "history_rate": F.col("history_alerts") / F.col("hours"),
        "peer_rate": F.col("peer_alerts") / F.col("hours"),
    })


def alert_incidents(usage: DataFrame, scale: int = 1000) -> DataFrame:
    """Runs of consecutive clock hours in which a household was flagged by either alert as specified.

    An hour that is not flagged, missing or without consumption ends a run. Only
    flagged hours are windowed, per household, so a window is one home's alerts.
    """
    u = distinct_hours(usage).withColumn("_x", whole_units("consumption", scale))
    history = running_stray(u, [*HOUSEHOLD, "usage_hour"], ["usage_date"], "_x", "prior", "high", out="_h")
    flagged = group_stray(history, ["usage_date", "usage_hour"], "_x", "high", out="_p").where((F.col("_h") == 1) | (F.col("_p") == 1))
    start = date_hour_start("usage_date", "usage_hour")
    place = F.row_number().over(Window.partitionBy(*HOUSEHOLD).orderBy("_start"))
    runs = flagged.withColumn("_start", start).withColumn("_run", F.unix_seconds("_start") / 3600 - place)
    return runs.groupBy(*HOUSEHOLD, "_run").agg(
        F.min("_start").alias("first_hour"), F.max("_start").alias("last_hour"), F.count(F.lit(1)).alias("hours"),
        F.sum("_h").alias("history_hours"), F.sum("_p").alias("peer_hours"), F.max("consumption").alias("peak_consumption"),
    ).drop("_run")


def stream_batch_diff(usage: DataFrame) -> DataFrame:
    """Household-hours whose delivery-order alert differs from the date-order alert."""
    key = HOUR_KEY
    stream = arrival_history_alerts(usage).select(*key, F.col("alert").alias("stream_alert"))
    batch = history_alerts(usage).select(*key, F.col("alert").alias("batch_alert"))
    return stream.join(batch, on=key, how="inner").where(F.col("stream_alert") != F.col("batch_alert"))
