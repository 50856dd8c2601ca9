"""Smart-plug readings: validation, gaps, zero-filling and hourly aggregates.

A household is ``(house_id, household_id)``. Replayed rows repeat a whole
reading, so ``reading_id`` identifies a reading. Series work is bucketed by
day (or by id range) so that a busy household never becomes one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.keys import epoch_date, hour_key, slot_start
from kiln.operators.series import expand_range, explode_range, one_per_key, with_previous, with_running_sums

HOUSEHOLD = ["house_id", "household_id"]
MINUTE = 60
HOUR = 3600
DAY = 86400
#: Readings of one partition that are summed together in memory.
PARTITION_ROWS = 1_000_000


def distinct_readings(readings: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """One row per reading_id; a null value becomes ``fill`` unless ``fill`` is None.

    Replays repeat the whole row, so any copy will do; taking the smallest
    row keeps the plan deterministic, which lets Spark reuse this shuffle
    wherever the result is read more than once.
    """
    r = one_per_key(readings, ["reading_id"])
    if fill is not None:
        r = r.withColumn("value", F.coalesce(F.col("value"), F.lit(float(fill))))
    return r


def validate_readings(readings: DataFrame) -> DataFrame:
    """Report rows ``(reading_id, reason, occurrences)`` for readings that break the feed's promises.

    Reasons: ``replay`` (an id seen k > 1 times, occurrences k - 1),
    ``null_value``, ``off_grid`` (epoch not on the minute) and
    ``repeated_epoch`` (another reading of the household at the same epoch).
    """
    per_id = readings.groupBy("reading_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("house_id").alias("house_id"),
        F.min("household_id").alias("household_id"),
        F.min("epoch").alias("epoch"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
    )
    same_epoch = per_id.groupBy(*HOUSEHOLD, "epoch").agg(F.count(F.lit(1)).alias("at_epoch"))
    flagged = per_id.join(same_epoch, on=[*HOUSEHOLD, "epoch"], how="left")
    reasons = F.array(
        F.when(F.col("copies") > 1, F.struct(F.lit("replay").alias("reason"), (F.col("copies") - 1).alias("occurrences"))),
        F.when(F.col("null_value") == 1, F.struct(F.lit("null_value").alias("reason"), F.lit(1).cast("long").alias("occurrences"))),
        F.when(F.pmod("epoch", F.lit(MINUTE)) != 0, F.struct(F.lit("off_grid").alias("reason"), F.lit(1).cast("long").alias("occurrences"))),
        F.when(F.col("at_epoch") > 1, F.struct(F.lit("repeated_epoch").alias("reason"), F.lit(1).cast("long").alias("occurrences"))),
    )
    return (
        flagged.select("reading_id", F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("r"))
        .select("reading_id", F.col("r.reason").alias("reason"), F.col("r.occurrences").cast("long").alias("occurrences"))
    )


def with_previous_epoch(readings: DataFrame, bucket_seconds: int = DAY) -> DataFrame:
    """Distinct readings with ``prev_epoch``, the epoch of the household's reading before them in time."""
    r = readings.select(*HOUSEHOLD, "reading_id", "epoch", "value")
    day = F.floor(F.col("epoch") / bucket_seconds)
    return with_previous(r, HOUSEHOLD, ["epoch", "reading_id"], ["epoch"], day, unique=["reading_id"])


def _slots_between(step: int) -> Column:
    """Whole ``step`` slots strictly between the slots of a reading and the one before it."""
    slots = (slot_start("epoch", step) - slot_start("prev_epoch", step)) / step - 1
    return F.greatest(slots, F.lit(0)).cast("long")


def reading_gaps(readings: DataFrame, step: int = MINUTE, bucket_seconds: int = DAY) -> DataFrame:
    """Consecutive reading pairs per household whose epochs are not ``step`` apart.

    Columns: household keys, ``prev_epoch``, ``epoch``, ``delta_s`` and
    ``missing_slots``, the whole ``step`` slots strictly between the two
    readings' slots.
    """
    delta = F.col("epoch") - F.col("prev_epoch")
    return with_previous_epoch(readings, bucket_seconds).where(delta != step).select(
        *HOUSEHOLD, "prev_epoch", "epoch", delta.alias("delta_s"), _slots_between(step).alias("missing_slots")
    )


def gap_summary(readings: DataFrame, step: int = MINUTE) -> DataFrame:
    """Per household: span, readings, null values, slots, occupied and missing slots, and gaps.

    Occupied slots follow from the gaps: the missing slots are exactly the
    slots skipped between consecutive readings, so no distinct count over
    every slot is needed.
    """
    missing = F.when(F.col("prev_epoch").isNotNull(), _slots_between(step)).otherwise(0)
    slots = ((slot_start("last_epoch", step) - slot_start("first_epoch", step)) / step + 1).cast("long")
    return with_previous_epoch(readings).groupBy(*HOUSEHOLD).agg(
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.sum(missing).alias("missing_slots"),
        F.count_if(missing > 0).alias("gaps"),
    ).select(
        *HOUSEHOLD, "first_epoch", "last_epoch", "readings", "null_values", slots.alias("slots"),
        (slots - F.col("missing_slots")).alias("occupied_slots"), "missing_slots", "gaps",
    )


def house_outages(readings: DataFrame, step: int = MINUTE, bucket_seconds: int = DAY) -> DataFrame:
    """Periods in which all metered households of a house were silent, if at least two were active.

    A household is active from its first to its last slot with a reading, so
    activity changes only where the house has readings. The silences of a house
    are therefore the gaps between its occupied slots, and a running sum of
    first and last slots tells how many households were active across each.
    Replays and null values change nothing. One house's slots are split by
    ``bucket_seconds`` where there are too many for a single window.
    """
    slot = slot_start("epoch", step)
    spans = readings.groupBy(*HOUSEHOLD).agg(F.min(slot).alias("first"), F.max(slot).alias("last"))
    change = lambda at, by: F.struct(F.col(at).alias("slot"), F.lit(by).cast("long").alias("change"))
    edges = spans.select("house_id", F.inline(F.array(change("first", 1), change("last", -1))))
    occupied = readings.select("house_id", slot.alias("slot"), F.lit(0).cast("long").alias("change"))
    slots = occupied.unionByName(edges).groupBy("house_id", "slot").agg(F.sum("change").alias("change"))
    day = F.floor(F.col("slot") / bucket_seconds)
    active = with_running_sums(slots, ["house_id"], ["slot"], {"active": F.col("change")}, levels=[day])
    gaps = with_previous(active, ["house_id"], ["slot"], ["slot", "active"], day).where(
        (F.col("slot") - F.col("prev_slot") > step) & (F.col("prev_active") >= 2))
    return gaps.select(
        "house_id", F.timestamp_seconds(F.col("prev_slot") + step).alias("outage_start"), F.timestamp_seconds("slot").alias("outage_end"),
        ((F.col("slot") - F.col("prev_slot")) / step - 1).cast("long").alias("minutes"), F.col("prev_active").alias("households"))


def _with_fills(readings: DataFrame, kept: Column, start: Column, stop: Column, step: int, fill: float) -> DataFrame:
    """Each reading that is ``kept``, and a ``fill`` row for every ``step`` from ``start`` to ``stop``; none where these are null.

    Columns: household keys, ``epoch``, ``value`` (null becomes ``fill``) and ``filled``.
    """
    chunks, slots = explode_range(start, stop, step)
    itself = F.when(kept, F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<long>"))
    own = F.col("_chunk").isNull()
    rows = readings.withColumn("_chunk", F.explode(F.concat(itself, chunks)))
    return rows.withColumn("_at", F.explode(F.when(own, F.array("epoch")).otherwise(slots))).select(
        *HOUSEHOLD, F.col("_at").alias("epoch"), F.coalesce(F.when(own, F.col("value")), F.lit(float(fill))).alias("value"), (~own).alias("filled"))


def fill_gaps(readings: DataFrame, step: int = MINUTE, fill: float = 0.0, bucket_seconds: int = DAY) -> DataFrame:
    """Distinct readings plus one ``fill`` row per empty ``step`` slot inside each household's span.

    Columns: household keys, ``epoch``, ``value``, ``filled``. Readings are
    kept as they are, repeated and off-grid epochs included; slots are
    ``floor(epoch/step)*step`` and filling never crosses households.
    """
    paired = with_previous_epoch(readings, bucket_seconds)
    return _with_fills(paired, F.lit(True), slot_start("prev_epoch", step) + step, slot_start("epoch", step) - step, step, fill)


def fill_gaps_legacy(readings: DataFrame, step: int = MINUTE, fill: float = 0.0, id_bucket: int = 1 << 16) -> DataFrame:
    """The original arrival-order gap filling, kept for comparison with old output.

    Per household in reading_id order with expected time ``e`` = previous
    epoch + step: a reading at ``e`` (or the first) is sent; any other sends
    ``ceil(|epoch - e| / step)`` fill rows at ``e, e+step, ...`` and is itself
    dropped. Backward times therefore add rows forward from ``e``.
    """
    r = readings.select(*HOUSEHOLD, "reading_id", "epoch", "value")
    paired = with_previous(r, HOUSEHOLD, ["reading_id"], ["epoch"], F.floor(F.col("reading_id") / id_bucket), unique=["reading_id"])
    expected = F.col("prev_epoch") + step
    missed = F.ceil(F.abs(F.col("epoch") - expected) / step)
    kept = F.col("prev_epoch").isNull() | (F.col("epoch") == expected)
    return _with_fills(paired, kept, expected, expected + (missed - 1) * step, step, fill)


def published_readings(readings: DataFrame, step: int = MINUTE) -> DataFrame:
    """Gap-filled readings with their message hour key, the rows sent to the meter topic."""
    filled = fill_gaps(readings, step)
    return filled.select(
        hour_key("epoch", "house_id", "household_id").alias("hour_key"), *HOUSEHOLD, "epoch", "value", "filled"
    )


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Sum and count of distinct readings per household and UTC hour (null values as 0).

    Deduplication is keyed by (household, hour, reading_id), so both shuffles
    are keyed at household-hour grain and the second moves only partial sums.
    """
    r = readings.select(
        *HOUSEHOLD, "reading_id", slot_start("epoch", HOUR).alias("hour_epoch"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    )
    per_reading = r.groupBy(*HOUSEHOLD, "hour_epoch", "reading_id").agg(F.min("value").alias("value"))
    return per_reading.groupBy(*HOUSEHOLD, "hour_epoch").agg(
        F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("readings")
    ).select(*HOUSEHOLD, F.timestamp_seconds("hour_epoch").alias("hour_start"), "value_sum", "readings")


def hourly_means(readings: DataFrame) -> DataFrame:
    """Hourly mean of distinct readings per household, with the number of readings."""
    p = hourly_partials(readings)
    return p.select(*HOUSEHOLD, "hour_start", (F.col("value_sum") / F.col("readings")).alias("consumption"), "readings")


def _dealt_by_hour(readings: DataFrame) -> DataFrame:
    """Puts the readings of a household-hour into one partition, in partitions of about ``PARTITION_ROWS`` at any size of the table."""
    keys, rows = [*HOUSEHOLD, "hour_epoch"], readings.count()
    if rows <= PARTITION_ROWS * readings.sparkSession.sparkContext.defaultParallelism:
        return readings.repartition(*keys)
    return readings.repartition(-(-rows // PARTITION_ROWS), *keys)


def _hour_grid(readings: DataFrame, step: int = MINUTE) -> DataFrame:
    """Every hour of each household's span with its real sums, counts and slot coverage.

    Rows are hash-partitioned once by (household, hour); deduplication, the
    per-slot and the per-hour aggregates all group by finer keys, so they run
    without further shuffles of the readings. Columns: household keys,
    ``hour_epoch``, ``in_range`` (slots of the hour inside the span),
    ``value_sum``, ``readings`` and ``occupied`` (slots holding a reading).
    """
    r = _dealt_by_hour(readings.select(
        *HOUSEHOLD, "reading_id", slot_start("epoch", HOUR).alias("hour_epoch"), slot_start("epoch", step).alias("slot"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    ))
    per_reading = r.groupBy(*HOUSEHOLD, "hour_epoch", "slot", "reading_id").agg(F.min("value").alias("value"))
    per_slot = per_reading.groupBy(*HOUSEHOLD, "hour_epoch", "slot").agg(
        F.sum("value").alias("value_sum"), F.count(F.lit(1)).alias("readings")
    )
    real = per_slot.groupBy(*HOUSEHOLD, "hour_epoch").agg(
        F.sum("value_sum").alias("value_sum"),
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).alias("occupied"),
    )
    span = readings.groupBy(*HOUSEHOLD).agg(
        slot_start(F.min("epoch"), step).alias("first_slot"), slot_start(F.max("epoch"), step).alias("last_slot")
    )
    hours = expand_range(
        span, slot_start("first_slot", HOUR), slot_start("last_slot", HOUR), HOUR, "hour_epoch", chunk=256
    )
    in_range = (
        F.least(F.col("hour_epoch") + (HOUR - step), F.col("last_slot")) - F.greatest(F.col("hour_epoch"), F.col("first_slot"))
    ) / step + 1
    grid = hours.select(*HOUSEHOLD, "hour_epoch", in_range.cast("long").alias("in_range"))
    return grid.join(real, on=[*HOUSEHOLD, "hour_epoch"], how="left").fillna(
        {"value_sum": 0.0, "readings": 0, "occupied": 0}
    )


def filled_hourly_means(readings: DataFrame, step: int = MINUTE) -> DataFrame:
    """Hourly means as a zero-filled feed would give them, without writing the zeros.

    Per household the minute slots from its first to its last occupied slot
    count; an hour's empty slots in that range are ``imputed`` and join the
    denominator. Hours wholly inside a gap appear with consumption 0.
    """
    out = _hour_grid(readings, step)
    imputed = F.col("in_range") - F.col("occupied")
    return out.select(
        *HOUSEHOLD,
        F.timestamp_seconds("hour_epoch").alias("hour_start"),
        (F.col("value_sum") / (F.col("readings") + imputed)).alias("consumption"),
        F.col("readings").cast("long").alias("readings"),
        imputed.cast("long").alias("imputed"),
    )


def hour_coverage(readings: DataFrame, step: int = MINUTE) -> DataFrame:
    """Per household-hour in its span: expected slots, slots holding a reading, and their share."""
    out = _hour_grid(readings, step)
    return out.select(
        *HOUSEHOLD,
        F.timestamp_seconds("hour_epoch").alias("hour_start"),
        F.col("readings").cast("long").alias("readings"),
        F.col("occupied").cast("long").alias("occupied_slots"),
        F.col("in_range").alias("expected_slots"),
        (F.col("occupied") / F.col("in_range")).alias("coverage"),
    )


def active_households(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct households per UTC day (HyperLogLog++) and exact row counts."""
    return readings.groupBy(epoch_date("epoch").alias("usage_date")).agg(
        F.approx_count_distinct(F.xxhash64("house_id", "household_id"), rsd=relative_error).alias("households"),
        F.count(F.lit(1)).alias("reading_rows"),
    )

