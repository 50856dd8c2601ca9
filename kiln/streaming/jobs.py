"""Structured Streaming jobs of the meter chain.

Each ``start_*`` function takes a streaming DataFrame and output and
checkpoint folders and returns an unstarted ``DataStreamWriter``; callers
pick the trigger (a processing-time interval in production, ``availableNow``
for backfills and tests). Each ``read_*`` function turns what a job wrote
into its current result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kiln.functions.keys import alert_id, date_hour_start, date_of, hour_of, slot_start
from kiln.operators import messages as M
from kiln.operators import series
from kiln.operators.alerts import WHOLE, delivery_levels, group_totals, peer_levels, running_stray, whole_units
from kiln.operators.usage import merge_hours
from kiln.streaming.sinks import run_stream
from kiln.streaming.state import drop_replays, fill_stream, keep_state_on_disk, score_stream
from kiln.streaming.tables import StreamTable, newest

HOUSEHOLD = ["house_id", "household_id"]
HOUR_KEY = ["house_id", "household_id", "usage_date", "usage_hour"]

USAGE_ALERT = T.StructType([
    T.StructField("house_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("usage_hour", T.IntegerType()),
    T.StructField("consumption", T.DoubleType()),
    T.StructField("alert", T.IntegerType()),
])

HOURLY_ALERT = T.StructType([
    T.StructField("house_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("consumption", T.DoubleType()),
    T.StructField("alert", T.IntegerType()),
])


# ------------------------------------------------------ topic partial sums


def start_message_partials(messages: DataFrame, partials: str, quarantine: str, every: str | None = None) -> DataStreamWriter:
    """Per micro-batch: quarantine bad payloads and save per-hour-key partial sums and counts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, parsed = batch.sparkSession, M.parse_messages(batch).persist()
        StreamTable(spark, quarantine).write(parsed.where(F.col("status") == "bad").select("topic_partition", "msg_offset", "payload"), batch_id)
        StreamTable(spark, partials).write(M.message_partials(parsed), batch_id)
        parsed.unpersist()

    w = messages.writeStream.foreachBatch(handle)
    return w.trigger(processingTime=every) if every else w


def read_message_partials(spark: SparkSession, partials: str) -> DataFrame:
    """Totals per hour key over every saved micro-batch."""
    return StreamTable(spark, partials).current().groupBy("hour_key").agg(
        F.sum("reading_sum").alias("reading_sum"), F.sum("reading_count").cast("long").alias("reading_count")
    )


# ------------------------------------------------------- hourly upserts


def _hours(spark: SparkSession, path: str) -> StreamTable:
    return StreamTable(spark, path, "hour_date", [*HOUSEHOLD, "hour_epoch"])


def upsert_hours(batch: DataFrame, table: str, batch_id: int) -> None:
    """Adds one micro-batch of readings to the totals of the household-hours it touches.

    The latest saved totals of those hours are read (only their dates), the
    batch's sums and counts are added, and the result is saved as this batch's
    version. ``created`` marks hours that had no earlier version.
    """
    # Kept, since each further read would run the batch's stateful step again.
    delta = batch.groupBy(*HOUSEHOLD, slot_start("epoch", 3600).alias("hour_epoch")).agg(
        F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("d_sum"), F.count(F.lit(1)).alias("d_count")
    ).withColumn("hour_date", _epoch_date("hour_epoch")).persist()
    hours = _hours(batch.sparkSession, table)
    prev = hours.before_on(batch_id, delta)
    if prev is None:
        known = delta.withColumn("v", F.lit(None).cast("struct<value_sum:double,readings:long>"))
    else:
        known = delta.join(_latest_hours(prev), on=[*HOUSEHOLD, "hour_epoch"], how="left")
    new = known.select(
        *HOUSEHOLD, "hour_epoch", "hour_date",
        (F.col("d_sum") + F.coalesce(F.col("v.value_sum"), F.lit(0.0))).alias("value_sum"),
        (F.col("d_count") + F.coalesce(F.col("v.readings"), F.lit(0))).alias("readings"),
        F.col("v").isNull().alias("created"),
    )
    hours.write(new, batch_id)
    delta.unpersist()


def _epoch_date(epoch: str | Column) -> Column:
    return F.date_from_unix_date(F.floor((F.col(epoch) if isinstance(epoch, str) else epoch) / 86400).cast("int"))


def _latest_hours(versions: DataFrame) -> DataFrame:
    """The newest totals ``v`` of each household-hour."""
    return versions.groupBy(*HOUSEHOLD, "hour_epoch").agg(F.max_by(F.struct("value_sum", "readings"), "batch_id").alias("v"))


def start_hourly_means(readings: DataFrame, table: str) -> DataStreamWriter:
    """Drops replays across micro-batches and keeps the means of household-hours up to date."""
    return drop_replays(readings).writeStream.foreachBatch(lambda batch, batch_id: upsert_hours(batch, table, batch_id))


def read_hourly_means(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly means: the latest version of each household-hour."""
    return _hours(spark, table).current().select(
        *HOUSEHOLD, F.timestamp_seconds("hour_epoch").alias("hour_start"),
        (F.col("value_sum") / F.col("readings")).alias("consumption"), F.col("readings").cast("long").alias("readings"),
    )


def start_hourly_watermarked(readings: DataFrame, lateness: str = "2 hours") -> DataStreamWriter:
    """One-hour tumbling means finalised once the watermark passes the hour plus ``lateness``.

    Readings older than the watermark are dropped; replays are dropped while
    their first copy is within the watermark. Append mode: each hour is
    written once, when final.
    """
    keep_state_on_disk(readings.sparkSession)
    r = readings.withColumn("event_time", F.timestamp_seconds("epoch")).withWatermark("event_time", lateness)
    r = r.dropDuplicatesWithinWatermark(["reading_id"])
    hourly = r.groupBy(*HOUSEHOLD, F.window("event_time", "1 hour").alias("w")).agg(
        F.avg(F.coalesce(F.col("value"), F.lit(0.0))).alias("consumption"), F.count(F.lit(1)).alias("readings")
    ).select(*HOUSEHOLD, F.col("w.start").alias("hour_start"), "consumption", "readings")
    return hourly.writeStream.outputMode("append").format("parquet")


# ------------------------------------------------------------ gap filling


def start_filled_readings(readings: DataFrame, step: int = 60) -> DataStreamWriter:
    """Zero-filled readings appended as they are produced."""
    return fill_stream(readings, step).writeStream.outputMode("append").format("parquet")


# ------------------------------------------------------- hourly-usage merge


def start_usage_merge(usage: DataFrame, table: str) -> DataStreamWriter:
    """Inserts household-hours not yet in the table; existing ones stay unchanged."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        first, merged = merge_hours(batch), StreamTable(batch.sparkSession, table, "usage_date")
        prev = merged.before_on(batch_id, batch)
        if prev is not None:
            first = first.join(prev.select(*HOUR_KEY), on=HOUR_KEY, how="left_anti")
        merged.write(first, batch_id)

    return usage.writeStream.foreachBatch(handle)


def read_usage_merge(spark: SparkSession, table: str) -> DataFrame:
    return StreamTable(spark, table, "usage_date").current().select(*HOUR_KEY, "consumption", "first_loaded_at")


# ---------------------------------------------------------------- alerts


def history_alert_rows(usage: DataFrame) -> DataFrame:
    """Type 1 alerts of an hourly-usage stream: household and hour of day, in delivery order."""
    staged = usage.withColumn("_day", F.unix_date("usage_date").cast("long"))
    return score_stream(staged, HOUSEHOLD, ["loaded_at", "usage_date"], ["usage_hour"], "_day", "consumption", USAGE_ALERT)


def start_peer_alerts(
    values: DataFrame, out: str, hour: Sequence[str], date: str, order: Sequence[str], levels: Sequence[Column],
    expire_after_s: int | None = None,
) -> DataStreamWriter:
    """Type 2 alerts: each arriving value against its hour's earlier arrivals plus itself.

    ``hour`` names the columns of an hour, ``date`` the day it belongs to. In
    each micro-batch, household-hours already reported and null consumption
    are skipped, running sums in arrival ``order`` are taken over the rest
    (spread by ``levels``), and the totals of earlier batches are added. State
    is one row of totals per hour, written anew with each batch, so a retried
    batch starts from the same totals. Alerts already given stand. Besides
    columns of a household-hour, ``order`` may name one other, its arrival time.

    With ``expire_after_s``, a row whose ``loaded_at`` is more than that many
    seconds past the end of its date is reported as ``expired`` with a null
    alert and counts for no other row; totals of a date that deliveries have
    passed by that much are dropped.
    """
    key = [*HOUSEHOLD, *hour]
    home = list(dict.fromkeys([*key, date]))
    arrival = [c for c in order if c not in key]
    totals = f"{out}/totals"
    day_end = F.unix_seconds(F.date_add(F.col(date), 1).cast("timestamp"))
    late = F.lit(False) if expire_after_s is None else F.unix_micros("loaded_at") > (day_end + expire_after_s) * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alerts = StreamTable(spark, f"{out}/alerts", date)
        given = batch.where(F.col("consumption").isNotNull())
        dates = alerts.touched(given)
        rows = given.select(*home, *arrival, "consumption", F.lit(False).alias("_known"))
        known = alerts.before(batch_id, dates.__contains__)
        if known is not None:
            nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in [*arrival, "consumption"]]
            rows = rows.unionByName(known.select(*home, *nothing, F.lit(True).alias("_known")))
        sizes = rows.groupBy(*hour).agg(F.count("*").alias("n"), F.max(F.abs("consumption")).alias("top"))
        n, top = (v or 0 for v in sizes.agg(F.max("n"), F.max("top")).first())
        crowded = n > series.WINDOW_ROWS
        # One shuffle by hour serves dropping copies and the running sums, unless an hour is too large for one task.
        first = (rows if crowded else rows.repartition(*hour)).groupBy(*home, *arrival).agg(F.min("consumption").alias("consumption"), F.max("_known").alias("_known"))
        for at in arrival:
            first = first.groupBy(*home).agg(F.min_by("consumption", at).alias("consumption"), F.min(at).alias(at), F.max("_known").alias("_known"))
        # Sums of squares that surely fit are taken in 64 bits, several times faster than in decimals.
        units = "long" if n * (top * 1000 + 1) ** 2 < 2**62 else WHOLE
        fresh = first.where("NOT _known").withColumns({"_x": whole_units("consumption", kind=units), "expired": late})
        fresh = fresh.persist() if crowded else fresh
        earlier = spark.read.parquet(f"{totals}/batch_id={batch_id - 1}") if batch_id else None
        scored = running_stray(fresh, [*hour, "expired"], order, "_x", levels=levels if crowded else (),
                               earlier=None if earlier is None else earlier.withColumn("expired", F.lit(False)))
        alerts.write(scored.select(*home, "consumption", F.when(~F.col("expired"), F.col("alert")).alias("alert"), "expired"), batch_id)
        if crowded:
            fresh.unpersist()
        counted = alerts.added(batch_id, dates.__contains__).where("NOT expired").withColumn("_x", whole_units("consumption"))
        kept = group_totals(counted, hour, "_x", earlier)
        if expire_after_s is not None:
            clock = batch.agg(F.unix_seconds(F.max("loaded_at"))).first()[0]
            kept = kept.where(day_end + expire_after_s >= F.lit(clock).cast("long")) if clock is not None else kept
        kept.write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")

    return values.writeStream.foreachBatch(handle)


def start_usage_peer_alerts(usage: DataFrame, out: str, expire_after_s: int | None = None) -> DataStreamWriter:
    """Type 2 alerts of an hourly-usage stream, in delivery then household order."""
    return start_peer_alerts(usage, out, ["usage_date", "usage_hour"], "usage_date", ["loaded_at", *HOUSEHOLD],
                             delivery_levels(), expire_after_s)


def read_peer_alerts(spark: SparkSession, out: str, date: str = "usage_date") -> DataFrame:
    """Every alert that a peer alert job has given so far; ``date`` is the column it was given."""
    return StreamTable(spark, f"{out}/alerts", date).current()


def with_alert_id(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn("id", alert_id("house_id", "household_id", "usage_date", "usage_hour")).select(
        *HOUR_KEY, "consumption", "alert", "id"
    )


def hourly_history_alert_rows(hourly: DataFrame) -> DataFrame:
    """Type 1 alerts of a stream of hourly means keyed by ``hour_start``."""
    staged = hourly.withColumns({"_hod": hour_of("hour_start"), "_day": F.unix_date(date_of("hour_start")).cast("long")})
    return score_stream(staged, HOUSEHOLD, ["hour_start"], ["_hod"], "_day", "consumption", HOURLY_ALERT)


def start_hourly_peer_alerts(hourly: DataFrame, out: str) -> DataStreamWriter:
    """Type 2 alerts of a stream of hourly means keyed by ``hour_start``."""
    staged = hourly.withColumn("hour_date", date_of("hour_start"))
    return start_peer_alerts(staged, out, ["hour_start"], "hour_date", HOUSEHOLD, peer_levels())


# ------------------------------------------------- readings to alerts, live


def start_closing_hours(readings: DataFrame, root: str, lateness_s: int = 7200) -> DataStreamWriter:
    """Keeps hourly means current and passes each household-hour on once, when it closes.

    An hour closes once readings of an hour that starts ``lateness_s`` or more
    after its end have come. A household-hour first seen later is passed on at
    once; later readings of a closed hour still update ``root/hourly``, while
    alerts already given stand. ``root/closed`` keeps, per micro-batch, the
    latest hour closed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert_hours(batch, f"{root}/hourly", batch_id)
        before = spark.read.parquet(f"{root}/closed/batch_id={batch_id - 1}").first()[0] if batch_id else None
        hours = _hours(spark, f"{root}/hourly").before(batch_id + 1)
        until = before
        if hours is not None:
            latest = hours.where(F.col("batch_id") == batch_id).agg(F.max("hour_epoch")).first()[0]
            until = max((t for t in (before, latest and latest - lateness_s - 3600) if t is not None), default=None)
            _pass_on(hours, before, until, f"{root}/feed/{batch_id}", batch_id)
        _save_closed(spark, root, batch_id, until)

    return drop_replays(readings).writeStream.foreachBatch(handle)


def _pass_on(hours: DataFrame, before: int | None, until: int | None, path: str, batch_id: int | None = None) -> None:
    """Writes the hours after ``before`` up to ``until``, and earlier ones that ``batch_id`` created."""
    if until is None:
        return
    closing = (F.col("hour_epoch") <= until) & (F.col("hour_date") <= _epoch_date(F.lit(until)))
    if before is not None:
        closing = closing & (F.col("hour_epoch") > before) & (F.col("hour_date") >= _epoch_date(F.lit(before)))
    rows = _latest_hours(hours.where(closing))
    if before is not None and batch_id is not None:
        late = hours.where((F.col("batch_id") == batch_id) & F.col("created") & (F.col("hour_epoch") <= before))
        rows = rows.unionByName(_latest_hours(late))
    rows.select(
        *HOUSEHOLD, F.timestamp_seconds("hour_epoch").alias("hour_start"), (F.col("v.value_sum") / F.col("v.readings")).alias("consumption")
    ).write.mode("overwrite").parquet(path)


def _save_closed(spark: SparkSession, root: str, batch_id: int, until: int | None) -> None:
    spark.range(1).select(F.lit(until).cast("long").alias("until")).write.mode("overwrite").parquet(f"{root}/closed/batch_id={batch_id}")


def close_remaining_hours(spark: SparkSession, root: str) -> None:
    """Passes on the hours still open, when no more readings are to come, as after a backfill."""
    last = spark.read.parquet(f"{root}/closed").orderBy(F.desc("batch_id")).first()
    hours = _hours(spark, f"{root}/hourly").before(last.batch_id + 1) if last else None
    latest = hours.agg(F.max("hour_epoch")).first()[0] if hours is not None else None
    if latest is not None and (last.until is None or latest > last.until):
        _pass_on(hours, last.until, latest, f"{root}/feed/rest-{last.batch_id}")
        _save_closed(spark, root, last.batch_id, latest)


def closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Stream of the household-hours that :func:`start_closing_hours` passes on."""
    schema = T.StructType([f for f in HOURLY_ALERT.fields if f.name != "alert"])
    # An empty first part lets the stream start before any hour has closed.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/feed/start")
    return spark.readStream.schema(schema).parquet(f"{root}/feed/*")


def meter_alert_writers(readings: DataFrame, root: str, lateness_s: int = 7200) -> dict[str, DataStreamWriter]:
    """The writers of the whole chain by name: closing hours, then history and peer alerts on them."""
    hourly = closed_hours(readings.sparkSession, root)
    return {
        "hours": start_closing_hours(readings, root, lateness_s),
        "history": hourly_history_alert_rows(hourly).writeStream.format("parquet").option("path", f"{root}/history"),
        "peers": start_hourly_peer_alerts(hourly, f"{root}/peers"),
    }


def start_meter_alerts(readings: DataFrame, root: str, every: str = "1 minute", lateness_s: int = 7200) -> list[StreamingQuery]:
    """Starts the chain live, each part with a micro-batch ``every`` so often, until the returned queries are stopped."""
    writers = meter_alert_writers(readings, root, lateness_s)
    return [run_stream(writer, f"{root}/checkpoints/{name}", every) for name, writer in writers.items()]


def read_meter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each scored household-hour with both alerts."""
    key = [*HOUSEHOLD, "hour_start"]
    history = spark.read.parquet(f"{root}/history").select(*key, "consumption", F.col("alert").alias("history_alert"))
    return history.join(read_peer_alerts(spark, f"{root}/peers", "hour_date").select(*key, F.col("alert").alias("peer_alert")), on=key)


def usage_hour_start(usage: DataFrame) -> DataFrame:
    return usage.withColumn("hour_start", date_hour_start("usage_date", "usage_hour"))
