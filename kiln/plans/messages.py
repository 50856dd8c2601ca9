"""Meter-topic and partial-sum jobs, with DuckDB statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import messages as M
from kiln.plans import meter
from kiln.session import new_work_dir
from kiln.sources.files import write_csv, write_table
from kiln.sources.tables import read_table


def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows per message; invalid payloads also go to a quarantine table."""
    messages = read_table(spark, folder, "meter_messages")
    write_table(spark, M.quarantined_messages(messages), "message-quarantine")
    return M.decode_messages(messages)


def message_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means backfilled from the topic in one batch pass."""
    return M.message_hourly_means(read_table(spark, folder, "meter_messages"))


def published_topic_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means read back from the meter topic after publishing the zero-filled readings.

    Publishes with ``reading_ingest_publish`` to a fresh topic folder, reads
    the messages back and decodes them; the result equals the gap-filled
    hourly means, so it checks the publish and consume path end to end.
    """
    topic = new_work_dir(spark, "meter-topic")
    meter.reading_ingest_publish(spark, folder, topic=topic)
    return M.message_hourly_means(spark.read.text(topic).withColumnRenamed("value", "payload"))


def rerun_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches whose partial sums were written twice."""
    return M.rerun_batches(read_table(spark, folder, "batch_partials"))


def partial_merge_hourly(spark: SparkSession, folder: str, export_path: str | None = None) -> DataFrame:
    """Merge partial sums into the sorted hourly table and export the hand-off CSV.

    Unparsable partials go to a quarantine table. The hourly table is written
    range-partitioned in (house, household, date, hour) order; the CSV export
    is written in parallel, its part files in that same order.
    """
    parsed = M.parse_partials(read_table(spark, folder, "batch_partials"))
    write_table(spark, parsed.where(~F.col("valid")).select("batch_id", "hour_key", "part_sum", "part_count"), "partial-quarantine")
    order = ["house_id", "household_id", "usage_date", "usage_hour"]
    hourly = write_table(spark, M.merge_partials(parsed).orderBy(*order), "hourly-table")
    write_csv(M.hourly_export(hourly.orderBy(*order)), export_path or new_work_dir(spark, "hourly-csv"), header=False)
    return hourly


_PARSED = """
WITH m AS (
  SELECT topic_partition, msg_offset, payload,
         try(json_extract_string(payload, '$.DT_HR_HH')) AS k,
         try(json_extract_string(payload, '$.VAL')) AS val
  FROM meter_messages
), p AS (
  SELECT *, trim(val, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM m
), v AS (
  SELECT *,
    k IS NOT NULL AND regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}_[0-9]+_[0-9]+')
      AND try_strptime(substr(k, 1, 10), '%Y-%m-%d') IS NOT NULL AND try_cast(substr(k, 12, 2) AS INT) <= 23
      AND val IS NOT NULL
      AND (t = '' OR (regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(try_cast(t AS DOUBLE)))) AS ok
  FROM p
), d AS (
  SELECT topic_partition, msg_offset, ok, CASE WHEN ok THEN k END AS hour_key,
    CASE WHEN ok THEN split_part(k, '_', 3)::BIGINT END AS house_id,
    CASE WHEN ok THEN split_part(k, '_', 4)::BIGINT END AS household_id,
    CASE WHEN ok THEN to_timestamp(epoch(strptime(substr(k, 1, 10), '%Y-%m-%d')) + substr(k, 12, 2)::INT * 3600) END AS hour_start,
    CASE WHEN ok THEN (CASE WHEN t = '' THEN 0.0 ELSE t::DOUBLE END) END AS value
  FROM v
)"""

MESSAGE_DECODE_SQL = _PARSED + """
SELECT topic_partition, msg_offset, CASE WHEN ok THEN 'ok' ELSE 'bad' END AS status,
       house_id, household_id, hour_start, value
FROM d
"""

MESSAGE_HOURLY_MEANS_SQL = _PARSED + """
SELECT house_id, household_id, hour_start, sum(value) / count(*) AS consumption, count(*)::BIGINT AS readings
FROM d WHERE ok GROUP BY ALL
"""

MESSAGE_BATCH_PARTIALS_SQL = _PARSED + """
SELECT hour_key, sum(value) AS reading_sum, count(*)::BIGINT AS reading_count FROM d WHERE ok GROUP BY hour_key
"""

RERUN_BATCHES_SQL = """
WITH k AS (SELECT batch_id, hour_key, count(*) AS n FROM batch_partials GROUP BY ALL)
SELECT batch_id, count(*)::BIGINT AS distinct_keys, sum(n)::BIGINT AS row_count, (sum(n) - count(*))::BIGINT AS copies
FROM k GROUP BY batch_id HAVING max(n) > 1
"""

PARTIAL_MERGE_HOURLY_SQL = """
WITH p AS (
  SELECT DISTINCT batch_id, hour_key, trim(part_sum, ' ' || chr(9) || chr(10) || chr(13)) AS s,
         trim(part_count, ' ' || chr(9) || chr(10) || chr(13)) AS c
  FROM batch_partials
), v AS (
  SELECT *,
    regexp_full_match(s, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(s AS DOUBLE))
      AND regexp_full_match(c, '[0-9]+') AND try_cast(c AS BIGINT) > 0 AS ok
  FROM p
)
SELECT split_part(hour_key, '_', 3)::BIGINT AS house_id, split_part(hour_key, '_', 4)::BIGINT AS household_id,
       strptime(split_part(hour_key, '_', 1), '%Y-%m-%d')::DATE AS usage_date,
       split_part(hour_key, '_', 2)::INTEGER AS usage_hour,
       sum(s::DOUBLE) / sum(c::BIGINT) AS consumption, sum(c::BIGINT)::BIGINT AS readings
FROM v WHERE ok GROUP BY ALL
"""

PUBLISHED_TOPIC_HOURLY_MEANS_SQL = meter.FILLED_HOURLY_MEANS_SQL.replace(
    "coalesce(readings, 0)::BIGINT AS readings, imputed::BIGINT AS imputed",
    "(coalesce(readings, 0) + imputed)::BIGINT AS readings",
)
