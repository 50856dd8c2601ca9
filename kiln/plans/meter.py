"""Meter-reading jobs: each takes a session and the folder of input tables.

The SQL constants state the same results for DuckDB over views named after
the tables; the test suite compares each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import readings as R
from kiln.session import new_work_dir
from kiln.sources.files import write_table
from kiln.sources.tables import read_table
from kiln.sources.topic import publish


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def reading_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading that breaks the feed's promises, with its reason, written as a report table."""
    return write_table(spark, R.validate_readings(_readings(spark, folder)), "reading-validation")


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks in each household's minute series."""
    return R.reading_gaps(_readings(spark, folder))


def gap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-household coverage of the minute series."""
    return R.gap_summary(_readings(spark, folder))


def house_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a whole house fell silent: likely power cuts rather than single faulty plugs."""
    return R.house_outages(_readings(spark, folder))


def filled_readings_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with whole missing hours zero-filled on an hourly grid."""
    return R.fill_gaps(_readings(spark, folder), step=R.HOUR)


def filled_readings_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The original arrival-order gap filling, quirks included."""
    return R.fill_gaps_legacy(_readings(spark, folder))


def reading_ingest_publish(spark: SparkSession, folder: str, topic: str | None = None, brokers: str | None = None) -> DataFrame:
    """Deduplicate and zero-fill readings, publish one message per row, and return the rows.

    Without ``topic`` the messages go to a fresh folder under the shared root.
    """
    rows = write_table(spark, R.published_readings(_readings(spark, folder)), "published-readings")
    publish(rows, "hour_key", "value", topic or new_work_dir(spark, "meter-topic"), brokers)
    return rows


def hourly_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Per household-hour sums and counts of readings."""
    return R.hourly_partials(_readings(spark, folder))


def hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per household-hour mean consumption."""
    return R.hourly_means(_readings(spark, folder))


def filled_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means with missing minutes counted as zero readings."""
    return R.filled_hourly_means(_readings(spark, folder))


def household_hour_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each household-hour's expected minute slots that hold a real reading."""
    return R.hour_coverage(_readings(spark, folder))


def approx_active_households(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated active households and exact reading rows per day."""
    return R.active_households(_readings(spark, folder))


_DISTINCT_READINGS = """
WITH r AS (
  SELECT reading_id, any_value(house_id) AS house_id, any_value(household_id) AS household_id,
         any_value(epoch) AS epoch, any_value(value) AS raw_value
  FROM readings GROUP BY reading_id
)"""

HOURLY_PARTIALS_SQL = _DISTINCT_READINGS + """
SELECT house_id, household_id, to_timestamp(epoch - epoch % 3600) AS hour_start,
       sum(coalesce(raw_value, 0.0)) AS value_sum, count(*)::BIGINT AS readings
FROM r GROUP BY house_id, household_id, epoch - epoch % 3600
"""

HOURLY_MEANS_SQL = _DISTINCT_READINGS + """
SELECT house_id, household_id, to_timestamp(epoch - epoch % 3600) AS hour_start,
       sum(coalesce(raw_value, 0.0)) / count(*) AS consumption, count(*)::BIGINT AS readings
FROM r GROUP BY house_id, household_id, epoch - epoch % 3600
"""

READING_VALIDATION_SQL = """
WITH per_id AS (
  SELECT reading_id, count(*) AS copies, any_value(house_id) AS house_id,
         any_value(household_id) AS household_id, any_value(epoch) AS epoch,
         bool_or(value IS NULL) AS null_value
  FROM readings GROUP BY reading_id
), flagged AS (
  SELECT *, count(*) OVER (PARTITION BY house_id, household_id, epoch) AS at_epoch FROM per_id
)
SELECT reading_id, 'replay' AS reason, (copies - 1)::BIGINT AS occurrences FROM flagged WHERE copies > 1
UNION ALL SELECT reading_id, 'null_value', 1::BIGINT FROM flagged WHERE null_value
UNION ALL SELECT reading_id, 'off_grid', 1::BIGINT FROM flagged WHERE epoch % 60 <> 0
UNION ALL SELECT reading_id, 'repeated_epoch', 1::BIGINT FROM flagged WHERE at_epoch > 1
"""

READING_GAPS_SQL = _DISTINCT_READINGS + """
, p AS (
  SELECT house_id, household_id, epoch,
         lag(epoch) OVER (PARTITION BY house_id, household_id ORDER BY epoch, reading_id) AS prev_epoch
  FROM r
)
SELECT house_id, household_id, prev_epoch, epoch, (epoch - prev_epoch)::BIGINT AS delta_s,
       greatest(((epoch - epoch % 60) - (prev_epoch - prev_epoch % 60)) // 60 - 1, 0)::BIGINT AS missing_slots
FROM p WHERE prev_epoch IS NOT NULL AND epoch - prev_epoch <> 60
"""

GAP_SUMMARY_SQL = _DISTINCT_READINGS + """
, s AS (SELECT DISTINCT house_id, household_id, epoch - epoch % 60 AS slot FROM r)
, runs AS (
  SELECT house_id, household_id, slot,
         slot - lag(slot) OVER (PARTITION BY house_id, household_id ORDER BY slot) AS step
  FROM s
)
SELECT r.house_id, r.household_id, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       count(*)::BIGINT AS readings, count(*) FILTER (WHERE raw_value IS NULL)::BIGINT AS null_values,
       ((max(epoch) - max(epoch) % 60 - (min(epoch) - min(epoch) % 60)) // 60 + 1)::BIGINT AS slots,
       any_value(o.occupied)::BIGINT AS occupied_slots,
       (((max(epoch) - max(epoch) % 60 - (min(epoch) - min(epoch) % 60)) // 60 + 1) - any_value(o.occupied))::BIGINT AS missing_slots,
       any_value(o.gaps)::BIGINT AS gaps
FROM r JOIN (
  SELECT house_id, household_id, count(*) AS occupied, count(*) FILTER (WHERE step > 60) AS gaps
  FROM runs GROUP BY house_id, household_id
) o USING (house_id, household_id)
GROUP BY r.house_id, r.household_id
"""

FILLED_READINGS_HOURLY_SQL = _DISTINCT_READINGS + """
, s AS (SELECT DISTINCT house_id, household_id, epoch - epoch % 3600 AS slot FROM r)
, span AS (SELECT house_id, household_id, min(slot) AS lo, max(slot) AS hi FROM s GROUP BY ALL)
, grid AS (
  SELECT house_id, household_id, unnest(range(lo, hi + 3600, 3600)) AS slot FROM span
)
SELECT house_id, household_id, epoch, coalesce(raw_value, 0.0) AS value, false AS filled FROM r
UNION ALL
SELECT g.house_id, g.household_id, g.slot, 0.0, true
FROM grid g ANTI JOIN s USING (house_id, household_id, slot)
"""

FILLED_HOURLY_MEANS_SQL = _DISTINCT_READINGS + """
, m AS (SELECT house_id, household_id, epoch - epoch % 60 AS slot, epoch - epoch % 3600 AS hour_epoch,
               coalesce(raw_value, 0.0) AS value FROM r)
, span AS (SELECT house_id, household_id, min(slot) AS lo, max(slot) AS hi FROM m GROUP BY ALL)
, grid AS (SELECT house_id, household_id, unnest(range(lo, hi + 60, 60)) AS slot FROM span)
, slots AS (
  SELECT g.house_id, g.household_id, g.slot - g.slot % 3600 AS hour_epoch,
         count(*) FILTER (WHERE o.slot IS NULL) AS imputed
  FROM grid g LEFT JOIN (SELECT DISTINCT house_id, household_id, slot FROM m) o
    ON g.house_id = o.house_id AND g.household_id = o.household_id AND g.slot = o.slot
  GROUP BY ALL
)
, real AS (SELECT house_id, household_id, hour_epoch, sum(value) AS value_sum, count(*) AS readings FROM m GROUP BY ALL)
SELECT s.house_id, s.household_id, to_timestamp(s.hour_epoch) AS hour_start,
       coalesce(value_sum, 0.0) / (coalesce(readings, 0) + imputed) AS consumption,
       coalesce(readings, 0)::BIGINT AS readings, imputed::BIGINT AS imputed
FROM slots s LEFT JOIN real USING (house_id, household_id, hour_epoch)
"""

READING_INGEST_PUBLISH_SQL = _DISTINCT_READINGS + """
, s AS (SELECT DISTINCT house_id, household_id, epoch - epoch % 60 AS slot FROM r)
, span AS (SELECT house_id, household_id, min(slot) AS lo, max(slot) AS hi FROM s GROUP BY ALL)
, grid AS (SELECT house_id, household_id, unnest(range(lo, hi + 60, 60)) AS slot FROM span)
, rows AS (
  SELECT house_id, household_id, epoch, coalesce(raw_value, 0.0) AS value, false AS filled FROM r
  UNION ALL
  SELECT g.house_id, g.household_id, g.slot, 0.0, true FROM grid g ANTI JOIN s USING (house_id, household_id, slot)
)
SELECT strftime(to_timestamp(epoch) AT TIME ZONE 'UTC', '%Y-%m-%d_%H') || '_' || house_id || '_' || household_id AS hour_key,
       house_id, household_id, epoch, value, filled
FROM rows
"""

FILLED_READINGS_LEGACY_SQL = _DISTINCT_READINGS + """
, p AS (
  SELECT house_id, household_id, epoch, coalesce(raw_value, 0.0) AS value,
         lag(epoch) OVER (PARTITION BY house_id, household_id ORDER BY reading_id) AS prev
  FROM r
)
SELECT house_id, household_id, epoch, value, false AS filled FROM p WHERE prev IS NULL OR epoch = prev + 60
UNION ALL
SELECT house_id, household_id, prev + 60 + 60 * k AS epoch, 0.0 AS value, true AS filled
FROM p, range(0, CAST(ceil(abs(epoch - prev - 60) / 60.0) AS BIGINT)) t(k)
WHERE prev IS NOT NULL AND epoch <> prev + 60
"""

HOUSEHOLD_HOUR_COVERAGE_SQL = _DISTINCT_READINGS + """
, m AS (SELECT house_id, household_id, epoch - epoch % 60 AS slot FROM r)
, span AS (SELECT house_id, household_id, min(slot) AS lo, max(slot) AS hi FROM m GROUP BY ALL)
, grid AS (SELECT house_id, household_id, unnest(range(lo, hi + 60, 60)) AS slot FROM span)
, occ AS (SELECT DISTINCT house_id, household_id, slot FROM m)
, per_hour AS (
  SELECT g.house_id, g.household_id, g.slot - g.slot % 3600 AS hour_epoch, count(*) AS expected,
         count(o.slot) AS occupied
  FROM grid g LEFT JOIN occ o ON g.house_id = o.house_id AND g.household_id = o.household_id AND g.slot = o.slot
  GROUP BY ALL
)
, real AS (SELECT house_id, household_id, epoch - epoch % 3600 AS hour_epoch, count(*) AS readings FROM r GROUP BY ALL)
SELECT p.house_id, p.household_id, to_timestamp(p.hour_epoch) AS hour_start, coalesce(readings, 0)::BIGINT AS readings,
       occupied::BIGINT AS occupied_slots, expected::BIGINT AS expected_slots, occupied / expected AS coverage
FROM per_hour p LEFT JOIN real USING (house_id, household_id, hour_epoch)
"""

HOUSE_OUTAGES_SQL = """
WITH seen AS (SELECT DISTINCT house_id, household_id, (floor(epoch / 60) * 60)::BIGINT AS slot FROM readings)
, active AS (
  SELECT house_id, household_id, unnest(range(min(slot), max(slot) + 60, 60)) AS slot FROM seen GROUP BY house_id, household_id
), dark AS (
  SELECT a.house_id, a.slot, count(*) AS households FROM active a LEFT JOIN seen s USING (house_id, household_id, slot)
  GROUP BY a.house_id, a.slot HAVING count(*) >= 2 AND count(s.slot) = 0
), runs AS (
  SELECT *, slot - 60 * row_number() OVER (PARTITION BY house_id ORDER BY slot) AS run FROM dark
)
SELECT house_id, to_timestamp(min(slot)) AS outage_start, to_timestamp(max(slot) + 60) AS outage_end,
       count(*)::BIGINT AS minutes, max(households)::BIGINT AS households
FROM runs GROUP BY house_id, run
"""
