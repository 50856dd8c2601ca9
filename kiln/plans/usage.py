"""Hourly-consumption jobs: statistics, alerts and delivery audits.

The SQL constants state the same results for DuckDB, with 128-bit integers
for the exact alert arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.keys import hour_of
from kiln.operators import readings as R
from kiln.operators import usage as U
from kiln.operators.alerts import WHOLE, peer_levels, running_stray
from kiln.sources.files import write_table
from kiln.sources.tables import read_table


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_usage")


def hourly_usage_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per household-hour from the delivered rows (batch form)."""
    return U.merge_hours(_usage(spark, folder))


def hour_of_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per household and hour of day, the spread of consumption over its history."""
    return U.hour_of_day_stats(_usage(spark, folder))


def peer_hour_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and hour, the spread of consumption across households."""
    return U.peer_hour_stats(_usage(spark, folder))


def history_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert type 1 as first coded: running, two-sided, own value included."""
    return U.history_alerts(_usage(spark, folder))


def peer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert type 2 as first coded: households sorted before, two-sided."""
    return U.peer_alerts(_usage(spark, folder))


def history_alerts_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Alert type 1 as specified: above mean plus one deviation of earlier days."""
    return U.history_alerts(_usage(spark, folder), frame="prior", side="high")


def peer_alerts_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Alert type 2 as specified: above mean plus one deviation of all households that hour."""
    return U.peer_alerts(_usage(spark, folder), frame="all", side="high")


def late_hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rows delivered after a later hour of the same household."""
    return U.late_rows(_usage(spark, folder))


def alert_stream_batch_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Household-hours where delivery order changed alert type 1."""
    return U.stream_batch_diff(_usage(spark, folder))


def hourly_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile per hour of day."""
    return U.usage_quantiles(_usage(spark, folder))


def household_alert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per household, the share of its hours flagged by each alert type, for monitoring alert volume."""
    return U.alert_rates(_usage(spark, folder))


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged hours that follow each other joined into incidents, the list an operator works through."""
    return U.alert_incidents(_usage(spark, folder))


def usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every household's expected hourly consumption for each coming day, next to what it then used."""
    return U.forecast_hours(_usage(spark, folder))


def meter_alerts(readings: DataFrame, scale: int = 1000) -> DataFrame:
    """Hourly means from raw readings with both alert types as first coded.

    ``x`` is the hour's exact mean held in units of 1/(scale*scale) of the
    reading unit: readings carry three decimals, so the sum is an exact
    integer of thousandths and only the final division rounds, far below
    the readings' own precision.
    """
    r = readings.select(
        *R.HOUSEHOLD, "reading_id", (F.col("epoch") - F.pmod("epoch", F.lit(3600))).alias("hour_epoch"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
    )
    per_reading = r.groupBy(*R.HOUSEHOLD, "hour_epoch", "reading_id").agg(F.min("value").alias("value"))
    hourly = per_reading.groupBy(*R.HOUSEHOLD, "hour_epoch").agg(
        F.sum("value").alias("value_sum"),
        F.sum(F.round(F.col("value") * scale).cast("long")).alias("_units"),
        F.count(F.lit(1)).alias("_count"),
    )
    x = F.round(F.col("_units").cast(WHOLE) * F.lit(scale) / F.col("_count").cast(WHOLE), 0).cast(WHOLE)
    hourly = hourly.select(
        *R.HOUSEHOLD,
        F.timestamp_seconds("hour_epoch").alias("hour_start"),
        (F.col("value_sum") / F.col("_count")).alias("consumption"),
        x.alias("_x"),
    ).withColumn("_hod", hour_of("hour_start"))
    hourly = write_table(readings.sparkSession, hourly, "hourly-means")  # read twice, and far smaller than the readings
    history = running_stray(hourly, [*R.HOUSEHOLD, "_hod"], ["hour_start"], "_x", out="history_alert")
    both = running_stray(history, ["hour_start"], R.HOUSEHOLD, "_x", out="peer_alert", levels=peer_levels(), sized=hourly)
    return both.select(*R.HOUSEHOLD, "hour_start", "consumption", "history_alert", "peer_alert")


def meter_alerts_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings to hourly means and both alert types, as first coded."""
    return meter_alerts(read_table(spark, folder, "readings"))


_HOURS = """
WITH u AS (
  SELECT house_id, household_id, usage_date, usage_hour, any_value(consumption) AS consumption,
         any_value(loaded_at) AS loaded_at
  FROM hourly_usage GROUP BY house_id, household_id, usage_date, usage_hour
), v AS (SELECT *, round(consumption * 1000)::HUGEINT AS xi FROM u WHERE consumption IS NOT NULL)"""

_ID = "house_id || '_' || household_id || '_' || strftime(usage_date, '%d-%m-%Y') || '_' || usage_hour AS id"

HOUR_OF_DAY_STATS_SQL = _HOURS + """
SELECT house_id, household_id, usage_hour, count(*)::BIGINT AS days, avg(consumption) AS mean_consumption,
       var_pop(consumption) AS var_pop, stddev_pop(consumption) AS sd_pop
FROM v GROUP BY ALL
"""

PEER_HOUR_STATS_SQL = _HOURS + """
SELECT usage_date, usage_hour, count(*)::BIGINT AS households, avg(consumption) AS mean_consumption,
       var_pop(consumption) AS var_pop, stddev_pop(consumption) AS sd_pop
FROM v GROUP BY ALL
"""

HISTORY_ALERTS_SQL = _HOURS + """
, w AS (
  SELECT *, count(*) OVER f AS n, sum(xi) OVER f AS s, sum(xi * xi) OVER f AS q FROM v
  WINDOW f AS (PARTITION BY house_id, household_id, usage_hour ORDER BY usage_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT house_id, household_id, usage_date, usage_hour, consumption,
       CASE WHEN (n * xi - s) * (n * xi - s) > n * q - s * s THEN 1 ELSE 0 END::INTEGER AS alert, """ + _ID + """
FROM w
"""

PEER_ALERTS_SQL = _HOURS + """
, w AS (
  SELECT *, count(*) OVER f AS n, sum(xi) OVER f AS s, sum(xi * xi) OVER f AS q FROM v
  WINDOW f AS (PARTITION BY usage_date, usage_hour ORDER BY house_id, household_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT house_id, household_id, usage_date, usage_hour, consumption,
       CASE WHEN (n * xi - s) * (n * xi - s) > n * q - s * s THEN 1 ELSE 0 END::INTEGER AS alert, """ + _ID + """
FROM w
"""

HISTORY_ALERTS_SPEC_SQL = _HOURS + """
, w AS (
  SELECT *, count(*) OVER f - 1 AS n, sum(xi) OVER f - xi AS s, sum(xi * xi) OVER f - xi * xi AS q FROM v
  WINDOW f AS (PARTITION BY house_id, household_id, usage_hour ORDER BY usage_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT house_id, household_id, usage_date, usage_hour, consumption,
       CASE WHEN n > 0 AND n * xi > s AND (n * xi - s) * (n * xi - s) > n * q - s * s THEN 1 ELSE 0 END::INTEGER AS alert, """ + _ID + """
FROM w
"""

PEER_ALERTS_SPEC_SQL = _HOURS + """
, w AS (
  SELECT *, count(*) OVER f AS n, sum(xi) OVER f AS s, sum(xi * xi) OVER f AS q FROM v
  WINDOW f AS (PARTITION BY usage_date, usage_hour)
)
SELECT house_id, household_id, usage_date, usage_hour, consumption,
       CASE WHEN n * xi > s AND (n * xi - s) * (n * xi - s) > n * q - s * s THEN 1 ELSE 0 END::INTEGER AS alert, """ + _ID + """
FROM w
"""

ALERT_INCIDENTS_SQL = "WITH h AS (" + HISTORY_ALERTS_SPEC_SQL + "), p AS (" + PEER_ALERTS_SPEC_SQL + """)
, flagged AS (
  SELECT house_id, household_id, usage_date::TIMESTAMP + to_hours(usage_hour) AS t, consumption, h.alert AS ha, p.alert AS pa
  FROM h JOIN p USING (house_id, household_id, usage_date, usage_hour, consumption) WHERE h.alert + p.alert > 0
), r AS (
  SELECT *, t - to_hours(row_number() OVER (PARTITION BY house_id, household_id ORDER BY t)::INTEGER) AS run FROM flagged
)
SELECT house_id, household_id, min(t) AS first_hour, max(t) AS last_hour, count(*) AS hours, sum(ha)::BIGINT AS history_hours,
       sum(pa)::BIGINT AS peer_hours, max(consumption) AS peak_consumption
FROM r GROUP BY house_id, household_id, run
"""

LATE_HOURLY_ROWS_SQL = _HOURS + """
, h AS (SELECT *, epoch(usage_date::TIMESTAMP) + usage_hour * 3600 AS hr FROM u)
SELECT a.house_id, a.household_id, a.usage_date, a.usage_hour, a.loaded_at,
       floor((epoch_us(a.loaded_at) - (a.hr + 3600) * 1000000) / 1000000)::BIGINT AS lateness_s,
       count(*)::BIGINT AS overtaken
FROM h a JOIN h b ON a.house_id = b.house_id AND a.household_id = b.household_id
  AND b.hr > a.hr AND b.loaded_at < a.loaded_at
GROUP BY a.house_id, a.household_id, a.usage_date, a.usage_hour, a.loaded_at, a.hr
"""

HOURLY_USAGE_MERGE_SQL = """
SELECT house_id, household_id, usage_date, usage_hour, arg_min(consumption, loaded_at) AS consumption,
       min(loaded_at) AS first_loaded_at
FROM hourly_usage GROUP BY ALL
"""

ALERT_STREAM_BATCH_DIFF_SQL = _HOURS + """
, w AS (
  SELECT *,
    count(*) OVER d AS n1, sum(xi) OVER d AS s1, sum(xi * xi) OVER d AS q1,
    count(*) OVER a AS n2, sum(xi) OVER a AS s2, sum(xi * xi) OVER a AS q2
  FROM v
  WINDOW d AS (PARTITION BY house_id, household_id, usage_hour ORDER BY usage_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY house_id, household_id, usage_hour ORDER BY loaded_at, usage_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), f AS (
  SELECT house_id, household_id, usage_date, usage_hour,
    CASE WHEN (n2 * xi - s2) * (n2 * xi - s2) > n2 * q2 - s2 * s2 THEN 1 ELSE 0 END::INTEGER AS stream_alert,
    CASE WHEN (n1 * xi - s1) * (n1 * xi - s1) > n1 * q1 - s1 * s1 THEN 1 ELSE 0 END::INTEGER AS batch_alert
  FROM w
)
SELECT * FROM f WHERE stream_alert <> batch_alert
"""

HOUSEHOLD_ALERT_RATES_SQL = _HOURS + """
, w AS (
  SELECT *,
    count(*) OVER h AS n1, sum(xi) OVER h AS s1, sum(xi * xi) OVER h AS q1,
    count(*) OVER p AS n2, sum(xi) OVER p AS s2, sum(xi * xi) OVER p AS q2
  FROM v
  WINDOW h AS (PARTITION BY house_id, household_id, usage_hour ORDER BY usage_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         p AS (PARTITION BY usage_date, usage_hour ORDER BY house_id, household_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), f AS (
  SELECT house_id, household_id,
    CASE WHEN (n1 * xi - s1) * (n1 * xi - s1) > n1 * q1 - s1 * s1 THEN 1 ELSE 0 END AS ha,
    CASE WHEN (n2 * xi - s2) * (n2 * xi - s2) > n2 * q2 - s2 * s2 THEN 1 ELSE 0 END AS pa
  FROM w
)
SELECT house_id, household_id, count(*)::BIGINT AS hours, sum(ha)::BIGINT AS history_alerts,
       sum(pa)::BIGINT AS peer_alerts, sum(ha * pa)::BIGINT AS both_alerts,
       sum(ha) / count(*) AS history_rate, sum(pa) / count(*) AS peer_rate
FROM f GROUP BY house_id, household_id
"""

USAGE_FORECAST_SQL = """
WITH known AS (
  SELECT DISTINCT house_id, household_id, usage_date, usage_hour, consumption,
         greatest(usage_date, (loaded_at AT TIME ZONE 'UTC')::DATE) + 1 AS usable
  FROM hourly_usage WHERE consumption IS NOT NULL AND NOT isnan(consumption)
), days AS (
  SELECT house_id, household_id, unnest(generate_series(min(usable)::TIMESTAMP, max(usage_date) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS usage_date
  FROM known GROUP BY house_id, household_id
), grid AS (SELECT *, unnest(range(24))::INTEGER AS usage_hour FROM days)
, by_hour AS (
  SELECT g.house_id, g.household_id, g.usage_date, g.usage_hour,
         coalesce(median(k.consumption) FILTER (k.usable > g.usage_date - 28), arg_max(k.consumption, k.usage_date)) AS forecast
  FROM grid g LEFT JOIN known k ON k.house_id = g.house_id AND k.household_id = g.household_id
       AND k.usage_hour = g.usage_hour AND k.usable <= g.usage_date
  GROUP BY ALL
)
SELECT house_id, household_id, usage_date, usage_hour, k.consumption,
       coalesce(forecast, median(forecast) OVER (PARTITION BY house_id, household_id, usage_date)) AS forecast
FROM by_hour LEFT JOIN known k USING (house_id, household_id, usage_date, usage_hour)
"""
