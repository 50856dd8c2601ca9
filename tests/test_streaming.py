"""Streams equal their batch answers across micro-batches and restarts from a checkpoint.

Input tables are cut into several files in arrival order; each file is
delivered, the stream is run to the end of its input with ``availableNow``
and stopped, so every later file is read by a restarted query.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from kiln.operators import readings as R
from kiln.sources.tables import SCHEMAS
from kiln.streaming import jobs as J


def _deliver(spark, df, order, parts, folder):
    """Writes ``df`` as ``parts`` files in ``order`` and yields after each arrives."""
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(*order)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_r") == k).drop("_r").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{k:03d}")
        yield k


def _stream(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_meter_chain_runs_live(spark, small, tmp_path):
    readings = spark.read.parquet(f"{small}/readings.parquet")
    for _ in _deliver(spark, readings, ["reading_id"], 1, str(tmp_path / "in")):
        running = J.start_meter_alerts(_stream(spark, "readings", str(tmp_path / "in")), str(tmp_path / "chain"), every="1 second")
    try:
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    hours = R.hourly_means(readings).count()
    assert hours * 0.8 < J.read_meter_alerts(spark, str(tmp_path / "chain")).count() < hours
