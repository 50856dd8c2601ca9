"""Declared schemas of the raw inputs and a reader for a folder of tables.

Every table is one Parquet file (or folder) named after it. Reading with the
declared schema keeps jobs independent of inference and lets the scan prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("house_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

METER_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

BATCH_PARTIALS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("hour_key", T.StringType()),
    T.StructField("part_sum", T.StringType()),
    T.StructField("part_count", T.StringType()),
])

HOURLY_USAGE = T.StructType([
    T.StructField("house_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("usage_hour", T.IntegerType()),
    T.StructField("consumption", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("html", T.StringType()),
])

PAGE_LABELS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("tag", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TOKEN = T.StructType([
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("whiteSpace", T.BooleanType()),
])

MENTION = T.StructType([
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("type", T.StringType()),
])

ANNOTATED_DOCUMENT = T.StructType([
    T.StructField("sentences", T.ArrayType(T.StructType([T.StructField("tokens", T.ArrayType(TOKEN))]))),
    T.StructField("mentions", T.ArrayType(MENTION)),
])

ANNOTATED_ARTICLES = T.StructType([T.StructField("file_name", T.StringType())] + ANNOTATED_DOCUMENT.fields)

INCOMING_REPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

POS_CORPUS = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("pos", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS,
    "meter_messages": METER_MESSAGES,
    "batch_partials": BATCH_PARTIALS,
    "hourly_usage": HOURLY_USAGE,
    "web_pages": WEB_PAGES,
    "page_labels": PAGE_LABELS,
    "score_requests": SCORE_REQUESTS,
    "annotated_articles": ANNOTATED_ARTICLES,
    "incoming_reports": INCOMING_REPORTS,
    "pos_corpus": POS_CORPUS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
