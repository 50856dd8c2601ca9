"""Balanced sharding of documents whose groups must stay together.

Groups go, largest first, to the shard with the least bytes so far (the
longest-processing-time rule, kept in a heap). Only groups above a fixed
fraction of a shard are placed one by one; there can't be more of them than
shards times ``PARTS``. All smaller groups are hashed into as many bundles, each
placed like one group. So the heap sees a bounded number of items however many
groups there are, and shards differ by about one part in ``PARTS``.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.files import write_table

PARTS = 1024
SLOT_BLOCK = 10_000


def place(sizes: dict, shards: int) -> dict:
    """The shard of each item: largest item first, each to the least-loaded shard; ties by name and shard number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name in sorted(sizes, key=lambda n: (-sizes[n], n)):
        load, placed[name] = heapq.heappop(loads)
        heapq.heappush(loads, (load + sizes[name], placed[name]))
    return placed


def assign_shards(items: DataFrame, group: str, size: str, shards: int) -> DataFrame:
    """``items`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard); such columns are replaced.

    ``group`` names a string column: rows equal in it share a shard, and so do
    rows where it is null. A null size counts as 0. ``items`` should hold keys and
    sizes rather than texts: it is written once and read from there.
    """
    spark = items.sparkSession
    items = write_table(spark, items.drop("shard", "slot"), "shard-items")
    key, bytes_ = F.coalesce(group, F.lit("")), F.coalesce(F.col(size), F.lit(0)).cast("long")
    rows, total = items.agg(F.count("*"), F.coalesce(F.sum(bytes_), F.lit(0))).first()
    share = total / (shards * PARTS)
    bundle = F.pmod(F.xxhash64("_key"), F.lit(shards * PARTS)).cast("string")
    units = (
        items.groupBy(key.alias("_key")).agg(F.sum(bytes_).alias("_bytes"))
        .select((F.col("_bytes") > share).alias("_alone"), F.when(F.col("_bytes") > share, F.col("_key")).otherwise(bundle).alias("_unit"), "_bytes")
        .groupBy("_alone", "_unit").agg(F.sum("_bytes").alias("_bytes"))
    )
    placed = place({(r["_alone"], r["_unit"]): r["_bytes"] for r in units.collect()}, shards)
    table = lambda alone, name: F.broadcast(spark.createDataFrame(
        [(unit, shard) for (a, unit), shard in placed.items() if a == alone], f"{name} string, {name}_shard int"))

    block = F.pmod(F.xxhash64(*items.columns), F.lit(-(-rows // SLOT_BLOCK) or 1))
    placed_rows = (
        items.withColumn("_key", key).withColumn("_bundle", bundle).withColumn("_block", block)
        .join(table(True, "_key"), "_key", "left").join(table(False, "_bundle"), "_bundle", "left")
        .withColumn("shard", F.coalesce("_key_shard", "_bundle_shard"))
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed_rows.groupBy("shard", "_block").agg(F.count("*").alias("_n")).select(
        "shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("shard", "_block").orderBy(*items.columns)
    numbered = placed_rows.withColumn("_row", F.row_number().over(inside)).join(offsets, ["shard", "_block"])
    return numbered.select(*items.columns, "shard", (F.col("_offset") + F.col("_row") - 1).cast("long").alias("slot"))
