"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int, per_label: bool = False) -> list:
    """Up to ``rows`` (text, label) pairs, or up to ``rows`` of each label, in an order that only the keys decide.

    Keys are chosen before any text is read. Null keys, texts and labels are left out.
    """
    rank = F.xxhash64(F.col(key).cast("string"))
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("_label"), rank.alias("_rank"))
    # One top-k per label: a window over each label would gather all of its keys in one task.
    groups = [r[0] for r in known.select("_label").distinct().collect()] if per_label else [None]
    chosen = []
    for group in groups:
        own = known if group is None else known.where(F.col("_label") == group)
        chosen += own.orderBy("_rank", "_key").limit(rows).collect()
    spark = docs.sparkSession
    keys = spark.createDataFrame(chosen, known.schema).dropDuplicates(["_key"])
    found = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(keys), "_key")
    found = found.orderBy("_rank", "_key", "_text").limit(len(chosen))
    return [(r["_text"], r["_label"]) for r in found.select("_text", "_label").collect()]
